"""Where a current rate card can serve a plan: pick-up reach, local, state and city coverage.

Distances are great-circle miles.  Plans grow with the data and rate cards do
not, so each distance rule is a grid radius join with the cards broadcast;
state rules are equi-joins on the stop's state against the broadcast location
rows, which carry their card's depot and areas, so the other rules are tested
on the pair itself.  Nothing here compares every plan with every card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from haulbook.functions.states import is_true
from haulbook.operators.charts import current_charts
from haulbook.operators.radius import radius_join, with_point, with_reach, within
from haulbook.operators.sizing import broadcast_if_small, dealt_out
from haulbook.operators.stops import plan_stops
from haulbook.plans.preparation import CURRENT_CHARTS_SQL, STOPS_SQL
from haulbook.sources.tables import Tables


def _depots(charts: DataFrame, radius: str, local_only: bool = False) -> DataFrame:
    cc = current_charts(charts)
    if local_only:
        cc = cc.filter(F.col("local_moves") == F.lit(True))
    return cc.select(
        F.col("id").alias("price_chart_id"),
        F.col("latitude").alias("_site_lat"),
        F.col("longitude").alias("_site_lon"),
        F.col(radius).alias("_radius"),
    )


def charts_in_pickup_range(plans: DataFrame, addresses: DataFrame, charts: DataFrame) -> DataFrame:
    """(plan, current card) pairs whose depot is within the card's range of the pick-up."""
    pts = plan_stops(plans, addresses).select(
        "move_plan_id", F.col("pu.latitude").alias("_lat"), F.col("pu.longitude").alias("_lon")
    )
    pairs = radius_join(pts, _depots(charts, "range"), "_lat", "_lon", "_site_lat", "_site_lon", "_radius")
    return pairs.select("move_plan_id", "price_chart_id", "miles")


def delivery_target() -> Column:
    """The stop that decides whether a depot is local: the drop-off if its position is known, else the pick-up."""
    known = F.col("do.latitude").isNotNull() & F.col("do.longitude").isNotNull()
    return F.when(known, F.col("do")).otherwise(F.col("pu"))


def is_local() -> Column:
    """Whether the depot of the card on a row, if it does local moves, reaches the row's target."""
    target = delivery_target()
    away = great_circle_miles(F.col("latitude"), F.col("longitude"), target.latitude, target.longitude)
    return is_true(F.col("local_moves")) & is_true(away <= F.col("drop_off_mileage").cast("double"))


def local_coverage(plans: DataFrame, addresses: DataFrame, charts: DataFrame) -> DataFrame:
    """(plan, current local card) pairs whose depot reaches the drop-off (else the pick-up)."""
    target = delivery_target()
    pts = plan_stops(plans, addresses).select(
        "move_plan_id", target.latitude.alias("_lat"), target.longitude.alias("_lon")
    )
    depots = _depots(charts, "drop_off_mileage", local_only=True)
    pairs = radius_join(pts, depots, "_lat", "_lon", "_site_lat", "_site_lon", "_radius")
    return pairs.select("move_plan_id", "price_chart_id", "miles")


def card_areas(locations: DataFrame) -> DataFrame:
    """One row per rate card: its active `state_areas` and `city_areas`, as arrays of location rows.

    A card has at most a few rows per state, so the arrays stay short.
    """
    body = F.struct(*[c for c in locations.columns if c != "price_chart_id"])
    kind = F.col("location_type")
    return locations.filter(is_true(F.col("active"))).groupBy("price_chart_id").agg(
        F.collect_list(F.when(kind == "state", body)).alias("state_areas"),
        F.collect_list(F.when(kind == "city", body)).alias("city_areas"),
    )


def areas_by_state(locations: DataFrame) -> DataFrame:
    """Per rate card and state: the lowest-id area that covers it `whole`, and whether one covers it `in_part`."""
    body = F.struct(*[c for c in locations.columns if c != "price_chart_id"])
    whole = F.col("partially_active") == F.lit(False)
    return locations.filter(is_true(F.col("active")) & (F.col("location_type") == "state")).groupBy("price_chart_id", "state_code").agg(
        F.min(F.when(whole, F.struct("id", body.alias("area")))).alias("whole"),
        F.bool_or(is_true(F.col("partially_active"))).alias("in_part"),
    )


def serves(area: Column) -> Column:
    """Whether a location row names the state of the row's drop-off or extra drop-off."""
    return is_true(area["state_code"] == F.col("do.state")) | is_true(area["state_code"] == F.col("edo.state"))


def nearest_city(cities: Column) -> Column:
    """The nearest of a card's city areas that reaches the drop-off, as (miles, o, id, area), or NULL.

    Ties go to the higher cubic-foot rate, then the lower id.
    """
    miles = lambda c: great_circle_miles(c["latitude"], c["longitude"], F.col("do.latitude"), F.col("do.longitude"))
    ranked = F.transform(F.filter(cities, serves), lambda c: F.struct(
        miles(c).alias("miles"), F.coalesce(-c["cents_per_cubic_foot"], F.lit(2**31)).alias("o"), c["id"].alias("id"),
        c.alias("area"),
    ))
    return F.array_min(F.filter(ranked, lambda r: is_true(r["miles"] <= r["area"]["range"].cast("double"))))


def _destinations(plans: DataFrame, addresses: DataFrame) -> DataFrame:
    """Stops of each plan, once for each distinct state of its drop-offs."""
    states = F.filter(F.array_distinct(F.array("do.state", "edo.state")), lambda s: s.isNotNull())
    return plan_stops(plans, addresses).select("move_plan_id", "pu", "do", "edo", F.explode(states).alias("state_code"))


def _current_state_rows(charts: DataFrame, locations: DataFrame, partial: bool) -> DataFrame:
    """Active state rows of current cards with the card's depot, which tells where it is local."""
    depots = current_charts(charts).select(
        F.col("id").alias("price_chart_id"), "latitude", "longitude", "local_moves", "drop_off_mileage"
    )
    rows = locations.drop("latitude", "longitude").filter(
        (F.col("location_type") == "state") & is_true(F.col("active")) & (F.col("partially_active") == F.lit(partial))
    )
    return rows.join(depots, "price_chart_id")


def state_coverage(
    plans: DataFrame, addresses: DataFrame, charts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Full state rows of current cards for a plan's drop-off states, cards not local to it."""
    rows = _current_state_rows(charts, locations, partial=False)
    rows = broadcast_if_small(with_reach(rows, "latitude", "longitude", "drop_off_mileage"))
    target = delivery_target()
    stops = _destinations(plans, addresses).select(
        "move_plan_id", "state_code", target.latitude.alias("_lat"), target.longitude.alias("_lon")
    )
    stops = dealt_out(with_point(stops, "_lat", "_lon"), plans.count(), "move_plan_id")
    local = is_true(F.col("local_moves")) & is_true(within("_lat", "_lon", "latitude", "longitude", "drop_off_mileage"))
    return stops.join(rows, "state_code").filter(~local).select(
        "move_plan_id",
        "price_chart_id",
        F.col("id").alias("mover_location_id"),
        "state_code",
        "cents_per_cubic_foot",
        "minimum_delivery_days",
        "maximum_delivery_days",
        "dedicated",
        "extra_fee",
    )


def nearest_city_coverage(
    plans: DataFrame, addresses: DataFrame, charts: DataFrame, locations: DataFrame
) -> DataFrame:
    """For cards only partly covering the drop-off state: the nearest city area reaching it."""
    partial = _current_state_rows(charts, locations, partial=True).dropDuplicates(["price_chart_id", "state_code"])
    cards = broadcast_if_small(
        partial.select("price_chart_id", "state_code", "latitude", "longitude", "local_moves", "drop_off_mileage")
        .join(card_areas(locations), "price_chart_id")
    )
    partly = lambda a: is_true(a["partially_active"])
    # A card that partly covers both drop-off states is met twice and kept once.
    twice = (F.col("state_code") != F.col("do.state")) & F.exists(
        "state_areas", lambda a: partly(a) & is_true(a["state_code"] == F.col("do.state"))
    )
    whole = F.exists("state_areas", lambda a: is_true(a["partially_active"] == F.lit(False)) & serves(a))
    return (
        _destinations(plans, addresses).join(cards, "state_code")
        .filter(~is_true(twice) & ~whole & ~is_local())
        .withColumn("city", nearest_city(F.col("city_areas"))).filter("city IS NOT NULL")
        .select("move_plan_id", "price_chart_id", F.col("city.id").alias("mover_location_id"), F.col("city.miles").alias("miles"))
    )


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The same great-circle formula as the Spark expression, as SQL text."""
    h = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    return (
        f"({2.0 * EARTH_RADIUS_MILES!r} * asin(CASE WHEN sqrt({h}) > 1.0 THEN 1.0 ELSE sqrt({h}) END))"
    )


_D_PU = haversine_sql("cc.latitude", "cc.longitude", "s.pu_lat", "s.pu_lon")
CHARTS_IN_PICKUP_RANGE_SQL = f"""
WITH s AS ({STOPS_SQL}), cc AS ({CURRENT_CHARTS_SQL})
SELECT s.move_plan_id, cc.id AS price_chart_id, {_D_PU} AS miles
FROM s, cc
WHERE s.pu_id IS NOT NULL AND s.pu_lat IS NOT NULL AND s.pu_lon IS NOT NULL
  AND cc.latitude IS NOT NULL AND cc.longitude IS NOT NULL AND cc.range IS NOT NULL
  AND {_D_PU} <= CAST(cc.range AS DOUBLE)
"""

_LOCAL_SQL = f"""
SELECT t.move_plan_id, cc.id AS price_chart_id, {haversine_sql('cc.latitude', 'cc.longitude', 't.lat', 't.lon')} AS miles
FROM (SELECT move_plan_id,
             CASE WHEN do_lat IS NOT NULL AND do_lon IS NOT NULL THEN do_lat ELSE pu_lat END AS lat,
             CASE WHEN do_lat IS NOT NULL AND do_lon IS NOT NULL THEN do_lon ELSE pu_lon END AS lon FROM s) t, cc
WHERE cc.local_moves AND t.lat IS NOT NULL AND t.lon IS NOT NULL AND cc.latitude IS NOT NULL
  AND cc.longitude IS NOT NULL AND cc.drop_off_mileage IS NOT NULL
  AND {haversine_sql('cc.latitude', 'cc.longitude', 't.lat', 't.lon')} <= CAST(cc.drop_off_mileage AS DOUBLE)
"""
LOCAL_COVERAGE_SQL = f"WITH s AS ({STOPS_SQL}), cc AS ({CURRENT_CHARTS_SQL}) {_LOCAL_SQL}"

_STATE_SQL = """
SELECT d.move_plan_id, ml.price_chart_id, ml.id AS mover_location_id, ml.state_code,
       ml.cents_per_cubic_foot, ml.minimum_delivery_days, ml.maximum_delivery_days, ml.dedicated, ml.extra_fee
FROM (SELECT DISTINCT move_plan_id, st FROM (SELECT move_plan_id, do_state AS st FROM s
      UNION ALL SELECT move_plan_id, edo_state FROM s) u WHERE st IS NOT NULL) d
JOIN mover_locations ml ON ml.state_code = d.st
JOIN cc ON cc.id = ml.price_chart_id
WHERE ml.location_type = 'state' AND ml.active AND ml.partially_active = false
  AND NOT EXISTS (SELECT 1 FROM lc WHERE lc.move_plan_id = d.move_plan_id AND lc.price_chart_id = ml.price_chart_id)
"""
STATE_COVERAGE_SQL = (
    f"WITH s AS ({STOPS_SQL}), cc AS ({CURRENT_CHARTS_SQL}), lc AS ({_LOCAL_SQL}) {_STATE_SQL}"
)

_D_CITY = haversine_sql("ml.latitude", "ml.longitude", "s.do_lat", "s.do_lon")
NEAREST_CITY_COVERAGE_SQL = f"""
WITH s AS ({STOPS_SQL}), cc AS ({CURRENT_CHARTS_SQL}), lc AS ({_LOCAL_SQL}), sc AS ({_STATE_SQL}),
cand AS (
  SELECT DISTINCT s.move_plan_id, ml.price_chart_id
  FROM s JOIN mover_locations ml ON ml.state_code IN (s.do_state, s.edo_state)
  JOIN cc ON cc.id = ml.price_chart_id
  WHERE ml.location_type = 'state' AND ml.active AND ml.partially_active
    AND NOT EXISTS (SELECT 1 FROM sc WHERE sc.move_plan_id = s.move_plan_id AND sc.price_chart_id = ml.price_chart_id)
    AND NOT EXISTS (SELECT 1 FROM lc WHERE lc.move_plan_id = s.move_plan_id AND lc.price_chart_id = ml.price_chart_id)),
r AS (
  SELECT cand.move_plan_id, cand.price_chart_id, ml.id AS mover_location_id, {_D_CITY} AS miles,
         row_number() OVER (PARTITION BY cand.move_plan_id, cand.price_chart_id
                            ORDER BY {_D_CITY}, ml.cents_per_cubic_foot DESC NULLS LAST, ml.id) AS rn
  FROM cand JOIN s ON s.move_plan_id = cand.move_plan_id
  JOIN mover_locations ml ON ml.price_chart_id = cand.price_chart_id
  WHERE ml.location_type = 'city' AND ml.active AND ml.state_code IN (s.do_state, s.edo_state)
    AND ml.latitude IS NOT NULL AND ml.longitude IS NOT NULL AND ml.range IS NOT NULL
    AND s.do_lat IS NOT NULL AND s.do_lon IS NOT NULL
    AND {_D_CITY} <= CAST(ml.range AS DOUBLE))
SELECT move_plan_id, price_chart_id, mover_location_id, miles FROM r WHERE rn = 1
"""


def run_charts_in_pickup_range(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return charts_in_pickup_range(t.move_plans, t.addresses, t.price_charts)


def run_local_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return local_coverage(t.move_plans, t.addresses, t.price_charts)


def run_state_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return state_coverage(t.move_plans, t.addresses, t.price_charts, t.mover_locations)


def run_nearest_city_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return nearest_city_coverage(t.move_plans, t.addresses, t.price_charts, t.mover_locations)
