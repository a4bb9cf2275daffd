"""Road legs that booked moves are billed for and whose miles are not known yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.sizing import broadcast_if_small
from haulbook.operators.stops import plan_stops
from haulbook.plans.coverage import haversine_sql, is_local
from haulbook.plans.preparation import STOPS_SQL
from haulbook.sources.tables import Tables


def _route(*stops: Column) -> Column:
    """A route as an array of stops, without those that a plan doesn't have."""
    return F.filter(F.array(*stops), lambda s: s.isNotNull())


def undirected(a: Column, b: Column) -> Column:
    """One struct for both directions of a leg, lower key first; NULL without two different keys."""
    return F.when(a != b, F.struct(F.least(a, b).alias("key_a"), F.greatest(a, b).alias("key_b")))


def route_pairs(route: Column) -> Column:
    """The legs between neighbouring stops of a route."""
    count = F.greatest(F.size(route) - 1, F.lit(0))
    return F.zip_with(F.slice(route, F.lit(1), count), F.slice(route, F.lit(2), count), lambda a, b: undirected(a["key"], b["key"]))


def billed_legs(depot_key: Column, local: Column) -> tuple[Column, Column]:
    """The legs of a booked route from depot to depot, and those billed apart from it, as arrays.

    Reads the plan's stops and `storage_move_out_date` on the row.  Legs
    without two different keys are left out.
    """
    depot = F.struct(depot_key.alias("key"))
    pu, epu, do, edo = (
        F.when(F.col(p).isNotNull(), F.struct(F.col(f"{p}.distance_cache_key").alias("key"))) for p in ("pu", "epu", "do", "edo")
    )
    through = F.col("do").isNotNull() & local
    stored = F.col("storage_move_out_date").isNotNull()
    way = (
        F.when(through & ~stored, route_pairs(_route(depot, pu, epu, do, edo, depot)))
        .when(through, route_pairs(_route(depot, pu, epu, depot, do, edo, depot)))
        .otherwise(route_pairs(_route(depot, pu, epu, depot)))
    )
    apart = F.when(~through, route_pairs(_route(do, edo))).otherwise(F.array())
    return F.filter(way, lambda leg: leg.isNotNull()), F.filter(apart, lambda leg: leg.isNotNull())


def missing_route_legs(
    jobs: DataFrame, plans: DataFrame, addresses: DataFrame, charts: DataFrame, distances: DataFrame
) -> DataFrame:
    """Pairs of distance keys that booked routes need and the distance cache lacks, with how many jobs need each.

    A local move runs from the depot past all stops and back, by way of the
    depot again if goods are stored between; of any other, the way to the
    pick-ups and back is billed, and the leg from drop-off to extra drop-off.
    A stop without a key stays in its route, but has no legs.  Legs count in
    both directions, once a job; a failed look-up leaves a leg missing.
    """
    cards = broadcast_if_small(charts.select(
        F.col("id").alias("price_chart_id"), F.col("distance_cache_key").alias("depot"),
        "latitude", "longitude", "local_moves", "drop_off_mileage",
    ))
    booked = (
        jobs.select("move_plan_id", "price_chart_id").join(cards, "price_chart_id")
        .join(plan_stops(plans, addresses, ["storage_move_out_date"]), "move_plan_id")
    )
    needed = (
        booked.select(F.explode(F.array_distinct(F.concat(*billed_legs(F.col("depot"), is_local())))).alias("leg"))
        .groupBy("leg.key_a", "leg.key_b").agg(F.count(F.lit(1)).alias("jobs"))
    )
    known = distances.filter("miles IS NOT NULL").select(undirected(F.col("from_key"), F.col("to_key")).alias("leg"))
    return needed.join(known.select("leg.*"), ["key_a", "key_b"], "left_anti")


_AWAY = haversine_sql(
    "c.latitude", "c.longitude",
    "CASE WHEN do_lat IS NOT NULL AND do_lon IS NOT NULL THEN do_lat ELSE pu_lat END",
    "CASE WHEN do_lat IS NOT NULL AND do_lon IS NOT NULL THEN do_lon ELSE pu_lon END",
)
MISSING_ROUTE_LEGS_SQL = f"""
WITH s AS ({STOPS_SQL}),
b AS (
  SELECT j.id, c.distance_cache_key AS w, s.*, p.storage_move_out_date IS NOT NULL AS stored,
         coalesce(do_id IS NOT NULL AND c.local_moves AND {_AWAY} <= CAST(c.drop_off_mileage AS DOUBLE), false) AS near
  FROM jobs j JOIN price_charts c ON c.id = j.price_chart_id JOIN s USING (move_plan_id) JOIN move_plans p ON p.id = move_plan_id),
-- Every stop that a route passes, in order; the drop-offs of other than local moves are a route of their own.
v AS (
  SELECT id, 1 AS route, 0 AS place, w AS key FROM b
  UNION ALL SELECT id, 1, 1, pu_key FROM b WHERE pu_id IS NOT NULL
  UNION ALL SELECT id, 1, 2, epu_key FROM b WHERE epu_id IS NOT NULL
  UNION ALL SELECT id, 1, 3, w FROM b WHERE stored OR NOT near
  UNION ALL SELECT id, CASE WHEN near THEN 1 ELSE 2 END, 4, do_key FROM b WHERE do_id IS NOT NULL
  UNION ALL SELECT id, CASE WHEN near THEN 1 ELSE 2 END, 5, edo_key FROM b WHERE edo_id IS NOT NULL
  UNION ALL SELECT id, 1, 6, w FROM b WHERE near),
l AS (SELECT id, key, lead(key) OVER (PARTITION BY id, route ORDER BY place) AS other FROM v)
SELECT least(key, other) AS key_a, greatest(key, other) AS key_b, count(DISTINCT id) AS jobs
FROM l
WHERE key <> other AND NOT EXISTS (
  SELECT 1 FROM route_distances d WHERE d.miles IS NOT NULL
    AND ((d.from_key = key AND d.to_key = other) OR (d.from_key = other AND d.to_key = key)))
GROUP BY 1, 2
"""


def run_missing_route_legs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missing_route_legs(t.jobs, t.move_plans, t.addresses, t.price_charts, t.route_distances)
