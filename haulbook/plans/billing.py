"""Bills of booked jobs: every job priced on its own rate card, whether that is still current or not.

One row per job whose plan and card exist.  The card, the plan's stops, its
load and the demand on the move date meet on that row, and each charge is an
expression over it.  Plans' items and boxes are summed before they meet jobs,
so neither a plan with many items nor one with many jobs is multiplied.  A
charge is NULL where something it depends on is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.money import dollars_from_cents, round2
from haulbook.functions.states import is_true
from haulbook.operators.sizing import broadcast_dimension, broadcast_if_small
from haulbook.operators.stops import plan_stops
from haulbook.plans import charges
from haulbook.plans.coverage import haversine_sql
from haulbook.plans.matching import with_coverage
from haulbook.plans.preparation import (
    BILLABLE_STAIRS_SQL, FIRST_LIVE_JOB_SQL, RESOLVE_COUPON_SQL, STOPS_SQL,
    billable_stairs, first_live_job, haul_of, item_totals, resolve_coupon,
)
from haulbook.plans.pricing import requested_discounts
from haulbook.plans.ratecards import DEMAND_MULTIPLIER_SQL, certificates_needed, demand_multiplier, storage_multiplier
from haulbook.plans.routes import billed_legs
from haulbook.settings import SOCIAL_DISCOUNT
from haulbook.sources.tables import Tables

PLAN_TERMS = ("move_date", "storage_move_out_date", "shared_on_facebook", "shared_on_twitter")


def booked_jobs(t: Tables) -> DataFrame:
    """Each job with its card, its plan's stops and how the card reaches the destination."""
    cards = t.price_charts.withColumnRenamed("id", "price_chart_id").drop("mover_id", "created_at", "zip")
    stops = haul_of(plan_stops(t.move_plans, t.addresses, PLAN_TERMS))
    booked = (
        t.jobs.select(F.col("id").alias("job_id"), "move_plan_id", "price_chart_id", "mover_id")
        .join(broadcast_dimension(cards, t, "price_charts"), "price_chart_id")
        .join(stops, "move_plan_id")
    )
    return with_coverage(booked, t).withColumn("is_local", F.coalesce(F.col("location_type") == "local", F.lit(False)))


def booked_coverage(t: Tables) -> DataFrame:
    """How each job's card reaches the destination: from its depot, or through a state or city, and at what rate."""
    area = lambda name: F.when(~F.col("is_local"), F.col(name))
    return booked_jobs(t).select(
        "job_id", "is_local", "location_type", "mover_location_id",
        area("location_cents_per_cubic_foot").alias("cents_per_cubic_foot"), area("extra_fee").alias("extra_fee"),
    )


def dollars(cents: str) -> Column:
    return dollars_from_cents(F.col(cents)).cast("decimal(12,2)")


def charge(amount: Column) -> Column:
    """An amount at the demand of the job's slot on its move date, before rounding."""
    return amount.cast("decimal(26,8)") * F.col("multiplier")


def tier_total(kind: str) -> Column:
    """The share of the volume that a card's tiers of one kind add up to."""
    volume = F.col("volume")
    inside = lambda tier: F.greatest(F.least(volume, tier["cubic_foot_max"]) - tier["cubic_foot_min"], F.lit(0))
    part = lambda tier: inside(tier).cast("decimal(14,2)") * tier["discount_percentage"] / 100
    return F.aggregate(
        F.filter("tiers", lambda tier: tier["kind"] == kind), F.lit(0).cast("decimal(20,6)"),
        lambda total, tier: (total + part(tier)).cast("decimal(20,6)"),
    )


def with_load(t: Tables, booked: DataFrame) -> DataFrame:
    """Add what the job moves (volume, crates, stairs), its demand multiplier and its card's volume tiers.

    `trips` is 2 for a local move that stores goods between, which is loaded
    twice.  `crated` lists how many items of each size need a crate.
    """
    boxes = t.plan_boxes.filter(~F.col("is_purchase")).groupBy("move_plan_id").agg(
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("cubic_feet")).alias("_boxes")
    )
    crated = (
        t.plan_items.filter("crating_required")
        .groupBy("move_plan_id", F.coalesce("cubic_feet", F.lit(0).cast("decimal(10,2)")).alias("cubic_feet"))
        .agg(F.count(F.lit(1)).cast("decimal(10,0)").alias("items"))
        .groupBy("move_plan_id").agg(F.collect_list(F.struct("cubic_feet", "items")).alias("crated"))
    )
    hours = first_live_job(t.jobs).select("move_plan_id", F.col("job.mda_special_handling_hours").alias("_hours"))
    tiers = t.volume_tiers.dropna(subset=["price_chart_id", "kind", "cubic_foot_min", "cubic_foot_max", "discount_percentage"])
    tiers = tiers.groupBy("price_chart_id").agg(
        F.collect_list(F.struct("kind", "cubic_foot_min", "cubic_foot_max", "discount_percentage")).alias("tiers")
    )
    loads = item_totals(t.plan_items).select("move_plan_id", "_cf", F.col("_carpentry").alias("carpentry_items"))
    for part in (boxes, crated, hours, billable_stairs(t.move_plans, t.addresses, t.jobs)):
        loads = loads.join(part, "move_plan_id", "full")
    zero = F.lit(0)
    return (
        booked.join(loads, "move_plan_id", "left")
        .join(broadcast_if_small(tiers), "price_chart_id", "left")
        .join(demand_multiplier(t.jobs, t.move_plans, t.daily_adjustments), "job_id", "left")
        .withColumns({
            "volume": (F.coalesce("_cf", zero) + F.coalesce("_boxes", zero)).cast("decimal(14,2)"),
            "hours": F.coalesce("_hours", zero).cast("decimal(10,2)"),
            "tiers": F.coalesce("tiers", F.array()),
            "trips": F.when(F.col("is_local") & F.col("storage_move_out_date").isNotNull(), 2).otherwise(1).cast("decimal(1,0)"),
        })
    )


def with_moving_cost(t: Tables, loaded: DataFrame) -> DataFrame:
    """Add the charge for loading and carrying the volume, and the size surcharge of local moves."""
    handling = charges.handling_charges(t.jobs, t.move_plans, t.price_charts, t.plan_items, t.plan_boxes, t.card_charges)
    volume, rate = F.col("volume"), dollars("cents_per_cubic_foot")
    carried = volume * dollars("cents_per_cubic_foot_per_flight_of_stairs") * F.col("stairs").cast("decimal(6,0)")
    moved = volume * rate * F.col("trips") + carried + F.col("item_handling") + F.col("box_handling")
    surcharge = F.when(F.col("is_local"), charge(tier_total("local") * rate)).otherwise(0)
    return loaded.join(handling, "job_id").withColumns(
        {"moving_cost": round2(charge(moved), 20), "size_surcharge": round2(surcharge, 20)}
    )


def with_travel_cost(t: Tables, loaded: DataFrame) -> DataFrame:
    """Add the billed road miles and the charge for truck, miles, extra stops, tolls and long-distance transport.

    Legs of unknown length are not billed; `missing_route_legs` lists them.
    """
    way, apart = billed_legs(F.col("distance_cache_key"), F.col("is_local"))
    flagged = lambda legs, on_way: F.transform(legs, lambda leg: F.struct(leg["key_a"].alias("key_a"), leg["key_b"].alias("key_b"), F.lit(on_way).alias("on_way")))
    legs = loaded.select("job_id", F.inline(F.concat(flagged(way, True), flagged(apart, False))))
    pair = (F.least("from_key", "to_key").alias("key_a"), F.greatest("from_key", "to_key").alias("key_b"))
    lengths = t.route_distances.filter("miles IS NOT NULL").groupBy(*pair).agg(F.min_by("miles", F.struct("id", "miles")).alias("length"))
    driven = legs.join(lengths, ["key_a", "key_b"]).groupBy("job_id").agg(
        F.sum(F.when(F.col("on_way"), F.col("length"))).alias("_way"), F.sum(F.when(~F.col("on_way"), F.col("length"))).alias("_apart")
    )
    zero = F.lit(0).cast("decimal(12,2)")
    known = lambda value: F.coalesce(value, zero)
    returns = F.when(F.col("is_local") & F.col("do").isNotNull() & F.col("storage_move_out_date").isNotNull(), 2).otherwise(1)
    miles = F.greatest(known("_way") - known("free_miles") * returns.cast("decimal(1,0)"), zero).cast("decimal(14,2)")
    stops = (F.col("epu").isNotNull().cast("int") + F.col("edo").isNotNull().cast("int")).cast("decimal(1,0)")
    per_mile = dollars("cents_per_mile")
    far = (
        (F.col("volume") + tier_total("long_distance")) * dollars("location_cents_per_cubic_foot")
        + known("extra_fee") + per_mile * known("_apart").cast("decimal(14,2)")
    )
    toll = F.when(F.col("is_local") & (F.col("states") > 1), F.col("interstate_toll")).otherwise(0)
    cost = (
        dollars("cents_per_truck") * F.col("trips") + F.col("miles") * per_mile
        + known(dollars("extra_stop_value")) * stops + F.when(F.col("is_local"), zero).otherwise(far)
    )
    return (
        loaded.join(driven, "job_id", "left").withColumn("miles", miles)
        .withColumn("travel_cost", round2(charge(cost) + toll, 20))
    )


def with_surcharges(loaded: DataFrame) -> DataFrame:
    """Add the charges for crating and carpentry, and for a load below the card's minimum volume."""
    known = lambda value: F.coalesce(value, F.lit(0).cast("decimal(12,2)"))
    crate = lambda size: F.greatest(size * known(dollars("cents_per_cubic_foot_of_crating")), known(dollars("minimum_cents_per_item_crated")))
    crating = F.aggregate(
        F.coalesce("crated", F.array()), F.lit(0).cast("decimal(20,4)"),
        lambda total, x: (total + crate(x["cubic_feet"]).cast("decimal(18,4)") * x["items"]).cast("decimal(20,4)"),
    )
    carpentry = F.when(
        (F.coalesce("carpentry_items", F.lit(0)) > 0) | (F.col("hours") > 0),
        known(dollars("minimum_carpentry_cost_per_hour_in_cents")) * F.greatest(known("special_handling_hours"), F.col("hours")),
    ).otherwise(0)

    def lacking(minimum: str, rate: Column) -> Column:
        short = (F.col(minimum) - F.col("volume")).cast("decimal(14,2)")
        return F.when(short > 0, short * rate).otherwise(0)

    near = lacking("minimum_local_cubic_feet", dollars("cents_per_cubic_foot") * F.col("trips"))
    far = F.when(F.col("is_local"), 0).otherwise(lacking("minimum_long_distance_cubic_feet", dollars("location_cents_per_cubic_foot")))
    return loaded.withColumns({
        "special_handling_cost": round2(charge(crating + carpentry), 20), "minimum_volume_cost": round2(charge(near + far), 20),
    })


def moving_cost(t: Tables) -> DataFrame:
    """Per job: the volume moved, the charge for moving it, and the size surcharge."""
    priced = with_moving_cost(t, with_load(t, booked_jobs(t)))
    return priced.select("job_id", F.col("volume").cast("decimal(20,2)").alias("cubic_feet"), "moving_cost", "size_surcharge")


def travel_cost(t: Tables) -> DataFrame:
    """Per job: the road miles billed and the charge for the trip."""
    return with_travel_cost(t, with_load(t, booked_jobs(t))).select("job_id", F.col("miles").cast("decimal(20,2)").alias("miles"), "travel_cost")


def surcharges(t: Tables) -> DataFrame:
    """Per job: special handling, and what the load lacks to the card's minimum volume."""
    return with_surcharges(with_load(t, booked_jobs(t))).select("job_id", "special_handling_cost", "minimum_volume_cost")


COSTS = (
    "moving_cost", "size_surcharge", "travel_cost", "special_handling_cost", "minimum_volume_cost", "packing_cost",
    "cardboard_cost", "insurance_cost", "storage_cost",
)


def _reduction(of: Column) -> Column:
    """What a special or coupon takes off an amount: a percentage of it, or a fixed sum."""
    return F.when(F.col("percentage"), of * F.col("discount_percentage").cast("decimal(6,2)") / 100).when(
        F.col("percentage") == F.lit(False), F.col("discount_cents").cast("decimal(12,0)") / 100
    )


def invoice_bookings(t: Tables) -> DataFrame:
    """Each job's bill: every charge, the subtotal, each discount and the total, before staff corrections.

    An unknown charge leaves the subtotal unknown; an unknown discount is none.
    """
    bill = with_surcharges(with_travel_cost(t, with_moving_cost(t, with_load(t, booked_jobs(t)))))
    for part in (
        charges.packing_cost(t.jobs, t.move_plans, t.price_charts, t.plan_boxes, t.card_charges, t.daily_adjustments),
        charges.cardboard_cost(t.jobs, t.move_plans, t.price_charts, t.plan_boxes, t.card_charges, t.daily_adjustments),
    ):
        bill = bill.join(part.select("job_id", part.columns[-1]), "job_id")
    months = storage_multiplier(F.col("do").isNotNull(), F.col("storage_move_out_date"), F.col("move_date"))
    bill = bill.withColumns({
        "insurance_cost": F.coalesce(dollars("coi_charge_cents"), F.lit(0)) * certificates_needed(),
        "storage_cost": F.when(months.isNull(), 0).otherwise(round2(months * dollars("storage_fee") * F.col("volume"), 20)),
    })
    bill = bill.withColumn("subtotal", sum(F.col(cost).cast("decimal(18,2)") for cost in COSTS).cast("decimal(20,2)"))

    known = lambda value, kind: F.coalesce(value, F.lit(0)).cast(kind)
    terms = ("percentage", "discount_percentage", "discount_cents")
    special = F.struct("id", is_true(F.col("percentage")).alias("percentage"), *terms[1:])
    specials = t.mover_specials.filter("active").groupBy("price_chart_id").agg(
        F.min(F.when(F.col("short_haul"), special)).alias("_short"), F.min(F.when(F.col("long_haul"), special)).alias("_long")
    )
    offer = F.when(F.col("is_local"), F.col("_short")).otherwise(F.col("_long"))
    bill = bill.join(broadcast_if_small(specials), "price_chart_id", "left").withColumns({name: offer[name] for name in terms})
    money = F.col("subtotal").cast("decimal(18,2)")
    bill = bill.withColumn("mover_special", known(-round2(_reduction(money)), "decimal(20,2)")).drop(*terms)

    coupons = t.coupons.filter("active").select(F.col("id").alias("coupon_id"), *terms)
    bill = bill.join(resolve_coupon(t.jobs).select("move_plan_id", "coupon_id"), "move_plan_id", "left")
    bill = bill.join(broadcast_if_small(coupons), "coupon_id", "left").join(
        requested_discounts(t.estimate_logs), ["move_plan_id", "mover_id"], "left"
    )
    shared = is_true(F.col("shared_on_facebook")).cast("int") + is_true(F.col("shared_on_twitter")).cast("int")
    bill = bill.withColumns({
        "social_discount": (-shared * F.lit(SOCIAL_DISCOUNT).cast("decimal(4,2)")).cast("decimal(20,2)"),
        "requested_discount": known("_requested", "decimal(20,2)"),
        "coupon_discount": known(-_reduction((money + F.col("mover_special")).cast("decimal(18,2)")), "decimal(20,6)"),
    })
    discounts = ("mover_special", "social_discount", "requested_discount", "coupon_discount")
    total = F.col("subtotal") + sum(F.col(name) for name in discounts)
    return bill.select("job_id", "subtotal", *discounts, total.cast("decimal(20,6)").alias("total"))


_DEPOT = ("c.latitude", "c.longitude")
_AWAY = haversine_sql(
    *_DEPOT,
    "CASE WHEN do_lat IS NOT NULL AND do_lon IS NOT NULL THEN do_lat ELSE pu_lat END",
    "CASE WHEN do_lat IS NOT NULL AND do_lon IS NOT NULL THEN do_lon ELSE pu_lon END",
)
_TO_CITY = haversine_sql("a.latitude", "a.longitude", "do_lat", "do_lon")
_BOOKED_SQL = f"""
s AS ({STOPS_SQL}),
b AS (SELECT j.id AS job_id, j.mover_id AS job_mover, c.*, s.*, p.move_date, p.storage_move_out_date AS stored,
             p.shared_on_facebook, p.shared_on_twitter,
             coalesce(c.local_moves AND {_AWAY} <= CAST(c.drop_off_mileage AS DOUBLE), false) AS is_local
      FROM jobs j JOIN price_charts c ON c.id = j.price_chart_id JOIN s USING (move_plan_id) JOIN move_plans p ON p.id = move_plan_id),
areas AS (SELECT job_id, a.*, {_TO_CITY} AS away, a.state_code IS NOT DISTINCT FROM do_state AS first_choice
          FROM b JOIN mover_locations a ON a.price_chart_id = b.id AND a.active AND a.state_code IN (do_state, edo_state)
          WHERE NOT is_local),
whole AS (SELECT DISTINCT ON (job_id) * FROM areas WHERE location_type = 'state' AND partially_active = false
          ORDER BY job_id, first_choice DESC, id),
city AS (SELECT DISTINCT ON (job_id) * FROM areas WHERE location_type = 'city' AND away <= CAST(range AS DOUBLE)
           AND job_id IN (SELECT job_id FROM areas WHERE location_type = 'state' AND partially_active)
           AND job_id NOT IN (SELECT job_id FROM whole)
         ORDER BY job_id, away, cents_per_cubic_foot DESC NULLS LAST, id),
reached AS (SELECT * FROM whole UNION ALL SELECT * FROM city)
"""

BOOKED_COVERAGE_SQL = f"""
WITH {_BOOKED_SQL}
SELECT job_id, is_local, CASE WHEN is_local THEN 'local' ELSE r.location_type END AS location_type,
       r.id AS mover_location_id, r.cents_per_cubic_foot, r.extra_fee
FROM b LEFT JOIN reached r USING (job_id)
"""

_CENT = "CAST(0.01 AS DECIMAL(3,2))"
_LOADED_SQL = f"""
WITH {_BOOKED_SQL}, stairs AS ({BILLABLE_STAIRS_SQL}), demand AS ({DEMAND_MULTIPLIER_SQL}), live AS ({FIRST_LIVE_JOB_SQL}),
l AS (
  SELECT b.*, r.cents_per_cubic_foot AS area_cents, r.extra_fee, demand.multiplier AS m, stairs.stairs,
         coalesce(live.mda_special_handling_hours, 0) AS hours, CASE WHEN is_local AND stored IS NOT NULL THEN 2 ELSE 1 END AS k,
         CAST(coalesce((SELECT sum(cubic_feet) FROM plan_items i WHERE i.move_plan_id = b.move_plan_id), 0)
              + coalesce((SELECT sum(cubic_feet * quantity) FROM plan_boxes x WHERE x.move_plan_id = b.move_plan_id AND NOT is_purchase), 0)
              AS DECIMAL(14,2)) AS v
  FROM b LEFT JOIN reached r USING (job_id) LEFT JOIN demand USING (job_id)
         LEFT JOIN stairs ON stairs.move_plan_id = b.move_plan_id LEFT JOIN live ON live.move_plan_id = b.move_plan_id)
"""

MOVING_COST_SQL = f"""
{_LOADED_SQL}, h AS ({charges.HANDLING_CHARGES_SQL})
SELECT job_id, CAST(v AS DECIMAL(20,2)) AS cubic_feet,
       CAST(round(CAST({_CENT} * (v * cents_per_cubic_foot * k + v * cents_per_cubic_foot_per_flight_of_stairs * stairs)
                       + item_handling + box_handling AS DECIMAL(26,4)) * m, 2) AS DECIMAL(20,2)) AS moving_cost,
       CAST(CASE WHEN is_local AND (m IS NULL OR cents_per_cubic_foot IS NULL) THEN NULL ELSE 0 END AS DECIMAL(20,2)) AS size_surcharge
FROM l JOIN h USING (job_id)
"""

TRAVEL_COST_SQL = f"""
{_LOADED_SQL},
stops AS (
  SELECT job_id, 1 AS route, 0 AS place, distance_cache_key AS key FROM b
  UNION ALL SELECT job_id, 1, 1, pu_key FROM b WHERE pu_id IS NOT NULL
  UNION ALL SELECT job_id, 1, 2, epu_key FROM b WHERE epu_id IS NOT NULL
  UNION ALL SELECT job_id, 1, 3, distance_cache_key FROM b WHERE stored IS NOT NULL OR NOT is_local OR do_id IS NULL
  UNION ALL SELECT job_id, CASE WHEN is_local THEN 1 ELSE 2 END, 4, do_key FROM b WHERE do_id IS NOT NULL
  UNION ALL SELECT job_id, CASE WHEN is_local AND do_id IS NOT NULL THEN 1 ELSE 2 END, 5, edo_key FROM b WHERE edo_id IS NOT NULL
  UNION ALL SELECT job_id, 1, 6, distance_cache_key FROM b WHERE is_local AND do_id IS NOT NULL),
pairs AS (SELECT job_id, route, key, lead(key) OVER (PARTITION BY job_id, route ORDER BY place) AS other FROM stops),
known AS (SELECT DISTINCT ON (x, y) least(from_key, to_key) AS x, greatest(from_key, to_key) AS y, miles
          FROM route_distances WHERE miles IS NOT NULL ORDER BY x, y, id),
driven AS (SELECT job_id, sum(miles) FILTER (WHERE route = 1) AS way, sum(miles) FILTER (WHERE route = 2) AS apart
           FROM pairs JOIN known ON x = least(key, other) AND y = greatest(key, other) WHERE key <> other GROUP BY 1),
d AS (SELECT l.*, coalesce(apart, 0) AS apart,
             greatest(coalesce(way, 0) - coalesce(free_miles, 0) * CASE WHEN is_local AND do_id IS NOT NULL AND stored IS NOT NULL THEN 2 ELSE 1 END, 0) AS miles,
             (epu_id IS NOT NULL)::INT + (edo_id IS NOT NULL)::INT AS extra,
             len(list_distinct([pu_state, epu_state, do_state, edo_state])) AS states
      FROM l LEFT JOIN driven USING (job_id))
SELECT job_id, CAST(miles AS DECIMAL(20,2)) AS miles,
       CAST(round(CAST({_CENT} * (cents_per_truck * k + CAST(miles AS DECIMAL(14,2)) * cents_per_mile + coalesce(extra_stop_value, 0) * extra
                       + CASE WHEN is_local THEN 0 ELSE v * area_cents + CAST(apart AS DECIMAL(14,2)) * cents_per_mile END)
                       + CASE WHEN is_local THEN 0 ELSE coalesce(extra_fee, 0) END AS DECIMAL(26,4)) * m
                  + CASE WHEN is_local AND states > 1 THEN interstate_toll ELSE 0 END, 2) AS DECIMAL(20,2)) AS travel_cost
FROM d
"""

SURCHARGES_SQL = f"""
{_LOADED_SQL},
x AS (
  SELECT l.*, greatest(minimum_local_cubic_feet - v, 0) AS a,
         CASE WHEN is_local THEN 0 ELSE greatest(minimum_long_distance_cubic_feet - v, 0) END AS b,
         coalesce((SELECT sum(greatest(coalesce(cubic_feet, 0) * coalesce(l.cents_per_cubic_foot_of_crating, 0), coalesce(l.minimum_cents_per_item_crated, 0)))
                   FROM plan_items i WHERE i.move_plan_id = l.move_plan_id AND crating_required), 0) AS crates,
         CASE WHEN hours > 0 OR EXISTS (SELECT 1 FROM plan_items i WHERE i.move_plan_id = l.move_plan_id AND (wall_removal_required OR assembly_required))
              THEN coalesce(minimum_carpentry_cost_per_hour_in_cents, 0) * greatest(coalesce(special_handling_hours, 0), hours) ELSE 0 END AS carpentry
  FROM l)
SELECT job_id, CAST(round(CAST({_CENT} * (crates + carpentry) AS DECIMAL(26,4)) * m, 2) AS DECIMAL(20,2)) AS special_handling_cost,
       CAST(round(CAST({_CENT} * (CASE WHEN a > 0 THEN a * cents_per_cubic_foot * k ELSE 0 END + CASE WHEN b > 0 THEN b * area_cents ELSE 0 END)
                       AS DECIMAL(26,4)) * m, 2) AS DECIMAL(20,2)) AS minimum_volume_cost
FROM x
"""

INVOICE_BOOKINGS_SQL = f"""
{_LOADED_SQL}, moving AS ({MOVING_COST_SQL}), travel AS ({TRAVEL_COST_SQL}), more AS ({SURCHARGES_SQL}),
packing AS ({charges.PACKING_COST_SQL}), cardboard AS ({charges.CARDBOARD_COST_SQL}), coupon AS ({RESOLVE_COUPON_SQL}),
asked AS (SELECT DISTINCT ON (move_plan_id, mover_id) move_plan_id, mover_id, discount_amount FROM estimate_logs
          WHERE discount_request_rejected = false AND discount_amount < 0 ORDER BY move_plan_id, mover_id, id DESC),
i AS (
  SELECT l.*, moving_cost + size_surcharge + travel_cost + special_handling_cost + minimum_volume_cost + packing_cost + cardboard_cost
         + {_CENT} * coalesce(coi_charge_cents, 0) * (coalesce(pu_coi, false)::INT + coalesce(epu_coi, false)::INT + coalesce(do_coi, false)::INT + coalesce(edo_coi, false)::INT)
         + CASE WHEN stored IS NULL AND do_id IS NOT NULL THEN 0
                ELSE round(storage_fee * {_CENT} * v * CASE WHEN stored IS NULL THEN 1.0 WHEN stored - move_date <= 14 THEN 0.5
                                                            WHEN stored - move_date <= 31 THEN 1.0 ELSE 1.5 END, 2) END AS subtotal,
         -5 * (coalesce(shared_on_facebook, false)::INT + coalesce(shared_on_twitter, false)::INT) AS social, coalesce(asked.discount_amount, 0) AS asked
  FROM l JOIN moving USING (job_id) JOIN travel USING (job_id) JOIN more USING (job_id) JOIN packing USING (job_id) JOIN cardboard USING (job_id)
         LEFT JOIN asked ON asked.move_plan_id = l.move_plan_id AND asked.mover_id = l.job_mover)
SELECT job_id, CAST(subtotal AS DECIMAL(20,2)) AS subtotal, CAST(0 AS DECIMAL(20,2)) AS mover_special,
       CAST(social AS DECIMAL(20,2)) AS social_discount, CAST(asked AS DECIMAL(20,2)) AS requested_discount,
       CAST(0 AS DECIMAL(20,6)) AS coupon_discount, CAST(subtotal + social + asked AS DECIMAL(20,6)) AS total
FROM i
"""


def run_booked_coverage(spark: SparkSession, root: str) -> DataFrame:
    return booked_coverage(Tables(spark, root))


def run_moving_cost(spark: SparkSession, root: str) -> DataFrame:
    return moving_cost(Tables(spark, root))


def run_travel_cost(spark: SparkSession, root: str) -> DataFrame:
    return travel_cost(Tables(spark, root))


def run_surcharges(spark: SparkSession, root: str) -> DataFrame:
    return surcharges(Tables(spark, root))


def run_invoice_bookings(spark: SparkSession, root: str) -> DataFrame:
    return invoice_bookings(Tables(spark, root))
