"""Per-plan request preparation: stops, haul class, stairs, load, pinned card, coupon.

These are the per-plan facts the matching and pricing jobs start from.  Each
is one aggregation keyed by plan followed by at most one join on the plan id,
so plans are shuffled once and hot plans are pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.states import coupon_job, is_true, live_job
from haulbook.operators.charts import current_charts
from haulbook.operators.stops import flatten_stops, plan_stops
from haulbook.settings import ROLES, STAIRS_CUTOFF
from haulbook.sources.tables import Tables


# ------------------------------------------------------------------ stops
def route_stops(plans: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per plan: address id, state and position of each of its four stops."""
    return plan_stops(plans, addresses).select("move_plan_id", *flatten_stops())


def _first_stop_sql(role: str, alias: str) -> str:
    return (
        f"(SELECT move_plan_id, id, state, latitude, longitude, zip, distance_cache_key, "
        f"certificate_of_insurance_required, flights_of_stairs FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY move_plan_id ORDER BY id) AS rn FROM addresses "
        f"WHERE role_in_plan = '{role}') x WHERE rn = 1) {alias}"
    )


STOPS_SQL = f"""
SELECT p.id AS move_plan_id, p.warehouse_destination,
       pu.id AS pu_id, pu.state AS pu_state, pu.latitude AS pu_lat, pu.longitude AS pu_lon,
       pu.distance_cache_key AS pu_key, pu.certificate_of_insurance_required AS pu_coi,
       pu.flights_of_stairs AS pu_fl,
       epu.id AS epu_id, epu.state AS epu_state, epu.latitude AS epu_lat, epu.longitude AS epu_lon,
       epu.distance_cache_key AS epu_key, epu.certificate_of_insurance_required AS epu_coi,
       epu.flights_of_stairs AS epu_fl,
       CASE WHEN p.warehouse_destination THEN NULL ELSE dof.id END AS do_id,
       CASE WHEN p.warehouse_destination THEN NULL ELSE dof.state END AS do_state,
       CASE WHEN p.warehouse_destination THEN NULL ELSE dof.latitude END AS do_lat,
       CASE WHEN p.warehouse_destination THEN NULL ELSE dof.longitude END AS do_lon,
       CASE WHEN p.warehouse_destination THEN NULL ELSE dof.distance_cache_key END AS do_key,
       CASE WHEN p.warehouse_destination THEN NULL ELSE dof.certificate_of_insurance_required END AS do_coi,
       CASE WHEN p.warehouse_destination THEN NULL ELSE dof.flights_of_stairs END AS do_fl,
       CASE WHEN p.warehouse_destination THEN NULL ELSE edo.id END AS edo_id,
       CASE WHEN p.warehouse_destination THEN NULL ELSE edo.state END AS edo_state,
       CASE WHEN p.warehouse_destination THEN NULL ELSE edo.latitude END AS edo_lat,
       CASE WHEN p.warehouse_destination THEN NULL ELSE edo.longitude END AS edo_lon,
       CASE WHEN p.warehouse_destination THEN NULL ELSE edo.distance_cache_key END AS edo_key,
       CASE WHEN p.warehouse_destination THEN NULL ELSE edo.certificate_of_insurance_required END AS edo_coi,
       CASE WHEN p.warehouse_destination THEN NULL ELSE edo.flights_of_stairs END AS edo_fl
FROM move_plans p
LEFT JOIN {_first_stop_sql('pick_up', 'pu')} ON pu.move_plan_id = p.id
LEFT JOIN {_first_stop_sql('extra_pick_up', 'epu')} ON epu.move_plan_id = p.id
LEFT JOIN {_first_stop_sql('drop_off', 'dof')} ON dof.move_plan_id = p.id
LEFT JOIN {_first_stop_sql('extra_drop_off', 'edo')} ON edo.move_plan_id = p.id
"""

ROUTE_STOPS_SQL = f"""
SELECT move_plan_id,
       pu_id AS pu_address_id, pu_state, pu_lat AS pu_latitude, pu_lon AS pu_longitude,
       epu_id AS epu_address_id, epu_state, epu_lat AS epu_latitude, epu_lon AS epu_longitude,
       do_id AS do_address_id, do_state, do_lat AS do_latitude, do_lon AS do_longitude,
       edo_id AS edo_address_id, edo_state, edo_lat AS edo_latitude, edo_lon AS edo_longitude
FROM ({STOPS_SQL}) s
"""


def run_route_stops(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return route_stops(t.move_plans, t.addresses)


# ------------------------------------------------------------------- haul
def haul_of(stops: DataFrame) -> DataFrame:
    """Add ``states`` (distinct non-NULL stop states) and ``haul`` to a stops frame."""
    states = F.array_distinct(
        F.filter(F.array(*[F.col(f"{p}.state") for _, p in ROLES]), lambda s: s.isNotNull())
    )
    n = F.size(states).cast("int")
    haul = (
        F.when(n > 1, F.lit("interstate"))
        .when(F.col("do").isNotNull() & F.col("do.distance_cache_key").isNotNull(), F.lit("intrastate"))
        .otherwise(F.lit("storage"))
    )
    return stops.withColumn("states", n).withColumn("haul", haul)


def classify_haul(plans: DataFrame, addresses: DataFrame) -> DataFrame:
    """Interstate when stops span states; intrastate with a routable drop-off; else storage."""
    return haul_of(plan_stops(plans, addresses)).select("move_plan_id", "haul", "states")


CLASSIFY_HAUL_SQL = f"""
WITH s AS ({STOPS_SQL}),
n AS (SELECT move_plan_id, do_id, do_key,
             CAST((SELECT count(DISTINCT x) FROM unnest([pu_state, epu_state, do_state, edo_state]) t(x)
                   WHERE x IS NOT NULL) AS INTEGER) AS states
      FROM s)
SELECT move_plan_id,
       CASE WHEN states > 1 THEN 'interstate'
            WHEN do_id IS NOT NULL AND do_key IS NOT NULL THEN 'intrastate'
            ELSE 'storage' END AS haul, states
FROM n
"""


def run_classify_haul(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return classify_haul(t.move_plans, t.addresses)


# ----------------------------------------------------------------- stairs
def first_live_job(jobs: DataFrame) -> DataFrame:
    """Per plan, its lowest-id live job as a struct column ``job``."""
    body = F.struct(
        F.col("id").alias("job_id"),
        "price_chart_id",
        "created_at",
        "mda_special_handling_hours",
    )
    return jobs.groupBy("move_plan_id").agg(F.min(F.when(live_job(), body)).alias("job"))


def billable_stairs(
    plans: DataFrame, addresses: DataFrame, jobs: DataFrame, cutoff=STAIRS_CUTOFF
) -> DataFrame:
    """Flights of stairs billed per plan: one fewer unless booked by the cut-off date."""
    stops = plan_stops(plans, addresses)
    flights = F.aggregate(
        F.array(*[F.col(f"{p}.flights_of_stairs") for _, p in ROLES]),
        F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0)) + x),
    )
    booked = first_live_job(jobs).select(
        "move_plan_id", F.to_date("job.created_at").alias("_booked_on")
    )
    out = stops.withColumn("_flights", flights).join(booked, "move_plan_id", "left")
    late = F.col("_booked_on").isNull() | (F.col("_booked_on") > F.lit(cutoff))
    stairs = (
        F.when(F.col("_flights").isNull(), F.lit(0))
        .when(late, F.greatest(F.col("_flights") - 1, F.lit(0)))
        .otherwise(F.greatest(F.col("_flights"), F.lit(0)))
    )
    return out.select("move_plan_id", stairs.cast("bigint").alias("stairs"))


FIRST_LIVE_JOB_SQL = """
SELECT move_plan_id, id AS job_id, price_chart_id, created_at, mda_special_handling_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY move_plan_id ORDER BY id) AS rn FROM jobs
  WHERE mover_state <> 'declined' AND user_state NOT IN ('reserved_cancelled', 'cancelled')) x
WHERE rn = 1
"""

BILLABLE_STAIRS_SQL = f"""
WITH s AS ({STOPS_SQL}), b AS ({FIRST_LIVE_JOB_SQL}),
f AS (SELECT s.move_plan_id,
             CASE WHEN pu_fl IS NULL AND epu_fl IS NULL AND do_fl IS NULL AND edo_fl IS NULL THEN NULL
                  ELSE coalesce(pu_fl, 0) + coalesce(epu_fl, 0) + coalesce(do_fl, 0) + coalesce(edo_fl, 0)
             END AS flights,
             CAST(b.created_at AS DATE) AS booked_on
      FROM s LEFT JOIN b ON b.move_plan_id = s.move_plan_id)
SELECT move_plan_id,
       CAST(CASE WHEN flights IS NULL THEN 0
                 WHEN booked_on IS NULL OR booked_on > DATE '{STAIRS_CUTOFF.isoformat()}'
                   THEN greatest(flights - 1, 0)
                 ELSE greatest(flights, 0) END AS BIGINT) AS stairs
FROM f
"""


def run_billable_stairs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billable_stairs(t.move_plans, t.addresses, t.jobs)


# ------------------------------------------------------------------- load
def item_totals(items: DataFrame) -> DataFrame:
    """Per plan id: cubic feet, item rows and counts needing crating, carpentry, piano."""
    return items.groupBy("move_plan_id").agg(
        F.sum("cubic_feet").alias("_cf"),
        F.count(F.lit(1)).alias("_items"),
        F.count_if(is_true(F.col("crating_required"))).alias("_crated"),
        F.count_if(
            is_true(F.col("wall_removal_required")) | is_true(F.col("assembly_required"))
        ).alias("_carpentry"),
        F.count_if(is_true(F.col("requires_piano_services"))).alias("_piano"),
    )


def load_profile(plans: DataFrame, items: DataFrame) -> DataFrame:
    """Per plan: item cubic feet (0 with none) and counts of special-handling items."""
    joined = plans.select(F.col("id").alias("move_plan_id")).join(
        item_totals(items), "move_plan_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "move_plan_id",
        F.coalesce(F.col("_cf"), F.lit(0)).cast("decimal(20,2)").alias("cubic_feet"),
        F.coalesce(F.col("_items"), zero).alias("items"),
        F.coalesce(F.col("_crated"), zero).alias("crated_items"),
        F.coalesce(F.col("_carpentry"), zero).alias("carpentry_items"),
        F.coalesce(F.col("_piano"), zero).alias("piano_items"),
    )


LOAD_PROFILE_SQL = """
SELECT p.id AS move_plan_id,
       CAST(coalesce(sum(i.cubic_feet), 0) AS DECIMAL(20,2)) AS cubic_feet,
       count(i.id) AS items,
       count(*) FILTER (WHERE i.crating_required) AS crated_items,
       count(*) FILTER (WHERE i.wall_removal_required OR i.assembly_required) AS carpentry_items,
       count(*) FILTER (WHERE i.requires_piano_services) AS piano_items
FROM move_plans p LEFT JOIN plan_items i ON i.move_plan_id = p.id
GROUP BY p.id
"""


def run_load_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load_profile(t.move_plans, t.plan_items)


# --------------------------------------------------------- pinned charts
def pinned_charts(plans: DataFrame, jobs: DataFrame, charts: DataFrame) -> DataFrame:
    """Per plan: the rate card it is pinned to, its mover's newest card, booking time, hours."""
    live = first_live_job(jobs)
    chart_mover = charts.select(F.col("id").alias("_pc"), F.col("mover_id").alias("frozen_mover_id"))
    newest = current_charts(charts).select(
        F.col("mover_id").alias("_m"), F.col("id").alias("latest_price_chart_id")
    )
    base = plans.select(F.col("id").alias("move_plan_id"), "frozen_price_chart_id").join(
        live, "move_plan_id", "left"
    )
    frozen = F.coalesce(F.col("job.price_chart_id"), F.col("frozen_price_chart_id"))
    out = (
        base.withColumn("_frozen", frozen)
        .join(F.broadcast(chart_mover), F.col("_frozen") == F.col("_pc"), "left")
        .join(F.broadcast(newest), F.col("frozen_mover_id") == F.col("_m"), "left")
    )
    return out.select(
        "move_plan_id",
        F.col("_frozen").alias("frozen_price_chart_id"),
        "frozen_mover_id",
        "latest_price_chart_id",
        F.col("job.created_at").alias("booked_at"),
        F.coalesce(F.col("job.mda_special_handling_hours"), F.lit(0))
        .cast("decimal(10,2)")
        .alias("handling_hours"),
    )


CURRENT_CHARTS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mover_id ORDER BY created_at DESC, id DESC) AS rn
               FROM price_charts) x WHERE rn = 1
"""

PINNED_CHARTS_SQL = f"""
WITH b AS ({FIRST_LIVE_JOB_SQL}), cc AS ({CURRENT_CHARTS_SQL}),
f AS (SELECT p.id AS move_plan_id, coalesce(b.price_chart_id, p.frozen_price_chart_id) AS frozen,
             b.created_at, b.mda_special_handling_hours AS h
      FROM move_plans p LEFT JOIN b ON b.move_plan_id = p.id)
SELECT f.move_plan_id, f.frozen AS frozen_price_chart_id, pc.mover_id AS frozen_mover_id,
       cc.id AS latest_price_chart_id, f.created_at AS booked_at,
       CAST(coalesce(f.h, 0) AS DECIMAL(10,2)) AS handling_hours
FROM f LEFT JOIN price_charts pc ON pc.id = f.frozen
LEFT JOIN cc ON cc.mover_id = pc.mover_id
"""


def run_pinned_charts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pinned_charts(t.move_plans, t.jobs, t.price_charts)


# ----------------------------------------------------------------- coupon
def resolve_coupon(jobs: DataFrame) -> DataFrame:
    """Per plan in jobs: the coupon of its lowest-id standing job, else of its latest cancelled one."""
    body = F.struct(F.col("id").alias("job_id"), "coupon_id")
    chosen = jobs.groupBy("move_plan_id").agg(
        F.min(F.when(coupon_job(), body)).alias("_live"),
        F.max(F.when(F.col("user_state") == "cancelled", body)).alias("_cancelled"),
    )
    pick = F.coalesce(F.col("_live"), F.col("_cancelled"))
    return chosen.select(
        "move_plan_id", pick.getField("job_id").alias("job_id"), pick.getField("coupon_id").alias("coupon_id")
    )


RESOLVE_COUPON_SQL = """
WITH l AS (SELECT move_plan_id, min(id) AS id FROM jobs
           WHERE user_state <> 'cancelled' AND mover_state <> 'declined' GROUP BY 1),
c AS (SELECT move_plan_id, max(id) AS id FROM jobs WHERE user_state = 'cancelled' GROUP BY 1),
p AS (SELECT DISTINCT move_plan_id FROM jobs)
SELECT p.move_plan_id, coalesce(l.id, c.id) AS job_id, j.coupon_id
FROM p LEFT JOIN l ON l.move_plan_id = p.move_plan_id
LEFT JOIN c ON c.move_plan_id = p.move_plan_id
LEFT JOIN jobs j ON j.id = coalesce(l.id, c.id)
"""


def run_resolve_coupon(spark: SparkSession, root: str) -> DataFrame:
    return resolve_coupon(Tables(spark, root).jobs)
