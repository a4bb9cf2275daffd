"""Movers and rate cards: visibility, current cards, calendars, capacity and charges.

The per-job charges price each booked job on its own rate card
(``price_chart_id``) and its plan's move date; jobs without a card are
skipped.  Rate cards, calendars and movers are dimension tables that grow only
with the number of movers, so they are broadcast behind a size check.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.money import dollars_from_cents
from haulbook.functions.slots import occupied_slot, requested_slot
from haulbook.functions.states import capacity_job, is_true
from haulbook.operators.calendar import calendar_terms
from haulbook.operators.charts import current_charts
from haulbook.operators.sizing import broadcast_if_small
from haulbook.operators.stops import plan_stops
from haulbook.plans.preparation import CURRENT_CHARTS_SQL, STOPS_SQL, item_totals
from haulbook.settings import ROLES
from haulbook.sources.tables import Tables


# ------------------------------------------------------------- visibility
def visible_movers(movers: DataFrame, whitelist=()) -> DataFrame:
    """Live movers that are not hidden (or are whitelisted), with the name customers see."""
    shown = F.col("is_hidden") == F.lit(False)
    if whitelist:
        shown = shown | F.col("id").isin(*whitelist)
    return movers.filter((F.col("marketplace_status") == "live") & is_true(shown)).select(
        F.col("id").alias("mover_id"),
        F.coalesce(F.col("trade_name"), F.col("name")).alias("display_name"),
    )


VISIBLE_MOVERS_SQL = """
SELECT id AS mover_id, coalesce(trade_name, name) AS display_name FROM movers
WHERE marketplace_status = 'live' AND is_hidden = false
"""


def run_visible_movers(spark: SparkSession, root: str) -> DataFrame:
    return visible_movers(Tables(spark, root).movers)


def effective_charts(charts: DataFrame) -> DataFrame:
    """The current rate card of every mover."""
    return current_charts(charts).select(
        "mover_id", F.col("id").alias("price_chart_id"), "created_at"
    )


EFFECTIVE_CHARTS_SQL = f"""
SELECT mover_id, id AS price_chart_id, created_at FROM ({CURRENT_CHARTS_SQL}) c
"""


def run_effective_charts(spark: SparkSession, root: str) -> DataFrame:
    return effective_charts(Tables(spark, root).price_charts)


# --------------------------------------------------------------- capacity
def booked_load(jobs: DataFrame, plans: DataFrame, charts: DataFrame) -> DataFrame:
    """Morning and afternoon bookings held per mover (of the job's card) and move date."""
    chart_mover = broadcast_if_small(
        charts.select(F.col("id").alias("price_chart_id"), "mover_id")
    )
    slot = occupied_slot(F.col("move_time"))
    return (
        jobs.filter(capacity_job())
        .select("move_plan_id", "price_chart_id")
        .join(plans.select(F.col("id").alias("move_plan_id"), "move_date", "move_time"), "move_plan_id")
        .join(chart_mover, "price_chart_id")
        .groupBy("mover_id", "move_date")
        .agg(F.count_if(slot == "am").alias("am"), F.count_if(slot == "pm").alias("pm"))
    )


BOOKED_LOAD_SQL = """
SELECT pc.mover_id, p.move_date,
       count(*) FILTER (WHERE p.move_time IS NOT NULL AND NOT contains(p.move_time, 'PM')) AS am,
       count(*) FILTER (WHERE contains(p.move_time, 'PM')) AS pm
FROM jobs j JOIN move_plans p ON p.id = j.move_plan_id JOIN price_charts pc ON pc.id = j.price_chart_id
WHERE j.mover_state IN ('new', 'accepted', 'pending') AND j.user_state <> 'cancelled'
GROUP BY 1, 2
"""


def run_booked_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return booked_load(t.jobs, t.move_plans, t.price_charts)


def priced_jobs(jobs: DataFrame, plans: DataFrame) -> DataFrame:
    """Jobs with a rate card, with their plan's move date and time."""
    return (
        jobs.filter(F.col("price_chart_id").isNotNull())
        .select(F.col("id").alias("job_id"), "move_plan_id", "price_chart_id")
        .join(
            plans.select(F.col("id").alias("move_plan_id"), "move_date", "move_time"),
            "move_plan_id",
            "left",
        )
    )


def day_terms(jobs: DataFrame, plans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Balancing rates and capacities of each job's card on its move date."""
    terms = calendar_terms(priced_jobs(jobs, plans), calendar, "price_chart_id", "move_date")
    return terms.select(
        "job_id",
        "balancing_rate_primary",
        "balancing_rate_secondary",
        "capacity_primary",
        "capacity_secondary",
    )


_CAL_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY price_chart_id, day ORDER BY id) AS rn
                          FROM daily_adjustments WHERE day IS NOT NULL) x WHERE rn = 1),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY price_chart_id, weekday ORDER BY id) AS rn
                     FROM daily_adjustments WHERE weekday IS NOT NULL) x WHERE rn = 1),
r AS (SELECT j.id AS job_id, j.price_chart_id, j.move_plan_id, p.move_date, p.move_time
      FROM jobs j LEFT JOIN move_plans p ON p.id = j.move_plan_id WHERE j.price_chart_id IS NOT NULL),
t AS (SELECT r.*,
             coalesce(d.balancing_rate_primary, w.balancing_rate_primary) AS balancing_rate_primary,
             coalesce(d.balancing_rate_secondary, w.balancing_rate_secondary) AS balancing_rate_secondary,
             coalesce(d.capacity_primary, w.capacity_primary) AS capacity_primary,
             coalesce(d.capacity_secondary, w.capacity_secondary) AS capacity_secondary
      FROM r LEFT JOIN d ON d.price_chart_id = r.price_chart_id AND d.day = r.move_date
             LEFT JOIN w ON w.price_chart_id = r.price_chart_id AND w.weekday = dayofweek(r.move_date))
"""

DAY_TERMS_SQL = (
    _CAL_SQL
    + "SELECT job_id, balancing_rate_primary, balancing_rate_secondary, capacity_primary, capacity_secondary FROM t"
)


def run_day_terms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return day_terms(t.jobs, t.move_plans, t.daily_adjustments)


def slot_rate(slot, primary, secondary):
    """The balancing rate of a slot: PM uses the secondary rate, else the primary."""
    return F.when(slot == "pm", F.coalesce(secondary, primary)).otherwise(primary)


def multiplier_of(rate):
    """1 + rate / 100, exactly; NULL when the rate is NULL."""
    return F.lit(Decimal(1)) + rate * F.lit(Decimal("0.01"))


def demand_multiplier(jobs: DataFrame, plans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Price multiplier of each job's card and slot on its move date."""
    terms = calendar_terms(priced_jobs(jobs, plans), calendar, "price_chart_id", "move_date")
    slot = requested_slot(F.col("move_time"))
    rate = slot_rate(slot, F.col("balancing_rate_primary"), F.col("balancing_rate_secondary"))
    return terms.select(
        "job_id",
        slot.alias("slot"),
        multiplier_of(rate).cast("decimal(10,4)").alias("multiplier"),
    )


DEMAND_MULTIPLIER_SQL = (
    _CAL_SQL
    + """, s AS (SELECT *, CASE WHEN coalesce(contains(move_time, 'PM'), false) THEN 'pm' ELSE 'am' END AS slot FROM t)
SELECT job_id, slot,
       CAST(1 + CASE WHEN slot = 'pm' THEN coalesce(balancing_rate_secondary, balancing_rate_primary)
                     ELSE balancing_rate_primary END * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,4)) AS multiplier
FROM s"""
)


def run_demand_multiplier(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return demand_multiplier(t.jobs, t.move_plans, t.daily_adjustments)


def net_capacity(cap_primary, cap_secondary, am, pm):
    """(am, pm) capacity left: shared when there is no secondary capacity."""
    shared = cap_primary - am - pm
    am_left = F.when(cap_secondary.isNull(), shared).otherwise(cap_primary - am)
    pm_left = F.when(cap_secondary.isNull(), shared).otherwise(cap_secondary - pm)
    return am_left, pm_left


def slot_availability(
    jobs: DataFrame, plans: DataFrame, charts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Morning and afternoon capacity left for each job's mover on its move date."""
    terms = calendar_terms(priced_jobs(jobs, plans), calendar, "price_chart_id", "move_date")
    chart_mover = broadcast_if_small(
        charts.select(F.col("id").alias("price_chart_id"), F.col("mover_id").alias("_mover"))
    )
    load = booked_load(jobs, plans, charts).withColumnRenamed("move_date", "_ld")
    j = terms.join(chart_mover, "price_chart_id", "left").join(
        load,
        (F.col("_mover") == F.col("mover_id")) & (F.col("move_date") == F.col("_ld")),
        "left",
    )
    am = F.coalesce(F.col("am"), F.lit(0))
    pm = F.coalesce(F.col("pm"), F.lit(0))
    am_left, pm_left = net_capacity(F.col("capacity_primary"), F.col("capacity_secondary"), am, pm)
    return j.select(
        "job_id", am_left.cast("int").alias("am_available"), pm_left.cast("int").alias("pm_available")
    )


SLOT_AVAILABILITY_SQL = (
    _CAL_SQL
    + f""", l AS ({BOOKED_LOAD_SQL}),
x AS (SELECT t.job_id, t.capacity_primary AS cp, t.capacity_secondary AS cs,
             coalesce(l.am, 0) AS am, coalesce(l.pm, 0) AS pm
      FROM t LEFT JOIN price_charts pc ON pc.id = t.price_chart_id
             LEFT JOIN l ON l.mover_id = pc.mover_id AND l.move_date = t.move_date)
SELECT job_id,
       CAST(CASE WHEN cs IS NULL THEN cp - am - pm ELSE cp - am END AS INTEGER) AS am_available,
       CAST(CASE WHEN cs IS NULL THEN cp - am - pm ELSE cs - pm END AS INTEGER) AS pm_available
FROM x"""
)


def run_slot_availability(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return slot_availability(t.jobs, t.move_plans, t.price_charts, t.daily_adjustments)


# ---------------------------------------------------------------- charges
def storage_multiplier(has_drop_off, storage_date, move_date):
    """Months of storage billed: 0.5 up to 14 days, 1 up to 31, else 1.5; 1 into storage.

    NULL when the plan neither moves into storage nor stores in transit.
    """
    k = F.datediff(storage_date, move_date)
    in_transit = (
        F.when(k <= 14, F.lit(Decimal("0.5")))
        .when(k <= 31, F.lit(Decimal("1.0")))
        .otherwise(F.lit(Decimal("1.5")))
    )
    return F.when(storage_date.isNotNull(), in_transit).when(
        ~has_drop_off, F.lit(Decimal("1.0"))
    )


def storage_cost(
    jobs: DataFrame, plans: DataFrame, addresses: DataFrame, items: DataFrame, charts: DataFrame
) -> DataFrame:
    """Storage charge of each job's card for storage in transit or a move into storage."""
    stops = plan_stops(plans, addresses, extra_plan_columns=("move_date", "storage_move_out_date"))
    facts = stops.select(
        "move_plan_id",
        "move_date",
        "storage_move_out_date",
        F.col("do").isNotNull().alias("_has_do"),
    ).join(item_totals(items).select("move_plan_id", "_cf"), "move_plan_id", "left")
    fee = broadcast_if_small(
        charts.select(F.col("id").alias("price_chart_id"), "storage_fee")
    )
    j = (
        jobs.filter(F.col("price_chart_id").isNotNull())
        .select(F.col("id").alias("job_id"), "move_plan_id", "price_chart_id")
        .join(facts, "move_plan_id", "left")
        .join(fee, "price_chart_id", "left")
    )
    volume = F.coalesce(F.col("_cf"), F.lit(Decimal(0)))
    m = storage_multiplier(
        F.coalesce(F.col("_has_do"), F.lit(False)), F.col("storage_move_out_date"), F.col("move_date")
    )
    charge = F.round(m * dollars_from_cents(F.col("storage_fee")) * volume, 2)
    cost = F.when(m.isNull(), F.lit(Decimal("0.00"))).otherwise(charge)
    return j.select("job_id", cost.cast("decimal(20,2)").alias("storage_cost"))


STORAGE_COST_SQL = f"""
WITH s AS ({STOPS_SQL}),
v AS (SELECT move_plan_id, sum(cubic_feet) AS cf FROM plan_items GROUP BY 1),
x AS (SELECT j.id AS job_id, pc.storage_fee, p.move_date, p.storage_move_out_date AS sd,
             s.do_id IS NOT NULL AS has_do, coalesce(v.cf, 0) AS cf
      FROM jobs j LEFT JOIN move_plans p ON p.id = j.move_plan_id
      LEFT JOIN s ON s.move_plan_id = j.move_plan_id
      LEFT JOIN v ON v.move_plan_id = j.move_plan_id
      LEFT JOIN price_charts pc ON pc.id = j.price_chart_id
      WHERE j.price_chart_id IS NOT NULL),
y AS (SELECT job_id, storage_fee, cf,
             CASE WHEN sd IS NOT NULL THEN
                    CASE WHEN date_diff('day', move_date, sd) <= 14 THEN CAST(0.5 AS DECIMAL(2,1))
                         WHEN date_diff('day', move_date, sd) <= 31 THEN CAST(1.0 AS DECIMAL(2,1))
                         ELSE CAST(1.5 AS DECIMAL(2,1)) END
                  WHEN NOT coalesce(has_do, false) THEN CAST(1.0 AS DECIMAL(2,1)) END AS m
      FROM x)
SELECT job_id,
       CAST(CASE WHEN m IS NULL THEN 0
                 ELSE round(m * CAST(storage_fee AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) * cf, 2) END
            AS DECIMAL(20,2)) AS storage_cost
FROM y
"""


def run_storage_cost(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage_cost(t.jobs, t.move_plans, t.addresses, t.plan_items, t.price_charts)


def certificates_needed() -> Column:
    """How many of the stops on a row need a certificate of insurance."""
    return F.aggregate(
        F.array(*[F.col(f"{p}.certificate_of_insurance_required") for _, p in ROLES]),
        F.lit(0),
        lambda acc, x: acc + F.when(is_true(x), F.lit(1)).otherwise(F.lit(0)),
    )


def insurance_cost(
    jobs: DataFrame, plans: DataFrame, addresses: DataFrame, charts: DataFrame
) -> DataFrame:
    """Certificate-of-insurance charge: stops needing one times the card's charge."""
    stops = plan_stops(plans, addresses)
    facts = stops.select("move_plan_id", certificates_needed().alias("stops_needing_coi"))
    fee = broadcast_if_small(
        charts.select(F.col("id").alias("price_chart_id"), "coi_charge_cents")
    )
    j = (
        jobs.filter(F.col("price_chart_id").isNotNull())
        .select(F.col("id").alias("job_id"), "move_plan_id", "price_chart_id")
        .join(facts, "move_plan_id", "left")
        .join(fee, "price_chart_id", "left")
    )
    n = F.coalesce(F.col("stops_needing_coi"), F.lit(0))
    cost = dollars_from_cents(F.coalesce(F.col("coi_charge_cents"), F.lit(0))) * n
    return j.select(
        "job_id", n.cast("int").alias("stops_needing_coi"), cost.cast("decimal(20,2)").alias("insurance_cost")
    )


INSURANCE_COST_SQL = f"""
WITH s AS ({STOPS_SQL}),
x AS (SELECT j.id AS job_id, pc.coi_charge_cents,
             CAST(coalesce(s.pu_coi, false) AS INTEGER) + CAST(coalesce(s.epu_coi, false) AS INTEGER)
             + CAST(coalesce(s.do_coi, false) AS INTEGER) + CAST(coalesce(s.edo_coi, false) AS INTEGER) AS n
      FROM jobs j LEFT JOIN s ON s.move_plan_id = j.move_plan_id
      LEFT JOIN price_charts pc ON pc.id = j.price_chart_id
      WHERE j.price_chart_id IS NOT NULL)
SELECT job_id, CAST(n AS INTEGER) AS stops_needing_coi,
       CAST(n * CAST(coalesce(coi_charge_cents, 0) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2))
         AS insurance_cost
FROM x
"""


def run_insurance_cost(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return insurance_cost(t.jobs, t.move_plans, t.addresses, t.price_charts)
