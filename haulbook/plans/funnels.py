"""Quote-log funnels: discount uptake, supply depth and conversion, daily clicks.

Quote logs may hold copies of a row (same id, same values); every job here
counts each log id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.aggregates import mean_round2, percent_round2
from haulbook.plans import sqltext as sq
from haulbook.settings import CLICK_TYPES, SUPPLY_BUCKETS
from haulbook.sources.tables import Tables


def distinct_logs(logs: DataFrame) -> DataFrame:
    """One row per log id; rows sharing an id are copies."""
    return logs.dropDuplicates(["id"])


# ------------------------------------------------------------ quote logs
def quote_log_summary(logs: DataFrame) -> DataFrame:
    """Per plan over its active logs: movers, any discount request, mean and lowest price."""
    active = distinct_logs(logs.filter(F.col("estimate_active") == F.lit(True)))
    return active.groupBy("move_plan_id").agg(
        F.count(F.lit(1)).alias("number_of_movers"),
        F.bool_or("discount_requested").alias("discount_requested"),
        mean_round2(F.col("last_estimate_price")).alias("average_price"),
        F.min("last_estimate_price").alias("lowest_price"),
        mean_round2(F.col("discount_amount")).alias("average_discount"),
    )


_ACTIVE_LOGS = "SELECT DISTINCT * FROM estimate_logs WHERE estimate_active"
QUOTE_LOG_SUMMARY_SQL = f"""
WITH l AS ({_ACTIVE_LOGS}),
g AS (
  SELECT move_plan_id, count(*) AS n, bool_or(discount_requested) AS dr,
         sum(CAST(last_estimate_price * 100 AS BIGINT)) AS sp, count(last_estimate_price) AS cp,
         min(last_estimate_price) AS lp,
         sum(CAST(discount_amount * 100 AS BIGINT)) AS sd, count(discount_amount) AS cd
  FROM l GROUP BY move_plan_id)
SELECT move_plan_id, n AS number_of_movers, dr AS discount_requested,
       {sq.mean2('sp', 'cp')} AS average_price, lp AS lowest_price,
       {sq.mean2('sd', 'cd')} AS average_discount
FROM g
"""


def run_quote_log_summary(spark: SparkSession, root: str) -> DataFrame:
    return quote_log_summary(Tables(spark, root).estimate_logs)


def discount_funnel(logs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Plans with active logs by discount requested, discount given and booked."""
    summary = quote_log_summary(logs)
    booked = jobs.select("move_plan_id").distinct().withColumn("_booked", F.lit(True))
    return (
        summary.join(booked, "move_plan_id", "left")
        .groupBy(
            "discount_requested",
            F.col("average_discount").isNotNull().alias("discount_completed"),
            F.coalesce(F.col("_booked"), F.lit(False)).alias("booked"),
        )
        .agg(F.count(F.lit(1)).alias("plans"))
    )


DISCOUNT_FUNNEL_SQL = f"""
WITH l AS ({_ACTIVE_LOGS}),
g AS (SELECT move_plan_id, bool_or(discount_requested) AS dr, count(discount_amount) AS cd
      FROM l GROUP BY move_plan_id)
SELECT dr AS discount_requested, cd > 0 AS discount_completed,
       EXISTS (SELECT 1 FROM jobs j WHERE j.move_plan_id = g.move_plan_id) AS booked,
       count(*) AS plans
FROM g GROUP BY 1, 2, 3
"""


def run_discount_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return discount_funnel(t.estimate_logs, t.jobs)


def discount_reach(logs: DataFrame) -> DataFrame:
    """Distinct plans given a discount, and asking for one, over all logs."""
    plan = F.col("move_plan_id")
    return logs.agg(
        F.count_distinct(F.when(F.col("discount_amount").isNotNull(), plan)).alias(
            "plans_with_discount"
        ),
        F.count_distinct(F.when(F.col("discount_requested") == F.lit(True), plan)).alias(
            "plans_requesting"
        ),
    )


DISCOUNT_REACH_SQL = """
SELECT count(DISTINCT CASE WHEN discount_amount IS NOT NULL THEN move_plan_id END) AS plans_with_discount,
       count(DISTINCT CASE WHEN discount_requested THEN move_plan_id END) AS plans_requesting
FROM estimate_logs
"""


def run_discount_reach(spark: SparkSession, root: str) -> DataFrame:
    return discount_reach(Tables(spark, root).estimate_logs)


# ---------------------------------------------------------------- supply
def supply_conversion(
    plans: DataFrame, addresses: DataFrame, logs: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Quotes per plan, plans, booking rate and mean price by origin state and haul.

    Rows are plan x pick-up address x drop-off address for plans with logs
    (every address of the role, as the report always counted).  Logs are
    reduced to one row per plan before the address fan-out, so the fan-out
    carries two numbers, not log rows.
    """
    per_plan = distinct_logs(logs).groupBy("move_plan_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("last_estimate_price") / F.count("last_estimate_price").cast("decimal(20,0)")).alias(
            "cost"
        ),
    )
    booked = jobs.select("move_plan_id").distinct().withColumn("_booked", F.lit(1))
    pu = addresses.filter(F.col("role_in_plan") == "pick_up").select(
        "move_plan_id", F.col("state").alias("origin_state")
    )
    do = addresses.filter(F.col("role_in_plan") == "drop_off").select(
        "move_plan_id", F.col("state").alias("dest_state")
    )
    plan_ids = plans.select(F.col("id").alias("move_plan_id"))
    rows = (
        plan_ids.join(per_plan, "move_plan_id")
        .join(booked, "move_plan_id", "left")
        .join(pu, "move_plan_id")
        .join(do, "move_plan_id")
        .withColumn("booked", F.coalesce(F.col("_booked"), F.lit(0)))
        .withColumn("interstate", F.col("dest_state") != F.col("origin_state"))
    )
    n = F.col("n")
    aggs = [
        mean_round2(n.cast("decimal(20,0)")).alias("num_movers"),
        F.count(F.lit(1)).alias("num_plans"),
        (
            F.round(
                F.sum("booked").cast("decimal(20,0)") / F.count(F.lit(1)).cast("decimal(20,0)"), 4
            )
            * F.lit(100)
        )
        .cast("decimal(38,2)")
        .alias("conversion_rate"),
        F.round(F.avg("cost"), 2).cast("decimal(38,2)").alias("avg_cost"),
    ]
    for suffix, lo, hi in SUPPLY_BUCKETS:
        inside = (n >= lo) if hi is None else ((n >= lo) & (n <= hi))
        plans_b = F.count_if(inside)
        booked_b = F.count_if(inside & (F.col("booked") == 1))
        aggs.append(plans_b.alias(f"plans_{suffix}"))
        aggs.append(
            F.coalesce(percent_round2(booked_b, plans_b), F.lit(0).cast("decimal(38,2)")).alias(
                f"conversion_{suffix}"
            )
        )
    return rows.groupBy("origin_state", "interstate").agg(*aggs)


def _supply_sql() -> str:
    buckets = []
    for suffix, lo, hi in SUPPLY_BUCKETS:
        cond = f"n >= {lo}" if hi is None else f"n BETWEEN {lo} AND {hi}"
        buckets.append(f"count(*) FILTER (WHERE {cond}) AS plans_{suffix}")
        buckets.append(
            f"coalesce({sq.percent2(f'count(*) FILTER (WHERE {cond} AND booked = 1)', f'count(*) FILTER (WHERE {cond})')},"
            f" CAST(0 AS DECIMAL(38,2))) AS conversion_{suffix}"
        )
    return f"""
WITH l AS (SELECT DISTINCT * FROM estimate_logs),
pp AS (SELECT move_plan_id, count(*) AS n,
              sum(CAST(last_estimate_price * 100 AS HUGEINT)) AS sc, count(last_estimate_price) AS cc
       FROM l GROUP BY move_plan_id),
r AS (
  SELECT pu.state AS origin_state, dof.state != pu.state AS interstate, pp.n,
         CASE WHEN pp.cc = 0 THEN NULL
              ELSE (pp.sc * CAST(1000000000000 AS HUGEINT)) // pp.cc END AS cost_scaled,
         CASE WHEN EXISTS (SELECT 1 FROM jobs j WHERE j.move_plan_id = p.id) THEN 1 ELSE 0 END AS booked
  FROM move_plans p
  JOIN pp ON pp.move_plan_id = p.id
  JOIN addresses pu ON pu.move_plan_id = p.id AND pu.role_in_plan = 'pick_up'
  JOIN addresses dof ON dof.move_plan_id = p.id AND dof.role_in_plan = 'drop_off')
SELECT origin_state, interstate,
       {sq.mean2('sum(n) * 100', 'count(*)')} AS num_movers,
       count(*) AS num_plans,
       CAST({sq.cents_to_decimal(sq.rounded_quotient('10000 * sum(booked)', 'count(*)'))} AS DECIMAL(38,2)) AS conversion_rate,
       CASE WHEN count(cost_scaled) = 0 THEN NULL ELSE
         CAST({sq.cents_to_decimal(sq.rounded_quotient('sum(cost_scaled)', 'count(cost_scaled) * CAST(1000000000000 AS HUGEINT)'))} AS DECIMAL(38,2)) END AS avg_cost,
       {', '.join(buckets)}
FROM r GROUP BY origin_state, interstate
"""


SUPPLY_CONVERSION_SQL = _supply_sql()


def run_supply_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return supply_conversion(t.move_plans, t.addresses, t.estimate_logs, t.jobs)


# ----------------------------------------------------------------- clicks
def daily_clicks(leads: DataFrame, plans: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per day: clicks by type, plans created, clicks per 100 plans, booked share.

    A plan with k jobs counts k times (once with none).  Jobs are first
    counted per plan, so the plan side never fans out into job rows.
    """
    lead_type = F.col("lead_type")
    clicks = leads.groupBy(F.to_date("created_at").alias("day")).agg(
        *[F.count_if(lead_type == value).alias(name) for name, value in CLICK_TYPES]
    )
    per_plan = jobs.groupBy("move_plan_id").agg(F.count(F.lit(1)).alias("k"))
    plan_rows = (
        plans.select(F.col("id").alias("move_plan_id"), F.to_date("created_at").alias("day"))
        .join(per_plan, "move_plan_id", "left")
        .groupBy("day")
        .agg(
            F.sum(F.greatest(F.coalesce(F.col("k"), F.lit(0)), F.lit(1))).alias("total_plans"),
            F.sum(F.coalesce(F.col("k"), F.lit(0))).alias("_with_job"),
        )
    )
    total_clicks = F.col("email") + F.col("phone") + F.col("website")
    return clicks.join(plan_rows, "day").select(
        "day",
        "email",
        "phone",
        "website",
        F.col("total_plans").cast("bigint").alias("total_plans"),
        percent_round2(total_clicks, F.col("total_plans")).alias("clicks_per_plan"),
        percent_round2(F.col("_with_job"), F.col("total_plans")).alias("conversion"),
    )


DAILY_CLICKS_SQL = f"""
WITH c AS (
  SELECT CAST(created_at AS DATE) AS day,
         count(*) FILTER (WHERE lead_type = 'email_click') AS email,
         count(*) FILTER (WHERE lead_type = 'phone_click') AS phone,
         count(*) FILTER (WHERE lead_type = 'url_click') AS website
  FROM leads GROUP BY 1),
p AS (
  SELECT CAST(mp.created_at AS DATE) AS day, count(*) AS total_plans, count(jb.id) AS with_job
  FROM move_plans mp LEFT JOIN jobs jb ON jb.move_plan_id = mp.id GROUP BY 1)
SELECT c.day, email, phone, website, total_plans,
       {sq.percent2('email + phone + website', 'total_plans')} AS clicks_per_plan,
       {sq.percent2('with_job', 'total_plans')} AS conversion
FROM c JOIN p ON p.day = c.day
"""


def run_daily_clicks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_clicks(t.leads, t.move_plans, t.jobs)
