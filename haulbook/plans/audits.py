"""Booked-plan audits: status snapshots, the life-cycle audit and payables.

Rows are (job, estimate) pairs of a plan, as the audits always counted them.
Estimates are first reduced to a count and a sum per plan, which gives the
same counts and exact decimal sums without fanning jobs out over estimates.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.functions.states import audited_job, payable_job
from haulbook.sources.tables import Tables

SNAPSHOT_DAY = dt.date(2019, 6, 30)
AUDIT_START, AUDIT_END = dt.date(2019, 1, 1), dt.date(2019, 12, 31)
PAYABLES_SINCE = dt.date(2016, 1, 1)


def _estimate_totals(estimates: DataFrame) -> DataFrame:
    return estimates.groupBy("move_plan_id").agg(
        F.count(F.lit(1)).alias("_n_est"), F.sum("total").alias("_sum_total")
    )


def _mover_share(total: Column, rate: Column) -> Column:
    """total x (1 - rate / 100) in exact decimals."""
    return total * (F.lit(Decimal(1)) - rate * F.lit(Decimal("0.01")))


def _plan_jobs(jobs: DataFrame, plans: DataFrame, estimates: DataFrame, keep: Column) -> DataFrame:
    plan_cols = plans.select(
        F.col("id").alias("move_plan_id"), "move_date", "estimate_commission_rate"
    )
    return (
        jobs.filter(keep)
        .select("move_plan_id", "mover_state", F.col("created_at").alias("job_created_at"))
        .join(plan_cols, "move_plan_id")
        .join(_estimate_totals(estimates), "move_plan_id")
    )


def status_snapshot(
    jobs: DataFrame, plans: DataFrame, estimates: DataFrame, payments: DataFrame, day: dt.date
) -> DataFrame:
    """Booked plans by payment and completion status on ``day``, with value and mover share."""
    d = F.lit(day)
    paid_plans = (
        payments.filter(
            (F.col("chargeable_type") == "MovePlan")
            & F.col("payment_id").isNotNull()
            & (F.col("updated_at") > F.col("created_at"))
            & (F.to_date("updated_at") <= d)
        )
        .select(F.col("chargeable_id").alias("move_plan_id"))
        .distinct()
        .withColumn("_paid", F.lit(True))
    )
    rows = _plan_jobs(jobs, plans, estimates, audited_job()).join(paid_plans, "move_plan_id", "left")
    created = F.to_date("job_created_at")
    status = (
        F.when(F.col("_paid"), F.lit("5-paid"))
        .when(F.col("move_date") <= d, F.lit("4-completed"))
        .when(F.col("move_date") <= F.date_add(d, 2), F.lit("3-charged"))
        .when(created <= d, F.lit("2-pending_at_date"))
        .when(created > d, F.lit("1-future_pending"))
    )
    return (
        rows.groupBy(status.alias("status"))
        .agg(
            F.sum("_n_est").alias("num_plans"),
            F.round(F.sum("_sum_total"), 2).cast("decimal(38,2)").alias("total"),
            F.sum(_mover_share(F.col("_sum_total"), F.col("estimate_commission_rate")))
            .cast("double")
            .alias("mover_cut"),
            F.max("move_date").alias("most_recent_move_date"),
            F.min("move_date").alias("oldest_move_date"),
        )
        .withColumn("num_plans", F.col("num_plans").cast("bigint"))
    )


def _snapshot_sql(day: dt.date) -> str:
    d = f"DATE '{day.isoformat()}'"
    return f"""
SELECT status, count(*) AS num_plans, CAST(round(sum(total), 2) AS DECIMAL(38,2)) AS total,
       CAST(sum(total * (1 - rate * CAST(0.01 AS DECIMAL(3,2)))) AS DOUBLE) AS mover_cut,
       max(move_date) AS most_recent_move_date, min(move_date) AS oldest_move_date
FROM (
  SELECT e.total, p.estimate_commission_rate AS rate, p.move_date,
         CASE WHEN pd.plan_id IS NOT NULL THEN '5-paid'
              WHEN p.move_date <= {d} THEN '4-completed'
              WHEN p.move_date <= {d} + 2 THEN '3-charged'
              WHEN CAST(j.created_at AS DATE) <= {d} THEN '2-pending_at_date'
              WHEN CAST(j.created_at AS DATE) > {d} THEN '1-future_pending' END AS status
  FROM jobs j JOIN move_plans p ON p.id = j.move_plan_id
  JOIN estimates e ON e.move_plan_id = p.id
  LEFT JOIN (SELECT DISTINCT chargeable_id AS plan_id FROM payment_entries
             WHERE chargeable_type = 'MovePlan' AND payment_id IS NOT NULL
               AND updated_at > created_at AND CAST(updated_at AS DATE) <= {d}) pd
    ON pd.plan_id = p.id
  WHERE j.mover_state NOT IN ('declined', 'cancelled_pending', 'cancelled_acknowledged', 'new')
    AND j.user_state NOT IN ('reserved_cancelled', 'reserved', 'cancelled')) r
GROUP BY status
"""


STATUS_SNAPSHOT_SQL = _snapshot_sql(SNAPSHOT_DAY)


def run_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status_snapshot(t.jobs, t.move_plans, t.estimates, t.payment_entries, SNAPSHOT_DAY)


HISTORY_START, HISTORY_END = dt.date(2015, 1, 1), dt.date(2020, 12, 31)
STATUSES = ("1-future_pending", "2-pending_at_date", "3-charged", "4-completed", "5-paid")


def status_history(
    jobs: DataFrame, plans: DataFrame, estimates: DataFrame, payments: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """The status snapshot of every day from ``first`` to ``last``, in one pass.

    A booking moves only forward through the statuses, so it holds each one for
    a span of days.  Spans add to their status where they begin and take away
    where they end; running sums of these daily changes give every day's rows.
    The changes are at most one row per day and status, however many bookings
    there are.
    """
    paid = (
        payments.filter((F.col("chargeable_type") == "MovePlan") & F.col("payment_id").isNotNull() & (F.col("updated_at") > F.col("created_at")))
        .groupBy(F.col("chargeable_id").alias("move_plan_id")).agg(F.min(F.to_date("updated_at")).alias("_paid_on"))
    )
    after = F.lit(last + dt.timedelta(days=1))
    reached = [
        F.lit(first), F.to_date("job_created_at"), F.date_sub("move_date", 2), F.col("move_date"), F.col("_paid_on"), after
    ]
    spans = F.array(*[
        F.struct(
            F.lit(status).alias("status"), F.greatest(F.coalesce(reached[i], after), F.lit(first)).alias("begin"),
            F.least(*reached[i + 1:], after).alias("end"),
        )
        for i, status in enumerate(STATUSES)
    ])
    value, share = F.col("_sum_total"), _mover_share(F.col("_sum_total"), F.col("estimate_commission_rate"))
    amounts = {
        "plans": F.col("_n_est"), "value": value, "values": value.isNotNull().cast("int"),
        "share": share, "shares": share.isNotNull().cast("int"),
    }
    held = (
        _plan_jobs(jobs, plans, estimates, audited_job()).join(paid, "move_plan_id", "left")
        .select(*[a.alias(name) for name, a in amounts.items()], F.inline(F.filter(spans, lambda s: s["begin"] < s["end"])))
    )
    ends = F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("sign")))
    changes = held.select("status", *amounts, F.inline(ends)).groupBy("day", "status").agg(
        *[F.sum(F.col(name) * F.col("sign")).cast("decimal(38,6)").alias(name) for name in amounts]
    )
    days = jobs.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    days = days.select("day", F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status"))
    until = Window.partitionBy("status").orderBy("day")
    running = days.join(changes, ["day", "status"], "left").select(
        "day", "status", *[F.sum(name).over(until).cast("decimal(38,6)").alias(name) for name in amounts]
    )
    return running.filter("plans > 0").select(
        "day", "status", F.col("plans").cast("bigint").alias("num_plans"),
        F.when(F.col("values") > 0, F.round("value", 2)).cast("decimal(38,2)").alias("total"),
        F.when(F.col("shares") > 0, F.col("share")).cast("double").alias("mover_cut"),
    )


STATUS_HISTORY_SQL = f"""
WITH paid AS (SELECT chargeable_id AS plan_id, min(CAST(updated_at AS DATE)) AS paid_on FROM payment_entries
              WHERE chargeable_type = 'MovePlan' AND payment_id IS NOT NULL AND updated_at > created_at GROUP BY 1),
booked AS (
  SELECT e.total, e.total * (1 - p.estimate_commission_rate * CAST(0.01 AS DECIMAL(3,2))) AS share, p.move_date,
         CAST(j.created_at AS DATE) AS created, paid_on
  FROM jobs j JOIN move_plans p ON p.id = j.move_plan_id JOIN estimates e ON e.move_plan_id = p.id LEFT JOIN paid ON plan_id = p.id
  WHERE j.mover_state NOT IN ('declined', 'cancelled_pending', 'cancelled_acknowledged', 'new')
    AND j.user_state NOT IN ('reserved_cancelled', 'reserved', 'cancelled')),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{HISTORY_START}', DATE '{HISTORY_END}' + 1, INTERVAL 1 DAY) r(d))
SELECT day, CASE WHEN paid_on <= day THEN '5-paid' WHEN move_date <= day THEN '4-completed' WHEN move_date <= day + 2 THEN '3-charged'
                 WHEN created <= day THEN '2-pending_at_date' ELSE '1-future_pending' END AS status,
       count(*) AS num_plans, CAST(round(sum(total), 2) AS DECIMAL(38,2)) AS total, CAST(sum(share) AS DOUBLE) AS mover_cut
FROM days, booked GROUP BY 1, 2
"""


def run_status_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status_history(t.jobs, t.move_plans, t.estimates, t.payment_entries, HISTORY_START, HISTORY_END)


def lifecycle_audit(
    jobs: DataFrame,
    plans: DataFrame,
    estimates: DataFrame,
    payments: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Statuses at ``start`` compared with ``end``; a status seen only at the end is not listed."""
    s = status_snapshot(jobs, plans, estimates, payments, start).alias("s")
    e = status_snapshot(jobs, plans, estimates, payments, end).alias("e")
    j = s.join(e, "status", "left")

    def change(col: str, zero) -> Column:
        return F.coalesce(F.col(f"e.{col}"), F.lit(zero)) - F.col(f"s.{col}")

    return j.select(
        "status",
        change("num_plans", 0).cast("bigint").alias("plans_difference"),
        change("total", Decimal(0)).cast("decimal(38,2)").alias("value_change"),
        change("mover_cut", 0.0).cast("double").alias("mover_cut_change"),
        F.col("s.num_plans").alias("plans_at_start"),
        F.col("e.num_plans").alias("plans_at_end"),
        F.col("s.total").alias("value_at_start"),
        F.col("e.total").alias("value_at_end"),
        F.col("s.mover_cut").alias("mover_cut_at_start"),
        F.col("e.mover_cut").alias("mover_cut_at_end"),
    )


LIFECYCLE_AUDIT_SQL = f"""
WITH s AS ({_snapshot_sql(AUDIT_START)}), e AS ({_snapshot_sql(AUDIT_END)})
SELECT s.status,
       coalesce(e.num_plans, 0) - s.num_plans AS plans_difference,
       CAST(coalesce(e.total, 0) - s.total AS DECIMAL(38,2)) AS value_change,
       coalesce(e.mover_cut, 0.0) - s.mover_cut AS mover_cut_change,
       s.num_plans AS plans_at_start, e.num_plans AS plans_at_end,
       s.total AS value_at_start, e.total AS value_at_end,
       s.mover_cut AS mover_cut_at_start, e.mover_cut AS mover_cut_at_end
FROM s LEFT JOIN e ON e.status = s.status
"""


def run_lifecycle_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lifecycle_audit(
        t.jobs, t.move_plans, t.estimates, t.payment_entries, AUDIT_START, AUDIT_END
    )


def pending_payments(
    jobs: DataFrame,
    estimates: DataFrame,
    plans: DataFrame,
    payments: DataFrame,
    since: dt.date = PAYABLES_SINCE,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Moved jobs by bill-of-lading status and paid flag, with value, mover share and dates."""
    today = F.current_date() if as_of is None else F.lit(as_of)
    paid_plans = (
        payments.filter(
            (F.col("chargeable_type") == "MovePlan")
            & (F.col("kind") == "Job")
            & F.col("payment_id").isNotNull()
        )
        .select(F.col("chargeable_id").alias("move_plan_id"))
        .distinct()
        .withColumn("_paid", F.lit(True))
    )
    keep = payable_job() & (F.col("created_at") >= F.lit(dt.datetime.combine(since, dt.time())))
    rows = (
        _plan_jobs(jobs, plans, estimates, keep)
        .filter(F.col("move_date") < today)
        .join(paid_plans, "move_plan_id", "left")
    )
    state = F.col("mover_state")
    bol = (
        F.when(state == "completed", F.lit("BOL Verified"))
        .when(state == "bol_submitted", F.lit("BOL Submitted"))
        .otherwise(F.lit("BOL Pending, Job Completed"))
    )
    return rows.groupBy(
        bol.alias("bol_status"), F.coalesce(F.col("_paid"), F.lit(False)).alias("paid")
    ).agg(
        F.sum("_n_est").cast("bigint").alias("jobs"),
        F.round(F.sum("_sum_total"), 2).cast("decimal(38,2)").alias("total_cost"),
        F.round(F.sum(_mover_share(F.col("_sum_total"), F.col("estimate_commission_rate"))), 2)
        .cast("decimal(38,2)")
        .alias("mover_cut"),
        F.max("job_created_at").alias("latest_booking"),
        F.min("job_created_at").alias("earliest_booking"),
    )


PENDING_PAYMENTS_SQL = f"""
SELECT CASE mover_state WHEN 'completed' THEN 'BOL Verified' WHEN 'bol_submitted' THEN 'BOL Submitted'
            ELSE 'BOL Pending, Job Completed' END AS bol_status,
       paid, count(*) AS jobs, CAST(round(sum(total), 2) AS DECIMAL(38,2)) AS total_cost,
       CAST(round(sum(total * (1 - rate * CAST(0.01 AS DECIMAL(3,2)))), 2) AS DECIMAL(38,2)) AS mover_cut,
       max(created_at) AS latest_booking, min(created_at) AS earliest_booking
FROM (
  SELECT j.mover_state, j.created_at, e.total, p.estimate_commission_rate AS rate,
         pd.plan_id IS NOT NULL AS paid
  FROM jobs j JOIN move_plans p ON p.id = j.move_plan_id
  JOIN estimates e ON e.move_plan_id = p.id
  LEFT JOIN (SELECT DISTINCT chargeable_id AS plan_id FROM payment_entries
             WHERE chargeable_type = 'MovePlan' AND kind = 'Job' AND payment_id IS NOT NULL) pd
    ON pd.plan_id = p.id
  WHERE j.mover_state NOT IN ('declined', 'cancelled_pending', 'cancelled_acknowledged')
    AND j.user_state NOT IN ('reserved', 'reserved_cancelled')
    AND j.created_at >= TIMESTAMP '{PAYABLES_SINCE.isoformat()} 00:00:00'
    AND p.move_date < current_date) r
GROUP BY 1, 2
"""


def run_pending_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pending_payments(t.jobs, t.estimates, t.move_plans, t.payment_entries)
