"""Settlement of accepted estimates, and how each mover's quotes fare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.states import audited_job
from haulbook.plans.funnels import distinct_logs
from haulbook.session import shared_work_dir
from haulbook.sources.tables import Tables

CONTACT_CLICKS = ("email_click", "phone_click", "url_click")


def apply_entries(amount: Column, entries: Column) -> Column:
    """Apply ordered entries: a percentage other than 0 of the running amount, else cents."""
    share = lambda e: F.coalesce(e["percentage"], F.lit(0)).cast("double") / 100
    flat = lambda e: F.coalesce(e["amount_in_cents"], F.lit(0)).cast("double") / 100
    return F.aggregate(
        entries, amount, lambda x, e: x + F.when(share(e) != 0, x * share(e)).otherwise(flat(e))
    )


def settle_bookings(estimates: DataFrame, plans: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Final price, mover's share and platform's fee of every accepted estimate with a known total.

    Adjustments made before discounts and those for both parties change the
    amount that the commission splits; the others change one party's share.
    Entries are gathered per plan, so a plan's few corrections meet in one row.
    """
    entry = F.struct("created_at", "id", "percentage", "amount_in_cents", "applies_to", "is_applied_before_discounts")
    ledgers = adjustments.groupBy("move_plan_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    rates = plans.select(
        F.col("id").alias("move_plan_id"), (F.col("estimate_commission_rate").cast("double") / 100).alias("rate")
    )
    before = F.filter("entries", lambda e: e["is_applied_before_discounts"])
    after = lambda party: F.filter("entries", lambda e: ~e["is_applied_before_discounts"] & (e["applies_to"] == party))
    return (
        estimates.filter(F.col("total").isNotNull())
        .select(F.col("id").alias("estimate_id"), "move_plan_id", F.col("total").cast("double").alias("total"))
        .join(rates, "move_plan_id", "left")
        .join(ledgers, "move_plan_id", "left")
        .withColumn("entries", F.coalesce("entries", F.array()))
        .withColumn("shared", apply_entries(apply_entries(F.col("total"), before), after("both")))
        .withColumn("mover", apply_entries(F.col("shared"), after("mover_fee")))
        .withColumn("platform", apply_entries(F.col("shared"), after("platform_fee")))
        .select(
            "estimate_id", "move_plan_id",
            (F.col("mover") + F.col("platform") - F.col("shared")).alias("final_total"),
            (F.col("mover") - F.col("shared") * F.col("rate")).alias("mover_cut"),
            (F.col("platform") - F.col("shared") * (1 - F.col("rate"))).alias("platform_fee"),
        )
    )


def reconcile_payments(
    payments: DataFrame, jobs: DataFrame, plans: DataFrame, estimates: DataFrame, adjustments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """What each plan owes after staff corrections against what was charged and paid, and entries of no plan.

    A plan owes the settled total of its newest estimate once it is booked.
    Entries name a plan or a job, whose ids can be equal numbers; they are
    summed by what they name before they meet plans.
    """
    plan_ids = plans.select(F.col("id").alias("move_plan_id"))
    owners = (
        jobs.select(F.lit("Job").alias("chargeable_type"), F.col("id").alias("chargeable_id"), "move_plan_id")
        .join(plan_ids, "move_plan_id", "left_semi")
        .unionByName(plan_ids.select(F.lit("MovePlan").alias("chargeable_type"), F.col("move_plan_id").alias("chargeable_id"), "move_plan_id"))
    )
    named = ["chargeable_type", "chargeable_id"]
    amount = F.when(F.col("kind") == "Refund", -F.col("amount")).otherwise(F.col("amount"))
    sums = payments.groupBy(*named).agg(F.sum(amount).alias("charged"), F.sum(F.when(F.col("payment_id").isNotNull(), amount)).alias("paid"))
    entries = sums.join(owners, named).groupBy("move_plan_id").agg(F.sum("charged").alias("charged"), F.sum("paid").alias("paid"))

    newest = (
        estimates.filter("total IS NOT NULL").join(plan_ids, "move_plan_id", "left_semi")
        .groupBy("move_plan_id").agg(F.max(F.struct("created_at", "id", "total")).alias("e")).select("move_plan_id", "e.id", "e.total")
    )
    booked = jobs.filter(audited_job()).select("move_plan_id", F.lit(True).alias("booked")).distinct()
    owed = settle_bookings(newest, plans, adjustments).join(booked, "move_plan_id", "left").select(
        "move_plan_id", F.when(F.col("booked"), F.col("final_total")).alias("owed")
    )
    sum_of = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(38,2)").alias(name)
    balances = entries.join(owed, "move_plan_id", "full").select(
        "move_plan_id", F.coalesce("owed", F.lit(0.0)).alias("due"), sum_of("charged"), sum_of("paid")
    )
    return balances.withColumn("balance", F.col("due") - F.col("paid").cast("double")), payments.join(owners, named, "left_anti")


MOVER_SCORECARD_SQL = """
WITH logs AS (SELECT DISTINCT ON (id) * FROM estimate_logs),
quoted AS (SELECT DISTINCT mover_id, move_plan_id FROM logs WHERE move_plan_id IS NOT NULL),
booked AS (SELECT DISTINCT mover_id, move_plan_id FROM jobs WHERE move_plan_id IS NOT NULL),
means AS (SELECT move_plan_id, avg(last_estimate_price::DOUBLE) AS mean FROM logs GROUP BY ALL)
SELECT m.id AS mover_id,
  (SELECT count(*) FROM quoted q WHERE q.mover_id = m.id) AS quoted_plans,
  (SELECT count(*) FROM leads l WHERE l.mover_id = m.id
     AND lead_type IN ('email_click', 'phone_click', 'url_click')) AS clicks,
  (SELECT count(*) FROM booked b WHERE b.mover_id = m.id) AS booked_plans,
  (SELECT count(*) FROM jobs j WHERE j.mover_id = m.id AND mover_state = 'declined') AS declined_jobs,
  (SELECT count(*) FROM jobs j WHERE j.mover_id = m.id AND mover_state = 'completed') AS completed_jobs,
  (SELECT 100.0::DOUBLE * count(b.mover_id) / nullif(count(*), 0) FROM quoted q
     LEFT JOIN booked b USING (mover_id, move_plan_id) WHERE q.mover_id = m.id) AS booking_rate,
  (SELECT avg(last_estimate_price::DOUBLE / mean) FROM logs l JOIN means USING (move_plan_id)
     WHERE l.mover_id = m.id AND mean <> 0) AS price_index
FROM movers m
"""


def mover_scorecard(movers: DataFrame, logs: DataFrame, leads: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per mover: quotes, clicks, bookings and their ends, booking rate, and price against rival quotes.

    Everything is reduced to one row per mover and plan first, so the mover
    that holds a tenth of all rows is summed up by many tasks.
    """
    price = F.col("last_estimate_price").cast("double")
    own = distinct_logs(logs).filter("move_plan_id IS NOT NULL").groupBy("move_plan_id", "mover_id").agg(
        F.sum(price).alias("sum"), F.count(price).alias("n")
    )
    means = own.groupBy("move_plan_id").agg((F.sum("sum") / F.sum("n")).alias("mean"))
    booked = jobs.groupBy("move_plan_id", "mover_id").agg(
        F.count_if(F.col("mover_state") == "declined").alias("declined"),
        F.count_if(F.col("mover_state") == "completed").alias("completed"),
    )
    known = F.when(F.col("mean") != 0, F.col("n"))
    quotes = (
        own.join(means, "move_plan_id")
        .join(booked.select("move_plan_id", "mover_id", F.lit(1).alias("won")), ["move_plan_id", "mover_id"], "left")
        .groupBy("mover_id")
        .agg(
            F.count(F.lit(1)).alias("quoted_plans"), (100.0 * F.count("won") / F.count(F.lit(1))).alias("booking_rate"),
            F.try_divide(F.sum(F.when(F.col("mean") != 0, F.col("sum") / F.col("mean"))), F.sum(known)).alias("price_index"),
        )
    )
    clicks = leads.filter(F.col("lead_type").isin(*CONTACT_CLICKS)).groupBy("mover_id").agg(F.count(F.lit(1)).alias("clicks"))
    ends = booked.groupBy("mover_id").agg(
        F.count("move_plan_id").alias("booked_plans"), F.sum("declined").alias("declined_jobs"),
        F.sum("completed").alias("completed_jobs"),
    )
    joined = movers.select(F.col("id").alias("mover_id"))
    for part in (quotes, clicks, ends):
        joined = joined.join(part, "mover_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return joined.select(
        "mover_id", count("quoted_plans"), count("clicks"), count("booked_plans"), count("declined_jobs"),
        count("completed_jobs"), "booking_rate", "price_index",
    )


def run_settle_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Settle every accepted estimate after its plan's administrative adjustments."""
    t = Tables(spark, root)
    return settle_bookings(t.estimates, t.move_plans, t.admin_adjustments)


def run_reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Balances of all plans; entries that belong to no plan are written to a fresh folder of their own."""
    t = Tables(spark, root)
    balances, unowned = reconcile_payments(t.payment_entries, t.jobs, t.move_plans, t.estimates, t.admin_adjustments)
    unowned.write.parquet(shared_work_dir(spark, "payments_of_no_plan"))
    return balances


def run_mover_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard row for every mover."""
    t = Tables(spark, root)
    return mover_scorecard(t.movers, t.estimate_logs, t.leads, t.jobs)
