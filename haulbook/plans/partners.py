"""Partner extract: one source's plans with stops, inventory, notice, quotes, booking and budget.

Rows are plan x pick-up address x drop-off address (or none) x job (or
none), as the partner file always listed them; plans need a pick-up and at
least one item.  Quote count and lowest price come from the plan's
comparison-page logs (each log id once); the booked price is the booked
mover's latest logged price.  Per-plan facts are aggregated before the
fan-out, so only the stop and job rows multiply.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.sizing import broadcast_dimension
from haulbook.plans.funnels import distinct_logs
from haulbook.sources.tables import Tables

PARTNER_SOURCE = "partner_api"
# Pounds of household goods assumed per cubic foot.
POUNDS_PER_CUBIC_FOOT = 7


def partner_extract(t: Tables, source: str = PARTNER_SOURCE) -> DataFrame:
    plans = t.move_plans.filter(F.col("source") == source).select(
        F.col("id").alias("move_plan_id"),
        "contact_first_name",
        "contact_last_name",
        "distance_in_miles",
        "created_at",
        "move_date",
        "source_budget",
    )
    items = t.plan_items.groupBy("move_plan_id").agg(
        F.count(F.lit(1)).alias("inventory_items"), F.sum("cubic_feet").alias("cubic_feet")
    )
    logs = distinct_logs(t.estimate_logs)
    quotes = logs.groupBy("move_plan_id").agg(
        F.count_distinct("mover_id").alias("movers_quoted"), F.min("last_estimate_price").alias("lowest_price")
    )
    last_price = logs.groupBy("move_plan_id", "mover_id").agg(
        F.max_by("last_estimate_price", "id").alias("booked_price")
    )
    pu = t.addresses.filter(F.col("role_in_plan") == "pick_up").select(
        "move_plan_id",
        F.col("street_address").alias("pu_street"),
        F.col("city").alias("pu_city"),
        F.col("state").alias("pu_state"),
        F.col("zip").alias("pu_zip"),
    )
    do = t.addresses.filter(F.col("role_in_plan") == "drop_off").select(
        "move_plan_id",
        F.col("street_address").alias("do_street"),
        F.col("city").alias("do_city"),
        F.col("state").alias("do_state"),
        F.col("zip").alias("do_zip"),
    )
    jobs = t.jobs.select(
        "move_plan_id", "mover_id", F.col("created_at").alias("booking_date"), F.col("user_state").alias("job_status")
    )
    movers = broadcast_dimension(
        t.movers.select(F.col("id").alias("mover_id"), F.col("name").alias("booked_mover")), t, "movers"
    )
    rows = (
        plans.join(items, "move_plan_id")
        .join(pu, "move_plan_id")
        .join(do, "move_plan_id", "left")
        .join(quotes, "move_plan_id", "left")
        .join(jobs, "move_plan_id", "left")
        .join(last_price, ["move_plan_id", "mover_id"], "left")
        .join(movers, "mover_id", "left")
    )
    booked = F.col("booking_date").isNotNull()
    over = F.col("booked_price") - F.col("source_budget")
    return rows.select(
        F.col("contact_last_name").alias("travel_id"),
        F.col("contact_first_name").alias("employee_id"),
        F.when(booked, F.concat_ws(" ", "contact_first_name", "contact_last_name")).alias("customer_name"),
        "move_plan_id",
        "pu_street",
        "pu_city",
        "pu_state",
        "pu_zip",
        "do_street",
        "do_city",
        "do_state",
        "do_zip",
        "inventory_items",
        F.col("distance_in_miles").alias("miles"),
        F.col("cubic_feet").cast("decimal(20,2)").alias("cubic_feet"),
        (F.col("cubic_feet") * POUNDS_PER_CUBIC_FOOT).cast("decimal(22,2)").alias("weight"),
        F.col("created_at").alias("started_at"),
        "move_date",
        F.datediff("move_date", F.to_date("created_at")).alias("days_notice"),
        F.col("source_budget").alias("budget"),
        F.coalesce(F.col("movers_quoted"), F.lit(0)).alias("movers_quoted"),
        "lowest_price",
        booked.alias("mover_selected"),
        "booked_price",
        F.when(over > 0, over).otherwise(F.lit(Decimal("0.00"))).cast("decimal(13,2)").alias("amount_above_budget"),
        "booking_date",
        "booked_mover",
        "job_status",
    )


def run_partner_extract(spark: SparkSession, root: str) -> DataFrame:
    return partner_extract(Tables(spark, root))
