"""Plan, address, job and payment reports: profiles, listings and rankings.

Each report is a function of DataFrames; ``run_*`` functions read the tables
under a folder and apply the report with its usual parameters.  The
``*_SQL`` constants restate each result in plain SQL over the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.ranking import global_row_number, top_k
from haulbook.sources import schemas
from haulbook.sources.tables import Tables

PLAN_COLS = schemas.columns("move_plans")
PLAN_SELECT = ", ".join(PLAN_COLS)

# Usual parameters of the listing reports.
MOVES_ON_DAY = dt.date(2018, 6, 20)
PARTNER_ID = 7
UUID_PREFIX = "4D"
ZIP_YEAR = 2018
ZIP_TOP = 50
RECENT_ADDRESSES = 10000


# ---------------------------------------------------------------- sources
def plans_by_source(plans: DataFrame) -> DataFrame:
    """Plans per acquisition source, compared exactly, numbered largest first."""
    counts = plans.groupBy("source").agg(F.count(F.lit(1)).alias("plans"))
    ranked = global_row_number(counts, [F.col("plans").desc(), F.col("source").asc_nulls_last()])
    return ranked.select("rank_no", "source", "plans")


PLANS_BY_SOURCE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plans DESC, source ASC NULLS LAST) AS INTEGER) AS rank_no,
       source, plans
FROM (SELECT source, count(*) AS plans FROM move_plans GROUP BY source) t
"""


def run_plans_by_source(spark: SparkSession, root: str) -> DataFrame:
    return plans_by_source(Tables(spark, root).move_plans)


# -------------------------------------------------------------- countries
def country_profile(addresses: DataFrame) -> DataFrame:
    """Address rows per stored country value (NULL and '' are separate values)."""
    return addresses.groupBy("country").agg(F.count(F.lit(1)).alias("addresses"))


COUNTRY_PROFILE_SQL = "SELECT country, count(*) AS addresses FROM addresses GROUP BY country"


def run_country_profile(spark: SparkSession, root: str) -> DataFrame:
    return country_profile(Tables(spark, root).addresses)


def recent_countries(addresses: DataFrame, n: int = RECENT_ADDRESSES) -> DataFrame:
    """Distinct countries among the n newest addresses (ties: higher id first)."""
    newest = addresses.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(n)
    return newest.select("country").distinct()


RECENT_COUNTRIES_SQL = f"""
SELECT DISTINCT country FROM (
  SELECT country FROM addresses ORDER BY created_at DESC, id DESC LIMIT {RECENT_ADDRESSES}) t
"""


def run_recent_countries(spark: SparkSession, root: str) -> DataFrame:
    return recent_countries(Tables(spark, root).addresses)


# ------------------------------------------------------------------- jobs
def job_state_counts(
    jobs: DataFrame, plans: DataFrame | None = None, white_label_id: int | None = None
) -> DataFrame:
    """Jobs per customer-side and mover-side state, optionally for one partner.

    Both sides come from one scan: each job is exploded into its two
    (side, state) pairs before a single aggregation.
    """
    if white_label_id is not None:
        partner = plans.filter(F.col("white_label_id") == white_label_id).select(
            F.col("id").alias("move_plan_id")
        )
        jobs = jobs.join(partner, "move_plan_id", "left_semi")
    pairs = jobs.select(
        F.explode(
            F.array(
                F.struct(F.lit("user").alias("side"), F.col("user_state").alias("state")),
                F.struct(F.lit("mover").alias("side"), F.col("mover_state").alias("state")),
            )
        ).alias("p")
    ).select("p.side", "p.state")
    return pairs.groupBy("side", "state").agg(F.count(F.lit(1)).alias("jobs"))


JOB_STATE_COUNTS_SQL = """
SELECT 'user' AS side, user_state AS state, count(*) AS jobs FROM jobs GROUP BY user_state
UNION ALL
SELECT 'mover' AS side, mover_state AS state, count(*) AS jobs FROM jobs GROUP BY mover_state
"""


def run_job_state_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return job_state_counts(t.jobs)


def moves_on(plans: DataFrame, jobs: DataFrame, day: dt.date) -> DataFrame:
    """Each (plan, job) pair of plans moving on ``day``, whatever the job states."""
    moving = plans.filter(F.col("move_date") == F.lit(day)).select(
        F.col("id").alias("move_plan_id")
    )
    return moving.join(jobs, "move_plan_id").select(
        "move_plan_id",
        F.col("id").alias("job_id"),
        "mover_id",
        "mover_state",
        "user_state",
        "created_at",
    )


MOVES_ON_SQL = f"""
SELECT p.id AS move_plan_id, j.id AS job_id, j.mover_id, j.mover_state, j.user_state, j.created_at
FROM move_plans p JOIN jobs j ON j.move_plan_id = p.id
WHERE p.move_date = DATE '{MOVES_ON_DAY.isoformat()}'
"""


def run_moves_on(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return moves_on(t.move_plans, t.jobs, MOVES_ON_DAY)


# ------------------------------------------------------------------ items
def custom_items(items: DataFrame) -> DataFrame:
    """User-made items numbered by name (code-point order, NULL last), then id."""
    made = items.filter(F.col("is_user_generated") == F.lit(True)).select(
        "id", "move_plan_id", "inventory_item_id", "item_name", "cubic_feet"
    )
    return global_row_number(made, [F.col("item_name").asc_nulls_last(), F.col("id").asc()])


CUSTOM_ITEMS_SQL = """
SELECT id, move_plan_id, inventory_item_id, item_name, cubic_feet,
       CAST(row_number() OVER (ORDER BY item_name ASC NULLS LAST, id ASC) AS INTEGER) AS rank_no
FROM plan_items WHERE is_user_generated
"""


def run_custom_items(spark: SparkSession, root: str) -> DataFrame:
    return custom_items(Tables(spark, root).plan_items)


# ---------------------------------------------------------------- profile
def plan_profile(plans: DataFrame) -> DataFrame:
    """Row count, newest plan, distinct commission rates and partner order pairs."""
    return plans.agg(
        F.count(F.lit(1)).alias("plans"),
        F.max("created_at").alias("newest_created_at"),
        F.count_distinct("estimate_commission_rate").alias("commission_rates"),
        F.count_distinct(F.struct("partner_token", "partner_order_id")).alias("partner_orders"),
    )


PLAN_PROFILE_SQL = """
SELECT count(*) AS plans, max(created_at) AS newest_created_at,
       count(DISTINCT estimate_commission_rate) AS commission_rates,
       (SELECT count(*) FROM (SELECT DISTINCT partner_token, partner_order_id FROM move_plans) d)
         AS partner_orders
FROM move_plans
"""


def run_plan_profile(spark: SparkSession, root: str) -> DataFrame:
    return plan_profile(Tables(spark, root).move_plans)


# --------------------------------------------------------------- listings
def unpaid_entries(payments: DataFrame) -> DataFrame:
    """Payment entries with no payment yet."""
    return payments.filter(F.col("payment_id").isNull())


UNPAID_ENTRIES_SQL = "SELECT * FROM payment_entries WHERE payment_id IS NULL"


def run_unpaid_entries(spark: SparkSession, root: str) -> DataFrame:
    return unpaid_entries(Tables(spark, root).payment_entries)


def read_only_plans(plans: DataFrame) -> DataFrame:
    """Plans locked as read-only (false and NULL excluded)."""
    return plans.filter(F.col("read_only_plan") == F.lit(True))


READ_ONLY_PLANS_SQL = f"SELECT {PLAN_SELECT} FROM move_plans WHERE read_only_plan"


def run_read_only_plans(spark: SparkSession, root: str) -> DataFrame:
    return read_only_plans(Tables(spark, root).move_plans)


def partner_plans(plans: DataFrame, white_label_id: int) -> DataFrame:
    """Plans that came through one partner site."""
    return plans.filter(F.col("white_label_id") == F.lit(white_label_id))


PARTNER_PLANS_SQL = f"SELECT {PLAN_SELECT} FROM move_plans WHERE white_label_id = {PARTNER_ID}"


def run_partner_plans(spark: SparkSession, root: str) -> DataFrame:
    return partner_plans(Tables(spark, root).move_plans, PARTNER_ID)


def uuid_prefix_search(plans: DataFrame, prefix: str) -> DataFrame:
    """Plans whose public id starts with ``prefix``, ignoring case; the prefix is literal."""
    return plans.filter(F.startswith(F.lower("uuid"), F.lower(F.lit(prefix)))).select(
        "id", "uuid"
    )


UUID_PREFIX_SEARCH_SQL = f"""
SELECT id, uuid FROM move_plans WHERE starts_with(lower(uuid), lower('{UUID_PREFIX}'))
"""


def run_uuid_prefix_search(spark: SparkSession, root: str) -> DataFrame:
    return uuid_prefix_search(Tables(spark, root).move_plans, UUID_PREFIX)


# ---------------------------------------------------------------- booking
def booked_plan_ids(jobs: DataFrame) -> DataFrame:
    """Distinct plan ids that have at least one job, with ``booked`` = true."""
    return jobs.select(F.col("move_plan_id").alias("id")).distinct().withColumn(
        "booked", F.lit(True)
    )


def plan_booking_flags(plans: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every plan once, with whether any job refers to it."""
    flagged = plans.join(booked_plan_ids(jobs), "id", "left")
    return flagged.select(*PLAN_COLS, F.coalesce(F.col("booked"), F.lit(False)).alias("booked"))


PLAN_BOOKING_FLAGS_SQL = f"""
SELECT {PLAN_SELECT},
       EXISTS (SELECT 1 FROM jobs j WHERE j.move_plan_id = move_plans.id) AS booked
FROM move_plans
"""


def run_plan_booking_flags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plan_booking_flags(t.move_plans, t.jobs)


def unbooked_plans(plans: DataFrame, jobs: DataFrame) -> DataFrame:
    """Plans no job refers to, whatever the job states."""
    return plans.join(
        jobs.select(F.col("move_plan_id").alias("id")), "id", "left_anti"
    ).select(*PLAN_COLS)


UNBOOKED_PLANS_SQL = f"""
SELECT {PLAN_SELECT} FROM move_plans
WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.move_plan_id = move_plans.id)
"""


def run_unbooked_plans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unbooked_plans(t.move_plans, t.jobs)


# -------------------------------------------------------------- ZIP codes
def top_booking_zips(jobs: DataFrame, addresses: DataFrame, year: int, k: int = ZIP_TOP) -> DataFrame:
    """ZIP and state with most bookings in ``year``, placed at the plan's first pick-up."""
    pick_ups = (
        addresses.filter(F.col("role_in_plan") == "pick_up")
        .groupBy("move_plan_id")
        .agg(F.min(F.struct("id", "zip", "state")).alias("pu"))
    )
    placed = (
        jobs.filter(F.year("created_at") == year)
        .select("move_plan_id")
        .join(pick_ups, "move_plan_id")
        .groupBy(F.col("pu.zip").alias("zip"), F.col("pu.state").alias("state"))
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    order = [
        F.col("bookings").desc(),
        F.col("zip").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
    ]
    return top_k(placed, order, k).select("rank_no", "bookings", "zip", "state")


TOP_BOOKING_ZIPS_SQL = f"""
WITH pu AS (
  SELECT move_plan_id, zip, state FROM (
    SELECT move_plan_id, zip, state,
           row_number() OVER (PARTITION BY move_plan_id ORDER BY id) AS rn
    FROM addresses WHERE role_in_plan = 'pick_up') a WHERE rn = 1),
g AS (
  SELECT pu.zip, pu.state, count(*) AS bookings
  FROM jobs j JOIN pu ON pu.move_plan_id = j.move_plan_id
  WHERE year(j.created_at) = {ZIP_YEAR}
  GROUP BY pu.zip, pu.state)
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, zip ASC NULLS LAST, state ASC NULLS LAST)
            AS INTEGER) AS rank_no, bookings, zip, state
FROM g ORDER BY bookings DESC, zip ASC NULLS LAST, state ASC NULLS LAST LIMIT {ZIP_TOP}
"""


def run_top_booking_zips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_booking_zips(t.jobs, t.addresses, ZIP_YEAR, ZIP_TOP)


__all__: Sequence[str] = [n for n in dir() if not n.startswith("_")]
