"""Bulk corrections of stored tables, merged back by id as new snapshots.

Both backfills are idempotent: running one on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.session import shared_work_dir
from haulbook.sources import schemas
from haulbook.sources.merge import write_snapshot
from haulbook.sources.tables import Tables

DEFAULT_COUNTRY = "US"
# Partner sites whose plans take their lead state from booking outcomes.
PARTNER_IDS = (1, 2, 3, 4, 5)


def corrected_country(country, default: str = DEFAULT_COUNTRY):
    """The default country where the stored one is NULL or empty; otherwise unchanged."""
    return F.when(country.isNull() | (country == ""), F.lit(default)).otherwise(country)


def backfill_country(addresses: DataFrame, default: str = DEFAULT_COUNTRY) -> DataFrame:
    """The address table with missing countries filled."""
    return addresses.withColumn("country", corrected_country(F.col("country"), default))


def backfill_country_into(addresses: DataFrame, out_path: str, default: str = DEFAULT_COUNTRY):
    """Write the corrected address table; return (id, country) of every address."""
    written = write_snapshot(backfill_country(addresses, default), out_path)
    return written.select("id", "country")


BACKFILL_COUNTRY_SQL = f"""
SELECT id, CASE WHEN country IS NULL OR country = '' THEN '{DEFAULT_COUNTRY}' ELSE country END AS country
FROM addresses
"""


def run_backfill_country(spark: SparkSession, root: str) -> DataFrame:
    out = shared_work_dir(spark, "backfill_country")
    return backfill_country_into(Tables(spark, root).addresses, f"{out}/addresses")


def lead_states(plans: DataFrame, jobs: DataFrame, white_label_ids) -> DataFrame:
    """New lead state of each plan of the listed partners, from its jobs' customer states."""
    partner = plans.filter(F.col("white_label_id").isin(*white_label_ids)).select(
        "id", "lead_state"
    )
    outcomes = jobs.groupBy(F.col("move_plan_id").alias("id")).agg(
        F.bool_or(F.col("user_state") == "reserved_cancelled").alias("_cancelled"),
        F.bool_or(F.col("user_state") == "reserved").alias("_reserved"),
    )
    state = (
        F.when(F.coalesce(F.col("_cancelled"), F.lit(False)), F.lit("cancelled"))
        .when(F.coalesce(F.col("_reserved"), F.lit(False)), F.lit("closed"))
        .when(F.col("lead_state").isNull(), F.lit("new_lead"))
        .otherwise(F.col("lead_state"))
    )
    return partner.join(outcomes, "id", "left").select("id", state.alias("lead_state"))


def merge_lead_states(plans: DataFrame, states: DataFrame) -> DataFrame:
    """The plan table with ``lead_state`` replaced on the given plans only."""
    cols = schemas.columns("move_plans")
    merged = plans.join(states.withColumnRenamed("lead_state", "_new"), "id", "left")
    return merged.select(
        *[
            F.coalesce(F.col("_new"), F.col("lead_state")).alias(c) if c == "lead_state" else F.col(c)
            for c in cols
        ]
    )


def backfill_lead_state_into(plans: DataFrame, jobs: DataFrame, white_label_ids, out_path: str):
    """Write the merged plan table; return (id, lead_state) of the partner plans."""
    states = lead_states(plans, jobs, white_label_ids)
    written = write_snapshot(merge_lead_states(plans, states), out_path)
    return written.join(
        states.select("id"), "id", "left_semi"
    ).select("id", "lead_state")


BACKFILL_LEAD_STATE_SQL = f"""
SELECT p.id,
       CASE WHEN bool_or(j.user_state = 'reserved_cancelled') THEN 'cancelled'
            WHEN bool_or(j.user_state = 'reserved') THEN 'closed'
            WHEN p.lead_state IS NULL THEN 'new_lead' ELSE p.lead_state END AS lead_state
FROM move_plans p LEFT JOIN jobs j ON j.move_plan_id = p.id
WHERE p.white_label_id IN ({', '.join(map(str, PARTNER_IDS))})
GROUP BY p.id, p.lead_state
"""


def run_backfill_lead_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = shared_work_dir(spark, "backfill_lead_state")
    return backfill_lead_state_into(t.move_plans, t.jobs, PARTNER_IDS, f"{out}/move_plans")
