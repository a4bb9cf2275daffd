"""Route stops of a plan: one address per role, chosen by lowest address id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.settings import ROLES

STOP_FIELDS = (
    "state",
    "latitude",
    "longitude",
    "zip",
    "distance_cache_key",
    "certificate_of_insurance_required",
    "flights_of_stairs",
)


def stops_by_plan_id(addresses: DataFrame) -> DataFrame:
    """One row per ``move_plan_id`` with a struct column per role prefix.

    Each struct is the role's lowest-id address, or NULL when the plan has no
    address of that role.  ``min`` over a struct led by the address id picks
    it in a single partial aggregation, so a plan with many addresses never
    collects them in one place.
    """
    role = F.col("role_in_plan")
    body = F.struct(F.col("id").alias("address_id"), *[F.col(c) for c in STOP_FIELDS])
    return (
        addresses.filter(role.isin(*[r for r, _ in ROLES]))
        .groupBy("move_plan_id")
        .agg(*[F.min(F.when(role == r, body)).alias(p) for r, p in ROLES])
    )


def plan_stops(plans: DataFrame, addresses: DataFrame, extra_plan_columns=()) -> DataFrame:
    """One row per plan with struct columns ``pu``, ``epu``, ``do``, ``edo``.

    A plan whose destination is the mover's warehouse has no drop-off or extra
    drop-off.
    """
    per_plan = stops_by_plan_id(addresses)
    base = plans.select(
        F.col("id").alias("move_plan_id"), "warehouse_destination", *extra_plan_columns
    )
    joined = base.join(per_plan, "move_plan_id", "left")
    to_warehouse = F.coalesce(F.col("warehouse_destination"), F.lit(False))
    for prefix in ("do", "edo"):
        joined = joined.withColumn(
            prefix, F.when(to_warehouse, F.lit(None)).otherwise(F.col(prefix))
        )
    return joined


def flatten_stops(fields=("address_id", "state", "latitude", "longitude")) -> list:
    """Columns ``<prefix>_<field>`` for every role, in route order."""
    return [F.col(f"{p}.{f}").alias(f"{p}_{f}") for _, p in ROLES for f in fields]
