"""Route validation: every rule a rate card breaks for a set of stops, one row per rule.

Unlike matching, the rules do not stop at the first failure, and a rule whose
condition is unknown (NULL) reports nothing.  Checks are (check, card, stops)
rows; every rule is a column expression on the check joined to its card,
coverage is looked up with equi-joins on the card against its (broadcast)
location rows, and the failed rules are exploded into rows.

By default the licence rules keep the marketplace's validator behaviour: the
interstate rule looks only at the interstate flag, and an empty authority
slot silences the state rule.  ``strict_licences`` applies the matching
rules' licence tests instead.  Extra drop-off reach is measured in miles
against max(50, drop-off mileage) for state rows and the city's range for
city rows, and reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.geo import great_circle_miles
from haulbook.functions.states import is_true
from haulbook.operators.sizing import broadcast_dimension
from haulbook.operators.stops import plan_stops
from haulbook.plans.matching import zip_states
from haulbook.settings import MINIMUM_DISTANCE_STATES, STATE_EXTRA_DROP_OFF_FLOOR
from haulbook.sources.tables import Tables

# Error codes reported by the validator.
PICKUP_OUT_OF_RANGE = "pickup_out_of_range"
NO_INTERSTATE_LICENCE = "no_interstate_licence"
STATE_NOT_AUTHORISED = "state_not_authorised"
SHORT_JOB = "short_job"
EXTRA_PICKUP_UNSUPPORTED = "extra_pickup_unsupported"
STORAGE_UNSUPPORTED = "storage_unsupported"
DROPOFF_UNSUPPORTED = "dropoff_unsupported"
EXTRA_DROPOFF_UNSUPPORTED = "extra_dropoff_unsupported"

ROLE_PREFIXES = ("pu", "epu", "do", "edo")


def checks_from_jobs(plans: DataFrame, addresses: DataFrame, jobs: DataFrame) -> DataFrame:
    """One check for every plan and rate card that were booked together, whatever the card's version or reach."""
    stops = plan_stops(plans, addresses).select(
        F.col("move_plan_id").alias("check_id"),
        *[F.col(f"{p}.{f}").alias(f"{p}_{f}") for p in ROLE_PREFIXES for f in ("state", "latitude", "longitude")],
    )
    booked = jobs.filter(F.col("price_chart_id").isNotNull()).select(
        F.col("move_plan_id").alias("check_id"), "price_chart_id"
    ).distinct()
    return stops.join(booked, "check_id")


def _pt(prefix: str) -> tuple[Column, Column]:
    return F.col(f"{prefix}_latitude"), F.col(f"{prefix}_longitude")


def _d(a, b) -> Column:
    return great_circle_miles(a[0], a[1], b[0], b[1])


def validate_routes(t: Tables, checks: DataFrame, strict_licences: bool = False) -> DataFrame:
    """One row per (check, failed rule): check_id, price_chart_id, error, state."""
    charts = t.price_charts.withColumnRenamed("id", "price_chart_id")
    ctx = checks.join(broadcast_dimension(charts, t, "price_charts"), "price_chart_id")
    ctx = ctx.join(zip_states(t.addresses), F.col("zip") == F.col("_zip"), "left")
    wh = (F.col("latitude"), F.col("longitude"))
    pu_state, do_state = F.col("pu_state"), F.col("do_state")
    has_epu = F.col("epu_latitude").isNotNull() | F.col("epu_state").isNotNull()
    has_edo = F.col("edo_latitude").isNotNull() | F.col("edo_state").isNotNull()
    has_do = F.col("do_latitude").isNotNull() | do_state.isNotNull()
    intrastate = (
        (pu_state == F.coalesce(do_state, F.col("zip_state")))
        & F.when(has_epu, pu_state == F.col("epu_state")).otherwise(F.lit(True))
        & F.when(has_edo, pu_state == F.col("edo_state")).otherwise(F.lit(True))
    )
    authorities = [F.col(f"state_authority_{i}_state") for i in range(1, 5)]
    if strict_licences:
        licensed_interstate = (
            F.col("us_dot").isNotNull() & (F.col("us_dot") != "") & is_true(F.col("usa_interstate_moves"))
        )
        not_authorised = ~F.coalesce(F.array_contains(F.array(*authorities), pu_state), F.lit(False))
    else:
        licensed_interstate = ~(F.col("usa_interstate_moves") == F.lit(False))
        not_authorised = authorities[0] != pu_state
        for a in authorities[1:]:
            not_authorised = not_authorised & (a != pu_state)
    drop_off_reach = F.col("drop_off_mileage").cast("double")
    beyond_local = (has_do & (_d(wh, _pt("do")) > drop_off_reach)) | (F.col("local_moves") == F.lit(False))
    ctx = ctx.withColumn("_needs_coverage", is_true(beyond_local))
    ctx = _coverage_left(ctx, t)
    rules = [
        (PICKUP_OUT_OF_RANGE, _d(wh, _pt("pu")) > F.col("range").cast("double")),
        (NO_INTERSTATE_LICENCE, (intrastate == F.lit(False)) & ~licensed_interstate),
        (STATE_NOT_AUTHORISED, (intrastate == F.lit(True)) & not_authorised),
        (
            SHORT_JOB,
            pu_state.isin(*MINIMUM_DISTANCE_STATES)
            & (
                F.col("minimum_job_distance").cast("double")
                >= F.when(F.col("do_latitude").isNotNull(), _d(_pt("do"), _pt("pu"))).otherwise(_d(wh, _pt("pu")))
            ),
        ),
        (
            EXTRA_PICKUP_UNSUPPORTED,
            has_epu & ((_d(_pt("epu"), wh) > F.col("range").cast("double")) | (F.col("extra_stop_enabled") == F.lit(False))),
        ),
        (STORAGE_UNSUPPORTED, ~has_do & (F.col("local_moves") == F.lit(False))),
        (DROPOFF_UNSUPPORTED, F.col("_needs_coverage") & ~F.col("_covered")),
        (
            EXTRA_DROPOFF_UNSUPPORTED,
            F.col("_needs_coverage") & F.col("_covered") & has_edo & ~F.col("_edo_covered"),
        ),
    ]
    errors = F.filter(
        F.array(*[F.when(is_true(cond), F.lit(code)) for code, cond in rules]), lambda e: e.isNotNull()
    )
    return ctx.select(
        "check_id", "price_chart_id", "pu_state", F.explode(errors).alias("error")
    ).select(
        "check_id",
        "price_chart_id",
        "error",
        F.when(F.col("error") == STATE_NOT_AUTHORISED, F.col("pu_state")).alias("state"),
    )


def _coverage_left(ctx: DataFrame, t: Tables) -> DataFrame:
    """Add ``_covered`` (a full state row or reaching city) and ``_edo_covered`` to each check."""
    keys = ["check_id", "price_chart_id"]
    loc = t.mover_locations.filter(F.col("active") == F.lit(True)).select(
        F.col("price_chart_id").alias("_lpc"),
        F.col("location_type").alias("_ltype"),
        F.col("state_code").alias("_lstate"),
        F.col("partially_active").alias("_lpartial"),
        F.col("range").cast("double").alias("_lrange"),
        F.col("latitude").alias("_llat"),
        F.col("longitude").alias("_llon"),
    )
    probe = ctx.filter("_needs_coverage").select(
        *keys, "do_state", "edo_state", "do_latitude", "do_longitude", "edo_latitude", "edo_longitude", "drop_off_mileage"
    )
    hits = probe.join(
        broadcast_dimension(loc, t, "mover_locations"),
        (F.col("price_chart_id") == F.col("_lpc"))
        & ((F.col("_lstate") == F.col("do_state")) | (F.col("_lstate") == F.col("edo_state"))),
    )
    city_d_do = great_circle_miles(F.col("_llat"), F.col("_llon"), F.col("do_latitude"), F.col("do_longitude"))
    city_d_edo = great_circle_miles(F.col("_llat"), F.col("_llon"), F.col("edo_latitude"), F.col("edo_longitude"))
    do_edo = great_circle_miles(F.col("do_latitude"), F.col("do_longitude"), F.col("edo_latitude"), F.col("edo_longitude"))
    full = (F.col("_ltype") == "state") & (F.col("_lpartial") == F.lit(False))
    partial = (F.col("_ltype") == "state") & (F.col("_lpartial") == F.lit(True))
    city_reaches = (F.col("_ltype") == "city") & is_true(city_d_do <= F.col("_lrange"))
    per = hits.groupBy(*keys).agg(
        F.bool_or(full).alias("_full"),
        F.bool_or(partial).alias("_partial"),
        F.min(F.when(city_reaches, F.struct(city_d_do.alias("d"), city_d_edo.alias("de"), F.col("_lrange").alias("r")))).alias("_city"),
        F.bool_or(
            full & is_true(do_edo <= F.greatest(F.lit(float(STATE_EXTRA_DROP_OFF_FLOOR)), F.col("drop_off_mileage").cast("double")))
        ).alias("_full_edo"),
    )
    out = ctx.join(per, keys, "left")
    use_city = ~is_true(F.col("_full")) & is_true(F.col("_partial")) & F.col("_city").isNotNull()
    covered = is_true(F.col("_full")) | use_city
    edo_ok = is_true(F.col("_full_edo")) | (use_city & is_true(F.col("_city.de") <= F.col("_city.r")))
    return out.withColumn("_covered", covered).withColumn("_edo_covered", edo_ok).drop(
        "_full", "_partial", "_city", "_full_edo"
    )


def run_validate_routes(spark: SparkSession, root: str) -> DataFrame:
    """Check the route of every plan against each rate card it was booked with."""
    t = Tables(spark, root)
    return validate_routes(t, checks_from_jobs(t.move_plans, t.addresses, t.jobs))
