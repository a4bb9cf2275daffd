"""Return loads: the next job that spares a truck most of its empty way home."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.geo import great_circle_miles
from haulbook.functions.states import live_job
from haulbook.operators.sizing import broadcast_if_small
from haulbook.operators.stops import plan_stops
from haulbook.plans.coverage import haversine_sql
from haulbook.plans.preparation import STOPS_SQL
from haulbook.sources.tables import Tables

DAYS = 7
MINIMUM_SAVING = 100.0


def plan_return_loads(
    jobs: DataFrame, plans: DataFrame, addresses: DataFrame, charts: DataFrame, days: int = DAYS, minimum: float = MINIMUM_SAVING
) -> DataFrame:
    """For each live job, the mover's job of the next ``days`` days that saves most miles over going home first.

    A truck can save at most twice its way home, so only jobs that end at
    least half the minimum away from the depot look for a return load, which
    leaves out most local moves.  Each of them meets the mover's pick-ups of
    one day at a time, and pick-ups at one place count once.
    """
    cards = charts.select(F.col("id").alias("price_chart_id"), F.col("latitude").alias("home_lat"), F.col("longitude").alias("home_lon"))
    trips = (
        jobs.filter(live_job()).select(F.col("id").alias("job_id"), "move_plan_id", "mover_id", "price_chart_id")
        .join(broadcast_if_small(cards), "price_chart_id")
        .join(plan_stops(plans, addresses, ["move_date"]).filter("move_date IS NOT NULL"), "move_plan_id")
    )
    home = ("home_lat", "home_lon")
    away = lambda a, b: great_circle_miles(*[F.col(c) for c in (*a, *b)])
    end, start = ("end_lat", "end_lon"), ("start_lat", "start_lon")
    later = F.explode(F.sequence(F.date_add("move_date", 1), F.date_add("move_date", days)))
    ended = trips.select(
        "job_id", "mover_id", *home, F.col("do.latitude").alias("end_lat"), F.col("do.longitude").alias("end_lon"), later.alias("day")
    ).filter(away(end, home) > minimum / 2 - 0.01)
    starts = (
        trips.select("job_id", "mover_id", F.col("move_date").alias("day"), F.col("pu.latitude").alias("start_lat"), F.col("pu.longitude").alias("start_lon"))
        .dropna().groupBy("mover_id", "day", *start).agg(F.min("job_id").alias("next_job_id"))
    )
    pairs = ended.join(starts, ["mover_id", "day"]).select(
        "job_id", "next_job_id", (away(end, home) + away(home, start) - away(end, start)).alias("saved_miles"), away(end, start).alias("empty_miles")
    )
    best = F.max(F.struct("saved_miles", (-F.col("next_job_id")).alias("order"), "empty_miles")).alias("best")
    return pairs.filter(F.col("saved_miles") >= minimum).groupBy("job_id").agg(best).select(
        "job_id", (-F.col("best.order")).alias("next_job_id"), "best.saved_miles", "best.empty_miles"
    )


_END_HOME = haversine_sql("a.do_lat", "a.do_lon", "a.latitude", "a.longitude")
_HOME_START = haversine_sql("a.latitude", "a.longitude", "b.pu_lat", "b.pu_lon")
_END_START = haversine_sql("a.do_lat", "a.do_lon", "b.pu_lat", "b.pu_lon")
PLAN_RETURN_LOADS_SQL = f"""
WITH s AS ({STOPS_SQL}),
t AS (SELECT j.id AS job_id, j.mover_id, p.move_date, c.latitude, c.longitude, s.*
      FROM jobs j JOIN price_charts c ON c.id = j.price_chart_id JOIN s USING (move_plan_id) JOIN move_plans p ON p.id = move_plan_id
      WHERE j.mover_state <> 'declined' AND j.user_state NOT IN ('reserved_cancelled', 'cancelled')),
pairs AS (SELECT a.job_id, b.job_id AS next_job_id, {_END_HOME} + {_HOME_START} - {_END_START} AS saved_miles, {_END_START} AS empty_miles
          FROM t a JOIN t b ON a.mover_id = b.mover_id AND a.move_plan_id <> b.move_plan_id
           AND b.move_date > a.move_date AND b.move_date <= a.move_date + {DAYS})
SELECT DISTINCT ON (job_id) * FROM pairs WHERE saved_miles >= {MINIMUM_SAVING} ORDER BY job_id, saved_miles DESC, next_job_id
"""


def run_plan_return_loads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plan_return_loads(t.jobs, t.move_plans, t.addresses, t.price_charts)
