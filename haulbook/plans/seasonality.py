"""Seasonal demand multipliers from booked move history.

History is every (plan, job) pair, so a plan with n jobs counts n times.
Pairs are counted once per move date; the day-of-month, weekday and month
indices are regroupings of those daily counts (at most 366 + 1 rows each), so
the only wide aggregation is the first one.  The future calendar is generated
from the parameters and joined to the three small index tables by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.functions.slots import requested_slot, weekday_sunday0
from haulbook.sources.tables import Tables

AS_OF = dt.date(2021, 1, 1)
EXCLUDED_STATES = ("NY", "NJ")


def move_history(plans: DataFrame, jobs: DataFrame) -> DataFrame:
    """(plan, job) pairs with the plan's move date and time."""
    return jobs.select("move_plan_id", "mover_id").join(
        plans.select(F.col("id").alias("move_plan_id"), "move_date", "move_time"), "move_plan_id"
    )


def _ratio(count: str, window: Window) -> F.Column:
    return F.col(count) / F.avg(count).over(window)


def demand_calendar(history: DataFrame, as_of: dt.date, years: int) -> DataFrame:
    """Per future date in [as_of, as_of + years): three indices and their mean."""
    daily = history.groupBy("move_date").agg(F.count(F.lit(1)).alias("c"))
    d = F.col("move_date")
    by_day = (
        daily.groupBy(F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"))
        .agg(F.sum("c").alias("c"))
        .withColumn("by_day", _ratio("c", Window.partitionBy("month")))
        .drop("c")
    )
    by_dow = (
        daily.groupBy(weekday_sunday0(d).alias("weekday"))
        .agg(F.sum("c").alias("c"))
        .withColumn("by_dow", _ratio("c", Window.partitionBy()))
        .drop("c")
    )
    by_month = (
        daily.groupBy(F.month(d).alias("month"))
        .agg(F.sum("c").alias("c"))
        .withColumn("by_month", _ratio("c", Window.partitionBy()))
        .drop("c")
    )
    spark = history.sparkSession
    end = F.date_sub(F.add_months(F.lit(as_of), 12 * years), 1)
    spine = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(as_of), end)).alias("day"))
        .filter(F.col("day") >= F.lit(as_of))
        .select(
            "day",
            weekday_sunday0(F.col("day")).alias("weekday"),
            F.dayofmonth("day").alias("day_of_month"),
            F.month("day").alias("month"),
        )
    )
    out = (
        spine.join(F.broadcast(by_day), ["month", "day_of_month"])
        .join(F.broadcast(by_dow), ["weekday"])
        .join(F.broadcast(by_month), ["month"])
    )
    return out.select(
        "day",
        "by_day",
        "by_dow",
        "by_month",
        ((F.col("by_day") + F.col("by_dow") + F.col("by_month")) / 3).alias("net_multiplier"),
        F.col("weekday").cast("int"),
        F.col("day_of_month").cast("int"),
        F.col("month").cast("int"),
    )


def seasonal_calendar(plans: DataFrame, jobs: DataFrame, as_of: dt.date, years: int = 1) -> DataFrame:
    """Demand multipliers for each coming date from all booked moves."""
    return demand_calendar(move_history(plans, jobs), as_of, years)


def regional_calendar(
    plans: DataFrame,
    jobs: DataFrame,
    movers: DataFrame,
    as_of: dt.date,
    years: int = 50,
    exclude: tuple[str, ...] = EXCLUDED_STATES,
) -> DataFrame:
    """Seasonal multipliers from jobs of movers based outside ``exclude`` only."""
    outside = movers.filter(
        F.col("base_state").isNotNull() & ~F.col("base_state").isin(*exclude)
    ).select(F.col("id").alias("mover_id"))
    history = move_history(plans, jobs).join(outside, "mover_id", "left_semi")
    return demand_calendar(history, as_of, years)


def _calendar_sql(history: str, years: int, as_of: dt.date = AS_OF) -> str:
    return f"""
WITH h AS ({history}),
bd AS (SELECT month(d) AS m, day(d) AS dm, count(*) AS c FROM h GROUP BY 1, 2),
bdr AS (SELECT m, dm, c / avg(c) OVER (PARTITION BY m) AS by_day FROM bd),
bw AS (SELECT dayofweek(d) AS w, count(*) AS c FROM h GROUP BY 1),
bwr AS (SELECT w, c / avg(c) OVER () AS by_dow FROM bw),
bm AS (SELECT month(d) AS m, count(*) AS c FROM h GROUP BY 1),
bmr AS (SELECT m, c / avg(c) OVER () AS by_month FROM bm),
s AS (SELECT CAST(x AS DATE) AS day FROM range(TIMESTAMP '{as_of.isoformat()}',
        CAST(DATE '{as_of.isoformat()}' + INTERVAL {years} YEAR AS TIMESTAMP), INTERVAL 1 DAY) t(x))
SELECT s.day, by_day, by_dow, by_month, (by_day + by_dow + by_month) / 3 AS net_multiplier,
       CAST(dayofweek(s.day) AS INTEGER) AS weekday, CAST(day(s.day) AS INTEGER) AS day_of_month,
       CAST(month(s.day) AS INTEGER) AS month
FROM s JOIN bdr ON bdr.m = month(s.day) AND bdr.dm = day(s.day)
       JOIN bwr ON bwr.w = dayofweek(s.day)
       JOIN bmr ON bmr.m = month(s.day)
"""


SEASONAL_CALENDAR_SQL = _calendar_sql(
    "SELECT p.move_date AS d FROM move_plans p JOIN jobs j ON j.move_plan_id = p.id", 1
)
REGIONAL_CALENDAR_SQL = _calendar_sql(
    "SELECT p.move_date AS d FROM move_plans p JOIN jobs j ON j.move_plan_id = p.id "
    "JOIN movers mv ON mv.id = j.mover_id WHERE mv.base_state NOT IN ('NY', 'NJ')",
    50,
)


def run_seasonal_calendar(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seasonal_calendar(t.move_plans, t.jobs, AS_OF, 1)


def run_regional_calendar(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return regional_calendar(t.move_plans, t.jobs, t.movers, AS_OF, 50)


def slot_demand(plans: DataFrame, jobs: DataFrame) -> DataFrame:
    """Demand per move slot as a percentage above or below the mean slot."""
    counts = (
        move_history(plans, jobs)
        .groupBy(requested_slot(F.col("move_time")).alias("slot"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return counts.select(
        "slot", ((_ratio("c", Window.partitionBy()) - 1) * 100).alias("by_time")
    )


SLOT_DEMAND_SQL = """
WITH h AS (SELECT CASE WHEN coalesce(contains(p.move_time, 'PM'), false) THEN 'pm' ELSE 'am' END AS slot
           FROM move_plans p JOIN jobs j ON j.move_plan_id = p.id),
g AS (SELECT slot, count(*) AS c FROM h GROUP BY 1)
SELECT slot, (c / avg(c) OVER () - 1) * 100 AS by_time FROM g
"""


def backtest(plans: DataFrame, jobs: DataFrame, year: int = 2020) -> DataFrame:
    """Booked moves per day of a year against those that earlier years let expect.

    The multipliers come from moves before the year alone.  They are scaled to
    the year's total, so the test is of its shape and not of growth.
    """
    history, start = move_history(plans, jobs), dt.date(year, 1, 1)
    multipliers = demand_calendar(history.filter(F.col("move_date") < F.lit(start)), start, 1)
    moves = history.groupBy(F.col("move_date").alias("day")).agg(F.count(F.lit(1)).alias("actual_moves"))
    whole = Window.partitionBy()  # at most 366 rows
    share = F.col("net_multiplier") / F.sum("net_multiplier").over(whole)
    return (
        multipliers.select("day", "net_multiplier").join(moves, "day", "left").fillna(0, ["actual_moves"])
        .select("day", "net_multiplier", (share * F.sum("actual_moves").over(whole)).alias("expected_moves"), "actual_moves")
    )


SEASONALITY_BACKTEST_SQL = f"""
WITH v AS (SELECT p.move_date AS d FROM move_plans p JOIN jobs j ON j.move_plan_id = p.id),
k AS ({_calendar_sql("SELECT d FROM v WHERE d < DATE '2020-01-01'", 1, dt.date(2020, 1, 1))}),
a AS (SELECT day, net_multiplier, (SELECT count(*) FROM v WHERE v.d = k.day) AS actual_moves FROM k)
SELECT day, net_multiplier, net_multiplier * sum(actual_moves) OVER () / sum(net_multiplier) OVER () AS expected_moves,
       actual_moves FROM a
"""


def run_seasonality_backtest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backtest(t.move_plans, t.jobs)


def run_slot_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return slot_demand(t.move_plans, t.jobs)
