"""Repeat-customer analysis: counted bookings per customer and year, nth-booking cohorts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.operators.medians import grouped_median
from haulbook.settings import ORDINALS
from haulbook.sources.tables import Tables

FIRST_YEAR, LAST_YEAR = 2012, 2018


def yearly_bookings(plans: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per owner and booking year: completed jobs, else 1 for any other stated job, else 0.

    Rows with 0 are dropped.  Jobs on plans without an owner are ignored.
    """
    owners = plans.filter(F.col("user_id").isNotNull()).select(
        F.col("id").alias("move_plan_id"), "user_id"
    )
    state = F.col("mover_state")
    counted = (
        jobs.select("move_plan_id", "mover_state", F.year("created_at").alias("year"))
        .join(owners, "move_plan_id")
        .groupBy("user_id", "year")
        .agg(
            F.count_if(state == "completed").alias("_completed"),
            F.count_if(state.isNotNull() & (state != "completed")).alias("_other"),
        )
    )
    bookings = (
        F.when(F.col("_completed") > 0, F.col("_completed"))
        .when(F.col("_other") > 0, F.lit(1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    return counted.select("user_id", F.col("year").cast("int"), bookings.alias("bookings")).filter(
        F.col("bookings") > 0
    )


YEARLY_BOOKINGS_SQL = """
SELECT user_id, year, bookings FROM (
  SELECT p.user_id, CAST(year(j.created_at) AS INTEGER) AS year,
         CAST(CASE WHEN count(*) FILTER (WHERE j.mover_state = 'completed') > 0
                   THEN count(*) FILTER (WHERE j.mover_state = 'completed')
                   WHEN count(*) FILTER (WHERE j.mover_state IS NOT NULL AND j.mover_state <> 'completed') > 0
                   THEN 1 ELSE 0 END AS BIGINT) AS bookings
  FROM jobs j JOIN move_plans p ON p.id = j.move_plan_id
  WHERE p.user_id IS NOT NULL GROUP BY 1, 2) t
WHERE bookings > 0
"""


def run_yearly_bookings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yearly_bookings(t.move_plans, t.jobs)


def repeat_customers(
    yearly: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR, depth: int = 7
) -> DataFrame:
    """One row: for each year Y and n, customers whose nth counted booking fell in Y.

    With ``before`` the customer's bookings in the listed years before Y, the
    nth booking is in Y when before < n <= before + bookings(Y).  The running
    sum is a window per customer, which holds at most one row per year.
    """
    years = list(range(first_year, last_year + 1))
    listed = yearly.filter(F.col("year").between(first_year, last_year))
    before = F.coalesce(
        F.sum("bookings").over(
            Window.partitionBy("user_id")
            .orderBy("year")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    staged = listed.withColumn("_before", before)
    cols = []
    for y in years:
        for n in range(1, depth + 1):
            hit = (
                (F.col("year") == y)
                & (F.col("_before") < n)
                & (F.col("_before") + F.col("bookings") >= n)
            )
            cols.append(F.count_if(hit).alias(f"{ORDINALS[n - 1]}_{y}"))
    names = [c for c in [f"{ORDINALS[n - 1]}_{y}" for y in years for n in range(1, depth + 1)]]
    return (
        staged.agg(F.count(F.lit(1)).alias("_rows"), *cols)
        .filter(F.col("_rows") > 0)
        .select(*names)
    )


def _repeat_sql() -> str:
    cols = ", ".join(
        f"count(*) FILTER (WHERE year = {y} AND before < {n} AND before + bookings >= {n})"
        f" AS {ORDINALS[n - 1]}_{y}"
        for y in range(FIRST_YEAR, LAST_YEAR + 1)
        for n in range(1, 8)
    )
    return f"""
WITH y AS ({YEARLY_BOOKINGS_SQL}),
b AS (SELECT user_id, year, bookings,
             coalesce(sum(bookings) OVER (PARTITION BY user_id ORDER BY year
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM y WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR})
SELECT {cols} FROM b HAVING count(*) > 0
"""


REPEAT_CUSTOMERS_SQL = _repeat_sql()


def run_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return repeat_customers(yearly_bookings(t.move_plans, t.jobs))


# ---------------------------------------------------------------- sign-ups
# Accounts are counted from the day after this date, as the standing report does.
SIGNUPS_SINCE = _dt.date(2018, 6, 1)


def signups_by_provider(users: DataFrame, since=SIGNUPS_SINCE) -> DataFrame:
    """Accounts created after ``since`` (strictly), per sign-up provider; NULL is its own group."""
    after = F.col("created_at") > F.lit(_dt.datetime.combine(since, _dt.time())).cast("timestamp_ntz")
    return users.filter(after).groupBy("provider").agg(F.count(F.lit(1)).alias("signups")).select(
        "signups", "provider"
    )


SIGNUPS_BY_PROVIDER_SQL = f"""
SELECT count(*) AS signups, provider FROM users
WHERE created_at > TIMESTAMP '{SIGNUPS_SINCE.isoformat()} 00:00:00'
GROUP BY provider
"""


def run_signups_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups per provider from the users table stored with the tables (empty without one)."""
    return signups_by_provider(Tables(spark, root).users)


# ---------------------------------------------------------------- cohorts
DAY_MICROS = 86_400_000_000


def _micros_of_day(moment: str) -> Column:
    seconds = F.hour(moment) * 3600 + F.minute(moment) * 60
    return seconds.cast("bigint") * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(moment)) * 1_000_000).cast("bigint")


def signup_cohorts(users: DataFrame, plans: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per sign-up month and provider: how many accounts plan, book and come back, and the median days to the first booking.

    Each account's plans and jobs are summed up first, so accounts meet one row.
    """
    booked = jobs.groupBy("move_plan_id").agg(F.min("created_at").alias("booked_at"))
    owned = plans.select(F.col("id").alias("move_plan_id"), "user_id").join(booked, "move_plan_id", "left").groupBy("user_id").agg(
        F.count("booked_at").alias("bookings"), F.min("booked_at").alias("booked_at")
    )
    waited = F.datediff("booked_at", "created_at").cast("bigint") * DAY_MICROS + _micros_of_day("booked_at") - _micros_of_day("created_at")
    keys = ["signup_month", "provider"]
    accounts = users.join(owned, F.col("id") == F.col("user_id"), "left").select(
        F.trunc("created_at", "month").alias("signup_month"), "provider", "user_id", "bookings", waited.alias("waited")
    )
    counts = accounts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("accounts"), F.count("user_id").alias("planned"),
        F.count_if(F.col("bookings") >= 1).alias("booked"), F.count_if(F.col("bookings") >= 2).alias("returned"),
    ).alias("c")
    waits = grouped_median(accounts, keys, "waited", DAY_MICROS).alias("w")
    same = (F.col("c.signup_month") == F.col("w.signup_month")) & F.col("c.provider").eqNullSafe(F.col("w.provider"))
    return counts.join(waits, same, "left").select("c.*", (F.col("median") / DAY_MICROS).alias("days_to_booking"))


SIGNUP_COHORTS_SQL = """
WITH booked AS (SELECT move_plan_id, min(created_at) AS booked_at FROM jobs GROUP BY 1),
owned AS (SELECT user_id, count(booked_at) AS bookings, min(booked_at) AS booked_at
          FROM move_plans p LEFT JOIN booked ON move_plan_id = p.id GROUP BY 1)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS signup_month, provider, count(*) AS accounts, count(user_id) AS planned,
       count(*) FILTER (WHERE bookings >= 1) AS booked, count(*) FILTER (WHERE bookings >= 2) AS returned,
       median(date_diff('microsecond', created_at, booked_at) / 86400000000.0::DOUBLE) AS days_to_booking
FROM users LEFT JOIN owned ON user_id = users.id GROUP BY 1, 2
"""
