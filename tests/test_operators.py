"""Ledger folds, volume bands, ranking, calendars and ZIP states on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from haulbook.operators.calendar import calendar_terms
from haulbook.operators.ranking import global_row_number
from haulbook.plans.matching import zip_states
from tests.builders import frame


def test_global_row_number_is_a_total_order_across_partitions(spark):
    df = spark.createDataFrame([(i % 7, f"s{i:04d}") for i in range(500)], "n int, s string")
    ranked = global_row_number(df, [F.col("n").desc(), F.col("s").asc()], partitions=5)
    rows = ranked.collect()
    assert sorted(r.rank_no for r in rows) == list(range(1, 501))
    expected = sorted(((-r.n, r.s) for r in rows))
    by_rank = [(-r.n, r.s) for r in sorted(rows, key=lambda r: r.rank_no)]
    assert by_rank == expected


def test_global_row_number_holds_when_only_some_columns_are_read(spark):
    rows = spark.range(120_000).select(
        F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("name"), F.repeat(F.lit("x"), 40).alias("payload")
    )
    ranked = global_row_number(rows, [F.col("name").asc()], partitions=7).select("name", "rank_no").toPandas()
    assert (ranked.sort_values("name")["rank_no"].to_numpy() == range(1, 120_001)).all()


def test_calendar_dated_value_wins_column_by_column(spark):
    cal = frame(spark, "daily_adjustments", [
        dict(id=1, price_chart_id=10, weekday=2, balancing_rate_primary=D("5.00"), balancing_rate_secondary=D("7.00"), capacity_primary=3),
        dict(id=2, price_chart_id=10, day=dt.date(2020, 6, 2), balancing_rate_primary=D("9.00"), capacity_primary=None),
        # A repeated dated row: the lower id wins.
        dict(id=3, price_chart_id=10, day=dt.date(2020, 6, 2), balancing_rate_primary=D("1.00")),
    ])
    req = spark.createDataFrame([(1, 10, dt.date(2020, 6, 2)), (2, 10, dt.date(2020, 6, 9)), (3, 10, None)],
                                "r int, chart long, d date")
    got = {r.r: r for r in calendar_terms(req, cal, "chart", "d").collect()}
    assert got[1].balancing_rate_primary == D("9.00")
    assert got[1].balancing_rate_secondary == D("7.00")
    assert got[1].capacity_primary == 3
    assert got[2].balancing_rate_primary == D("5.00")
    assert got[3].balancing_rate_primary is None


def test_zip_state_is_the_most_common(spark):
    addresses = frame(spark, "addresses", [
        dict(id=i, move_plan_id=1, created_at=dt.datetime(2020, 1, 1), street_address="x", zip="07001", state=s)
        for i, s in enumerate(["NJ", "NJ", "NY", None])
    ] + [dict(id=9, move_plan_id=1, created_at=dt.datetime(2020, 1, 1), street_address="x", zip=None, state="PA")])
    assert {(r._zip, r.zip_state) for r in zip_states(addresses).collect()} == {("07001", "NJ")}
