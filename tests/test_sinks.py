"""CSV exports, merges, backfills and ingest jobs keep rows whole and can be rerun."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from haulbook.plans import backfills
from haulbook.sources.export import export_report, plans_by_source_export
from haulbook.sources.merge import merge_job_updates
from tests.builders import frame


def test_csv_export_round_trips_awkward_text(spark, scratch_dir):
    # Invented acquisition sources with commas, quotes, newlines, blanks and edge spaces.
    sources = ["", None, "Google", "google ", 'say "hi", then\nleave', "\t", "\\", "x" * 250]
    plans = frame(spark, "move_plans", [
        dict(id=i, uuid=f"u{i}", created_at=dt.datetime(2020, 1, 1), source=s)
        for i, s in enumerate(sources * 2)
    ])
    report = plans_by_source_export(plans)
    back = export_report(report, os.path.join(scratch_dir, "sources"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)
    assert len(glob.glob(os.path.join(scratch_dir, "sources", "part-*.csv"))) == 1


def test_merge_in_batches_equals_one_merge(spark, scratch_dir):
    jobs = frame(spark, "jobs", [
        dict(id=1, move_plan_id=1, mover_id=1, created_at=dt.datetime(2020, 1, 1), updated_at=dt.datetime(2020, 1, 2), mover_state="new"),
        dict(id=1, move_plan_id=1, mover_id=1, created_at=dt.datetime(2020, 1, 1), updated_at=dt.datetime(2020, 1, 5), mover_state="accepted"),
        dict(id=1, move_plan_id=1, mover_id=1, created_at=dt.datetime(2020, 1, 1), updated_at=None, mover_state="pending"),
        dict(id=2, move_plan_id=2, mover_id=1, created_at=dt.datetime(2020, 1, 1), updated_at=dt.datetime(2020, 1, 3), mover_state="new"),
        dict(id=2, move_plan_id=2, mover_id=1, created_at=dt.datetime(2020, 1, 1), updated_at=dt.datetime(2020, 1, 3), mover_state="completed"),
    ]).coalesce(1)
    whole = merge_job_updates(None, jobs, os.path.join(scratch_dir, "whole"))
    got = {r.id: r.mover_state for r in whole.collect()}
    assert got == {1: "accepted", 2: "completed"}
    first = merge_job_updates(None, jobs.limit(3), os.path.join(scratch_dir, "a"))
    second = merge_job_updates(first, frame(spark, "jobs", [r.asDict() for r in jobs.collect()[3:]]),
                               os.path.join(scratch_dir, "b"))
    again = merge_job_updates(second, jobs, os.path.join(scratch_dir, "c"))
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.collect()))


def test_backfills_are_idempotent(spark, scratch_dir):
    addresses = frame(spark, "addresses", [
        dict(id=i, move_plan_id=1, created_at=dt.datetime(2020, 1, 1), street_address="x", country=c)
        for i, c in enumerate([None, "", " ", "USA", "us", "United States", "CA"])
    ])
    once = backfills.backfill_country(addresses)
    twice = backfills.backfill_country(once)
    assert [r.country for r in once.orderBy("id").collect()] == ["US", "US", " ", "USA", "us", "United States", "CA"]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    plans = frame(spark, "move_plans", [
        dict(id=1, uuid="a", created_at=dt.datetime(2020, 1, 1), white_label_id=3, lead_state=None),
        dict(id=2, uuid="b", created_at=dt.datetime(2020, 1, 1), white_label_id=3, lead_state="contacted"),
        dict(id=3, uuid="c", created_at=dt.datetime(2020, 1, 1), white_label_id=3, lead_state="new_lead"),
        dict(id=4, uuid="d", created_at=dt.datetime(2020, 1, 1), white_label_id=None, lead_state=None),
    ])
    jobs = frame(spark, "jobs", [
        dict(id=1, move_plan_id=3, mover_id=1, created_at=dt.datetime(2020, 1, 1), user_state="reserved"),
        dict(id=2, move_plan_id=3, mover_id=1, created_at=dt.datetime(2020, 1, 1), user_state="reserved_cancelled"),
        dict(id=3, move_plan_id=2, mover_id=1, created_at=dt.datetime(2020, 1, 1), user_state="reserved"),
    ])
    out = backfills.backfill_lead_state_into(plans, jobs, [3], os.path.join(scratch_dir, "plans1"))
    assert {r.id: r.lead_state for r in out.collect()} == {1: "new_lead", 2: "closed", 3: "cancelled"}
    merged = spark.read.parquet(os.path.join(scratch_dir, "plans1"))
    assert merged.filter(F.col("id") == 4).first().lead_state is None
    rerun = backfills.backfill_lead_state_into(merged, jobs, [3], os.path.join(scratch_dir, "plans2"))
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, out.collect()))
