"""The rejection summary recounts the per-plan rejection reasons by origin state."""

from __future__ import annotations

import os
from collections import Counter

from haulbook.plans import matching
from haulbook.sources.tables import Tables
from tests.builders import tables, worked_quote_rows
from tests.conftest import data_dir


def test_summary_counts_every_unserved_plan_once(spark):
    t = Tables(spark, os.path.join(data_dir(), "sf0.001"))
    ctx = matching.request_context(t, matching.requests_for_all_plans(t.move_plans))
    _, outcome = matching.staged_candidates(t, ctx)
    reasons = matching.rejection_reasons(t, ctx, outcome).collect()
    origin = {r.request_id: r.origin for r in ctx.select("request_id", ctx["pu.state"].alias("origin")).collect()}
    want = Counter((origin[r.request_id], r.stage, r.reason) for r in reasons)
    rows = matching.rejection_summary(ctx, matching.rejection_reasons(t, ctx, outcome)).collect()
    got = {(r.origin_state, r.stage, r.reason): r.plans for r in rows}
    assert got == dict(want)
    assert sum(got.values()) == len({r.move_plan_id for r in reasons})
    assert [r.plans for r in rows] == sorted((r.plans for r in rows), reverse=True)


def test_requests_that_some_movers_serve_are_not_held_against_all(spark, monkeypatch):
    rows = worked_quote_rows()
    ids = range(1, 9)
    rows["movers"] = [dict(rows["movers"][0], id=i) for i in ids]
    rows["price_charts"] = [dict(rows["price_charts"][0], id=9 + i, mover_id=i) for i in ids]
    rows["daily_adjustments"] = [dict(rows["daily_adjustments"][0], id=i, price_chart_id=9 + i) for i in ids]
    # The second plan starts where no mover reaches.
    rows["move_plans"] += [dict(rows["move_plans"][0], id=2, uuid="u-2")]
    rows["addresses"] += [dict(a, id=a["id"] + 10, move_plan_id=2, latitude=10.0, longitude=10.0) for a in rows["addresses"]]
    t = tables(spark, **rows)
    requests = matching.requests_for_all_plans(t.move_plans)
    assert matching.explained_requests(t, requests)[0].count() == 2
    monkeypatch.setattr(matching, "MOVERS_FIRST", 4)
    left, reasons = matching.explained_requests(t, requests)
    assert [r.request_id for r in left.collect()] == [2]
    assert [(r.request_id, r.stage, r.reason) for r in reasons.collect()] == [(2, 2, "pickup_intrastate")]
