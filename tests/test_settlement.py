"""Settlement of estimates and the inputs of route checks, on small built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from haulbook.plans import matching, validation
from haulbook.plans.settlement import settle_bookings
from tests.builders import frame


def test_adjustments_apply_in_order_and_per_party(spark):
    at = dt.datetime(2020, 1, 1)
    plans = frame(spark, "move_plans", [dict(id=1, estimate_commission_rate=D("10.00")), dict(id=2)])
    estimates = frame(spark, "estimates", [
        dict(id=5, move_plan_id=1, total=D("1000.00")), dict(id=6, move_plan_id=2, total=D("50.00")), dict(id=7, move_plan_id=1),
    ])
    entry = lambda i, party, before, **x: dict(id=i, move_plan_id=1, created_at=at, applies_to=party, is_applied_before_discounts=before, **x)
    ledger = frame(spark, "admin_adjustments", [
        entry(2, "both", False, amount_in_cents=-10000),
        entry(1, "mover_fee", True, percentage=D("10.00")),
        entry(3, "mover_fee", False, percentage=D("5.00")),
        entry(4, "platform_fee", False, percentage=D("0.00"), amount_in_cents=500),
        entry(5, "both", None, amount_in_cents=99900),
    ])
    got = {r.estimate_id: r for r in settle_bookings(estimates, plans, ledger).collect()}
    # 1000 + 10% - 100 = 1000 shared; the mover gets 5% more, the platform 5 dollars.
    assert got[5][2:] == pytest.approx((1055.0, 950.0, 105.0))
    assert (got[6].final_total, got[6].mover_cut) == (50.0, None)
    assert 7 not in got


def test_equal_counts_of_a_zip_go_to_the_lower_state(spark):
    addresses = frame(spark, "addresses", [dict(id=1, zip="07001", state="NY"), dict(id=2, zip="07001", state="NJ")])
    assert [r.zip_state for r in matching.zip_states(addresses).collect()] == ["NJ"]


def test_every_booked_card_is_checked_once(spark):
    plans = frame(spark, "move_plans", [dict(id=1), dict(id=2)])
    addresses = frame(spark, "addresses", [dict(id=1, move_plan_id=1, role_in_plan="pick_up", latitude=1.0, longitude=2.0)])
    jobs = frame(spark, "jobs", [dict(id=i, move_plan_id=p, price_chart_id=c) for i, p, c in ((1, 1, 8), (2, 1, 8), (3, 1, 9), (4, 2, 8), (5, 2, None))])
    checks = validation.checks_from_jobs(plans, addresses, jobs)
    assert sorted((r.check_id, r.price_chart_id) for r in checks.collect()) == [(1, 8), (1, 9), (2, 8)]
