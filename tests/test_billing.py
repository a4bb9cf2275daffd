"""Bills of booked jobs, payment balances, status spans, medians and a week of quotes, on invented rows."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from haulbook.operators.medians import grouped_median
from haulbook.plans import audits, billing, pricing, settlement, trips
from tests.builders import frame, tables, worked_quote_rows

TIERS = [
    dict(id=1, price_chart_id=10, kind="local", cubic_foot_min=0, cubic_foot_max=100, discount_percentage=D("10.00")),
    dict(id=2, price_chart_id=10, kind="local", cubic_foot_min=100, cubic_foot_max=400, discount_percentage=D("5.00")),
    dict(id=3, price_chart_id=10, kind="local", cubic_foot_min=0, cubic_foot_max=None, discount_percentage=D("50.00")),
    dict(id=4, price_chart_id=10, kind="long_distance", cubic_foot_min=0, cubic_foot_max=1000, discount_percentage=D("20.00")),
]


def _bill(spark, **changes):
    rows = worked_quote_rows(volume_tiers=TIERS, **changes)
    return tables(spark, **rows)


def test_bill_with_tiers_special_and_coupon(spark):
    t = _bill(spark)
    moved = billing.moving_cost(t).first()
    # (300 x 1.50 + 300 x 0.10 x 2 flights) x 1.10; tiers (100 x 10% + 200 x 5%) x 1.50 x 1.10
    assert moved[1:] == (D("300.00"), D("561.00"), D("33.00"))
    bill = billing.invoice_bookings(t).first()
    # 561 + 33 + travel 143 + handling 192.50 + minimum 165 + packing 33 + insurance 25
    assert bill.subtotal == D("1152.50")
    # 5% of it is 57.625, rounded away from zero; the coupon takes 10% of the rest.
    assert bill.mover_special == D("-57.63") and bill.coupon_discount == D("-109.487")
    assert (bill.social_discount, bill.requested_discount) == (D("-5.00"), D("-20.00"))
    assert bill.total == D("960.383")


def test_bill_through_a_state(spark):
    """Out of the depot's reach, the area's rate and fee and the long-distance tiers apply."""
    area = dict(id=5, price_chart_id=10, location_type="state", state_code="NY", active=True, partially_active=False,
                cents_per_cubic_foot=200, extra_fee=D("40.00"))
    card = dict(worked_quote_rows()["price_charts"][0], drop_off_mileage=D("1.00"), minimum_long_distance_cubic_feet=D("310.00"))
    t = _bill(spark, price_charts=[card], mover_locations=[area])
    assert billing.booked_coverage(t).first()[1:] == (False, "state", 5, 200, D("40.00"))
    travel = billing.travel_cost(t).first()
    # To the pick-up and back is 16 miles, 20 are free; (100 truck + (300 + 300 x 20%) x 2 + 40) x 1.10
    assert travel[1:] == (D("0.00"), D("946.00"))
    # (100 x 1.50 + 10 x 2) x 1.10
    assert billing.surcharges(t).first().minimum_volume_cost == D("187.00")


def test_unknown_rate_leaves_the_bill_open(spark):
    card = dict(worked_quote_rows()["price_charts"][0], cents_per_truck=None)
    bill = billing.invoice_bookings(_bill(spark, price_charts=[card])).first()
    assert (bill.subtotal, bill.total, bill.mover_special) == (None, None, D("0.00"))


def test_payments_reach_plans_by_plan_and_by_job(spark):
    at = dt.datetime(2020, 1, 1)
    plans = frame(spark, "move_plans", [dict(id=i, estimate_commission_rate=D("10.00")) for i in (1, 2, 3, 4)])
    jobs = frame(spark, "jobs", [dict(id=2, move_plan_id=1, mover_state="completed", user_state="booked"),
                                 dict(id=3, move_plan_id=3, mover_state="declined", user_state="booked"),
                                 dict(id=4, move_plan_id=99, mover_state="completed", user_state="booked")])
    estimates = frame(spark, "estimates", [
        dict(id=1, move_plan_id=1, created_at=at, total=D("900.00")), dict(id=2, move_plan_id=1, created_at=at, total=D("1000.00")),
        dict(id=3, move_plan_id=1, created_at=at + dt.timedelta(1)), dict(id=4, move_plan_id=3, created_at=at, total=D("70.00")),
    ])
    ledger = frame(spark, "admin_adjustments", [
        dict(id=1, move_plan_id=1, created_at=at, applies_to="both", is_applied_before_discounts=True, percentage=D("10.00")),
    ])
    entry = lambda i, kind, owner, amount, paid=None, what="Job": dict(
        id=i, chargeable_type=kind, chargeable_id=owner, amount=amount, payment_id=paid, kind=what)
    payments = frame(spark, "payment_entries", [
        entry(1, "MovePlan", 1, D("600.00"), 7), entry(2, "Job", 2, D("500.00")), entry(3, "Job", 2, D("50.00"), 8, "Refund"),
        entry(4, "MovePlan", 2, None, 9), entry(5, "Job", 1, D("1.00")), entry(6, "Job", 4, D("2.00")), entry(7, "job", 2, D("3.00")), entry(8, None, 2, D("4.00")),
    ])
    balances, unowned = settlement.reconcile_payments(payments, jobs, plans, estimates, ledger)
    got = {r.move_plan_id: r[1:] for r in balances.collect()}
    assert got == {
        1: (pytest.approx(1100.0), D("1050.00"), D("550.00"), pytest.approx(550.0)),
        2: (0.0, D("0.00"), D("0.00"), 0.0),
        3: (0.0, D("0.00"), D("0.00"), 0.0),
    }
    assert sorted(r.id for r in unowned.collect()) == [5, 6, 7, 8]


def test_each_day_of_the_history_is_a_snapshot(spark):
    day = lambda n: dt.date(2020, 3, n)
    at = lambda n: dt.datetime(2020, 3, n, 12)
    plans = frame(spark, "move_plans", [dict(id=1, move_date=day(8), estimate_commission_rate=D("15.00")), dict(id=2, move_date=None), dict(id=3, move_date=day(2))])
    jobs = frame(spark, "jobs", [dict(id=i, move_plan_id=i, created_at=at(4), mover_state="accepted", user_state="booked") for i in (1, 2, 3)])
    estimates = frame(spark, "estimates", [dict(id=1, move_plan_id=1, total=D("100.00")), dict(id=2, move_plan_id=1, total=D("0.05")),
                                           dict(id=3, move_plan_id=2, total=D("7.00")), dict(id=4, move_plan_id=3)])
    payments = frame(spark, "payment_entries", [dict(id=1, chargeable_type="MovePlan", chargeable_id=1, payment_id=1, created_at=at(1), updated_at=at(10))])
    history = audits.status_history(jobs, plans, estimates, payments, day(1), day(12)).collect()
    for n in range(1, 13):
        snapshot = audits.status_snapshot(jobs, plans, estimates, payments, day(n)).collect()
        assert sorted(r[1:] for r in history if r.day == day(n)) == sorted(r[:4] for r in snapshot), n


@pytest.mark.parametrize("bucket", [1, 7, 10_000])
def test_medians_equal_sorting(spark, bucket):
    groups = {"a": [5], "b": [1, 2], None: [-9, 3, 3, 3, 50, 1000], "c": [0] * 30 + list(range(-40, 9)), "d": [None]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    got = grouped_median(spark.createDataFrame(rows, "k string, v bigint"), ["k"], "v", bucket).collect()
    assert {r.k: r["median"] for r in got} == {k: statistics.median(v) for k, v in groups.items() if k != "d"}


def test_return_load_saves_the_way_home(spark):
    place = lambda i, plan, role, lon: dict(id=i, move_plan_id=plan, role_in_plan=role, latitude=0.0, longitude=lon)
    # Depot at 0; the first job ends 10 degrees away, where the second and third start.
    addresses = [place(1, 1, "pick_up", 0.0), place(2, 1, "drop_off", 10.0), place(3, 2, "pick_up", 10.0), place(4, 2, "drop_off", 0.0),
                 place(5, 3, "pick_up", 10.0), place(6, 3, "drop_off", 0.0), place(7, 4, "pick_up", 9.0)]
    dates = {1: 1, 2: 8, 3: 3, 4: 9}
    t = tables(
        spark, addresses=addresses, price_charts=[dict(id=10, mover_id=1, latitude=0.0, longitude=0.0)],
        move_plans=[dict(id=i, move_date=dt.date(2020, 5, d)) for i, d in dates.items()],
        jobs=[dict(id=i, move_plan_id=i, price_chart_id=10, mover_id=1, mover_state="accepted", user_state="booked") for i in dates],
    )
    run = lambda days: trips.plan_return_loads(t.jobs, t.move_plans, t.addresses, t.price_charts, days).collect()
    (load,) = run(7)
    assert (load.job_id, load.next_job_id, load.empty_miles) == (1, 2, 0.0) and load.saved_miles == pytest.approx(1383.4, abs=1)
    assert [r.next_job_id for r in run(6)] == [3] and run(1) == []


def test_a_week_of_quotes_from_one_matching_run(spark):
    calendar = [dict(id=1, price_chart_id=10, weekday=2, balancing_rate_primary=D("10.00"), capacity_primary=5),
                dict(id=2, price_chart_id=10, weekday=4, balancing_rate_primary=D("-10.00"), capacity_primary=5),
                dict(id=3, price_chart_id=10, weekday=5, balancing_rate_primary=D("-50.00"), capacity_primary=0)]
    t = tables(spark, **worked_quote_rows(daily_adjustments=calendar))
    days = pricing.quote_flexible_dates(t).orderBy("move_date").collect()
    # The move is planned for a Tuesday; Thursday is cheaper, and on Friday the mover is full.
    assert [(d.move_date.day, d.cheapest_day, d.rank_no) for d in days] == [(2, False, 1), (4, True, 1)]
    assert days[0].total == D("955.6850") and days[1].saving == days[0].total - days[1].total > 0
    moved = t.move_plans.withColumn("move_date", F.date_add("move_date", 2))
    on_thursday = tables(spark, **worked_quote_rows(daily_adjustments=calendar))
    on_thursday._cache["move_plans"] = moved
    assert pricing.quote_flexible_dates(on_thursday, days=1).first().total == days[1].total
