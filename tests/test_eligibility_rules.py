"""Each eligibility rule on a move of its own: one mover, one card, one plan, all matched in one run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from haulbook.plans import matching, pricing, validation
from tests.builders import tables, worked_quote_rows

LOS_ANGELES = dict(state="CA", latitude=34.05, longitude=-118.24)
STATE = dict(location_type="state", state_code="CA", active=True, partially_active=False)
PART = dict(STATE, partially_active=True)
CITY = dict(location_type="city", state_code="CA", active=True, latitude=34.0, longitude=-118.2, range=D("50.00"))
NEAR, FAR = dict(state="NY", latitude=40.71, longitude=-74.01), dict(state="NY", latitude=42.89, longitude=-78.88)
STORED = dict(storage_move_out_date=dt.date(2020, 6, 10))

# name: (changes, the reason of rejection, or how the card reaches the destination)
CASES = {
    "plain": ({}, "local"),
    "too much volume": (dict(card=dict(max_cubic_feet=D("299.00"))), "pickup_intrastate"),
    "just the volume": (dict(card=dict(max_cubic_feet=D("300.00"))), "local"),
    "interstate without a licence": (dict(drop_off=dict(state="NJ"), card=dict(usa_interstate_moves=False)), "pickup_interstate"),
    "interstate without a number": (dict(drop_off=dict(state="NJ"), card=dict(us_dot="")), "pickup_interstate"),
    "interstate, licensed": (dict(drop_off=dict(state="NJ")), "local"),
    "into storage, depot's state unknown": (dict(plan=dict(warehouse_destination=True)), "pickup_storage"),
    "into storage": (dict(plan=dict(warehouse_destination=True), card=dict(zip="10001")), "local"),
    "into storage, no warehouse": (dict(plan=dict(warehouse_destination=True), card=dict(zip="10001", warehousing=False)), "warehousing"),
    "too short": (
        dict(pick_up=dict(state="PA"), drop_off=dict(state="PA"), card=dict(state_authority_1_state="PA", minimum_job_distance=D("10.00"))),
        "minimum_distance",
    ),
    "short where that is allowed": (dict(card=dict(minimum_job_distance=D("10.00"))), "local"),
    "extra pick-up": (dict(plan=dict(extra_pick_up_enabled=True), extra_pick_up=NEAR), "local"),
    "extra pick-up, one stop only": (dict(plan=dict(extra_pick_up_enabled=True), extra_pick_up=NEAR, card=dict(extra_stop_enabled=False)), "extra_pickup"),
    "extra pick-up out of range": (dict(plan=dict(extra_pick_up_enabled=True), extra_pick_up=FAR), "dropoff"),
    "extra drop-off": (dict(plan=dict(extra_drop_off_enabled=True), extra_drop_off=NEAR), "local"),
    "extra drop-off out of range": (dict(plan=dict(extra_drop_off_enabled=True), extra_drop_off=FAR), "extra_dropoff"),
    "far away": (dict(drop_off=LOS_ANGELES), "dropoff"),
    "through a state": (dict(drop_off=LOS_ANGELES, areas=[STATE, PART, CITY]), "state"),
    "through a city": (dict(drop_off=LOS_ANGELES, areas=[PART, CITY]), "city"),
    "city without its state": (dict(drop_off=LOS_ANGELES, areas=[CITY]), "dropoff"),
    "boxes before the move": (dict(plan=dict(box_delivery_date=dt.date(2020, 5, 26)), card=dict(box_delivery=False)), "box_delivery"),
    "boxes too far away": (dict(plan=dict(box_delivery_date=dt.date(2020, 5, 26)), card=dict(box_delivery_range=D("1.00"))), "box_delivery"),
    "storage on the way": (dict(plan=STORED), "local"),
    "no storage on the way": (dict(plan=STORED, card=dict(storage_in_transit=False)), "storage_in_transit"),
    "full on the storage date": (dict(plan=STORED, storage_capacity=0), "storage_date"),
    "moved to a day without capacity": (dict(asked=dt.date(2020, 6, 4)), "move_date"),
    "moved by a week": (dict(asked=dt.date(2020, 6, 9)), "local"),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    base = worked_quote_rows()
    rows = {name: [] for name in ("move_plans", "addresses", "plan_items", "movers", "price_charts", "mover_locations", "daily_adjustments")}
    asked = {}
    for i, (changes, _) in enumerate(CASES.values(), 1):
        rows["move_plans"].append(base["move_plans"][0] | dict(id=i, uuid=f"u-{i}", follow_up_packing_service_id=None) | changes.get("plan", {}))
        for k, role in enumerate(("pick_up", "drop_off", "extra_pick_up", "extra_drop_off")):
            if k < 2 or role in changes:
                stop = base["addresses"][min(k, 1)] | dict(id=10 * i + k, move_plan_id=i, role_in_plan=role)
                rows["addresses"].append(stop | changes.get(role, {}))
        rows["plan_items"] += [item | dict(id=10 * i + k, move_plan_id=i) for k, item in enumerate(base["plan_items"])]
        rows["movers"].append(base["movers"][0] | dict(id=i))
        rows["price_charts"].append(base["price_charts"][0] | dict(id=i, mover_id=i) | changes.get("card", {}))
        rows["mover_locations"] += [area | dict(id=10 * i + k, price_chart_id=i) for k, area in enumerate(changes.get("areas", []))]
        for k, (weekday, capacity) in enumerate([(2, 5), (3, changes.get("storage_capacity", 5))]):
            rows["daily_adjustments"].append(dict(id=10 * i + k, price_chart_id=i, weekday=weekday, balancing_rate_primary=D("0.00"), capacity_primary=capacity))
        if "asked" in changes:
            asked[i] = changes["asked"]
    t = tables(spark, **rows)
    new_dates = spark.createDataFrame(list(asked.items()), "request_id bigint, reschedule_date date")
    requests = matching.requests_for_all_plans(t.move_plans).withColumn("mover_ids", F.array("request_id"))
    requests = requests.drop("reschedule_date").join(new_dates, "request_id", "left").select(*requests.columns)
    ctx = matching.materialize(matching.request_context(t, requests), "rules")
    eligible, outcome = matching.staged_candidates(t, ctx)
    found = {r.request_id: r.location_type for r in eligible.collect()}
    return found | {r.request_id: r.reason for r in matching.rejection_reasons(t, ctx, outcome).collect()}


@pytest.mark.parametrize("number, name", list(enumerate(CASES, 1)), ids=list(CASES))
def test_rule(outcomes, number, name):
    assert outcomes[number] == CASES[name][1]


def test_a_booked_plan_keeps_its_card_version(spark):
    rows = worked_quote_rows()
    newer = rows["price_charts"][0] | dict(id=11, created_at=dt.datetime(2020, 2, 1), cents_per_cubic_foot=999)
    calendar = rows["daily_adjustments"] + [rows["daily_adjustments"][0] | dict(id=42, price_chart_id=11)]
    for jobs, card in ((rows["jobs"], 10), ([], 11)):
        t = tables(spark, **rows | dict(price_charts=[rows["price_charts"][0], newer], jobs=jobs, daily_adjustments=calendar))
        ctx = matching.request_context(t, matching.requests_for_all_plans(t.move_plans))
        eligible, _ = matching.staged_candidates(t, ctx)
        assert [r.price_chart_id for r in eligible.collect()] == [card]
        assert matching.eligible_movers(ctx, eligible).first().mover_ids == [1]


def test_tiers_and_corrections_after_discounts(spark):
    tier = lambda i, lo, hi, pct: dict(id=i, price_chart_id=10, kind="local", cubic_foot_min=lo, cubic_foot_max=hi, discount_percentage=D(pct))
    entry = lambda i, party, **x: dict(id=i, move_plan_id=1, created_at=dt.datetime(2020, 2, i), applies_to=party, is_applied_before_discounts=False, **x)
    ledger = [entry(1, "both", amount_in_cents=-10000), entry(2, "mover_fee", amount_in_cents=1000), entry(3, "platform_fee", percentage=D("5.00"))]
    t = tables(spark, **worked_quote_rows(volume_tiers=[tier(1, 0, 100, "10.00"), tier(2, 100, 400, "5.00")], admin_adjustments=ledger))
    _, _, quotes = pricing.quote_movers(t, matching.requests_for_all_plans(t.move_plans, for_estimate=True))
    q = quotes.first()
    # (100 x 10% + 200 x 5%) x 1.50 x 1.10
    assert q.size_surcharge == D("33.00") and q.subtotal == D("1180.00")
    # 983.90 after discounts, less 100; the mover gets 10 more, the platform 5% of 883.90.
    assert q.total == D("938.095") and q.total_adjustments == D("-45.805")
    assert (q.mover_cut, q.platform_fee) == (D("869.00"), D("89.095"))


ROUTES = [
    (validation.NO_INTERSTATE_LICENCE, dict(usa_interstate_moves=False), dict(do_state="NJ")),
    (validation.SHORT_JOB, dict(minimum_job_distance=D("10.00"), state_authority_1_state="PA"), dict(pu_state="PA", do_state="PA")),
    (validation.EXTRA_DROPOFF_UNSUPPORTED, dict(local_moves=False), dict(edo_state="NY", edo_latitude=42.89, edo_longitude=-78.88)),
]


@pytest.mark.parametrize("error, card, stops", ROUTES, ids=[r[0] for r in ROUTES])
def test_route_rule(spark, error, card, stops):
    rows = worked_quote_rows()
    area = STATE | dict(id=1, price_chart_id=10, state_code="NY")
    route = dict(check_id=1, price_chart_id=10, pu_state="NY", pu_latitude=40.70, pu_longitude=-74.00,
                 do_state="NY", do_latitude=40.75, do_longitude=-73.95) | stops
    fields = [f"{p}_{f} {kind}" for p in validation.ROLE_PREFIXES for f, kind in (("state", "string"), ("latitude", "double"), ("longitude", "double"))]
    schema = ", ".join(["check_id long", "price_chart_id long", *fields])
    checks = spark.createDataFrame([tuple(route.get(c.split()[0]) for c in schema.split(", "))], schema)
    found = lambda changes: [r.error for r in validation.validate_routes(
        tables(spark, **rows | dict(price_charts=[rows["price_charts"][0] | changes], mover_locations=[area])), checks).collect()]
    assert found(card) == [error] and found({}) == []


def test_candidates_are_spread_over_all_tasks(spark):
    rows = worked_quote_rows()
    rows["move_plans"] = [dict(rows["move_plans"][0], id=i, uuid=f"u-{i}") for i in range(40)]
    rows["addresses"] = [dict(a, id=100 * i + a["id"], move_plan_id=i) for i in range(40) for a in rows["addresses"]]
    t = tables(spark, **rows)
    ctx = matching.request_context(t, matching.requests_for_all_plans(t.move_plans, for_estimate=True))
    eligible, _ = matching.staged_candidates(t, ctx)
    sizes = eligible.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 40 and len(sizes) > 1


def test_areas_of_a_card_are_searched_once_per_candidate(spark):
    t = tables(spark, **worked_quote_rows())
    ctx = matching.request_context(t, matching.requests_for_all_plans(t.move_plans))
    eligible, _ = matching.staged_candidates(t, ctx)
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = eligible._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("array_min(") == 1
