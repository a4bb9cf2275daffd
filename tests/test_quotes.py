"""Hand-worked quotes: each component follows the pricing rules on invented inputs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from haulbook.plans import matching, pricing
from haulbook.settings import QuoteOptions
from tests.builders import tables, worked_quote_rows


def _quote(spark, for_estimate=False, **changes):
    t = tables(spark, **worked_quote_rows(**changes))
    requests = matching.requests_for_all_plans(t.move_plans, for_estimate=for_estimate)
    ctx, outcome, quotes = pricing.quote_movers(t, requests)
    return t, ctx, outcome, quotes


def test_worked_local_quote(spark):
    _, _, _, quotes = _quote(spark)
    q = quotes.collect()
    assert len(q) == 1
    q = q[0]
    assert q.location_type == "local"
    # (300 x 1.50 + 300 x 0.10 x 2 flights + 25 handling) x 1.10
    assert q.moving_cost == D("588.50")
    # legs 8 + 12 + 15 less 20 free miles = 15 miles; (100 truck + 15 x 2) x 1.10
    assert q.route_miles == D("15.00") and q.recache_and_rerun is False
    assert q.travel_cost == D("143.00")
    # crate max(20 x 3, 75) + carpentry 2 h x 50, x 1.10
    assert q.special_handling_cost == D("192.50")
    assert q.packing_cost == D("33.00")
    assert q.storage_cost == D("0.00")
    # (400 - 300) x 1.50 x 1.10
    assert q.minimum_volume_cost == D("165.00")
    assert q.insurance_cost == D("25.00")
    assert q.subtotal == D("1147.00")
    assert q.mover_special_discount == D("-57.35")
    assert q.mover_special_percentage == 5
    assert q.facebook_discount == D("-5.00") and q.twitter_discount == D("0.00")
    assert q.requested_discount == D("-20.00")
    assert q.coupon_discount == D("-108.965")
    assert q.total == D("955.685")
    assert q.mover_cut == 0 and q.platform_fee == 0
    assert q.rank_no == 1


BOXES = [
    dict(id=1, move_plan_id=1, box_type_id=1, cubic_feet=D("1.50"), is_purchase=False, quantity=10),
    dict(id=2, move_plan_id=1, box_type_id=1, cubic_feet=D("1.50"), is_purchase=False, quantity=2),
    dict(id=3, move_plan_id=1, box_type_id=2, cubic_feet=D("3.00"), is_purchase=False, quantity=None),
    dict(id=4, move_plan_id=1, box_type_id=2, cubic_feet=D("3.00"), is_purchase=True, quantity=4),
]
CHARGES = [
    dict(id=1, price_chart_id=10, box_type_id=1, cents_for_cardboard=300, cents_for_packing=500, cents_for_unpacking=200),
    dict(id=2, price_chart_id=10, box_type_id=2, cents_for_cardboard=400, cents_for_packing=900, cents_for_unpacking=900),
    dict(id=3, price_chart_id=10, box_type_id=1, handling_cost=D("1.00")),
    dict(id=4, price_chart_id=10, inventory_item_id=101, handling_cost=D("25.00")),
]


@pytest.mark.parametrize("fix, fee", [(False, D("40.00")), (True, D("7.00"))])
def test_boxes_add_volume_and_charges(spark, fix, fee):
    rows = worked_quote_rows()
    # Boxes come on Tuesday, 26 May.
    plan = dict(rows["move_plans"][0], box_delivery_date=dt.date(2020, 5, 26))
    card = dict(rows["price_charts"][0], box_delivery_fee_tuesday=D("7.00"), box_delivery_fee_thursday=D("40.00"))
    t = tables(spark, **dict(rows, move_plans=[plan], price_charts=[card], plan_boxes=BOXES, card_charges=CHARGES))
    options = QuoteOptions(tuesday_box_fee_fix=fix)
    ctx, _, quotes = pricing.quote_movers(t, matching.requests_for_all_plans(t.move_plans), options)
    assert ctx.first().volume == D("318.00")  # 300 and 12 boxes of 1.5
    q = quotes.first()
    # (318 x 1.50 + 318 x 0.10 x 2 flights + 25 for the sofa + 12 x 1 for boxes) x 1.10
    assert q.moving_cost == D("635.36")
    # (12 x 5 packed + 30 flat) x 1.10, then (4 x 4 + the fee) x 1.10
    assert q.packing_cost == D("99.00")
    assert q.cardboard_cost == (16 + fee) * D("1.10")


def test_estimate_shares_keep_the_requested_discount_out(spark):
    _, _, _, quotes = _quote(spark, for_estimate=True)
    q = quotes.first()
    assert q.mover_cut == D("917.60")
    assert q.platform_fee == D("58.085")
    assert q.mover_cut + q.platform_fee == q.total - q.requested_discount


def test_missing_calendar_rate_leaves_total_null(spark):
    calendar = [dict(id=41, price_chart_id=10, weekday=2, capacity_primary=5)]
    _, _, _, quotes = _quote(spark, daily_adjustments=calendar)
    q = quotes.first()
    assert q.total is None and q.insurance_cost == D("25.00")


def test_unknown_leg_sets_recache_flag(spark):
    legs = [dict(from_key="W", to_key="A", miles=D("8.00")), dict(from_key="B", to_key="W", miles=D("15.00"))]
    _, _, _, quotes = _quote(spark, route_distances=legs)
    q = quotes.first()
    # 8 + 15 known, 20 free miles; the pick-up to drop-off leg is unknown
    assert q.route_miles == D("3.00") and q.recache_and_rerun is True


def test_before_discount_ledger_compounds_in_order(spark):
    ledger = [
        dict(id=81, move_plan_id=1, created_at=dt.datetime(2020, 2, 1), applies_to="both",
             percentage=D("10.00"), is_applied_before_discounts=True),
        dict(id=82, move_plan_id=1, created_at=dt.datetime(2020, 2, 2), applies_to="both",
             amount_in_cents=-5000, percentage=D("0.00"), is_applied_before_discounts=True),
        dict(id=83, move_plan_id=1, created_at=dt.datetime(2020, 2, 3), applies_to="both",
             percentage=D("10.00"), is_applied_before_discounts=True),
    ]
    _, _, _, quotes = _quote(spark, for_estimate=True, admin_adjustments=ledger)
    q = quotes.first()
    # 1147 x 1.1 = 1261.70; - 50 = 1211.70; x 1.1 = 1332.87
    assert q.subtotal == D("1332.87")
    assert q.adjustment_before == D("185.87")
    steps = pricing.realised_adjustments(quotes).orderBy("position").collect()
    assert [s.admin_adjustment_id for s in steps] == [81, 82, 83]
    assert [s.amount_in_cents for s in steps] == [D("11470"), D("-5000"), D("12117")]


def test_nothing_is_adjusted_with_two_quotes(spark):
    rows = worked_quote_rows()
    second = dict(rows["price_charts"][0], id=20, mover_id=2)
    movers = rows["movers"] + [dict(rows["movers"][0], id=2, name="Beta Movers")]
    calendar = rows["daily_adjustments"] + [dict(rows["daily_adjustments"][0], id=42, price_chart_id=20)]
    ledger = [dict(id=81, move_plan_id=1, created_at=dt.datetime(2020, 2, 1), applies_to="both",
                   percentage=D("10.00"), is_applied_before_discounts=True)]
    _, _, _, quotes = _quote(
        spark, for_estimate=True, price_charts=rows["price_charts"] + [second], movers=movers,
        daily_adjustments=calendar, admin_adjustments=ledger,
    )
    got = quotes.orderBy("rank_no").collect()
    assert len(got) == 2
    assert all(q.adjustment_before == 0 and q.mover_cut == 0 and q.platform_fee == 0 for q in got)
    # Equal totals: the lower mover id ranks first.
    assert [q.mover_id for q in got] == [1, 2]


@pytest.mark.parametrize("piano,kept", [(True, True), (False, False), (None, True)])
def test_unknown_capability_passes_a_deletion_rule(spark, piano, kept):
    rows = worked_quote_rows()
    items = rows["plan_items"] + [dict(id=24, move_plan_id=1, inventory_item_id=104, item_name="piano",
                                       cubic_feet=D("0.00"), is_user_generated=False, item_group_id=1,
                                       requires_piano_services=True)]
    chart = dict(rows["price_charts"][0], piano=piano)
    _, _, _, quotes = _quote(spark, plan_items=items, price_charts=[chart])
    assert (quotes.count() == 1) == kept


def test_rejection_reports_the_last_stage_reached(spark):
    rows = worked_quote_rows()
    items = rows["plan_items"] + [dict(id=24, move_plan_id=1, inventory_item_id=104, item_name="piano",
                                       cubic_feet=D("0.00"), is_user_generated=False, item_group_id=1,
                                       requires_piano_services=True)]
    no_packing = dict(rows["price_charts"][0], packing=False)
    no_piano = dict(rows["price_charts"][0], id=20, mover_id=2, piano=False)
    movers = rows["movers"] + [dict(rows["movers"][0], id=2, name="Beta Movers")]
    t = tables(spark, **dict(rows, plan_items=items, price_charts=[no_packing, no_piano], movers=movers))
    ctx = matching.request_context(t, matching.requests_for_all_plans(t.move_plans))
    eligible, outcome = matching.staged_candidates(t, ctx)
    assert eligible.count() == 0
    reasons = matching.rejection_reasons(t, ctx, outcome).collect()
    assert [(r.stage, r.reason) for r in reasons] == [(10, "piano")]


def test_no_visible_mover_and_out_of_range(spark):
    rows = worked_quote_rows()
    hidden = [dict(rows["movers"][0], is_hidden=True)]
    t = tables(spark, **dict(rows, movers=hidden))
    ctx = matching.request_context(t, matching.requests_for_all_plans(t.move_plans))
    _, outcome = matching.staged_candidates(t, ctx)
    assert [r.reason for r in matching.rejection_reasons(t, ctx, outcome).collect()] == ["no_visible_mover"]
    far = [dict(rows["price_charts"][0], latitude=34.0, longitude=-118.0)]
    t = tables(spark, **dict(rows, price_charts=far))
    ctx = matching.request_context(t, matching.requests_for_all_plans(t.move_plans))
    _, outcome = matching.staged_candidates(t, ctx)
    assert [r.reason for r in matching.rejection_reasons(t, ctx, outcome).collect()] == ["pickup_intrastate"]


def test_slot_capacity_counts_booked_jobs(spark):
    rows = worked_quote_rows()
    other_plan = dict(rows["move_plans"][0], id=2, uuid="u-2")
    busy = rows["jobs"] + [
        dict(id=32, move_plan_id=2, price_chart_id=10, mover_id=1, created_at=dt.datetime(2020, 1, 2),
             mover_state="accepted", user_state="booked")
    ]
    calendar = [dict(id=41, price_chart_id=10, weekday=2, balancing_rate_primary=D("10.00"), capacity_primary=1)]
    t = tables(spark, **dict(rows, move_plans=rows["move_plans"] + [other_plan], jobs=busy,
                             daily_adjustments=calendar))
    requests = matching.requests_for_all_plans(t.move_plans).filter(F.col("request_id") == 1)
    ctx = matching.request_context(t, requests)
    eligible, outcome = matching.staged_candidates(t, ctx)
    assert eligible.count() == 0
    assert [r.reason for r in matching.rejection_reasons(t, ctx, outcome).collect()] == ["move_date"]
    estimate = matching.requests_for_all_plans(t.move_plans, for_estimate=True).filter(F.col("request_id") == 1)
    eligible, _ = matching.staged_candidates(t, matching.request_context(t, estimate))
    assert eligible.count() == 1


def test_move_day_pricing_uses_the_changes_of_the_day(spark):
    """The same plan quoted as planned (request 1) and as on moving day (request 2) in one run."""
    import json

    # Made up for the test: the crew finds two more sofas, a bike, no mirror, and
    # no stairs at the pick-up, works three hours and does no packing.
    adjustment = dict(
        id=81, move_plan_id=1, pick_up_flights_of_stairs=0, special_handling_hours=D("3.00"),
        item_json=json.dumps([{"item_id": 101, "amount_changed": 2, "group_id": 1, "room_id": 1},
                              {"item_id": 103, "amount_changed": -1, "group_id": 1, "room_id": 1}]),
        custom_json=json.dumps([{"id": None, "name": "Bike", "cubic_feet": 10, "amount_changed": 1}]),
    )
    t = tables(spark, **worked_quote_rows(move_day_adjustments=[adjustment]))
    planned = matching.requests_for_all_plans(t.move_plans)
    on_the_day = matching.requests_for_all_plans(t.move_plans, move_day_price=True).withColumn(
        "request_id", F.lit(2).cast("bigint")
    )
    _, _, quotes = pricing.quote_movers(t, planned.unionByName(on_the_day))
    q = {r.request_id: r for r in quotes.collect()}
    assert q[1].moving_cost == D("588.50") and q[1].packing_cost == D("33.00")
    assert q[1].special_handling_cost == D("192.50")
    # 250 + 2 x 250 + 30 + 10 cubic feet; no stairs billed; three sofas at 25 each; x 1.10
    assert q[2].moving_cost == D("1386.00")
    # No crated item left; carpentry max(2, 3) h x 50, x 1.10
    assert q[2].special_handling_cost == D("165.00")
    assert q[2].packing_cost == D("0.00")
    assert q[2].minimum_volume_cost == D("0.00")


@pytest.mark.parametrize("only_count, moving", [(False, D("93.50")), (True, D("588.50"))])
def test_move_day_removal_takes_every_match_unless_told_otherwise(spark, only_count, moving):
    """One sofa added and one removed: the marketplace's rule removes both, the option one."""
    import json

    # Made up for the test.
    adjustment = dict(id=82, move_plan_id=1, item_json=json.dumps(
        [{"item_id": 101, "amount_changed": 1, "group_id": 1, "room_id": 1},
         {"item_id": 101, "amount_changed": -1, "group_id": 1, "room_id": 1}]))
    t = tables(spark, **worked_quote_rows(move_day_adjustments=[adjustment]))
    requests = matching.requests_for_all_plans(t.move_plans, move_day_price=True)
    _, _, quotes = pricing.quote_movers(t, requests, QuoteOptions(remove_only_changed_count=only_count))
    # Without sofas: (50 x 1.50 + 50 x 0.10 x 2 flights) x 1.10; with one: as planned.
    assert quotes.first().moving_cost == moving


def test_partner_sites_show_their_own_hidden_movers(spark):
    """Two partners and the marketplace ask by public id; only one partner lists the hidden mover."""
    rows = worked_quote_rows()
    plans, others = [], {"addresses": [], "plan_items": []}
    for i, partner in enumerate([7, 8, None], 1):
        plans.append(dict(rows["move_plans"][0], id=i, uuid=f"u-{i}", white_label_id=partner))
        for name, found in others.items():
            found += [dict(r, id=r["id"] + 100 * i, move_plan_id=i) for r in rows[name]]
    hidden = [dict(rows["movers"][0], is_hidden=True)]
    t = tables(spark, **dict(rows, jobs=[], movers=hidden, move_plans=plans, **others,
                             white_label_whitelists=[dict(white_label_id=7, mover_id=1), dict(white_label_id=8, mover_id=2)]))
    queue = matching.requests_for_all_plans(t.move_plans).drop("move_plan_id").withColumn(
        "plan_uuid", F.concat(F.lit("u-"), F.col("request_id"))
    ).withColumn("reschedule_date", F.lit(dt.date(2020, 6, 9)))
    asked = queue.unionByName(queue.limit(1).withColumn("plan_uuid", F.lit("unknown")))
    got = pricing.answer_requests(t, asked).collect()
    assert [(q.request_id, q.mover_id, q.move_date, q.packing) for q in got] == [(1, 1, dt.date(2020, 6, 9), True)]


def test_each_candidate_is_read_once_however_many_ledgers_are_listed(spark):
    _, _, _, quotes = _quote(spark, for_estimate=True)
    plan = pricing.realised_adjustments(quotes)._jdf.queryExecution().optimizedPlan().toString()
    candidates = [line for line in plan.splitlines() if "Relation" in line and "location_type" in line]
    assert len(candidates) == 1


def test_finished_terms_are_ranked_as_one_value(spark):
    _, _, _, quotes = _quote(spark)
    node = pricing.quote_table(quotes)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Window":
        node = node.children().apply(0)
    # Quotes have 47 columns; sorting them apart means writing each of them anew at every step.
    assert node.output().size() < 30
