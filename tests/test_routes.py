"""Missing road legs on routes worked out by hand; distances and keys are invented."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from haulbook.plans import coverage, pricing, routes
from tests.builders import tables, worked_quote_rows


def _legs(spark, **changes):
    t = tables(spark, **worked_quote_rows(route_distances=[], **{k: v for k, v in changes.items() if k != "known"}))
    found = routes.missing_route_legs(t.jobs, t.move_plans, t.addresses, t.price_charts, changes.get("known", t.route_distances))
    return {(r.key_a, r.key_b): r.jobs for r in found.collect()}


def test_a_local_route_passes_every_stop(spark):
    assert _legs(spark) == {("A", "W"): 1, ("A", "B"): 1, ("B", "W"): 1}


def test_stored_goods_return_to_the_depot(spark):
    plan = dict(worked_quote_rows()["move_plans"][0], storage_move_out_date=dt.date(2020, 7, 1))
    assert _legs(spark, move_plans=[plan]) == {("A", "W"): 1, ("B", "W"): 1}


def test_other_moves_are_billed_to_the_pick_up_only(spark):
    card = dict(worked_quote_rows()["price_charts"][0], drop_off_mileage=D("0.10"))
    assert _legs(spark, price_charts=[card]) == {("A", "W"): 1}


def test_a_stop_without_key_parts_its_neighbours(spark):
    rows = worked_quote_rows()
    stops = [dict(rows["addresses"][0], distance_cache_key=None), rows["addresses"][1]]
    assert _legs(spark, addresses=stops) == {("B", "W"): 1}


def test_known_legs_hold_both_ways_and_failed_ones_stay(spark):
    legs = [dict(from_key="B", to_key="A", miles=D("3.00")), dict(from_key="A", to_key="W", miles=None)]
    known = tables(spark, route_distances=legs).route_distances
    jobs = worked_quote_rows()["jobs"]
    assert _legs(spark, known=known, jobs=[jobs[0], dict(jobs[0], id=32)]) == {("A", "W"): 2, ("B", "W"): 2}


@pytest.mark.parametrize("lat, lon, miles", [(40.75, -73.95, 4.2), (None, -73.95, 1.7), (40.75, None, 1.7)])
def test_a_drop_off_without_position_leaves_the_pick_up_to_decide(spark, lat, lon, miles):
    rows = worked_quote_rows()
    t = tables(spark, **dict(rows, addresses=[rows["addresses"][0], dict(rows["addresses"][1], latitude=lat, longitude=lon)]))
    (pair,) = coverage.local_coverage(t.move_plans, t.addresses, t.price_charts).collect()
    assert pair.miles == pytest.approx(miles, abs=0.1)


def test_a_pair_of_keys_has_one_distance_found_without_sorting(spark):
    legs = [("A", "B", "3.00"), ("A", "B", "2.00"), ("B", "A", "1.00"), ("C", "D", "5.00"), ("C", "D", None), ("E", "F", "7.00")]
    known = tables(spark, route_distances=[dict(from_key=a, to_key=b, miles=m and D(m)) for a, b, m in legs]).route_distances
    roads = pricing.distance_lookup(known)
    assert {(r.a, r.b): r.road_miles for r in roads.collect()} == {
        ("A", "B"): D("2.00"), ("B", "A"): D("1.00"), ("C", "D"): None, ("D", "C"): None, ("E", "F"): D("7.00"), ("F", "E"): D("7.00"),
    }
    assert "Sort" not in roads._jdf.queryExecution().sparkPlan().toString()
