"""Route validation rules on built checks, and the partner extract's row shape."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from haulbook.plans import validation
from haulbook.plans.partners import partner_extract
from tests.builders import frame, tables, worked_quote_rows


def _check(spark, **stops):
    base = dict(check_id=1, price_chart_id=10, pu_state="NY", pu_latitude=40.70, pu_longitude=-74.00,
                do_state="NY", do_latitude=40.75, do_longitude=-73.95)
    base.update(stops)
    cols = ["check_id", "price_chart_id"] + [f"{p}_{f}" for p in validation.ROLE_PREFIXES
                                             for f in ("state", "latitude", "longitude")]
    schema = "check_id long, price_chart_id long, " + ", ".join(
        f"{c} {'string' if c.endswith('state') else 'double'}" for c in cols[2:]
    )
    return spark.createDataFrame([tuple(base.get(c) for c in cols)], schema)


def _errors(spark, chart_changes=None, strict=False, **stops):
    rows = worked_quote_rows()
    chart = dict(rows["price_charts"][0], **(chart_changes or {}))
    t = tables(spark, **dict(rows, price_charts=[chart]))
    return sorted(r.error for r in validation.validate_routes(t, _check(spark, **stops), strict).collect())


def test_valid_local_route_has_no_errors(spark):
    assert _errors(spark) == []


def test_every_failed_rule_is_reported(spark):
    errs = _errors(
        spark,
        chart_changes=dict(range=D("0.50"), extra_stop_enabled=False),
        epu_state="NY", epu_latitude=40.71, epu_longitude=-74.01,
    )
    assert errs == ["extra_pickup_unsupported", "pickup_out_of_range"]


def test_an_empty_authority_slot_silences_the_state_rule_unless_strict(spark):
    changes = dict(state_authority_1_state="NJ", state_authority_2_state=None)
    assert "state_not_authorised" not in _errors(spark, chart_changes=changes)
    assert "state_not_authorised" in _errors(spark, chart_changes=changes, strict=True)


def test_storage_and_drop_off_coverage(spark):
    no_local = dict(local_moves=False)
    errs = _errors(spark, chart_changes=no_local, do_state=None, do_latitude=None, do_longitude=None)
    assert "storage_unsupported" in errs
    assert "dropoff_unsupported" in _errors(spark, chart_changes=no_local)


def test_partner_extract_lists_each_stop_and_job_row(spark):
    rows = worked_quote_rows()
    plan = dict(rows["move_plans"][0], source="partner_api", source_budget=D("900.00"),
                contact_first_name="Ann", contact_last_name="T-1")
    extra_pu = dict(rows["addresses"][0], id=13)
    logs = [dict(id=51, move_plan_id=1, mover_id=1, created_at=dt.datetime(2020, 1, 6), last_estimate_price=D("950.00")),
            dict(id=52, move_plan_id=1, mover_id=2, created_at=dt.datetime(2020, 1, 6), last_estimate_price=D("990.00"))]
    t = tables(spark, **dict(rows, move_plans=[plan], addresses=rows["addresses"] + [extra_pu], estimate_logs=logs))
    out = partner_extract(t).collect()
    assert len(out) == 2 and len(out[0]) == 28
    r = out[0]
    assert (r.movers_quoted, r.lowest_price, r.booked_price) == (2, D("950.00"), D("950.00"))
    assert r.amount_above_budget == D("50.00") and r.weight == D("2100.00") and r.customer_name == "Ann T-1"
    assert r.days_notice == (dt.date(2020, 6, 2) - dt.date(2020, 1, 5)).days
    assert frame(spark, "move_plans", []).count() == 0
