"""Build small marketplace tables in memory from dicts; unset columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from haulbook.sources import schemas
from haulbook.sources.tables import Tables


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.schema(table)
    names = [f.name for f in schema.fields]
    for row in rows:
        unknown = set(row) - set(names)
        assert not unknown, f"{table}: unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, **rows) -> Tables:
    return Tables(spark, frames={name: frame(spark, name, r) for name, r in rows.items()})


D = Decimal


def worked_quote_rows(**changes) -> dict:
    """A local move in one state, booked in 2020, on a Tuesday morning (invented figures)."""
    plan = dict(
        id=1, uuid="u-1", user_id=5, created_at=dt.datetime(2020, 1, 5, 10, 0),
        move_date=dt.date(2020, 6, 2), move_time="9:00 AM", follow_up_packing_service_id=1,
        estimate_commission_rate=D("15.00"), shared_on_facebook=True, shared_on_twitter=False,
        extra_pick_up_enabled=False, extra_drop_off_enabled=False, warehouse_destination=False,
    )
    addresses = [
        dict(id=11, move_plan_id=1, created_at=dt.datetime(2020, 1, 5), role_in_plan="pick_up",
             street_address="1 First St", state="NY", zip="10001", latitude=40.70, longitude=-74.00,
             distance_cache_key="A", flights_of_stairs=2, certificate_of_insurance_required=True),
        dict(id=12, move_plan_id=1, created_at=dt.datetime(2020, 1, 5), role_in_plan="drop_off",
             street_address="2 Second St", state="NY", zip="10002", latitude=40.75, longitude=-73.95,
             distance_cache_key="B", flights_of_stairs=1, certificate_of_insurance_required=False),
    ]
    items = [
        dict(id=21, move_plan_id=1, inventory_item_id=101, item_name="sofa", cubic_feet=D("250.00"),
             is_user_generated=False, item_group_id=1),
        dict(id=22, move_plan_id=1, inventory_item_id=102, item_name="desk", cubic_feet=D("30.00"),
             is_user_generated=False, item_group_id=1, assembly_required=True),
        dict(id=23, move_plan_id=1, inventory_item_id=103, item_name="mirror", cubic_feet=D("20.00"),
             is_user_generated=False, item_group_id=1, crating_required=True),
    ]
    jobs = [
        dict(id=31, move_plan_id=1, price_chart_id=10, mover_id=1, coupon_id=7,
             created_at=dt.datetime(2020, 1, 10), mover_state="completed", user_state="booked"),
    ]
    movers = [dict(id=1, name="Acme Movers", marketplace_status="live", is_hidden=False,
                   local_consult_only=False, interstate_consult_only=False, base_state="NY",
                   created_at=dt.datetime(2015, 1, 1))]
    chart = dict(
        id=10, mover_id=1, created_at=dt.datetime(2019, 1, 1), latitude=40.72, longitude=-74.02,
        zip="10003", distance_cache_key="W", us_dot="123", state_authority_1_state="NY",
        range=D("50.00"), drop_off_mileage=D("30.00"), box_delivery_range=D("80000.00"),
        minimum_job_distance=D("0.00"), free_miles=D("20.00"), usa_interstate_moves=True,
        local_moves=True, extra_stop_enabled=True, cents_per_cubic_foot=150,
        cents_per_cubic_foot_per_flight_of_stairs=10, cents_per_truck=10000, cents_per_mile=200,
        cents_per_cubic_foot_of_crating=300, minimum_cents_per_item_crated=7500,
        minimum_carpentry_cost_per_hour_in_cents=5000, coi_charge_cents=2500, extra_stop_value=0,
        storage_fee=0, interstate_toll=D("0.00"), packing_flat_fee=D("30.00"),
        special_handling_hours=D("2.00"), minimum_local_cubic_feet=D("400.00"),
        packing=True, unpacking=True, box_delivery=True, piano=True, storage=True, crating=True,
        disassembly_assembly=True, wall_dismounting=True, storage_in_transit=True, warehousing=True,
    )
    calendar = [dict(id=41, price_chart_id=10, weekday=2, balancing_rate_primary=D("10.00"), capacity_primary=5)]
    rows = dict(
        move_plans=[plan],
        addresses=addresses,
        plan_items=items,
        jobs=jobs,
        movers=movers,
        price_charts=[chart],
        mover_locations=[],
        daily_adjustments=calendar,
        estimate_logs=[dict(id=51, move_plan_id=1, mover_id=1, created_at=dt.datetime(2020, 1, 6),
                            discount_amount=D("-20.00"), discount_request_rejected=False)],
        route_distances=[dict(from_key="W", to_key="A", miles=D("8.00")),
                         dict(from_key="A", to_key="B", miles=D("12.00")),
                         dict(from_key="B", to_key="W", miles=D("15.00"))],
        mover_specials=[dict(id=61, price_chart_id=10, active=True, percentage=True, short_haul=True,
                             long_haul=False, discount_percentage=5)],
        coupons=[dict(id=7, active=True, percentage=True, discount_percentage=D("10.00"))],
        item_handling_charges=[dict(id=71, price_chart_id=10, inventory_item_id=101, cost=D("25.00"))],
    )
    for key, value in changes.items():
        rows[key] = value
    return rows
