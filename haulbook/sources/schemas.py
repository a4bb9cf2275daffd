"""Declared schemas of the marketplace tables, as Spark DDL.

Keys are ``bigint``; money is ``decimal(12,2)`` dollars, quantities
``decimal(10,2)``, percentages ``decimal(6,2)``; columns with ``cents`` in the
name are integer cents.  Timestamps carry no zone.  Reading with these
schemas keeps every job's types fixed whatever the files hold, and gives
NULL for a column a file lacks.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PLAN_COLUMNS = (
    "id BIGINT, uuid STRING, user_id BIGINT, white_label_id BIGINT, frozen_price_chart_id BIGINT, "
    "initial_packing_service_id BIGINT, follow_up_packing_service_id BIGINT, created_at TIMESTAMP_NTZ, "
    "move_date DATE, storage_move_out_date DATE, box_delivery_date DATE, move_time STRING, "
    "source STRING, lead_state STRING, contact_first_name STRING, contact_last_name STRING, "
    "partner_token STRING, partner_order_id STRING, estimate_commission_rate DECIMAL(6,2), "
    "source_budget DECIMAL(12,2), distance_in_miles DECIMAL(10,2), warehouse_destination BOOLEAN, "
    "extra_pick_up_enabled BOOLEAN, extra_drop_off_enabled BOOLEAN, shared_on_twitter BOOLEAN, "
    "shared_on_facebook BOOLEAN, read_only_plan BOOLEAN"
)

DDL = {
    "move_plans": PLAN_COLUMNS,
    "addresses": (
        "id BIGINT, move_plan_id BIGINT, created_at TIMESTAMP_NTZ, role_in_plan STRING, "
        "street_address STRING, city STRING, state STRING, zip STRING, country STRING, "
        "distance_cache_key STRING, latitude DOUBLE, longitude DOUBLE, "
        "certificate_of_insurance_required BOOLEAN, flights_of_stairs INT"
    ),
    "plan_items": (
        "id BIGINT, move_plan_id BIGINT, inventory_item_id BIGINT, item_name STRING, "
        "cubic_feet DECIMAL(10,2), is_user_generated BOOLEAN, requires_piano_services BOOLEAN, "
        "item_group_id BIGINT, assembly_required BOOLEAN, wall_removal_required BOOLEAN, "
        "crating_required BOOLEAN, is_user_selected BOOLEAN"
    ),
    "jobs": (
        "id BIGINT, move_plan_id BIGINT, price_chart_id BIGINT, mover_id BIGINT, coupon_id BIGINT, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, mover_state STRING, user_state STRING, "
        "mda_special_handling_hours DECIMAL(10,2)"
    ),
    "estimates": (
        "id BIGINT, move_plan_id BIGINT, mover_id BIGINT, total DECIMAL(12,2), created_at TIMESTAMP_NTZ"
    ),
    "estimate_logs": (
        "id BIGINT, move_plan_id BIGINT, mover_id BIGINT, created_at TIMESTAMP_NTZ, "
        "last_estimate_price DECIMAL(12,2), discount_amount DECIMAL(12,2), estimate_active BOOLEAN, "
        "discount_requested BOOLEAN, discount_request_rejected BOOLEAN"
    ),
    "payment_entries": (
        "id BIGINT, chargeable_id BIGINT, chargeable_type STRING, kind STRING, payment_id BIGINT, "
        "amount DECIMAL(12,2), created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "leads": (
        "id BIGINT, move_plan_id BIGINT, mover_id BIGINT, created_at TIMESTAMP_NTZ, lead_type STRING"
    ),
    "movers": (
        "id BIGINT, name STRING, trade_name STRING, marketplace_status STRING, is_hidden BOOLEAN, "
        "local_consult_only BOOLEAN, interstate_consult_only BOOLEAN, base_state STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "price_charts": (
        "id BIGINT, mover_id BIGINT, created_at TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE, "
        "zip STRING, distance_cache_key STRING, us_dot STRING, state_authority_1_state STRING, "
        "state_authority_2_state STRING, state_authority_3_state STRING, state_authority_4_state STRING, "
        "range DECIMAL(10,2), drop_off_mileage DECIMAL(10,2), box_delivery_range DECIMAL(10,2), "
        "minimum_job_distance DECIMAL(10,2), free_miles DECIMAL(10,2), max_cubic_feet DECIMAL(10,2), "
        "usa_interstate_moves BOOLEAN, local_moves BOOLEAN, extra_stop_enabled BOOLEAN, "
        "cents_per_cubic_foot INT, cents_per_cubic_foot_per_flight_of_stairs INT, cents_per_truck INT, "
        "cents_per_mile INT, cents_per_cubic_foot_of_crating INT, minimum_cents_per_item_crated INT, "
        "minimum_carpentry_cost_per_hour_in_cents INT, coi_charge_cents INT, extra_stop_value INT, "
        "storage_fee INT, interstate_toll DECIMAL(12,2), packing_flat_fee DECIMAL(12,2), "
        "special_handling_hours DECIMAL(10,2), minimum_local_cubic_feet DECIMAL(10,2), "
        "minimum_long_distance_cubic_feet DECIMAL(10,2), box_delivery_fee_monday DECIMAL(12,2), "
        "box_delivery_fee_tuesday DECIMAL(12,2), box_delivery_fee_wednesday DECIMAL(12,2), "
        "box_delivery_fee_thursday DECIMAL(12,2), box_delivery_fee_friday DECIMAL(12,2), "
        "box_delivery_fee_saturday DECIMAL(12,2), box_delivery_fee_sunday DECIMAL(12,2), "
        "packing BOOLEAN, unpacking BOOLEAN, box_delivery BOOLEAN, piano BOOLEAN, storage BOOLEAN, "
        "crating BOOLEAN, disassembly_assembly BOOLEAN, wall_dismounting BOOLEAN, "
        "storage_in_transit BOOLEAN, warehousing BOOLEAN"
    ),
    "mover_locations": (
        "id BIGINT, price_chart_id BIGINT, location_type STRING, state_code STRING, active BOOLEAN, "
        "partially_active BOOLEAN, dedicated BOOLEAN, cents_per_cubic_foot INT, "
        "minimum_delivery_days INT, maximum_delivery_days INT, extra_fee DECIMAL(12,2), "
        "range DECIMAL(10,2), latitude DOUBLE, longitude DOUBLE"
    ),
    "daily_adjustments": (
        "id BIGINT, price_chart_id BIGINT, day DATE, weekday INT, balancing_rate_primary DECIMAL(6,2), "
        "balancing_rate_secondary DECIMAL(6,2), capacity_primary INT, capacity_secondary INT"
    ),
    # Optional pricing inputs.  Jobs treat a missing table as empty.
    "route_distances": "id BIGINT, from_key STRING, to_key STRING, miles DECIMAL(10,2)",
    "volume_tiers": (
        "id BIGINT, price_chart_id BIGINT, kind STRING, cubic_foot_min INT, cubic_foot_max INT, "
        "discount_percentage DECIMAL(6,2)"
    ),
    "mover_specials": (
        "id BIGINT, price_chart_id BIGINT, active BOOLEAN, percentage BOOLEAN, short_haul BOOLEAN, "
        "long_haul BOOLEAN, discount_percentage INT, discount_cents INT"
    ),
    "coupons": (
        "id BIGINT, active BOOLEAN, percentage BOOLEAN, discount_percentage DECIMAL(6,2), discount_cents INT"
    ),
    "admin_adjustments": (
        "id BIGINT, move_plan_id BIGINT, mover_id BIGINT, created_at TIMESTAMP_NTZ, applies_to STRING, "
        "amount_in_cents BIGINT, percentage DECIMAL(6,2), is_applied_before_discounts BOOLEAN"
    ),
    "item_handling_charges": "id BIGINT, price_chart_id BIGINT, inventory_item_id BIGINT, cost DECIMAL(12,2)",
    "plan_boxes": (
        "id BIGINT, move_plan_id BIGINT, box_type_id BIGINT, cubic_feet DECIMAL(10,2), is_purchase BOOLEAN, quantity INT"
    ),
    "card_charges": (
        "id BIGINT, price_chart_id BIGINT, inventory_item_id BIGINT, box_type_id BIGINT, cents_for_cardboard INT, "
        "cents_for_packing INT, cents_for_unpacking INT, handling_cost DECIMAL(12,2)"
    ),
    # Optional move-day inputs.  The three JSON columns hold lists of changes
    # (see haulbook.plans.moveday for their fields).
    "move_day_adjustments": (
        "id BIGINT, move_plan_id BIGINT, created_at TIMESTAMP_NTZ, packing_service_id BIGINT, "
        "special_handling_hours DECIMAL(10,2), pick_up_flights_of_stairs INT, "
        "extra_pick_up_flights_of_stairs INT, drop_off_flights_of_stairs INT, "
        "extra_drop_off_flights_of_stairs INT, item_json STRING, box_json STRING, custom_json STRING"
    ),
    "inventory_items": "id BIGINT, name STRING, cubic_feet DECIMAL(10,2), is_user_generated BOOLEAN",
    "box_types": "id BIGINT, name STRING, cubic_feet DECIMAL(10,2)",
    "box_inventories": "id BIGINT, move_plan_id BIGINT, box_type_id BIGINT, quantity INT",
    # Optional: hidden movers that a partner site shows.
    "white_label_whitelists": "white_label_id BIGINT, mover_id BIGINT",
    # Optional account table: one row per user with the service they signed up through.
    "users": "id BIGINT, created_at TIMESTAMP_NTZ, provider STRING",
}

TABLES = tuple(DDL)


_SIMPLE_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}
_DECIMAL = re.compile(r"DECIMAL\((\d+),(\d+)\)")


def _data_type(text: str) -> DataType:
    found = _DECIMAL.fullmatch(text)
    if found:
        return DecimalType(int(found.group(1)), int(found.group(2)))
    return _SIMPLE_TYPES[text]


def _fields(ddl: str) -> list[tuple[str, str]]:
    # Columns are separated by ", "; decimal types carry their comma without a space.
    return [tuple(part.split(" ", 1)) for part in ddl.split(", ")]


def schema(name: str) -> StructType:
    """The declared StructType of a table (built without a running Spark context)."""
    return StructType([StructField(c, _data_type(t), True) for c, t in _fields(DDL[name])])


def columns(name: str) -> list[str]:
    """Column names of a table in declared order."""
    return [c for c, _ in _fields(DDL[name])]
