"""The grid radius join returns exactly the pairs a test of every pair returns."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from haulbook.functions.geo import EARTH_RADIUS_MILES
from haulbook.plans.coverage import state_coverage
from tests.builders import tables, worked_quote_rows


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2
    ) ** 2
    return 2 * EARTH_RADIUS_MILES * math.asin(min(1.0, math.sqrt(h)))


def test_state_pairs_are_spread_over_all_tasks(spark):
    rows = worked_quote_rows()
    area = dict(id=1, price_chart_id=10, location_type="state", state_code="NJ", active=True, partially_active=False)
    plans = [dict(rows["move_plans"][0], id=i, uuid=f"u-{i}") for i in range(40)]
    stops = [dict(a, id=100 * i + a["id"], move_plan_id=i, state="NJ", latitude=a["latitude"] - 2) for i in range(40) for a in rows["addresses"]]
    t = tables(spark, move_plans=plans, addresses=stops, price_charts=rows["price_charts"], mover_locations=[area])
    pairs = state_coverage(t.move_plans, t.addresses, t.price_charts, t.mover_locations)
    sizes = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 40 and len(sizes) > 1
