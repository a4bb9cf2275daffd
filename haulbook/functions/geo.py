"""Great-circle distance as a Spark column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.settings import EARTH_RADIUS_M, METRES_PER_MILE

EARTH_RADIUS_MILES = EARTH_RADIUS_M / METRES_PER_MILE
# Degrees of latitude per mile on the same sphere.
DEGREES_PER_MILE = 180.0 / (math.pi * EARTH_RADIUS_MILES)


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles; NULL when any coordinate is NULL.

    The ``asin`` argument is clamped to 1 with ``when`` rather than ``least``,
    because ``least`` skips NULL and would turn a missing point into half the
    globe.
    """
    rlat1, rlat2 = F.radians(lat1), F.radians(lat2)
    dlat = rlat2 - rlat1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(h)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * EARTH_RADIUS_MILES) * F.asin(clamped)
