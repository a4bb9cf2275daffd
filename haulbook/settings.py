"""Constants of the marketplace's pricing and matching rules, and optional corrections.

The values below must stay as they are for results to agree with the
marketplace's own reports.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Great-circle distances: sphere radius in metres and metres per statute mile.
EARTH_RADIUS_M = 6378168.0
METRES_PER_MILE = 1609.34
# Box-delivery range is stored in metres and compared in miles with this factor.
MILES_PER_METRE = 0.000621371

# Plans booked after this date are billed one flight of stairs fewer.
STAIRS_CUTOFF = _dt.date(2019, 5, 15)

# Pick-up states where a minimum job distance applies.
MINIMUM_DISTANCE_STATES = ("IL", "PA")

# Address roles of a plan, in route order, and the column prefix each gets.
ROLES = (
    ("pick_up", "pu"),
    ("extra_pick_up", "epu"),
    ("drop_off", "do"),
    ("extra_drop_off", "edo"),
)

# Lead click types counted by the click reports.
CLICK_TYPES = (("email", "email_click"), ("phone", "phone_click"), ("website", "url_click"))

# Quote-count buckets of the supply report: (suffix, lowest count, highest count).
SUPPLY_BUCKETS = (
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_12", 10, 12),
    ("13_15", 13, 15),
    ("over_15", 16, None),
)

# Ordinal names used by the repeat-customer report, for n = 1 to 7.
ORDINALS = ("first", "second", "third", "fourth", "fifth", "sixth", "seventh")

# Flat social-sharing discount in dollars, per share flag.
SOCIAL_DISCOUNT = "5.00"

# Lower bound, in miles, of the extra drop-off reach of state coverage.
STATE_EXTRA_DROP_OFF_FLOOR = 50


@dataclass(frozen=True)
class QuoteOptions:
    """Corrections to behaviours of the marketplace's pricing that look unintended.

    Every option defaults to the marketplace's own behaviour.
    """

    # Tuesday box delivery is charged Thursday's fee unless this is set.
    tuesday_box_fee_fix: bool = False
    # A negative move-day change removes every matching item unless this is set,
    # in which case only that many items are removed, highest id first.
    remove_only_changed_count: bool = False
    # The cut-off date after which one flight of stairs is not billed.
    stairs_cutoff: _dt.date = STAIRS_CUTOFF
