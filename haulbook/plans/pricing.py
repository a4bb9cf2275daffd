"""Pricing: itemised quotes for every eligible (request, mover) pair.

Costs are exact decimals in dollars (cent columns x 0.01), rounded to 2
places only where the marketplace rounds.  ``r`` is the calendar multiplier
of the requested slot; a missing calendar rate leaves the total NULL, so such
quotes rank after priced ones.

Quotes are far more than requests and rate cards.  All that belongs to a
request (items, boxes, known roads, adjustments, discounts asked for) is one
row per request, and all that belongs to a card (rates, charges, volume
bands) one broadcast row per card.  A quote meets both once, so it is
shuffled once, and everything else is computed on its row.  The ordered
admin-adjustment ledger is folded per quote with ``aggregate``.  Adjustments and revenue
shares apply only to an estimate with exactly one quote.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.functions.money import dollars_from_cents
from haulbook.functions.states import is_true
from haulbook.operators.bands import band_total, card_bands
from haulbook.operators.ledger import fold_ledger, ledger_entries
from haulbook.operators.calendar import calendar_terms
from haulbook.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_dimension, broadcast_if_small
from haulbook.plans import matching, moveday
from haulbook.plans.charges import PACK, UNPACK
from haulbook.plans.ratecards import multiplier_of, slot_rate
from haulbook.plans.funnels import distinct_logs
from haulbook.settings import ROLES, SOCIAL_DISCOUNT, QuoteOptions
from haulbook.sources.tables import Tables


def _zero() -> Column:
    return F.lit(Decimal("0.00"))


def _d(value: str) -> Column:
    return F.lit(Decimal(value))


# What a card states in cents; quotes take it in dollars.
CARD_CENTS = (
    "cents_per_cubic_foot", "cents_per_cubic_foot_per_flight_of_stairs", "cents_per_truck", "cents_per_mile",
    "cents_per_cubic_foot_of_crating", "minimum_cents_per_item_crated", "minimum_carpentry_cost_per_hour_in_cents",
    "coi_charge_cents", "extra_stop_value", "storage_fee",
)


def _dollars(cents: Column) -> Column:
    """A whole number of cents in dollars, as a decimal short enough to be computed with as a plain number."""
    return dollars_from_cents(cents).cast("decimal(12,2)")


def _cents(col: str) -> Column:
    return F.col(f"_dollars_{col}")


def _money(col: Column) -> Column:
    return F.round(col, 2).cast("decimal(20,2)")


# ------------------------------------------------------------ route miles
STOP_PAIRS = (("pu", "epu"), ("pu", "do"), ("epu", "do"), ("do", "edo"))


def distance_lookup(distances: DataFrame) -> DataFrame:
    """Road miles per ordered key pair: the pair as stored, else the reverse."""
    given = distances.select(
        F.col("from_key").alias("a"), F.col("to_key").alias("b"), "miles", F.lit(0).alias("pref")
    )
    reverse = distances.select(
        F.col("to_key").alias("a"), F.col("from_key").alias("b"), "miles", F.lit(1).alias("pref")
    )
    # Several entries for a pair: the shortest, or unknown if one of them is.
    of = lambda pref: F.when(
        F.count_if((F.col("pref") == pref) & F.col("miles").isNull()) == 0, F.min(F.when(F.col("pref") == pref, F.col("miles")))
    )
    road = F.when(F.count_if(F.col("pref") == 0) > 0, of(0)).otherwise(of(1))
    return given.unionByName(reverse).groupBy("a", "b").agg(road.alias("road_miles"))


def known_roads(t: Tables, ctx: DataFrame) -> DataFrame:
    """Per request (``context_id``), the known miles of every leg its quotes may bill.

    Columns like `pu_epu` hold the miles between two of its own stops; maps like
    `pu_depots` the miles from a stop to each depot, and `depots_pu` those back.
    A map has no more entries than there are depots.
    """
    roads = distance_lookup(t.route_distances)
    depots = broadcast_dimension(t.price_charts.select(F.col("distance_cache_key").alias("depot")).distinct(), t, "price_charts")
    miles_to = lambda end: F.map_from_entries(F.collect_list(F.struct(end, "road_miles"))).alias("miles")
    out = roads.join(depots, F.col("b") == F.col("depot"), "left_semi").groupBy(F.col("a").alias("key")).agg(miles_to("b"))
    back = roads.join(depots, F.col("a") == F.col("depot"), "left_semi").groupBy(F.col("b").alias("key")).agg(miles_to("a"))
    near = out.withColumn("way", F.lit("out")).unionByName(back.withColumn("way", F.lit("back")))
    stops = [p for _, p in ROLES]
    key = lambda p: F.col(f"{p}.distance_cache_key")
    ends = ctx.select("context_id", F.inline(F.array(*[F.struct(F.lit(p).alias("stop"), key(p).alias("key")) for p in stops])))
    of = lambda p, way: F.first(F.when((F.col("stop") == p) & (F.col("way") == way), F.col("miles")), ignorenulls=True)
    to_depots = ends.join(near, "key").groupBy("context_id").agg(
        *[of(p, "out").alias(f"{p}_depots") for p in stops], *[of(p, "back").alias(f"depots_{p}") for p in ("pu", "do")]
    )
    pairs = ctx.select("context_id", F.inline(F.array(*[
        F.struct(F.lit(f"{p}_{q}").alias("leg"), key(p).alias("a"), key(q).alias("b")) for p, q in STOP_PAIRS
    ])))
    legs = [f"{p}_{q}" for p, q in STOP_PAIRS]
    between = pairs.join(roads, ["a", "b"]).groupBy("context_id").agg(
        *[F.max(F.when(F.col("leg") == leg, F.col("road_miles"))).alias(leg) for leg in legs]
    )
    return to_depots.join(between, "context_id", "full")


def route_miles(c: DataFrame) -> DataFrame:
    """Add each quote's billable miles, max(0, known legs - free miles), and a flag for unknown legs.

    Local moves run depot, pick-up, [extra pick-up], drop-off, [extra
    drop-off], depot; with storage in transit the goods go back to the depot
    between pick-up and drop-off and free miles are taken twice.  Other moves
    bill depot, pick-up, [extra pick-up], depot.  A stop is present when its
    state is known.  Non-local moves with an extra drop-off also look up the
    drop-off to extra drop-off miles, billed separately.
    """
    ways = [*[f"{p}_depots" for _, p in ROLES], "depots_pu", "depots_do"]
    c = c.withColumns({f"_{w}": F.try_element_at(w, F.col("distance_cache_key")) for w in ways}).drop(*ways)
    has_epu, has_edo = F.col("epu.state").isNotNull(), F.col("edo.state").isNotNull()
    local = F.col("location_type") == "local"
    has_do = F.col("do.state").isNotNull()
    sit = F.col("sit_date").isNotNull()

    def on_route(of) -> tuple[Column, Column, Column]:
        """What `of` makes of the legs driven: the first one, those up to the last pick-up or depot, and those after it."""
        to_depot = lambda alone: F.when(has_epu, of("pu_epu", "_epu_depots")).otherwise(of(alone))
        before = (
            F.when(local & has_do & ~sit, F.when(has_epu, of("pu_epu", "epu_do")).otherwise(of("pu_do")))
            .when(local & has_do & sit, to_depot("_pu_depots"))
            .otherwise(to_depot("_depots_pu"))
        )
        after = F.when(local & has_do & ~sit, F.when(has_edo, of("do_edo", "_edo_depots")).otherwise(of("_do_depots"))).when(
            local & has_do & sit,
            F.when(has_edo, of("_depots_do", "do_edo", "_edo_depots")).otherwise(of("_do_depots", "_do_depots")),
        ).otherwise(of())
        return of("_pu_depots"), before, after

    def miles(*legs: str) -> Column:
        known = [F.coalesce(F.col(leg).cast("decimal(10,2)"), _zero()) for leg in legs]
        return sum(known[1:], known[0]).cast("decimal(20,2)") if known else _zero().cast("decimal(20,2)")

    def unknown(*legs: str) -> Column:
        return F.greatest(F.lit(False), F.lit(False), *[F.col(leg).isNull() for leg in legs])

    first, before, after = on_route(miles)
    known = (first + before + after).cast("decimal(20,2)")
    gaps = on_route(unknown)
    free = F.col("free_miles") * F.when(local & has_do & sit, F.lit(2)).otherwise(F.lit(1))
    total = known - F.coalesce(free, _zero())
    return c.withColumns({
        "route_miles": F.greatest(total, _zero()).cast("decimal(20,2)"),
        "recache_and_rerun": gaps[0] | gaps[1] | gaps[2] | F.col("free_miles").isNull(),
        "extra_drop_off_miles": F.when(~local & has_edo, F.col("do_edo")),
    }).drop(*[f"_{w}" for w in ways])


# ------------------------------------------------------------ card inputs
ITEM_KEYS = ["move_plan_id", "move_day_items"]


def priced_items(t: Tables, adjustments: DataFrame | None, options: QuoteOptions = QuoteOptions()) -> DataFrame:
    """The items quotes are priced on, keyed by plan and ``move_day_items``.

    Every plan's items as planned (``move_day_items`` false), plus, for plans
    some request prices as on moving day, the items after the day's changes.
    """
    plain = t.plan_items.withColumn("move_day_items", F.lit(False))
    if adjustments is None:
        return plain
    changed = moveday.adjusted_items(t, adjustments, not options.remove_only_changed_count)
    return plain.unionByName(changed.withColumn("move_day_items", F.lit(True)), allowMissingColumns=True)


def priced_boxes(t: Tables, adjustments: DataFrame | None) -> DataFrame:
    """The boxes that move with each plan, keyed like :func:`priced_items`."""
    plain = moveday.moved_boxes(t).withColumn("move_day_items", F.lit(False))
    if adjustments is None:
        return plain
    return plain.unionByName(moveday.adjusted_boxes(t, adjustments).withColumn("move_day_items", F.lit(True)))


def _listed(things: DataFrame, kind: str, name: str, keys=ITEM_KEYS) -> DataFrame:
    """Per key, the array `name` of (kind, quantity), one entry for each kind of thing."""
    amounts = things.filter(F.col(kind).isNotNull()).groupBy(*keys, F.col(kind).alias("kind")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity")
    )
    return amounts.groupBy(*keys).agg(F.collect_list(F.struct("kind", "quantity")).alias(name))


def plan_load(t: Tables, adjustments: DataFrame | None, options: QuoteOptions) -> DataFrame:
    """What each plan's quotes are charged for, one row per plan and ``move_day_items``.

    Arrays `items` and `boxes` (moved) of (kind, quantity), and `crated`, the
    cubic feet of every item that needs a crate.
    """
    items = priced_items(t, adjustments, options)
    crated = items.filter(is_true(F.col("crating_required"))).groupBy(*ITEM_KEYS).agg(
        F.collect_list(F.coalesce("cubic_feet", F.lit(Decimal(0)))).alias("crated")
    )
    load = _listed(items.withColumn("quantity", F.lit(1)), "inventory_item_id", "items").join(crated, ITEM_KEYS, "full")
    if not (t.has("plan_boxes") or t.has("box_inventories")):
        return load.withColumn("boxes", F.lit(None).cast("array<struct<kind:bigint,quantity:bigint>>"))
    return load.join(_listed(priced_boxes(t, adjustments), "box_type_id", "boxes"), ITEM_KEYS, "full")


def card_prices(t: Tables) -> DataFrame:
    """Per rate card, maps from item and from box type to what the card charges for one of them.

    Rows that charge for the same thing add up.  The maps hold catalogue
    entries, so they are short.
    """
    if t.has("card_charges"):
        charges = t.card_charges
    else:
        charges = t.item_handling_charges.withColumnRenamed("cost", "handling_cost").withColumns(
            {"box_type_id": F.lit(None).cast("bigint")}
            | {f"cents_for_{x}": F.lit(None).cast("int") for x in ("packing", "unpacking", "cardboard")}
        )
    summed = charges.groupBy("price_chart_id", "inventory_item_id", "box_type_id").agg(
        F.sum("handling_cost").cast("decimal(20,2)").alias("handling"),
        *[F.sum(dollars_from_cents(F.col(f"cents_for_{x}"))).cast("decimal(20,2)").alias(x) for x in ("packing", "unpacking", "cardboard")],
    )
    rates = F.struct("handling", "packing", "unpacking", "cardboard")
    entries = lambda kind: F.map_from_entries(
        F.collect_list(F.when(F.col(kind).isNotNull(), F.struct(F.col(kind).alias("key"), rates.alias("value"))))
    )
    return summed.groupBy("price_chart_id").agg(
        entries("inventory_item_id").alias("item_prices"), entries("box_type_id").alias("box_prices")
    )


def _summed(amounts: Column) -> Column:
    """The sum of an array of amounts; NULL ones are ignored, and without any other it is NULL."""
    add = lambda total, x: F.when(x.isNull(), total).otherwise((F.coalesce(total, _zero()) + x).cast("decimal(20,2)"))
    return F.aggregate(amounts, F.lit(None).cast("decimal(20,2)"), add)


def charged_for(things: str, prices: str, rate: str) -> Column:
    """The sum of quantity x rate over an array of things, by a card's map of prices."""
    return _summed(F.transform(things, lambda x: (
        x["quantity"].cast("decimal(12,0)") * F.try_element_at(prices, x["kind"])[rate]
    ).cast("decimal(20,2)")))


def priced_requests(t: Tables, ctx: DataFrame, adjustments: DataFrame | None, options: QuoteOptions) -> DataFrame:
    """One row per request (``context_id``) with all that its quotes are priced on."""
    facts = ctx.drop("request_id", "move_date").join(plan_load(t, adjustments, options), ITEM_KEYS, "left")
    if t.has("plan_boxes"):
        bought = t.plan_boxes.filter(is_true(F.col("is_purchase")) & (F.col("quantity") > 0))
        facts = facts.join(_listed(bought, "box_type_id", "bought", ["move_plan_id"]), "move_plan_id", "left")
    else:
        facts = facts.withColumn("bought", F.lit(None).cast("array<struct<kind:bigint,quantity:bigint>>"))
    if t.has("admin_adjustments"):
        facts = facts.join(_ledgers(t.admin_adjustments), "move_plan_id", "left")
    else:
        empty = F.lit(None).cast(
            "array<struct<created_at:timestamp_ntz,id:bigint,percentage:decimal(6,2),amount_in_cents:bigint>>"
        )
        facts = facts.withColumns({"_before": empty, "_both": empty, "_mover": empty, "_platform": empty})
    asked = requested_discounts(t.estimate_logs).filter("mover_id IS NOT NULL").groupBy("move_plan_id").agg(
        F.map_from_entries(F.collect_list(F.struct("mover_id", "_requested"))).alias("_asked")
    )
    return facts.join(asked, "move_plan_id", "left").join(known_roads(t, ctx), "context_id", "left")


def priced_cards(t: Tables) -> DataFrame:
    """One row per rate card with its terms, rates, charges and volume bands."""
    cards = matching.card_terms(t).join(card_prices(t), "price_chart_id", "left")
    # Converted once per card, not once per quote.
    cards = cards.withColumns({f"_dollars_{c}": _dollars(F.col(c)) for c in CARD_CENTS})
    # An absent table contributes nothing, so its join is skipped.
    if t.has("volume_tiers"):
        for kind in ("long_distance", "local"):
            bands = card_bands(t.volume_tiers.filter(F.col("kind") == kind)).withColumnRenamed("bands", f"_{kind}_bands")
            cards = cards.join(bands, "price_chart_id", "left")
    return cards


def with_charges(c: DataFrame) -> DataFrame:
    """Add what each quote's card charges for the plan's items and boxes.

    Adds crating_cost, item_handling, box_handling, packed and unpacked (boxes
    that move with the plan) and cardboard (boxes bought for it), all NULL when
    the card charges for none of them or the request has no use for the service.
    A plan's things and a card's prices meet on the quote's row; nothing is
    repeated per item.
    """
    # Eligibility used the plan's follow-up service; move-day pricing charges the day's.
    # The follow-up service decides over the initial one whether boxes are packed.
    f, i = F.col("priced_follow_up_service"), F.col("initial_service")
    packs = is_true((f == PACK) | ((i == PACK) & (f != UNPACK)))
    unpacks = is_true((f == UNPACK) | (i == UNPACK))
    crate = lambda cf: F.greatest(cf * _cents("cents_per_cubic_foot_of_crating"), _cents("minimum_cents_per_item_crated"))
    return c.withColumns({
        "crating_cost": F.when(F.col("num_crating") > 0, _summed(F.transform("crated", lambda cf: crate(cf).cast("decimal(20,2)")))),
        "item_handling": charged_for("items", "item_prices", "handling"),
        "box_handling": charged_for("boxes", "box_prices", "handling"),
        "packed": F.when(packs, charged_for("boxes", "box_prices", "packing")),
        "unpacked": F.when(unpacks, charged_for("boxes", "box_prices", "unpacking")),
        "cardboard": F.when(F.col("box_date").isNotNull(), charged_for("bought", "box_prices", "cardboard")),
    }).drop("items", "boxes", "crated", "bought", "item_prices", "box_prices")


def delivery_fee(options: QuoteOptions) -> Column:
    """The card's fee for delivering boxes on the weekday of the box date; Tuesdays cost Thursday's."""
    days = ["sunday", "monday", "tuesday" if options.tuesday_box_fee_fix else "thursday", "wednesday", "thursday", "friday", "saturday"]
    return F.coalesce(F.element_at(F.array(*[F.col(f"box_delivery_fee_{d}") for d in days]), F.dayofweek("box_date")), _zero())


def _specials(c: DataFrame, specials: DataFrame) -> DataFrame:
    active = specials.filter(F.col("active") == F.lit(True))
    body = F.struct("id", "percentage", "discount_percentage", "discount_cents")
    per_chart = active.groupBy("price_chart_id").agg(
        F.min(F.when(F.col("short_haul") == F.lit(True), body)).alias("_short"),
        F.min(F.when(F.col("long_haul") == F.lit(True), body)).alias("_long"),
        F.min(
            F.when((F.col("short_haul") == F.lit(True)) & (F.col("percentage") == F.lit(True)), body)
        ).alias("_short_pct"),
        F.min(
            F.when((F.col("long_haul") == F.lit(True)) & (F.col("percentage") == F.lit(True)), body)
        ).alias("_long_pct"),
    )
    return broadcast_if_small(per_chart)


def requested_discounts(logs: DataFrame) -> DataFrame:
    asked = distinct_logs(logs).filter(
        (F.col("discount_request_rejected") == F.lit(False)) & (F.col("discount_amount") < 0)
    )
    return asked.groupBy("move_plan_id", "mover_id").agg(
        F.max_by("discount_amount", "id").alias("_requested")
    )


def _ledgers(adjustments: DataFrame) -> DataFrame:
    entry = ledger_entries(F.col("created_at"), F.col("id"), F.col("percentage"), F.col("amount_in_cents"))
    before = is_true(F.col("is_applied_before_discounts"))
    after = F.col("is_applied_before_discounts") == F.lit(False)
    applies = F.col("applies_to")
    return adjustments.groupBy("move_plan_id").agg(
        F.collect_list(F.when(before, entry)).alias("_before"),
        F.collect_list(F.when(after & (applies == "both"), entry)).alias("_both"),
        F.collect_list(F.when(after & (applies == "mover_fee"), entry)).alias("_mover"),
        F.collect_list(F.when(after & (applies == "platform_fee"), entry)).alias("_platform"),
    )


# ------------------------------------------------------------------ quote
# What matching finds out about a request and a card together; the rest is looked up again for the eligible ones.
MATCH_TERMS = [
    "mover_location_id", "location_cents_per_cubic_foot", "minimum_delivery_days", "maximum_delivery_days", "dedicated", "extra_fee",
    "location_range", "partially_active", "location_distance", "distance_to_pu", "balancing_rate_primary", "balancing_rate_secondary",
    "net_am", "net_pm", "sit_avail",
]
MATCH_COLUMNS = [
    "context_id", "request_id", "price_chart_id", "move_date", "location_type", "location_latitude", "location_longitude", *MATCH_TERMS,
]
ONE_REQUEST = ["context_id", "request_id"]


def price_quotes(
    t: Tables, eligible: DataFrame, ctx: DataFrame, adjustments: DataFrame | None, options: QuoteOptions = QuoteOptions()
) -> DataFrame:
    """Itemised quote per eligible candidate, with discounts, adjustments, shares and rank.

    `ctx` holds the requests, told apart by ``context_id``, and `adjustments` the
    move-day changes of those priced as on moving day.
    """
    # Only these columns are written, so matching carries no others along for the candidates that fail.
    found = matching.materialize(eligible.select(*MATCH_COLUMNS), "quote_candidates", key="context_id").repartition("context_id")
    found = found.withColumn("_quotes", F.count(F.lit(1)).over(Window.partitionBy(*ONE_REQUEST)))
    c = found.join(priced_requests(t, ctx, adjustments, options), "context_id")
    charges = "card_charges" if t.has("card_charges") else "item_handling_charges"
    c = c.join(broadcast_dimension(priced_cards(t), t, "price_charts", charges), "price_chart_id")
    c = with_charges(route_miles(c))
    small = t.rows("daily_adjustments") <= DEFAULT_BROADCAST_ROWS
    c = calendar_terms(c, t.daily_adjustments, "price_chart_id", "box_date", prefix="_box_", broadcast=small)
    for kind, name in (("long_distance", "long_tier_total"), ("local", "local_tier_total")):
        total = band_total(F.col("volume"), F.col(f"_{kind}_bands")) if t.has("volume_tiers") else F.lit(None)
        c = c.withColumn(name, total.cast("decimal(24,6)"))

    local = F.col("location_type") == "local"
    sit = F.col("sit_date").isNotNull()
    v = F.col("volume")
    k = F.when(local & sit, _d("2")).otherwise(_d("1"))
    r = multiplier_of(slot_rate(F.col("slot"), F.col("balancing_rate_primary"), F.col("balancing_rate_secondary")))
    big_l = _cents("cents_per_cubic_foot")
    big_d = _dollars(F.col("location_cents_per_cubic_foot"))
    t_long = F.coalesce(F.col("long_tier_total"), _zero())
    t_local = F.coalesce(F.col("local_tier_total"), _zero())
    stairs = F.coalesce(F.col("stairs"), F.lit(0))
    mile_rate = _cents("cents_per_mile")
    has_epu, has_edo = F.col("epu.state").isNotNull(), F.col("edo.state").isNotNull()
    stop_fee = F.coalesce(_cents("extra_stop_value"), _zero())

    moving = _money(
        (v * big_l * k + v * _cents("cents_per_cubic_foot_per_flight_of_stairs") * stairs
         + F.coalesce(F.col("item_handling"), _zero()) + F.coalesce(F.col("box_handling"), _zero())) * r
    )
    long_part = F.when(local, _zero()).otherwise(
        (v + t_long) * big_d
        + F.coalesce(F.col("extra_fee"), _zero())
        + F.when(has_edo, F.coalesce(F.col("extra_drop_off_miles"), _zero()) * mile_rate).otherwise(_zero())
    )
    stops = F.when(has_epu, stop_fee).otherwise(_zero()) + F.when(has_edo, stop_fee).otherwise(_zero())
    toll = F.when(local & (F.col("states") > 1), F.col("interstate_toll")).otherwise(_zero())
    travel = _money(
        (_cents("cents_per_truck") * k + F.col("route_miles") * mile_rate + long_part + stops) * r + toll
    )
    # Move-day hours above 0 replace the booked job's and are always charged.
    day_hours = F.col("move_day_hours")
    hours = F.greatest(F.col("special_handling_hours"), F.coalesce(day_hours, F.col("job_hours")))
    carpentry = F.when(
        day_hours.isNotNull() | (F.col("num_carpentry") > 0) | (F.col("job_hours") > 0),
        F.coalesce(_cents("minimum_carpentry_cost_per_hour_in_cents") * hours, _zero()),
    ).otherwise(_zero())
    handling = _money((F.coalesce(F.col("crating_cost"), _zero()) + carpentry) * r)
    days = F.datediff(F.col("sit_date"), F.col("move_date"))
    no_do_state = F.col("do.state").isNull()
    m = (
        F.when(no_do_state & ~sit, _d("1.00"))
        .when(days <= 14, _d("0.50"))
        .when(days <= 31, _d("1.00"))
        .otherwise(_d("1.50"))
    )
    storage = F.when(no_do_state | sit, _money(m * _cents("storage_fee") * v)).otherwise(_zero())
    f, i = F.col("priced_follow_up_service"), F.col("initial_service")
    flat = F.when(f.isin(1, 2) | i.isin(1, 2), F.col("packing_flat_fee")).otherwise(_zero())
    packing = _money((F.coalesce(F.col("packed"), _zero()) + F.coalesce(F.col("unpacked"), _zero()) + flat) * r)
    box_rate = slot_rate(F.col("slot"), F.col("_box_balancing_rate_primary"), F.col("_box_balancing_rate_secondary"))
    cardboard = F.when(
        F.col("cardboard").isNotNull(),
        _money((F.col("cardboard") + delivery_fee(options)) * F.coalesce(multiplier_of(box_rate), F.lit(Decimal(1)))),
    ).otherwise(_zero()).cast("decimal(20,2)")
    shortfall_local = F.when(
        F.col("minimum_local_cubic_feet") > v, F.col("minimum_local_cubic_feet") - v
    ).otherwise(_zero())
    shortfall_long = F.when(
        F.col("minimum_long_distance_cubic_feet") > v, F.col("minimum_long_distance_cubic_feet") - v
    ).otherwise(_zero())
    minimum = _money(
        (shortfall_local * big_l * k + F.when(local, _zero()).otherwise(shortfall_long * big_d)) * r
    )
    insurance = (F.col("coi_stops") * F.coalesce(_cents("coi_charge_cents"), _zero())).cast("decimal(20,2)")
    size = F.when(local, _money(t_local * big_l * r)).otherwise(_zero())

    c = c.withColumns(
        {
            "moving_cost": moving,
            "travel_cost": travel,
            "special_handling_cost": handling,
            "storage_cost": storage.cast("decimal(20,2)"),
            "packing_cost": packing,
            "cardboard_cost": cardboard,
            "minimum_volume_cost": minimum,
            "insurance_cost": insurance,
            "size_surcharge": size.cast("decimal(20,2)"),
        }
    )
    parts = [
        "moving_cost",
        "travel_cost",
        "special_handling_cost",
        "packing_cost",
        "storage_cost",
        "cardboard_cost",
        "minimum_volume_cost",
        "insurance_cost",
        "size_surcharge",
    ]
    subtotal = F.col(parts[0])
    for p in parts[1:]:
        subtotal = subtotal + F.col(p)
    # What is final travels as one value from here on, so that no later step takes it apart and writes it anew.
    final = [*MATCH_TERMS, *parts, "mover_name", "route_miles", "recache_and_rerun"]
    c = c.select(
        *[x for x in c.columns if x not in final], F.struct(*final).alias("_final"), subtotal.cast("decimal(24,2)").alias("base_subtotal")
    )

    # Adjustments apply to an estimate with exactly one quote.
    c = c.withColumn("_single", F.col("for_estimate") & (F.col("_quotes") == 1))
    before = fold_ledger(F.col("base_subtotal"), F.col("_before"))
    c = c.withColumn("_fold_before", F.when(F.col("_single"), before))
    sub = F.coalesce(F.col("_fold_before.value"), F.col("base_subtotal")).cast("decimal(28,12)")
    adj_before = F.coalesce(F.col("_fold_before.change"), F.lit(0)).cast("decimal(28,12)")
    c = c.withColumns({"subtotal": sub, "adjustment_before": adj_before})

    if t.has("mover_specials"):
        sp = c.join(_specials(c, t.mover_specials), "price_chart_id", "left")
    else:
        body = "struct<id:bigint,percentage:boolean,discount_percentage:int,discount_cents:int>"
        sp = c.withColumns({n: F.lit(None).cast(body) for n in ("_short", "_long", "_short_pct", "_long_pct")})
    pick = F.when(local, F.col("_short")).otherwise(F.col("_long"))
    pick_pct = F.when(local, F.col("_short_pct")).otherwise(F.col("_long_pct"))
    special_value = F.when(
        pick["percentage"] == F.lit(True),
        -pick["discount_percentage"] * _d("0.01") * F.col("subtotal"),
    ).otherwise(-dollars_from_cents(pick["discount_cents"]))
    sp = sp.withColumns(
        {
            "mover_special_discount": F.coalesce(F.round(special_value, 2), _zero()).cast("decimal(28,12)"),
            "mover_special_percentage": F.coalesce(pick_pct["discount_percentage"], F.lit(0)).cast("int"),
        }
    ).drop("_short", "_long", "_short_pct", "_long_pct")
    social = _d(SOCIAL_DISCOUNT)
    sp = sp.withColumns(
        {
            "twitter_discount": F.when(F.col("shared_on_twitter"), -social).otherwise(_zero()),
            "facebook_discount": F.when(F.col("shared_on_facebook"), -social).otherwise(_zero()),
        }
    )
    sp = sp.withColumn("requested_discount", F.coalesce(F.try_element_at("_asked", F.col("mover_id")), _zero()))
    if t.has("coupons"):
        coupons = broadcast_if_small(
            t.coupons.filter(F.col("active") == F.lit(True)).select(
                F.col("id").alias("_coupon"),
                F.col("percentage").alias("_cp"),
                F.col("discount_percentage").alias("_cpct"),
                F.col("discount_cents").alias("_ccents"),
            )
        )
        sp = sp.join(coupons, F.col("coupon_id") == F.col("_coupon"), "left")
    else:
        sp = sp.withColumns(
            {
                "_cp": F.lit(None).cast("boolean"),
                "_cpct": F.lit(None).cast("decimal(6,2)"),
                "_ccents": F.lit(None).cast("int"),
            }
        )
    coupon = (
        F.when(F.col("_cp") == F.lit(True), -F.col("_cpct") * _d("0.01") * (F.col("subtotal") + F.col("mover_special_discount")))
        .when(F.col("_cp") == F.lit(False), -dollars_from_cents(F.col("_ccents")))
        .otherwise(_zero())
    )
    sp = sp.withColumn("coupon_discount", coupon.cast("decimal(28,12)"))
    total = (
        F.col("subtotal")
        + F.col("requested_discount")
        + F.col("mover_special_discount")
        + F.col("facebook_discount")
        + F.col("twitter_discount")
        + F.col("coupon_discount")
    ).cast("decimal(28,12)")
    sp = sp.withColumn("_total0", total)

    both = fold_ledger(F.col("_total0"), F.col("_both"))
    sp = sp.withColumn("_fold_both", F.when(F.col("_single"), both))
    after_adj = F.coalesce(F.col("_fold_both.change"), F.lit(0)).cast("decimal(28,12)")
    new_total = F.coalesce(F.col("_fold_both.value"), F.col("_total0")).cast("decimal(28,12)")
    sp = sp.withColumns({"_after": after_adj, "_new_total": new_total})
    sp = sp.withColumns(
        {
            "_fold_mover": F.when(F.col("_single"), fold_ledger(F.col("_new_total"), F.col("_mover"))),
            "_fold_platform": F.when(F.col("_single"), fold_ledger(F.col("_new_total"), F.col("_platform"))),
        }
    )
    mover_adj = F.coalesce(F.col("_fold_mover.change"), F.lit(0))
    platform_adj = F.coalesce(F.col("_fold_platform.change"), F.lit(0))
    share = F.col("commission") * _d("0.01")
    base = F.col("subtotal") + F.col("_after")
    single = F.col("_single")
    sp = sp.withColumns(
        {
            "total": F.when(single, F.col("_new_total") + mover_adj + platform_adj)
            .otherwise(F.col("_total0"))
            .cast("decimal(28,12)"),
            "total_adjustments": F.when(
                single, F.col("adjustment_before") + F.col("_after") + mover_adj + platform_adj
            )
            .otherwise(F.col("adjustment_before"))
            .cast("decimal(28,12)"),
            "mover_cut": F.when(
                single, base * (F.lit(1) - share) + F.col("mover_special_discount") + mover_adj
            )
            .otherwise(_zero())
            .cast("decimal(28,12)"),
            "platform_fee": F.when(
                single,
                base * share
                + F.col("coupon_discount")
                + F.col("twitter_discount")
                + F.col("facebook_discount")
                + platform_adj,
            )
            .otherwise(_zero())
            .cast("decimal(28,12)"),
        }
    )
    consult = F.col("local_consult_only") | F.col("interstate_consult_only")
    rank = F.row_number().over(
        Window.partitionBy(*ONE_REQUEST).orderBy(
            consult.asc(), F.col("total").asc_nulls_last(), F.col("mover_id").asc()
        )
    )
    return sp.withColumn("rank_no", rank.cast("int")).select("*", "_final.*").drop("_final")


QUOTE_COLUMNS = [
    "request_id",
    "move_plan_id",
    "rank_no",
    "mover_id",
    "mover_name",
    "price_chart_id",
    "location_type",
    "mover_location_id",
    "location_cents_per_cubic_foot",
    "minimum_delivery_days",
    "maximum_delivery_days",
    "dedicated",
    "extra_fee",
    "location_range",
    "partially_active",
    "location_distance",
    "distance_to_pu",
    "balancing_rate_primary",
    "balancing_rate_secondary",
    "net_am",
    "net_pm",
    "sit_avail",
    "moving_cost",
    "travel_cost",
    "special_handling_cost",
    "packing_cost",
    "storage_cost",
    "cardboard_cost",
    "minimum_volume_cost",
    "insurance_cost",
    "size_surcharge",
    "route_miles",
    "recache_and_rerun",
    "subtotal",
    "adjustment_before",
    "mover_special_discount",
    "mover_special_percentage",
    "twitter_discount",
    "facebook_discount",
    "requested_discount",
    "coupon_discount",
    "total",
    "total_adjustments",
    "mover_cut",
    "platform_fee",
    "local_consult_only",
    "interstate_consult_only",
]


def stored_requests(t: Tables, requests: DataFrame, options: QuoteOptions):
    """The requests with all facts matching uses, written once, and the move-day changes some of them are priced on."""
    adjustments = None
    if t.has("move_day_adjustments") and "move_day_price" in requests.columns:
        adjustments = matching.move_day_adjustments_for(t, requests)
    ctx = matching.request_context(t, requests, options, adjustments).withColumn("context_id", F.monotonically_increasing_id())
    return matching.materialize(ctx, "quote_requests"), adjustments


def quote_movers(t: Tables, requests: DataFrame, options: QuoteOptions = QuoteOptions()):
    """Match and price every request; returns (context, candidate outcomes, quotes)."""
    ctx, adjustments = stored_requests(t, requests, options)
    eligible, outcome = matching.staged_candidates(t, ctx)
    return ctx, outcome, price_quotes(t, eligible, ctx, adjustments, options)


def quote_table(quotes: DataFrame, more=()) -> DataFrame:
    money = {"subtotal", "adjustment_before", "mover_special_discount", "twitter_discount",
             "facebook_discount", "requested_discount", "coupon_discount", "total",
             "total_adjustments", "mover_cut", "platform_fee"}
    return quotes.select(
        *[F.col(c).cast("decimal(24,4)").alias(c) if c in money else F.col(c) for c in QUOTE_COLUMNS], *more
    )


SERVICES = [
    "extra_stop_enabled", "packing", "unpacking", "box_delivery", "piano", "storage", "crating", "disassembly_assembly",
    "wall_dismounting", "storage_in_transit", "warehousing", "range", "drop_off_mileage", "box_delivery_range",
]


def answer_requests(t: Tables, queue: DataFrame, options: QuoteOptions = QuoteOptions()) -> DataFrame:
    """Every quote for a queue of requests by public plan id.

    Besides the columns of :func:`quote_table`: the dates asked for, the card's
    services and reach, its local rate, and where its depot and the area it
    delivers to lie.  Partner sites also show the hidden movers on their list.
    """
    _, _, quotes = quote_movers(t, matching.requests_by_public_id(queue, t.move_plans), options)
    more = [
        "move_date", "slot", "sit_date", "box_date", *SERVICES, F.col("cents_per_cubic_foot").alias("local_cents_per_cubic_foot"),
        F.col("latitude").alias("depot_latitude"), F.col("longitude").alias("depot_longitude"), "location_latitude", "location_longitude",
    ]
    return quote_table(quotes, more)


def quote_flexible_dates(t: Tables, days: int = 7, options: QuoteOptions = QuoteOptions()) -> DataFrame:
    """Every plan's quotes on each of the `days` days from its move date, matched once for all of them.

    One row per plan, day and mover, ranked within the day.  `cheapest_day`
    marks the first day with the plan's lowest total, and `saving` is what the
    mover asks less than on the planned day (NULL if it can't serve that).
    Storage and box dates stay as planned.
    """
    requests = matching.requests_for_all_plans(t.move_plans.filter("move_date IS NOT NULL"))
    requests = requests.withColumn("request_id", F.col("request_id") * days)
    ctx, adjustments = stored_requests(t, requests, options)
    eligible, _ = matching.staged_candidates(t, ctx, days=days)
    quotes = price_quotes(t, eligible, ctx, adjustments, options)
    plan, mover = Window.partitionBy("context_id"), Window.partitionBy("context_id", "mover_id")
    best = F.min(F.when(F.col("total").isNotNull(), F.struct("total", "move_date"))).over(plan)
    planned = F.max(F.when(F.col("request_id") % days == 0, F.col("total"))).over(mover)
    return quote_table(quotes, [
        "move_date", F.coalesce(F.col("move_date") == best["move_date"], F.lit(False)).alias("cheapest_day"),
        (planned - F.col("total")).cast("decimal(24,4)").alias("saving"),
    ]).drop("request_id")


def quote_summary(ctx: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per request: how many movers can quote it, and the lowest total (NULL when none)."""
    per = quotes.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("quotes"), F.min("total").alias("lowest_total")
    )
    return ctx.select("request_id", "move_plan_id").join(per, "request_id", "left").select(
        "request_id",
        "move_plan_id",
        F.coalesce(F.col("quotes"), F.lit(0)).cast("bigint").alias("movers"),
        F.col("lowest_total").cast("decimal(24,4)").alias("lowest_total"),
    )


def realised_adjustments(quotes: DataFrame) -> DataFrame:
    """Cents each admin adjustment realises on its quote, in ledger order."""
    ledgers = (("before", "_fold_before"), ("both", "_fold_both"), ("mover_fee", "_fold_mover"), ("platform_fee", "_fold_platform"))
    # Only the single quote of an estimate is adjusted; the others are left out before they are priced.
    steps = quotes.filter("_single").select(
        "request_id", "move_plan_id", "mover_id",
        F.inline(F.array(*[F.struct(F.lit(name).alias("ledger"), F.col(f"{fold}.steps").alias("steps")) for name, fold in ledgers])),
    )
    out = steps.select("request_id", "move_plan_id", "mover_id", "ledger", F.posexplode("steps").alias("position", "step"))
    return out.select(
        "request_id",
        "move_plan_id",
        "mover_id",
        "ledger",
        (F.col("position") + 1).cast("int").alias("position"),
        F.col("step.id").alias("admin_adjustment_id"),
        F.round(F.col("step.realised_cents"), 4).cast("decimal(24,4)").alias("amount_in_cents"),
    )


def rank_quotes(quotes: DataFrame) -> DataFrame:
    """Each request's quotes in order: consult-only movers last, then cheapest first."""
    return quotes.select(
        "request_id",
        "mover_id",
        "rank_no",
        F.col("total").cast("decimal(24,4)").alias("total"),
        "local_consult_only",
        "interstate_consult_only",
    )


# ------------------------------------------------------------------ runs
def _all_plans(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t, quote_movers(t, matching.requests_for_all_plans(t.move_plans))


def run_quote_movers(spark: SparkSession, root: str) -> DataFrame:
    _, (_, _, quotes) = _all_plans(spark, root)
    return quote_table(quotes)


def run_quote_flexible_dates(spark: SparkSession, root: str) -> DataFrame:
    return quote_flexible_dates(Tables(spark, root))


def run_quote_summary(spark: SparkSession, root: str) -> DataFrame:
    _, (ctx, _, quotes) = _all_plans(spark, root)
    return quote_summary(ctx, quotes)


def run_rank_quotes(spark: SparkSession, root: str) -> DataFrame:
    _, (_, _, quotes) = _all_plans(spark, root)
    return rank_quotes(quotes)


def run_route_miles(spark: SparkSession, root: str) -> DataFrame:
    _, (_, _, quotes) = _all_plans(spark, root)
    return quotes.select("request_id", "move_plan_id", "price_chart_id", "route_miles", "recache_and_rerun")


def tiered_rate(quotes: DataFrame) -> DataFrame:
    """What a card's volume tiers make of each quote's volume, for long-distance and for local moves."""
    v = F.col("volume")
    long_c = F.lit(1) + F.try_divide(F.coalesce(F.col("long_tier_total"), _zero()), v)
    local_c = F.try_divide(F.coalesce(F.col("local_tier_total"), _zero()), v)
    return quotes.select(
        "request_id",
        "move_plan_id",
        "price_chart_id",
        "volume",
        F.coalesce(long_c, F.lit(1)).cast("decimal(20,6)").alias("long_distance_coefficient"),
        F.coalesce(local_c, F.lit(0)).cast("decimal(20,6)").alias("local_coefficient"),
    )


def run_tiered_rate(spark: SparkSession, root: str) -> DataFrame:
    _, (_, _, quotes) = _all_plans(spark, root)
    return tiered_rate(quotes)


def run_realised_adjustments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    _, _, quotes = quote_movers(t, matching.requests_for_all_plans(t.move_plans, for_estimate=True))
    return realised_adjustments(quotes)
