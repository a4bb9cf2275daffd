"""Matching: which movers can serve each quote request, and why a request finds none.

A request asks for quotes on one plan, optionally for a subset of movers, a
new date, time, storage date or box date, or in estimate mode (which waives
visibility, volume and calendar limits).  Everything is keyed by
``request_id``, so many requests -- all plans at once, or one plan at several
dates -- run in one job.

Candidates are formed only where a card's depot reaches the pick-up: a grid
radius join against the (broadcast) current cards, never a plan x mover
product.  Each later rule tags the candidate with the first stage it fails
instead of dropping it, so eligibility and rejection reasons come from the
same frame.  Rules that the marketplace applies as deletions keep a
candidate whose condition is unknown (NULL); rules applied as join or filter
conditions drop it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.geo import great_circle_miles
from haulbook.functions.slots import requested_slot
from haulbook.functions.states import is_true
from haulbook.operators.calendar import calendar_terms
from haulbook.operators.charts import current_charts
from haulbook.operators.radius import radius_join
from haulbook.operators.reuse import materialize
from haulbook.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_dimension, broadcast_if_small, dealt_out
from haulbook.operators.stops import plan_stops
from haulbook.plans import moveday
from haulbook.plans.coverage import areas_by_state, card_areas, is_local, nearest_city
from haulbook.plans.preparation import first_live_job, haul_of, resolve_coupon
from haulbook.plans.ratecards import booked_load, net_capacity
from haulbook.session import compile_long_plans
from haulbook.settings import MILES_PER_METRE, METRES_PER_MILE, MINIMUM_DISTANCE_STATES, ROLES
from haulbook.settings import STATE_EXTRA_DROP_OFF_FLOOR, QuoteOptions
from haulbook.sources.tables import Tables

REQUEST_DDL = (
    "request_id BIGINT, move_plan_id BIGINT, for_estimate BOOLEAN, mover_ids ARRAY<BIGINT>, "
    "reschedule_date DATE, reschedule_time STRING, reschedule_sit_date DATE, "
    "reschedule_box_date DATE, clear_box_date BOOLEAN, reschedule_pc_id BIGINT, move_day_price BOOLEAN"
)

# Eligibility stages in the order the marketplace applies them, with the
# reason reported when a request's last candidate drops out there.
STAGES = (
    (1, "no_visible_mover"),
    (2, "pickup"),
    (3, "minimum_distance"),
    (4, "dropoff"),
    (5, "extra_dropoff"),
    (6, "extra_pickup"),
    (7, "packing"),
    (8, "unpacking"),
    (9, "box_delivery"),
    (10, "piano"),
    (11, "warehousing"),
    (12, "storage_in_transit"),
    (13, "crating"),
    (14, "assembly"),
    (15, "wall_removal"),
    (16, "move_date"),
    (17, "storage_date"),
)
STAGE_NAMES = dict(STAGES)

# Movers that requests are tried with first when only the unserved ones matter: this many, but not less than one in MOST_PARTS.
MOVERS_FIRST = 250
MOST_PARTS = 16


def requests_for_all_plans(
    plans: DataFrame, for_estimate: bool = False, move_day_price: bool = False
) -> DataFrame:
    """One default request per plan (request_id = plan id)."""
    return plans.select(
        F.col("id").alias("request_id"),
        F.col("id").alias("move_plan_id"),
        F.lit(for_estimate).alias("for_estimate"),
        F.lit(None).cast("array<bigint>").alias("mover_ids"),
        F.lit(None).cast("date").alias("reschedule_date"),
        F.lit(None).cast("string").alias("reschedule_time"),
        F.lit(None).cast("date").alias("reschedule_sit_date"),
        F.lit(None).cast("date").alias("reschedule_box_date"),
        F.lit(False).alias("clear_box_date"),
        F.lit(None).cast("bigint").alias("reschedule_pc_id"),
        F.lit(move_day_price).alias("move_day_price"),
    )


def requests_by_public_id(queue: DataFrame, plans: DataFrame) -> DataFrame:
    """Requests that name their plan by its public id (`plan_uuid`), with the plan's own id instead.

    All other columns are those of REQUEST_DDL.  Requests for unknown plans have
    no row; a public id that several plans share means the lowest plan id.
    """
    ids = plans.filter("uuid IS NOT NULL").groupBy(F.col("uuid").alias("plan_uuid")).agg(F.min("id").alias("move_plan_id"))
    return queue.join(ids, "plan_uuid").drop("plan_uuid")


def partner_movers(whitelists: DataFrame) -> DataFrame:
    """Per partner site, the hidden movers it shows all the same."""
    return whitelists.groupBy("white_label_id").agg(F.collect_set("mover_id").alias("partner_movers"))


def _pos(prefix: str) -> tuple[Column, Column]:
    return F.col(f"{prefix}.latitude"), F.col(f"{prefix}.longitude")


def _miles(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    return great_circle_miles(a[0], a[1], b[0], b[1])


def zip_states(addresses: DataFrame) -> DataFrame:
    """State of each ZIP code, taken as the state most addresses with that ZIP give.

    Ties go to the lower state code.  A ZIP without any stated address is
    unknown.
    """
    counted = (
        addresses.filter(F.col("zip").isNotNull() & F.col("state").isNotNull())
        .groupBy("zip", "state")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counted.groupBy("zip").agg(
        F.min(F.struct(-F.col("n"), F.col("state"))).alias("b")
    )
    return best.select(F.col("zip").alias("_zip"), F.col("b.state").alias("zip_state"))


ITEM_FACTS = ("item_cf", "num_crating", "num_carpentry", "has_piano", "has_assembly", "has_wall_removal")


def item_facts(items: DataFrame, prefix: str = "_") -> DataFrame:
    """Per plan: item cubic feet, crating and carpentry counts, special-service flags."""
    return items.groupBy("move_plan_id").agg(
        F.sum("cubic_feet").alias(f"{prefix}item_cf"),
        F.count_if(is_true(F.col("crating_required"))).alias(f"{prefix}num_crating"),
        F.count_if(
            is_true(F.col("wall_removal_required")) | is_true(F.col("assembly_required"))
        ).alias(f"{prefix}num_carpentry"),
        F.bool_or(is_true(F.col("requires_piano_services"))).alias(f"{prefix}has_piano"),
        F.bool_or(is_true(F.col("assembly_required"))).alias(f"{prefix}has_assembly"),
        F.bool_or(is_true(F.col("wall_removal_required"))).alias(f"{prefix}has_wall_removal"),
    )


def move_day_adjustments_for(t: Tables, requests: DataFrame) -> DataFrame:
    """The move-day adjustment of every plan some request asks to price as on moving day."""
    wanted = requests.filter(is_true(F.col("move_day_price"))).select("move_plan_id")
    adj = moveday.adjustment_per_plan(t.move_day_adjustments).join(wanted, "move_plan_id", "left_semi")
    # Items, boxes and stairs all read the adjustments: they are written once.
    return materialize(adj, "move_day_adjustments", key="move_plan_id")


def _with_move_day(t: Tables, requests: DataFrame, ctx: DataFrame, options: QuoteOptions, adj: DataFrame | None = None):
    """Join moved boxes and move-day changes; return the frame and a fact chooser.

    ``fact(name)`` gives a request's item, box and stair facts: after the
    plan's move-day changes when the request asks for move-day pricing and
    the plan has an adjustment, else as planned.  Move-day pricing also
    takes the adjustment's packing service (NULL without one) and its
    handling hours when above 0.
    """
    if t.has("plan_boxes") or t.has("box_inventories"):
        boxes = moveday.box_volume(moveday.moved_boxes(t))
        ctx = ctx.join(boxes.withColumnRenamed("box_cubic_feet", "_box_cf"), "move_plan_id", "left")
    else:
        ctx = ctx.withColumn("_box_cf", F.lit(None).cast("decimal(20,2)"))
    wants = is_true(F.col("move_day_price"))
    if not t.has("move_day_adjustments"):
        plain = {
            "move_day_items": F.lit(False),
            "priced_follow_up_service": F.when(~wants, F.col("follow_up_service")),
            "move_day_hours": F.lit(None).cast("decimal(10,2)"),
        }
        return ctx, lambda name: plain[name] if name in plain else _planned(name)
    adj = move_day_adjustments_for(t, requests) if adj is None else adj
    remove_all = not options.remove_only_changed_count
    changed = item_facts(moveday.adjusted_items(t, adj, remove_all), prefix="_md_")
    changed_boxes = moveday.box_volume(moveday.adjusted_boxes(t, adj))
    md = (
        adj.select(
            "move_plan_id",
            F.lit(True).alias("_md"),
            F.col("packing_service_id").alias("_md_packing"),
            F.col("special_handling_hours").alias("_md_hours"),
            *[F.col(f"{r}_flights_of_stairs").alias(f"_md_{p}_fl") for r, p in ROLES],
        )
        .join(changed, "move_plan_id", "left")
        .join(changed_boxes.withColumnRenamed("box_cubic_feet", "_md_box_cf"), "move_plan_id", "left")
    )
    ctx = ctx.join(md, "move_plan_id", "left")
    use = wants & is_true(F.col("_md"))
    special = {
        "move_day_items": use,
        "priced_follow_up_service": F.when(wants, F.col("_md_packing")).otherwise(F.col("follow_up_service")),
        "move_day_hours": F.when(wants & (F.col("_md_hours") > 0), F.col("_md_hours")),
    }

    def fact(name: str) -> Column:
        if name in special:
            return special[name]
        if name.endswith("_flights"):
            p = name.removesuffix("_flights")
            planned = F.col(f"{p}.flights_of_stairs")
            changed = F.when(use, F.coalesce(F.col(f"_md_{p}_fl"), planned)).otherwise(planned)
            return F.when(F.col(p).isNotNull(), changed)
        md_value = F.col(f"_md_{name}")
        if name in ("item_cf", "box_cf"):
            md_value = F.coalesce(md_value, F.lit(0))
        return F.when(use, md_value).otherwise(_planned(name))

    return ctx, fact


def _planned(name: str) -> Column:
    if name.endswith("_flights"):
        return F.col(f"{name.removesuffix('_flights')}.flights_of_stairs")
    return F.col(f"_{name}")


def request_context(
    t: Tables, requests: DataFrame, options: QuoteOptions = QuoteOptions(), adjustments: DataFrame | None = None
) -> DataFrame:
    """One row per request with every per-plan fact matching and pricing use.

    `adjustments` are those of :func:`move_day_adjustments_for`, when the caller has them already.
    """
    plans = t.move_plans
    stops = haul_of(plan_stops(plans, t.addresses))
    live = first_live_job(t.jobs)
    coupon = resolve_coupon(t.jobs).select("move_plan_id", "coupon_id")
    if "move_day_price" not in requests.columns:
        requests = requests.withColumn("move_day_price", F.lit(False))
    items = item_facts(t.plan_items)
    plan_cols = plans.select(
        F.col("id").alias("move_plan_id"),
        F.col("move_date").alias("_plan_move_date"),
        F.col("move_time").alias("_plan_move_time"),
        F.col("storage_move_out_date").alias("_plan_sit"),
        F.col("box_delivery_date").alias("_plan_box"),
        F.col("frozen_price_chart_id").alias("_plan_frozen"),
        F.col("estimate_commission_rate").alias("commission"),
        F.col("initial_packing_service_id").alias("initial_service"),
        F.col("follow_up_packing_service_id").alias("follow_up_service"),
        "extra_pick_up_enabled",
        "extra_drop_off_enabled",
        "shared_on_twitter",
        "shared_on_facebook",
        "white_label_id",
    )
    ctx = (
        requests.join(plan_cols, "move_plan_id")
        .join(stops.drop("warehouse_destination"), "move_plan_id", "left")
        .join(live, "move_plan_id", "left")
        .join(coupon, "move_plan_id", "left")
        .join(items, "move_plan_id", "left")
    )
    if t.has("white_label_whitelists"):
        shown = broadcast_dimension(partner_movers(t.white_label_whitelists), t, "white_label_whitelists")
        ctx = ctx.join(shown, "white_label_id", "left")
    else:
        ctx = ctx.withColumn("partner_movers", F.lit(None).cast("array<bigint>"))
    ctx, fact = _with_move_day(t, requests, ctx, options, adjustments)
    flights = F.aggregate(
        F.array(*[fact(f"{p}_flights") for _, p in ROLES]),
        F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0)) + x),
    )
    booked_on = F.to_date("job.created_at")
    late = booked_on.isNull() | (booked_on > F.lit(options.stairs_cutoff))
    stairs = F.when(flights.isNull(), F.lit(None)).when(
        late, F.greatest(flights - 1, F.lit(0))
    ).otherwise(F.greatest(flights, F.lit(0)))
    coi = F.aggregate(
        F.array(*[F.col(f"{p}.certificate_of_insurance_required") for _, p in ROLES]),
        F.lit(0),
        lambda acc, x: acc + F.when(is_true(x), F.lit(1)).otherwise(F.lit(0)),
    )
    move_time = F.coalesce(F.col("reschedule_time"), F.col("_plan_move_time"))
    box_date = F.when(is_true(F.col("clear_box_date")), F.lit(None).cast("date")).otherwise(
        F.coalesce(F.col("reschedule_box_date"), F.col("_plan_box"))
    )
    ctx = ctx.select(
        "request_id",
        "move_plan_id",
        is_true(F.col("for_estimate")).alias("for_estimate"),
        "mover_ids",
        "partner_movers",
        F.coalesce(F.col("reschedule_date"), F.col("_plan_move_date")).alias("move_date"),
        move_time.alias("move_time"),
        requested_slot(move_time).alias("slot"),
        F.coalesce(F.col("reschedule_sit_date"), F.col("_plan_sit")).alias("sit_date"),
        box_date.alias("box_date"),
        F.coalesce(
            F.col("reschedule_pc_id"), F.col("job.price_chart_id"), F.col("_plan_frozen")
        ).alias("frozen_pc_id"),
        F.coalesce(F.col("job.mda_special_handling_hours"), F.lit(Decimal("0.00")))
        .cast("decimal(10,2)")
        .alias("job_hours"),
        "coupon_id",
        "commission",
        "initial_service",
        "follow_up_service",
        is_true(F.col("move_day_price")).alias("move_day_price"),
        fact("move_day_items").alias("move_day_items"),
        fact("priced_follow_up_service").alias("priced_follow_up_service"),
        fact("move_day_hours").alias("move_day_hours"),
        is_true(F.col("extra_pick_up_enabled")).alias("extra_pick_up_enabled"),
        is_true(F.col("extra_drop_off_enabled")).alias("extra_drop_off_enabled"),
        is_true(F.col("shared_on_twitter")).alias("shared_on_twitter"),
        is_true(F.col("shared_on_facebook")).alias("shared_on_facebook"),
        "pu",
        "epu",
        "do",
        "edo",
        "haul",
        "states",
        (F.coalesce(fact("item_cf"), F.lit(Decimal(0))) + F.coalesce(fact("box_cf"), F.lit(Decimal(0))))
        .cast("decimal(20,2)")
        .alias("volume"),
        F.coalesce(fact("num_crating"), F.lit(0)).alias("num_crating"),
        F.coalesce(fact("num_carpentry"), F.lit(0)).alias("num_carpentry"),
        is_true(fact("has_piano")).alias("has_piano"),
        is_true(fact("has_assembly")).alias("has_assembly"),
        is_true(fact("has_wall_removal")).alias("has_wall_removal"),
        stairs.alias("stairs"),
        coi.alias("coi_stops"),
    )
    charts = t.price_charts.select(F.col("id").alias("_fpc"), F.col("mover_id").alias("frozen_mover_id"))
    newest = current_charts(t.price_charts).select(
        F.col("mover_id").alias("_fm"), F.col("id").alias("frozen_latest_pc_id")
    )
    return (
        ctx.join(broadcast_dimension(charts, t, "price_charts"), F.col("frozen_pc_id") == F.col("_fpc"), "left")
        .join(broadcast_dimension(newest, t, "price_charts"), F.col("frozen_mover_id") == F.col("_fm"), "left")
        .drop("_fpc", "_fm")
    )


# Rate-card prices only pricing reads.  Candidates leave them behind (every
# candidate row carries its card's columns through the eligibility rounds)
# and pricing joins them back by card id for the survivors.  The card's
# cubic-foot rate stays, as local coverage takes it as its delivery rate.
RATE_COLUMNS = (
    "cents_per_cubic_foot_per_flight_of_stairs",
    "cents_per_truck",
    "cents_per_mile",
    "cents_per_cubic_foot_of_crating",
    "minimum_cents_per_item_crated",
    "minimum_carpentry_cost_per_hour_in_cents",
    "coi_charge_cents",
    "extra_stop_value",
    "storage_fee",
    "interstate_toll",
    "packing_flat_fee",
    "special_handling_hours",
    "minimum_local_cubic_feet",
    "minimum_long_distance_cubic_feet",
    "box_delivery_fee_monday",
    "box_delivery_fee_tuesday",
    "box_delivery_fee_wednesday",
    "box_delivery_fee_thursday",
    "box_delivery_fee_friday",
    "box_delivery_fee_saturday",
    "box_delivery_fee_sunday",
)


def _charts_of_movers(t: Tables, whitelist=()) -> DataFrame:
    """Every chart version with its mover's visibility, name and consult flags."""
    movers = t.movers.select(
        F.col("id").alias("mover_id"),
        F.coalesce(F.col("trade_name"), F.col("name")).alias("mover_name"),
        (
            (F.col("marketplace_status") == "live")
            & is_true((F.col("is_hidden") == F.lit(False)) | F.col("id").isin(*whitelist))
        ).alias("_visible"),
        is_true(F.col("marketplace_status") == "live").alias("_live"),
        is_true(F.col("local_consult_only")).alias("local_consult_only"),
        is_true(F.col("interstate_consult_only")).alias("interstate_consult_only"),
    )
    return t.price_charts.withColumnRenamed("id", "price_chart_id").drop("created_at").join(movers, "mover_id")


def _stages_where(conditions: dict[int, Column]) -> Column:
    """The stages whose condition is true, as the bits of one number."""
    bits = [F.when(is_true(cond), F.lit(1 << stage)).otherwise(F.lit(0)) for stage, cond in conditions.items()]
    return sum(bits[1:], bits[0])


def services_wanted() -> Column:
    """The stages at which a request needs a service that a card may lack."""
    f, i = F.col("follow_up_service"), F.col("initial_service")
    return _stages_where({
        5: F.col("extra_drop_off_enabled"),
        6: F.col("extra_pick_up_enabled"),
        7: is_true(f == 1) | is_true(i == 1),
        8: is_true(f == 2) | is_true(i == 2),
        9: F.col("box_date").isNotNull(),
        10: F.col("has_piano"),
        11: F.col("do").isNull(),
        12: F.col("sit_date").isNotNull(),
        13: F.col("num_crating") > 0,
        14: F.col("has_assembly"),
        15: F.col("has_wall_removal"),
    })


def services_lacked() -> Column:
    """The stages whose service a card does not offer; an unknown service counts as offered."""
    lacks = lambda *services: F.greatest(F.lit(False), *[F.col(s) == False for s in services])
    return _stages_where({
        5: lacks("extra_stop_enabled"),
        6: lacks("extra_stop_enabled"),
        7: lacks("packing"),
        8: lacks("packing", "unpacking"),
        9: lacks("box_delivery"),
        10: lacks("piano"),
        11: lacks("warehousing", "storage"),
        12: lacks("storage_in_transit", "storage"),
        13: lacks("crating"),
        14: lacks("disassembly_assembly"),
        15: lacks("wall_dismounting"),
    })


def _chart_sites(t: Tables, whitelist=()) -> DataFrame:
    """The terms of every chart version that decide whom it may serve."""
    charts = _charts_of_movers(t, whitelist).drop(*RATE_COLUMNS).withColumns({
        "_lacked": services_lacked(),
        "_interstate": is_true(F.col("us_dot").isNotNull() & (F.col("us_dot") != "") & (F.col("usa_interstate_moves") == True)),
        "_authorised": F.when(F.col("local_moves") == True, F.array(*[F.col(f"state_authority_{n}_state") for n in range(1, 5)])),
    })
    # Cards are few: their depots' states are looked up here, not once per candidate.
    return charts.join(zip_states(t.addresses), F.col("zip") == F.col("_zip"), "left").drop("_zip")


def card_terms(t: Tables) -> DataFrame:
    """All terms and rates of every card version, with its mover's name and consult flags."""
    return _charts_of_movers(t).drop("_visible", "_live")


def candidate_pairs(t: Tables, ctx: DataFrame, whitelist=(), parts: int = 1) -> DataFrame:
    """(request, effective card) pairs whose depot reaches the request's pick-up.

    The effective card of a mover is its current card, except that the mover
    a plan is pinned to uses the pinned card.  Visibility, the request's mover
    list and estimate mode are applied here.  With `parts` above 1 only one
    in that many movers takes part, with all of its pairs.
    """
    place = lambda card: card.select(
        F.col("id").alias("price_chart_id"), F.col("mover_id").alias("_mover"), F.col("latitude").alias("_site_lat"),
        F.col("longitude").alias("_site_lon"), F.col("range").alias("_radius"),
    )
    taking_part = lambda cards: cards.filter(F.pmod(F.xxhash64("_mover"), F.lit(parts)) == 0) if parts > 1 else cards
    current = place(current_charts(t.price_charts))
    pts = dealt_out(ctx, ctx.count(), "request_id").select("*", F.col("pu.latitude").alias("_lat"), F.col("pu.longitude").alias("_lon"))
    general = radius_join(pts, taking_part(current), "_lat", "_lon", "_site_lat", "_site_lon", "_radius").filter(
        F.col("frozen_mover_id").isNull()
        | (F.col("_mover") != F.col("frozen_mover_id"))
        | (F.col("price_chart_id") == F.col("frozen_pc_id"))
    ).drop("miles")
    older = place(t.price_charts).join(current.select("price_chart_id"), "price_chart_id", "left_anti")
    reach = great_circle_miles(F.col("_lat"), F.col("_lon"), F.col("_site_lat"), F.col("_site_lon"))
    pinned = pts.join(
        broadcast_dimension(taking_part(older), t, "price_charts"), F.col("frozen_pc_id") == F.col("price_chart_id")
    ).filter(reach <= F.col("_radius").cast("double"))
    # Pairs carry the card's id; its terms, the same for all of its pairs, are looked up after.
    pairs = general.unionByName(pinned).drop("_mover", "_site_lat", "_site_lon", "_radius").join(
        broadcast_dimension(_chart_sites(t, whitelist), t, "price_charts"), "price_chart_id"
    )
    pairs = pairs.withColumn(
        "distance_to_pu", great_circle_miles(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    )
    partners = F.col("_live") & is_true(F.array_contains("partner_movers", F.col("mover_id")))
    allowed = (F.col("_visible") | F.col("for_estimate") | partners) & (
        F.col("mover_ids").isNull() | F.array_contains(F.col("mover_ids"), F.col("mover_id"))
    )
    return pairs.filter(allowed).drop("_lat", "_lon", "_visible", "_live")


def _deleted(cond: Column) -> Column:
    """A deletion rule: the candidate goes only when the condition is true."""
    return F.coalesce(cond, F.lit(False))


def with_coverage(cands: DataFrame, t: Tables) -> DataFrame:
    """Attach local, state or city coverage terms to each candidate (at most one).

    A card's areas are looked up by state, so no candidate is shuffled.  Without
    local coverage, a state covered whole counts, the drop-off's before the
    extra drop-off's, then the lowest id; else, in a state covered in part, the
    nearest city area.
    """
    states = areas_by_state(t.mover_locations)
    out = cands.withColumn("_is_local", is_local())
    near = F.col("_is_local")
    for stop in ("do", "edo"):
        area = states.select(
            F.col("price_chart_id").alias("_card"), F.col("state_code").alias("_code"), F.col("whole").alias(f"_{stop}_whole"),
            F.col("in_part").alias(f"_{stop}_part"),
        )
        same = (F.col("price_chart_id") == F.col("_card")) & (F.col(f"{stop}.state") == F.col("_code"))
        out = out.join(broadcast_dimension(area, t, "mover_locations"), same, "left").drop("_card", "_code")
    out = out.withColumn("_state", F.when(~near, F.coalesce("_do_whole", "_edo_whole")["area"]))
    by_city = ~near & F.col("_state").isNull() & (is_true(F.col("_do_part")) | is_true(F.col("_edo_part")))
    cities = card_areas(t.mover_locations).select(F.col("price_chart_id").alias("_card"), "city_areas")
    out = out.withColumn("_by_city", F.when(by_city, F.col("price_chart_id"))).join(
        broadcast_dimension(cities, t, "mover_locations"), F.col("_by_city") == F.col("_card"), "left"
    )
    out = out.withColumn("_city", F.when(F.col("_by_city").isNotNull(), nearest_city(F.col("city_areas"))))
    kind = (
        F.when(near, F.lit("local")).when(F.col("_state").isNotNull(), F.lit("state")).when(F.col("_city").isNotNull(), F.lit("city"))
    )

    def pick(name: str, local: Column | None = None) -> Column:
        area = F.coalesce(F.col(f"_state.{name}"), F.col(f"_city.area.{name}"))
        return area if local is None else F.when(near, local).otherwise(area)

    depot = (F.col("latitude"), F.col("longitude"))
    terms = F.struct(
        kind.alias("location_type"),
        pick("id").alias("mover_location_id"),
        pick("cents_per_cubic_foot", F.col("cents_per_cubic_foot")).alias("location_cents_per_cubic_foot"),
        pick("minimum_delivery_days").alias("minimum_delivery_days"),
        pick("maximum_delivery_days").alias("maximum_delivery_days"),
        pick("dedicated").alias("dedicated"),
        pick("extra_fee").alias("extra_fee"),
        pick("range", F.col("drop_off_mileage")).alias("location_range"),
        pick("partially_active").alias("partially_active"),
        F.when(near, depot[0]).otherwise(F.col("_city.area.latitude")).alias("location_latitude"),
        F.when(near, depot[1]).otherwise(F.col("_city.area.longitude")).alias("location_longitude"),
        F.when(near, _miles(depot, _pos("do"))).otherwise(F.col("_city.miles")).alias("location_distance"),
    )
    # As the only row of an array: filters on these terms then can't make Spark search the areas anew for each of their conditions.
    return out.select(*cands.columns, F.inline_outer(F.array(terms)))


def _first_failed(checks) -> Column:
    failed = None
    for stage, cond in checks:
        failed = F.when(cond, F.lit(stage)) if failed is None else failed.when(cond, F.lit(stage))
    return failed


OUTCOME_COLUMNS = ["request_id", "price_chart_id", "mover_id", "failed_stage"]


def on_each_day(served: DataFrame, days: int) -> DataFrame:
    """Offer each candidate on `days` days from its move date; each day is a request with the next id."""
    day = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_day")
    return served.select("*", day).withColumns({
        "request_id": F.col("request_id") + F.col("_day"), "move_date": F.date_add("move_date", F.col("_day")),
    })


def staged_candidates(
    t: Tables, ctx: DataFrame, whitelist=(), days: int = 1, parts: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return (eligible candidates with all their terms, outcome of every candidate).

    Rules run in three rounds, each on the survivors of the one before: the
    licence, volume and minimum-distance rules on the raw candidates; coverage
    and the service rules on those left; calendar capacity last.  A
    candidate is tagged with the first stage it failed, in a narrow outcome
    frame (request, card, mover, stage) that the rejection reasons are
    computed from.  Eligible candidates need no tag: every rule that the request
    and the card decide alone is applied as they meet, before coverage is looked
    up.  Candidates are far more than requests and cards, so both
    frames are computed where they are read, in one pass over the requests,
    and neither is shuffled or written.

    Only the last round depends on the move date.  With `days` above 1 it runs
    for each of that many days, on what the other rounds left once; the ids
    after each request's must then be free.  `parts` is that of :func:`candidate_pairs`.
    """
    compile_long_plans(t.spark)
    # Every branch starts from the requests: they are read from a table, whatever plan made them.
    asked = materialize(ctx, "matched_requests").withColumn("_wanted", services_wanted())
    cands = candidate_pairs(t, asked, whitelist, parts)
    v = F.col("volume")
    pu_state = F.col("pu.state")
    within_volume = F.col("max_cubic_feet").isNull() | (v <= F.col("max_cubic_feet"))
    interstate_ok = F.col("_interstate")
    intrastate_ok = F.array_contains("_authorised", pu_state)
    haul = F.col("haul")
    storage_ok = F.when(F.col("zip_state") != pu_state, interstate_ok).when(
        F.col("zip_state") == pu_state, intrastate_ok
    )
    licensed = (
        F.when(haul == "interstate", interstate_ok & (within_volume | F.col("for_estimate")))
        .when(haul == "intrastate", intrastate_ok & (within_volume | F.col("for_estimate")))
        .otherwise(storage_ok & within_volume)
    )
    wh = (F.col("latitude"), F.col("longitude"))
    short_base = F.when(
        F.col("do.latitude").isNotNull() & F.col("do.longitude").isNotNull(), _miles(_pos("do"), _pos("pu"))
    ).otherwise(F.col("distance_to_pu"))
    too_short = (
        (haul != "interstate")
        & pu_state.isin(*MINIMUM_DISTANCE_STATES)
        & (F.col("local_consult_only") == False)
        & (F.col("minimum_job_distance").cast("double") >= short_base)
    )
    first = cands.withColumn("failed_stage", _first_failed([(2, ~is_true(licensed)), (3, _deleted(too_short))]))
    passed = first.filter(F.col("failed_stage").isNull()).drop("failed_stage")

    lacking = F.col("_wanted").bitwiseAND(F.col("_lacked"))
    lacks = lambda stage: lacking.bitwiseAND(F.lit(1 << stage)) != 0
    epu_far = _deleted(F.col("extra_pick_up_enabled") & (_miles(_pos("epu"), wh) > F.col("range").cast("double")))
    kind = F.col("location_type")
    edo_far = F.when(kind == "local", _miles(wh, _pos("edo")) > F.col("drop_off_mileage").cast("double")).when(
        kind == "state",
        _miles(_pos("do"), _pos("edo"))
        > F.greatest(F.lit(float(STATE_EXTRA_DROP_OFF_FLOOR)), F.col("drop_off_mileage").cast("double")),
    ).when(
        kind == "city",
        great_circle_miles(
            F.col("location_latitude"), F.col("location_longitude"), F.col("edo.latitude"), F.col("edo.longitude")
        )
        > F.col("location_range").cast("double"),
    )
    edo_far = F.col("extra_drop_off_enabled") & _deleted(edo_far)
    box_far = F.col("box_date").isNotNull() & _deleted(
        (F.col("distance_to_pu") * F.lit(METRES_PER_MILE * MILES_PER_METRE)) > F.col("box_delivery_range").cast("double")
    )
    far = {4: epu_far | kind.isNull(), 5: edo_far, 9: box_far}
    service_checks = [(stage, lacks(stage) | far[stage] if stage in far else lacks(stage)) for stage in range(4, 16)]
    second = with_coverage(passed, t).withColumn("failed_stage", _first_failed(service_checks))
    # In the order of their cost.
    fitting = cands.filter(lacking == 0).filter(is_true(licensed)).filter(~_deleted(too_short)).filter(~epu_far).filter(~box_far)
    served = with_coverage(fitting, t).filter(kind.isNotNull() & ~edo_far).withColumn("failed_stage", F.lit(None).cast("int"))
    load = broadcast_if_small(booked_load(t.jobs, t.move_plans, t.price_charts))
    offered = lambda rows: with_calendar(t, rows if days == 1 else on_each_day(rows, days), load)
    eligible = offered(served).filter(F.col("failed_stage").isNull()).drop("failed_stage")
    outcome = first.filter(F.col("failed_stage").isNotNull()).select(*OUTCOME_COLUMNS).unionByName(
        offered(second).select(*OUTCOME_COLUMNS)
    )
    return eligible, outcome


def with_calendar(t: Tables, served: DataFrame, load: DataFrame) -> DataFrame:
    """Add the calendar's rates and free capacity; candidates without room on the day fail here, if not before.

    `load` holds the bookings per mover and day.
    """
    sit = F.col("sit_date").isNotNull()
    # Calendar: rates from the candidate's own card on the move date; capacity
    # from the mover's newest card when the candidate is the pinned card.
    served = served.withColumn(
        "_cap_chart",
        F.when(F.col("price_chart_id") == F.col("frozen_pc_id"), F.col("frozen_latest_pc_id")).otherwise(
            F.col("price_chart_id")
        ),
    )
    cal = t.daily_adjustments
    small = t.rows("daily_adjustments") <= DEFAULT_BROADCAST_ROWS
    served = calendar_terms(served, cal, "price_chart_id", "move_date", broadcast=small)
    served = calendar_terms(served, cal, "_cap_chart", "move_date", prefix="_cap_", broadcast=small)
    served = calendar_terms(served, cal, "_cap_chart", "sit_date", prefix="_sit_", broadcast=small)
    day_load = load.select(
        F.col("mover_id").alias("_lm"), F.col("move_date").alias("_ld"), F.col("am").alias("_am"), F.col("pm").alias("_pm")
    )
    sit_load = load.select(
        F.col("mover_id").alias("_sm"), F.col("move_date").alias("_sd"), F.col("am").alias("_sam"), F.col("pm").alias("_spm")
    )
    served = served.join(
        day_load, (F.col("mover_id") == F.col("_lm")) & (F.col("move_date") == F.col("_ld")), "left"
    ).join(sit_load, (F.col("mover_id") == F.col("_sm")) & (F.col("sit_date") == F.col("_sd")), "left")
    am = F.coalesce(F.col("_am"), F.lit(0))
    pm = F.coalesce(F.col("_pm"), F.lit(0))
    net_am, net_pm = net_capacity(F.col("_cap_capacity_primary"), F.col("_cap_capacity_secondary"), am, pm)
    sam = F.coalesce(F.col("_sam"), F.lit(0))
    spm = F.coalesce(F.col("_spm"), F.lit(0))
    sit_avail, _ = net_capacity(F.col("_sit_capacity_primary"), F.col("_sit_capacity_secondary"), sam, spm)
    served = served.withColumns(
        {"net_am": net_am.cast("int"), "net_pm": net_pm.cast("int"), "sit_avail": sit_avail.cast("int")}
    )
    slot_open = F.col("for_estimate") | is_true(
        F.when(F.col("slot") == "am", F.col("net_am") > 0).otherwise(F.col("net_pm") > 0)
    )
    sit_full = sit & ~F.col("for_estimate") & (F.col("sit_avail") <= 0)
    failed = F.coalesce(F.col("failed_stage"), _first_failed([(16, ~slot_open), (17, _deleted(sit_full))]))
    served = served.withColumn("failed_stage", failed)
    return served.drop(*[c for c in served.columns if c.startswith("_")])


def eligible_movers(ctx: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per request, the sorted ids of movers passing every rule (empty when none)."""
    ids = eligible.groupBy("request_id").agg(
        F.sort_array(F.collect_set("mover_id")).alias("mover_ids")
    )
    return ctx.select("request_id", "move_plan_id").join(ids, "request_id", "left").select(
        "request_id",
        "move_plan_id",
        F.coalesce(F.col("mover_ids"), F.array().cast("array<bigint>")).alias("mover_ids"),
    )


def maybe_unserved(t: Tables, ctx: DataFrame, whitelist=()) -> DataFrame:
    """The requests without those that a part of the movers can already serve.

    One mover that passes every rule settles that a request is served.  With
    many movers, requests therefore meet a part of them first, and only those
    still unserved have to be held against all.
    """
    parts = min(MOST_PARTS, t.rows("movers") // MOVERS_FIRST)
    if parts < 2:
        return ctx
    eligible, _ = staged_candidates(t, ctx, whitelist, parts=parts)
    return materialize(ctx.join(eligible.select("request_id").distinct(), "request_id", "left_anti"), "unserved_requests")


def rejection_reasons(t: Tables, ctx: DataFrame, outcome: DataFrame, whitelist=()) -> DataFrame:
    """For each request no mover can serve: the stage where its last candidate dropped out.

    Out-of-range cards never become candidates, so "no visible mover at all"
    is told apart from "none in pick-up range" by counting each request's
    visible movers separately.
    """
    per_request = outcome.groupBy("request_id").agg(
        F.count_if(F.col("failed_stage").isNull()).alias("_ok"),
        F.max("failed_stage").alias("_stage"),
    )
    sites = _chart_sites(t, whitelist).select("mover_id", "_visible", "_live").distinct()
    visible_ids = sites.filter(F.col("_visible")).select("mover_id")
    any_visible = visible_ids.limit(1).count() > 0
    listed = (
        ctx.filter(F.col("mover_ids").isNotNull())
        .select("request_id", "for_estimate", "partner_movers", F.explode("mover_ids").alias("mover_id"))
        .join(broadcast_dimension(sites, t, "price_charts"), "mover_id")
        .filter(F.col("_visible") | F.col("for_estimate") | (F.col("_live") & is_true(F.array_contains("partner_movers", F.col("mover_id")))))
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("_listed"))
    )
    base = ctx.select("request_id", "move_plan_id", "mover_ids", "partner_movers", "for_estimate", "haul").join(
        per_request, "request_id", "left"
    ).join(listed, "request_id", "left")
    has_visible = (
        F.when(F.col("mover_ids").isNotNull(), F.coalesce(F.col("_listed"), F.lit(0)) > 0)
        .when(F.col("for_estimate") | F.col("partner_movers").isNotNull(), F.lit(True))
        .otherwise(F.lit(any_visible))
    )
    stage = (
        F.when(F.coalesce(F.col("_ok"), F.lit(0)) > 0, F.lit(None))
        .when(F.col("_stage").isNotNull(), F.col("_stage"))
        .when(has_visible, F.lit(2))
        .otherwise(F.lit(1))
    )
    names = F.create_map(*[x for s, n in STAGES for x in (F.lit(s), F.lit(n))])
    reason = F.when(stage == 2, F.concat(F.lit("pickup_"), F.col("haul"))).otherwise(names[stage])
    return (
        base.withColumn("stage", stage.cast("int"))
        .filter(F.col("stage").isNotNull())
        .select("request_id", "move_plan_id", "stage", reason.alias("reason"))
    )


def rejection_summary(ctx: DataFrame, rejections: DataFrame) -> DataFrame:
    """Unserved plans per origin (pick-up) state and rejection reason, largest first.

    Shows where supply is missing and which rule the last candidates failed.
    The origin state is the pick-up's as stored, as in the supply report.
    """
    origin = ctx.select("request_id", F.col("pu.state").alias("origin_state"))
    return (
        rejections.join(origin, "request_id")
        .groupBy("origin_state", "stage", "reason")
        .agg(F.count_distinct("move_plan_id").alias("plans"))
        .orderBy(F.desc("plans"), F.asc_nulls_last("origin_state"), "stage", "reason")
    )


def run_eligible_movers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ctx = materialize(request_context(t, requests_for_all_plans(t.move_plans)), "quote_requests")
    eligible, _ = staged_candidates(t, ctx)
    return eligible_movers(ctx, eligible)


def explained_requests(t: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests that may be unserved, with their facts, and the reasons of those that are."""
    ctx = maybe_unserved(t, materialize(request_context(t, requests), "quote_requests"))
    _, outcome = staged_candidates(t, ctx)
    return ctx, rejection_reasons(t, ctx, outcome)


def run_rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return explained_requests(t, requests_for_all_plans(t.move_plans))[1]


def run_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rejection_summary(*explained_requests(t, requests_for_all_plans(t.move_plans)))
