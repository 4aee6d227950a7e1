"""Column expressions for the shop's scoring formulas.

All are built-in Spark expressions, so they run inside whole-stage codegen
and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine click actions the ingestion API accepts (exact text).
VALID_ACTIONS = ["page_view", "search", "filter_apply", "product_click", "cart_add",
                 "cart_remove", "wishlist_add", "checkout", "purchase"]

# Engagement weight of each action; an unknown action weighs 1.
ACTION_WEIGHTS = {"page_view": 1, "search": 2, "filter_apply": 2, "product_click": 3,
                  "cart_add": 5, "cart_remove": -2, "wishlist_add": 4, "checkout": 8,
                  "purchase": 10}

# Actions that count as demand for a SKU, with their demand weights.
DEMAND_WEIGHTS = {"page_view": 1, "product_click": 3, "cart_add": 5}

# Actions that signal cart intent.
CART_ACTIONS = ["cart_add", "wishlist_add", "checkout"]

# Willingness-to-pay by user segment; by referral source for the simulator's variant.
SEGMENT_WTP = {"paid_acquisition": 0.75, "mobile_browser": 0.55, "organic": 0.60}
REFERRAL_WTP = {"google_ads": 0.75, "facebook_ads": 0.72}
DEFAULT_WTP = 0.60

SESSION_GAP_MS = 30 * 60 * 1000
ENGAGEMENT_STEP = 0.05        # engagement added per weight unit
ENGAGEMENT_CAP_UNITS = 20     # 1.0 / 0.05
AFFINITY_DECAY = 0.7          # affinity after n hits is 1 - 0.7^n
VELOCITY_CAP = 500.0
DEFAULT_ELASTICITY = -1.2
DEFAULT_INVENTORY_RATIO = 0.5
DEFAULT_DAYS_TO_RESTOCK = 7.0


def _lookup(col: Column, table: dict, default) -> Column:
    expr = None
    for k, v in table.items():
        expr = (F.when(col == F.lit(k), F.lit(v)) if expr is None
                else expr.when(col == F.lit(k), F.lit(v)))
    return expr.otherwise(F.lit(default))


def action_weight(action: Column) -> Column:
    """Engagement weight of an action, 1 for unknown actions."""
    return _lookup(action, ACTION_WEIGHTS, 1)


def demand_weight(action: Column) -> Column:
    """Demand weight of an action, null when it is not a demand action."""
    expr = None
    for k, v in DEMAND_WEIGHTS.items():
        expr = (F.when(action == F.lit(k), F.lit(v)) if expr is None
                else expr.when(action == F.lit(k), F.lit(v)))
    return expr


def is_cart_action(action: Column) -> Column:
    return action.isin(CART_ACTIONS)


def event_time_ms(ts: Column, ingest_ts: Column) -> Column:
    """Client event time in epoch ms; a null or 0 ``ts`` falls back to landing time."""
    return F.when(ts.isNotNull() & (ts != 0), ts).otherwise(F.unix_millis(ingest_ts))


def user_segment(referral: Column, device: Column) -> Column:
    """paid_acquisition for ad referrals, else mobile_browser on mobile, else organic."""
    return (F.when(referral.isin("google_ads", "facebook_ads"), F.lit("paid_acquisition"))
             .when(device == F.lit("mobile"), F.lit("mobile_browser"))
             .otherwise(F.lit("organic")))


def segment_wtp(segment: Column) -> Column:
    return _lookup(segment, SEGMENT_WTP, DEFAULT_WTP)


def referral_wtp(referral: Column) -> Column:
    return _lookup(referral, REFERRAL_WTP, DEFAULT_WTP)


# Calendar parts are computed from epoch seconds, so they are UTC whatever
# the session time zone is.

def _epoch_s(t: Column) -> Column:
    return F.unix_seconds(t)


def hour_of_day(t: Column) -> Column:
    """UTC hour 0–23."""
    return F.pmod(F.floor(_epoch_s(t) / 3600), F.lit(24)).cast("int")


def day_of_week(t: Column) -> Column:
    """UTC weekday, Monday = 0 … Sunday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(_epoch_s(t) / 86400) + 3, F.lit(7)).cast("int")


def utc_date(t: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(_epoch_s(t) / 86400).cast("int"))


def utc_minute(t: Column) -> Column:
    """The timestamp truncated to its minute (minutes are the same in every zone
    with whole-minute offsets; computed on epoch seconds)."""
    return F.timestamp_seconds(F.floor(_epoch_s(t) / 60) * 60)


def cyclic(value: Column, period: int) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi) * value / F.lit(period)
    return F.sin(angle), F.cos(angle)


def intent_prob(engagement: Column, cart: Column, action_count: Column) -> Column:
    """Purchase intent: logistic of engagement, cart signal and session depth."""
    x = (F.lit(0.5) * engagement + F.lit(1.5) * cart
         + F.lit(0.2) * F.least(action_count / F.lit(20.0), F.lit(1.0)) - F.lit(0.3))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def affinity(hits: Column) -> Column:
    """Affinity after ``hits`` exposures of an EWMA with weight 0.3."""
    return F.lit(1.0) - F.pow(F.lit(AFFINITY_DECAY), hits)


def inventory_ratio(stock: Column, reorder: Column) -> Column:
    return F.round(F.least(F.lit(1.0), stock / F.greatest(reorder, F.lit(1.0))), 4)


def competitor_delta(our: Column, comp: Column) -> Column:
    """(our - competitor) / our: positive when we are dearer."""
    return F.round((our - comp) / our, 4)


def competitor_price(delta: Column, base: Column) -> Column:
    """Competitor price rebuilt from a feed delta (positive = we are dearer)."""
    return base * (F.lit(1.0) - delta)


def discount_pct(base: Column, final: Column) -> Column:
    return F.greatest(F.lit(0.0), F.round(F.try_divide(base - final, base) * F.lit(100.0), 2))


def cap_velocity(raw: Column) -> Column:
    return F.round(F.least(raw.cast("double"), F.lit(VELOCITY_CAP)), 2)


def session_bucket_id(user: Column, ts_ms: Column) -> Column:
    """``sess_{user}_{epoch_s // 1800}``: a clock-aligned half-hour session key."""
    return F.concat_ws("_", F.lit("sess"), user, F.floor(ts_ms / 1000 / 1800).cast("string"))
