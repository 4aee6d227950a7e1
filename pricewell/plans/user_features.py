"""User features after every accepted click event, and what is built on them.

The stateful per-user walk (session gap, clamped engagement, category
exposures) is expressed with closed forms over running aggregates, so the
batch job has no per-row state:

* session number = running count of events opening a session (gap > 30 min);
* engagement in weight units is a random walk clamped above at 20
  (1.0 / 0.05).  With S the running weight sum within the session,
  ``units = S - max(0, running max of (S - 20))``;
* affinity after h exposures to a category is ``1 - 0.7^h``, h being a
  running count per (user, category); the user's top affinity is that of
  the running maximum of h.

Every running aggregate goes through ``operators.scan`` so a very active
user is split into time buckets instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions import scalars as fx
from pricewell.operators import scan
from pricewell.plans import ingest
from pricewell.sources import sinks
from pricewell.sources.tables import read_table

ORDER = ["event_ms", "event_id"]
USER_STORE_TTL_S = 1800
# Session numbers are folded into one running maximum per user by giving
# each session its own band of this width (weight sums stay far below it).
SESSION_BAND = 1 << 40

USER_FEATURE_COLUMNS = ["engagement_score", "intent_prob", "category_affinity", "top_affinity",
                        "segment_wtp"]


def _probe(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return read_table(spark, data_dir, "click_events").select(*cols)


def enrich(events: DataFrame, keep: Sequence[str] = ("event_id", "user_id", "event_time")) -> DataFrame:
    """The columns ``keep`` with time parts, cyclic encodings and user segment."""
    t = F.col("event_time")
    hour, dow = fx.hour_of_day(t), fx.day_of_week(t)
    tsin, tcos = fx.cyclic(hour, 24)
    dsin, dcos = fx.cyclic(dow, 7)
    return events.select(
        *keep, hour.alias("hour_of_day"),
        dow.alias("day_of_week"), tsin.alias("time_of_day_sin"), tcos.alias("time_of_day_cos"),
        dsin.alias("day_of_week_sin"), dcos.alias("day_of_week_cos"),
        fx.user_segment(F.col("referral_source"), F.col("device_type")).alias("user_segment"))


def enrich_click_events(spark: SparkSession, data_dir: str,
                        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Accepted events with time-of-day, weekday, cyclic encodings and segment."""
    return enrich(ingest.accepted_events(spark, data_dir, hot_rows=hot_rows))


def sessionize(events: DataFrame, hot_rows: int = scan.DEFAULT_HOT_ROWS,
               probe: DataFrame | None = None) -> DataFrame:
    """Add session_no, session_start (ms), action_count and the engagement
    walk (``_units``: engagement in 0.05 steps) to accepted events."""
    return scan.by_heat(events, ["user_id"], "event_ms",
                        lambda ev, split: number_sessions(ev, split).drop(scan.BUCKET),
                        hot_rows=hot_rows, probe=probe)


@dataclass(frozen=True)
class Walk:
    """What a row adds to its user's walk, and the order in which rows are taken.

    A row may stand for earlier ones: then it brings their session number,
    weight units, actions and category hits instead of those of one event.
    """
    order: Sequence[str] = tuple(ORDER)
    sessions: Column = field(default_factory=lambda: F.lit(1).cast("long"))
    units: Column = field(default_factory=lambda: fx.action_weight(F.col("action")).cast("long"))
    actions: Column = field(default_factory=lambda: F.lit(1).cast("long"))
    hits: Column = field(default_factory=lambda: F.lit(1).cast("long"))


def number_sessions(ev: DataFrame, split: scan.Split, walk: Walk | None = None) -> DataFrame:
    walk = walk or Walk()
    order = list(walk.order)
    if order[0] == "event_ms":
        ev = scan.previous_value(ev, split, order, "event_ms", "_prev_ms")
    else:  # event times may fall in this order, the order's own columns don't
        ev = ev.withColumn("_taken", F.struct(*order, F.col("event_ms").alias("_ms")))
        ev = scan.previous_value(ev, split, order, "_taken", "_before")
        ev = ev.withColumn("_prev_ms", F.col("_before._ms")).drop("_taken", "_before")
    opens = F.col("_prev_ms").isNull() | (F.col("event_ms") - F.col("_prev_ms") > fx.SESSION_GAP_MS)
    ev = ev.withColumns({"_open": opens, "_w": walk.units, "_n": walk.actions})
    is_open = F.col("_open")
    ev = scan.running(ev, split, order, {
        "session_no": ("sum", F.when(is_open, walk.sessions).otherwise(F.lit(0).cast("long"))),
        "_g": ("sum", F.col("_w")), "_c": ("sum", F.col("_n"))})
    ev = scan.running(ev, split, order, {
        "_g0": ("last", F.when(is_open, F.col("_g") - F.col("_w"))),
        "_c0": ("last", F.when(is_open, F.col("_c") - F.col("_n"))),
        "_start_ms": ("last", F.when(is_open, F.col("event_ms")))})
    ev = ev.withColumn("_s", F.col("_g") - F.col("_g0"))
    band = F.col("session_no") * F.lit(SESSION_BAND)
    ev = scan.running(ev, split, order, {"_mv": ("max", band + F.col("_s"))})
    over = F.greatest(F.lit(0), F.col("_mv") - band - F.lit(fx.ENGAGEMENT_CAP_UNITS))
    return (ev.withColumn("_units", F.col("_s") - over)
              .withColumn("action_count", (F.col("_c") - F.col("_c0")).cast("int"))
              .withColumn("session_no", F.col("session_no").cast("int"))
              .drop("_prev_ms", "_open", "_w", "_n", "_g", "_c", "_g0", "_c0", "_s", "_mv"))


def sessionize_events(spark: SparkSession, data_dir: str,
                      hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Sessions per user: a gap of more than 30 minutes opens the next one."""
    ev = sessionize(ingest.stored_events(spark, data_dir, hot_rows=hot_rows), hot_rows,
                    _probe(spark, data_dir, ["user_id"]))
    return ev.select("event_id", "user_id", "event_time", "session_no",
                     F.timestamp_millis("_start_ms").alias("session_start"), "action_count")


def with_features(events: DataFrame, hot_rows: int = scan.DEFAULT_HOT_ROWS,
                  user_probe: DataFrame | None = None,
                  category_probe: DataFrame | None = None, walk: Walk | None = None,
                  time_ms: Column | str = "event_ms") -> DataFrame:
    """Sessionized events plus the five user features (rounded to 4 dp).

    Users are split by heat once; a hot user's (user, category) hit counts
    reuse its time buckets.  ``category_probe`` is accepted for callers that
    pass it; heat is decided per user.  ``walk`` may set another order, with
    ``time_ms`` as its time."""
    return scan.by_heat(events, ["user_id"], time_ms, lambda ev, split: _features(ev, split, walk),
                        hot_rows=hot_rows, probe=user_probe)


def _features(ev: DataFrame, split: scan.Split, walk: Walk | None = None) -> DataFrame:
    walk = walk or Walk()
    ev = number_sessions(ev, split, walk)
    csplit = scan.Split(("user_id", "category"), split.any_hot)
    ev = scan.running(ev, csplit, walk.order, {"_hits": ("sum", walk.hits)})
    ev = ev.withColumn("_hits", F.when(F.col("category").isNotNull(), F.col("_hits")))
    ev = scan.running(ev, split, walk.order, {"_top_hits": ("max", F.col("_hits"))}).drop(scan.BUCKET)
    engagement = F.col("_units") * F.lit(fx.ENGAGEMENT_STEP)
    cart = fx.is_cart_action(F.col("action")).cast("double")
    segment = fx.user_segment(F.col("referral_source"), F.col("device_type"))
    return ev.select(
        "*",
        F.round(engagement, 4).alias("engagement_score"),
        F.round(fx.intent_prob(engagement, cart, F.col("action_count")), 4).alias("intent_prob"),
        F.round(F.coalesce(fx.affinity(F.col("_hits")), F.lit(0.0)), 4).alias("category_affinity"),
        F.round(F.coalesce(fx.affinity(F.col("_top_hits")), F.lit(0.0)), 4).alias("top_affinity"),
        F.round(fx.segment_wtp(segment), 4).alias("segment_wtp"))


def user_feature_rows(spark: SparkSession, data_dir: str,
                      hot_rows: int = scan.DEFAULT_HOT_ROWS,
                      accepted: DataFrame | None = None) -> DataFrame:
    """All columns of the feature walk, for jobs that need more than the vector.
    ``accepted`` may pass in already computed accepted events."""
    if accepted is None:
        accepted = ingest.stored_events(spark, data_dir, hot_rows=hot_rows)
    return with_features(accepted, hot_rows,
                         _probe(spark, data_dir, ["user_id"]),
                         _probe(spark, data_dir, ["user_id", "category"]))


def user_features(spark: SparkSession, data_dir: str,
                  hot_rows: int = scan.DEFAULT_HOT_ROWS,
                  accepted: DataFrame | None = None) -> DataFrame:
    """The user feature vector after every accepted click event."""
    return user_feature_rows(spark, data_dir, hot_rows, accepted).select(
        "event_id", "user_id", "event_time", *USER_FEATURE_COLUMNS)


def write_user_features(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the feature rows partitioned by event date (a rerun replaces them)."""
    sinks.overwrite(user_features(spark, data_dir)
                    .withColumn("event_date", fx.utc_date(F.col("event_time"))),
                    out_dir, partition_by=["event_date"])


def user_category_affinity(spark: SparkSession, data_dir: str,
                           hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Final affinity of each user to every category they touched."""
    ev = ingest.accepted_events(spark, data_dir, hot_rows=hot_rows)
    return (ev.filter(F.col("category").isNotNull())
              .groupBy("user_id", "category")
              .agg(F.count("*").alias("hits"), F.max("event_time").alias("last_seen"))
              .select("user_id", "category", "hits",
                      F.round(fx.affinity(F.col("hits")), 4).alias("affinity"), "last_seen"))


STORE_COLUMNS = ["engagement_score", "intent_prob", "category_affinity", "segment_wtp"]


def feature_store_rows(features: DataFrame) -> DataFrame:
    """Latest vector per user with its 30-minute expiry."""
    latest = sinks.latest_per_key(
        features.select("user_id", "event_time", "event_id", *STORE_COLUMNS),
        ["user_id"], [F.col("event_time"), F.col("event_id")])
    return latest.select("user_id", *STORE_COLUMNS, F.col("event_time").alias("updated_at"),
                         (F.col("event_time") + F.expr(f"INTERVAL {USER_STORE_TTL_S} SECONDS"))
                         .alias("expires_at"))


def user_feature_store(spark: SparkSession, data_dir: str,
                       hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """The user feature lookup table for pricing: latest row per user."""
    return feature_store_rows(user_features(spark, data_dir, hot_rows))


def merge_user_feature_store(spark: SparkSession, data_dir: str, store_dir: str) -> str:
    """Merge the latest vectors into the keyed store; newer rows win."""
    return sinks.merge_latest(spark, user_feature_store(spark, data_dir), store_dir,
                              ["user_id"], ["updated_at"])


def session_summaries(spark: SparkSession, data_dir: str,
                      hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per user session for offline training and reporting."""
    ev = user_feature_rows(spark, data_dir, hot_rows)
    return (ev.groupBy("user_id", "session_no")
              .agg(F.min("event_time").alias("session_start"),
                   F.max("event_time").alias("session_end"),
                   F.count("*").alias("events"),
                   F.count_distinct("product_id").alias("products"),
                   F.count_if(F.col("action") == "cart_add").alias("cart_adds"),
                   F.count_if(F.col("action") == "purchase").alias("purchases"),
                   F.max_by("engagement_score", F.struct("event_ms", "event_id"))
                   .alias("final_engagement")))


def append_session_summaries(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Append summaries to the session table used for offline training."""
    sinks.append(session_summaries(spark, data_dir), table_dir)


FEATURE_WALK_SQL = ingest.ACCEPTED_EVENTS_SQL + """,
u1 AS (
  SELECT *, lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, event_id) AS prev_ms,
    CASE action WHEN 'page_view' THEN 1 WHEN 'search' THEN 2 WHEN 'filter_apply' THEN 2
      WHEN 'product_click' THEN 3 WHEN 'cart_add' THEN 5 WHEN 'cart_remove' THEN -2
      WHEN 'wishlist_add' THEN 4 WHEN 'checkout' THEN 8 WHEN 'purchase' THEN 10 ELSE 1 END AS w
  FROM accepted),
u2 AS (
  SELECT *, sum(CASE WHEN prev_ms IS NULL OR event_ms - prev_ms > 1800000 THEN 1 ELSE 0 END)
      OVER (PARTITION BY user_id ORDER BY event_ms, event_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM u1),
u3 AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id, session_no ORDER BY event_ms, event_id) AS action_count,
    min(event_time) OVER (PARTITION BY user_id, session_no) AS session_start,
    sum(w) OVER (PARTITION BY user_id, session_no ORDER BY event_ms, event_id
                 ROWS UNBOUNDED PRECEDING) AS s
  FROM u2),
u4 AS (
  SELECT *, s - greatest(0, max(s - 20) OVER (PARTITION BY user_id, session_no
                 ORDER BY event_ms, event_id ROWS UNBOUNDED PRECEDING)) AS units,
    CASE WHEN category IS NOT NULL THEN row_number() OVER (PARTITION BY user_id, category
                 ORDER BY event_ms, event_id) END AS hits
  FROM u3),
walk AS (
  SELECT *, max(hits) OVER (PARTITION BY user_id ORDER BY event_ms, event_id
                            ROWS UNBOUNDED PRECEDING) AS top_hits,
    CASE WHEN referral_source IN ('google_ads', 'facebook_ads') THEN 'paid_acquisition'
         WHEN device_type = 'mobile' THEN 'mobile_browser' ELSE 'organic' END AS user_segment
  FROM u4),
features AS (
  SELECT event_id, user_id, event_time, event_ms, session_no, session_start, action_count,
    action, product_id,
    round(units * 0.05, 4) AS engagement_score,
    round(1 / (1 + exp(-(0.5 * units * 0.05
        + 1.5 * CASE WHEN action IN ('cart_add', 'wishlist_add', 'checkout') THEN 1 ELSE 0 END
        + 0.2 * least(action_count / 20.0, 1.0) - 0.3))), 4) AS intent_prob,
    round(coalesce(1 - pow(0.7, hits), 0), 4) AS category_affinity,
    round(coalesce(1 - pow(0.7, top_hits), 0), 4) AS top_affinity,
    CASE user_segment WHEN 'paid_acquisition' THEN 0.75 WHEN 'mobile_browser' THEN 0.55
         ELSE 0.60 END AS segment_wtp
  FROM walk)
"""

SESSIONIZE_EVENTS_SQL = FEATURE_WALK_SQL + """
SELECT event_id, user_id, event_time, session_no, session_start, action_count FROM features
"""

USER_FEATURES_SQL = FEATURE_WALK_SQL + """
SELECT event_id, user_id, event_time, engagement_score, intent_prob, category_affinity,
       top_affinity, segment_wtp FROM features
"""

USER_FEATURE_STORE_SQL = FEATURE_WALK_SQL + """
SELECT user_id, engagement_score, intent_prob, category_affinity, segment_wtp,
       event_time AS updated_at, event_time + INTERVAL 1800 SECOND AS expires_at
FROM features QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC,
                                         event_id DESC) = 1
"""

SESSION_SUMMARIES_SQL = FEATURE_WALK_SQL + """
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE action = 'cart_add') AS cart_adds,
       count(*) FILTER (WHERE action = 'purchase') AS purchases,
       arg_max(engagement_score, event_ms::HUGEINT * 1000000000 + event_id) AS final_engagement
FROM features GROUP BY user_id, session_no
"""

ENRICH_CLICK_EVENTS_SQL = ingest.ACCEPTED_EVENTS_SQL + """
SELECT event_id, user_id, event_time, hour(event_time) AS hour_of_day,
       isodow(event_time) - 1 AS day_of_week,
       sin(2 * pi() * hour(event_time) / 24) AS time_of_day_sin,
       cos(2 * pi() * hour(event_time) / 24) AS time_of_day_cos,
       sin(2 * pi() * (isodow(event_time) - 1) / 7) AS day_of_week_sin,
       cos(2 * pi() * (isodow(event_time) - 1) / 7) AS day_of_week_cos,
       CASE WHEN referral_source IN ('google_ads', 'facebook_ads') THEN 'paid_acquisition'
            WHEN device_type = 'mobile' THEN 'mobile_browser' ELSE 'organic' END AS user_segment
FROM accepted
"""

USER_CATEGORY_AFFINITY_SQL = ingest.ACCEPTED_EVENTS_SQL + """
SELECT user_id, category, count(*) AS hits, round(1 - pow(0.7, count(*)), 4) AS affinity,
       max(event_time) AS last_seen
FROM accepted WHERE category IS NOT NULL GROUP BY user_id, category
"""
