"""Who the shop's users are and how far their sessions get.

* ``user_profiles``: one row per user, the lookup table of event enrichment.
* ``session_funnel``: sessions per day and segment that get from page view to
  click, cart, checkout and purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions import scalars as fx
from pricewell.operators import scan
from pricewell.plans import ingest, user_features
from pricewell.session import materialize, release
from pricewell.sources import sinks
from pricewell.sources.tables import read_table

# Column that counts the sessions reaching a step, with the action of the step.
FUNNEL = {"viewed": "page_view", "clicked": "product_click", "carted": "cart_add",
          "checked_out": "checkout", "purchased": "purchase"}


def user_profiles(spark: SparkSession, data_dir: str,
                  hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Each user's usual device, first referral source, segment and totals.

    The usual device is the known one that most events carry; of equally
    frequent ones, that used last.  It is 'unknown' for users without any.
    """
    events = scan.by_heat(
        ingest.stored_events(spark, data_dir, hot_rows=hot_rows), ["user_id"], "event_ms",
        lambda ev, split: scan.previous_value(ev, split, user_features.ORDER, "event_ms", "_prev_ms"),
        hot_rows=hot_rows, probe=read_table(spark, data_dir, "click_events").select("user_id"))
    at = F.struct(*user_features.ORDER)
    opens = F.col("_prev_ms").isNull() | (F.col("event_ms") - F.col("_prev_ms") > fx.SESSION_GAP_MS)
    per_device = events.groupBy("user_id", "device_type").agg(
        F.count("*").alias("n"), F.max(at).alias("latest"), F.min(at).alias("earliest"),
        F.min_by("referral_source", at).alias("referral"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count_if(opens).alias("sessions"), F.count_if(F.col("action") == "purchase").alias("purchases"))
    known = F.when(F.col("device_type") != "unknown", F.struct("n", "latest"))
    users = per_device.groupBy("user_id").agg(
        F.coalesce(F.max_by("device_type", known), F.lit("unknown")).alias("device_type"),
        F.min_by("referral", "earliest").alias("referral_source"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("sessions").alias("sessions"), F.sum("purchases").alias("purchases"))
    return users.select("user_id", "device_type", "referral_source",
                        fx.user_segment(F.col("referral_source"), F.col("device_type")).alias("user_segment"),
                        "first_seen", "last_seen", "sessions", "purchases")


def write_user_profiles(spark: SparkSession, data_dir: str, store_dir: str) -> str:
    """Put the profiles into the store keyed by user_id, in place of those users' earlier ones."""
    rows = materialize(user_profiles(spark, data_dir))
    path = sinks.replace_groups(spark, rows, store_dir, "user_id", rows)
    release(rows)
    return path


def session_funnel(spark: SparkSession, data_dir: str,
                   hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per day and segment, the sessions that reach each step of the funnel.

    A session reaches a step if the step's action comes after one that reached
    the step before; other events may lie between.
    """
    events = scan.by_heat(ingest.stored_events(spark, data_dir, hot_rows=hot_rows), ["user_id"], "event_ms",
                          _with_steps, hot_rows=hot_rows,
                          probe=read_table(spark, data_dir, "click_events").select("user_id"))
    segment = fx.user_segment(F.col("referral_source"), F.col("device_type"))
    sessions = events.groupBy("user_id", "session_no").agg(
        F.min("event_time").alias("start"),
        F.max(F.when(F.col("action_count") == 1, segment)).alias("user_segment"),
        *[F.max(step).alias(step) for step in FUNNEL])
    return (sessions.groupBy(fx.utc_date(F.col("start")).alias("day"), "user_segment")
            .agg(F.count("*").alias("sessions"), *[F.count_if(step).alias(step) for step in FUNNEL]))


def _with_steps(events: DataFrame, split: scan.Split) -> DataFrame:
    """Sessionized events, each with a flag per step: whether this event reaches it."""
    ev = user_features.number_sessions(events, split)
    before = None
    for step, action in FUNNEL.items():
        reaches = F.col("action") == action
        if before:
            # The latest session in which an event so far reached the step before.
            ev = scan.running(ev, split, user_features.ORDER,
                              {f"_{before}": ("max", F.when(F.col(before), F.col("session_no")))})
            reaches = reaches & F.coalesce(F.col(f"_{before}") == F.col("session_no"), F.lit(False))
        ev = ev.withColumn(step, reaches)
        before = step
    return ev.drop(scan.BUCKET)


USER_PROFILES_SQL = user_features.FEATURE_WALK_SQL + """,
devices AS (
  SELECT user_id, device_type, row_number() OVER (
    PARTITION BY user_id ORDER BY count(*) DESC, max(event_ms::HUGEINT * 1000000000000 + event_id) DESC) AS place
  FROM accepted WHERE device_type <> 'unknown' GROUP BY user_id, device_type),
firsts AS (
  SELECT user_id, referral_source FROM accepted
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ms, event_id) = 1),
totals AS (
  SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
         max(session_no)::BIGINT AS sessions, count(*) FILTER (WHERE action = 'purchase') AS purchases
  FROM features GROUP BY user_id)
SELECT user_id, coalesce(device_type, 'unknown') AS device_type, referral_source,
       CASE WHEN referral_source IN ('google_ads', 'facebook_ads') THEN 'paid_acquisition'
            WHEN device_type = 'mobile' THEN 'mobile_browser' ELSE 'organic' END AS user_segment,
       first_seen, last_seen, sessions, purchases
FROM totals JOIN firsts USING (user_id)
LEFT JOIN (SELECT * FROM devices WHERE place = 1) USING (user_id)
"""

# The earliest event of each step after that of the step before, session by session.
SESSION_FUNNEL_SQL = user_features.FEATURE_WALK_SQL + """,
s AS (SELECT f.user_id, f.session_no, f.action, f.action_count AS i, w.user_segment, f.session_start
      FROM features f JOIN walk w USING (event_id)),
p1 AS (SELECT user_id, session_no, min(i) AS i FROM s WHERE action = 'page_view' GROUP BY ALL),
p2 AS (SELECT s.user_id, s.session_no, min(s.i) AS i FROM s JOIN p1 p USING (user_id, session_no)
       WHERE action = 'product_click' AND s.i > p.i GROUP BY ALL),
p3 AS (SELECT s.user_id, s.session_no, min(s.i) AS i FROM s JOIN p2 p USING (user_id, session_no)
       WHERE action = 'cart_add' AND s.i > p.i GROUP BY ALL),
p4 AS (SELECT s.user_id, s.session_no, min(s.i) AS i FROM s JOIN p3 p USING (user_id, session_no)
       WHERE action = 'checkout' AND s.i > p.i GROUP BY ALL),
p5 AS (SELECT s.user_id, s.session_no, min(s.i) AS i FROM s JOIN p4 p USING (user_id, session_no)
       WHERE action = 'purchase' AND s.i > p.i GROUP BY ALL)
SELECT CAST(session_start AS DATE) AS day, user_segment, count(*) AS sessions, count(p1.i) AS viewed,
       count(p2.i) AS clicked, count(p3.i) AS carted, count(p4.i) AS checked_out, count(p5.i) AS purchased
FROM (SELECT * FROM s WHERE i = 1) s
LEFT JOIN p1 USING (user_id, session_no) LEFT JOIN p2 USING (user_id, session_no)
LEFT JOIN p3 USING (user_id, session_no) LEFT JOIN p4 USING (user_id, session_no)
LEFT JOIN p5 USING (user_id, session_no)
GROUP BY ALL
"""
