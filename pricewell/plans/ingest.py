"""Click-event ingestion: de-duplicate, refuse bad batches, validate,
rate-limit per user, and the audits built on those decisions.

``classify_click_events`` is the single source of truth: every distinct
event gets ``reject_reason`` (null when accepted) and ``event_ms``, its
event time in epoch ms (client ``ts``, or landing time when ``ts`` is null
or 0).  All other jobs in this module are projections or aggregates of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions import scalars as fx
from pricewell.operators import limiter, scan, windows
from pricewell.session import materialize
from pricewell.sources import sinks
from pricewell.sources.tables import read_table

MAX_BATCH = 50
ID_MAX_LEN = 64
REJECT_ORDER = ["refused_batch", "bad_user_id", "bad_session_id", "bad_action", "rate_limited"]
LATE_MS = 5_000
SLIDING_WINDOW_MS = 60_000
SLIDING_LIMIT = 600

EVENT_COLUMNS = ["event_id", "user_id", "session_id", "action", "product_id", "category",
                 "device_type", "referral_source", "ts", "ingest_ts", "batch_id"]
FEATURE_COLUMNS = ["event_id", "user_id", "action", "product_id", "category", "device_type",
                   "referral_source", "event_ms"]


def _len_ok(c):
    return c.isNotNull() & F.length(c).between(1, ID_MAX_LEN)


def batch_sizes(events: DataFrame) -> DataFrame:
    """Distinct events per batch call."""
    return (events.filter(F.col("batch_id").isNotNull()).select("batch_id", "event_id").distinct()
                  .groupBy("batch_id").agg(F.count("*").alias("_batch_n")))


def pre_limit_checks(events: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Add ``pre_reason``: the first failed check before the rate limiter.

    ``events`` may hold redelivered copies.  Only the few refused batches are
    joined back, written first so that Spark knows how small they are; the
    events then stay where they are.  ``sizes`` may pass in the batch sizes
    when ``events`` is a subset of the log.
    """
    if sizes is None:
        # Copies only add to a batch, so few batches need their distinct events counted.
        large = materialize(events.filter(F.col("batch_id").isNotNull()).groupBy("batch_id").count()
                            .filter(F.col("count") > MAX_BATCH).select("batch_id"))
        sizes = batch_sizes(events.join(large, "batch_id", "left_semi"))
    sizes = materialize(sizes.filter(~F.col("_batch_n").between(1, MAX_BATCH)))
    # Single calls, perhaps most rows, have no batch; their own ids deal them to all tasks.
    def call(spread):
        return F.struct("batch_id", spread.cast("long").alias("spread"))

    spread = F.when(F.col("batch_id").isNull(), F.col("event_id")).otherwise(F.lit(0))
    ev = (events.withColumn("_call", call(spread))
                .join(sizes.select(call(F.lit(0)).alias("_call"), "_batch_n"), "_call", "left").drop("_call"))
    reason = (F.when(F.col("_batch_n").isNotNull(), F.lit("refused_batch"))
               .when(~_len_ok(F.col("user_id")), F.lit("bad_user_id"))
               .when(~_len_ok(F.col("session_id")), F.lit("bad_session_id"))
               .when(~F.col("action").isin(fx.VALID_ACTIONS) | F.col("action").isNull(),
                     F.lit("bad_action")))
    return (ev.withColumn("pre_reason", reason)
              .withColumn("event_ms", fx.event_time_ms(F.col("ts"), F.col("ingest_ts")))
              .drop("_batch_n"))


def classify_click_events(spark: SparkSession, data_dir: str,
                          hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Every distinct click event with ``reject_reason`` and ``event_ms``."""
    raw = read_table(spark, data_dir, "click_events")
    return classify(raw, hot_rows=hot_rows, probe=raw.select("user_id", "ingest_ts"))


def classify(events: DataFrame, hot_rows: int = scan.DEFAULT_HOT_ROWS,
             probe: DataFrame | None = None, sizes: DataFrame | None = None) -> DataFrame:
    """``events`` may hold redelivered copies, of which one is kept; ``probe``
    (user_id, ingest_ts) bounds the users' event counts (see
    ``limiter.anchored_limit``); ``sizes`` overrides the batch sizes (see
    ``pre_limit_checks``)."""
    checked = pre_limit_checks(events, sizes)
    passing = checked.filter(F.col("pre_reason").isNull())
    limited = limiter.anchored_limit(passing, hot_rows=hot_rows, probe=probe)
    limited = limited.withColumn(
        "reject_reason", F.when(~F.col("rate_ok"), F.lit("rate_limited"))).drop("rate_ok")
    failed = (checked.filter(F.col("pre_reason").isNotNull()).dropDuplicates(["event_id"])
                     .withColumn("reject_reason", F.col("pre_reason")))
    return limited.unionByName(failed).drop("pre_reason")


def accepted_view(classified: DataFrame) -> DataFrame:
    """Accepted events in the ingested layout: filled ts and defaults."""
    return (classified.filter(F.col("reject_reason").isNull())
            .select("event_id", "user_id", "session_id", "action", "product_id", "category",
                    F.coalesce("device_type", F.lit("unknown")).alias("device_type"),
                    F.coalesce("referral_source", F.lit("direct")).alias("referral_source"),
                    F.col("event_ms").alias("ts"), "ingest_ts", "batch_id"))


def ingest_click_events(spark: SparkSession, data_dir: str,
                        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Accepted click events, one row per event_id, ts filled and defaults set."""
    return accepted_view(classify_click_events(spark, data_dir, hot_rows=hot_rows))


def accepted_events(spark: SparkSession, data_dir: str,
                    hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Accepted events with ``event_ms`` and ``event_time`` for downstream jobs."""
    return (ingest_click_events(spark, data_dir, hot_rows=hot_rows)
            .withColumn("event_ms", F.col("ts"))
            .withColumn("event_time", F.timestamp_millis(F.col("ts"))))


def stored_events(spark: SparkSession, data_dir: str, hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """``accepted_events`` for jobs that read them several times: written once, with the columns
    ``FEATURE_COLUMNS`` and ``event_time`` only, so that ingestion moves no others."""
    events = accepted_events(spark, data_dir, hot_rows=hot_rows)
    return (materialize(events.select(*FEATURE_COLUMNS))
            .withColumn("event_time", F.timestamp_millis(F.col("event_ms"))))


def write_ingested(spark: SparkSession, data_dir: str, out_dir: str,
                   hot_rows: int = scan.DEFAULT_HOT_ROWS) -> dict[str, str]:
    """Write accepted events partitioned by event date and the quarantine
    (rejected events with their reason).  A rerun replaces both outputs."""
    cls = classify_click_events(spark, data_dir, hot_rows=hot_rows).persist()
    try:
        acc = accepted_view(cls).withColumn("event_date", fx.utc_date(F.timestamp_millis("ts")))
        quarantine = cls.filter(F.col("reject_reason").isNotNull()).select(
            *EVENT_COLUMNS, "reject_reason")
        events_path = f"{out_dir}/events"
        quarantine_path = f"{out_dir}/quarantine"
        sinks.overwrite(acc, events_path, partition_by=["event_date"])
        sinks.overwrite(quarantine, quarantine_path)
    finally:
        cls.unpersist()
    return {"events": events_path, "quarantine": quarantine_path}


def dedupe_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event_id, every column as landed."""
    return read_table(spark, data_dir, "click_events").dropDuplicates(["event_id"])


def click_event_rejects(spark: SparkSession, data_dir: str,
                        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Rejected events per landing day and first failing reason."""
    cls = classify_click_events(spark, data_dir, hot_rows=hot_rows)
    return (cls.filter(F.col("reject_reason").isNotNull())
               .groupBy(fx.utc_date(F.col("ingest_ts")).alias("ingest_date"),
                        F.col("reject_reason").alias("reason"))
               .agg(F.count("*").alias("events")))


def batch_accept_reject(spark: SparkSession, data_dir: str,
                        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per batch call: events carried, refused flag, accepted and rejected counts."""
    cls = classify_click_events(spark, data_dir, hot_rows=hot_rows)
    return (cls.filter(F.col("batch_id").isNotNull())
               .groupBy("batch_id")
               .agg(F.count("*").alias("n_events"),
                    F.count_if(F.col("reject_reason").isNull()).alias("accepted"))
               .select("batch_id", "n_events",
                       (~F.col("n_events").between(1, MAX_BATCH)).alias("refused"),
                       "accepted", (F.col("n_events") - F.col("accepted")).alias("rejected")))


def valid_unlimited_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of unrefused batches, before the rate limiter."""
    checked = pre_limit_checks(read_table(spark, data_dir, "click_events"))
    return checked.filter(F.col("pre_reason").isNull()).drop("pre_reason").dropDuplicates(["event_id"])


def events_per_user_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per user and clock-aligned UTC minute of event time."""
    ev = valid_unlimited_events(spark, data_dir)
    return (ev.groupBy("user_id",
                       fx.utc_minute(F.timestamp_millis("event_ms")).alias("minute_start"))
              .agg(F.count("*").alias("events")))


def rate_limit_sliding(spark: SparkSession, data_dir: str,
                       hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per valid event: the user's events in the trailing 60 s of event time,
    and whether that exceeds 600 (a clock-free sliding limit)."""
    ev = valid_unlimited_events(spark, data_dir).select("event_id", "user_id", "event_ms")
    probe = read_table(spark, data_dir, "click_events").select("user_id")
    out = windows.trailing_sum(ev, ["user_id"], "event_ms", SLIDING_WINDOW_MS,
                               F.lit(1).cast("long"), "recent", hot_rows=hot_rows, probe=probe)
    return out.select("event_id", "user_id", F.timestamp_millis("event_ms").alias("event_time"),
                      "recent", (F.col("recent") > SLIDING_LIMIT).alias("over_limit"))


def rate_limit_windows(spark: SparkSession, data_dir: str,
                       hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Every window the ingestion limiter opened, with the valid events
    offered, accepted and rejected in it."""
    probe = read_table(spark, data_dir, "click_events").select("user_id")
    return limiter.anchored_windows(valid_unlimited_events(spark, data_dir), hot_rows=hot_rows,
                                    probe=probe)


def late_event_audit(spark: SparkSession, data_dir: str,
                     hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per user: accepted events, those landing more than 5 s behind the
    user's latest event time seen so far, and the worst lateness."""
    ev = materialize(accepted_events(spark, data_dir, hot_rows=hot_rows).select(
        "event_id", "user_id", "ingest_ts", "event_ms"))
    order = ["ingest_ts", "event_id"]
    probe = read_table(spark, data_dir, "click_events").select("user_id")

    def prior_max(frame: DataFrame, split: scan.Split) -> DataFrame:
        frame = scan.running(frame, split, order, {"_max_so_far": ("max", F.col("event_ms"))})
        return scan.previous_value(frame, split, order, "_max_so_far", "_prior_max")

    ev = scan.by_heat(ev, ["user_id"], F.unix_millis("ingest_ts"), prior_max, hot_rows=hot_rows,
                      probe=probe)
    lateness = F.col("_prior_max") - F.col("event_ms")
    late = F.col("_prior_max").isNotNull() & (lateness > LATE_MS)
    return (ev.groupBy("user_id")
              .agg(F.count("*").alias("events"),
                   F.count_if(late).alias("late_events"),
                   F.coalesce(F.max(F.when(late, lateness)), F.lit(0)).cast("bigint")
                   .alias("max_lateness_ms")))


# Reference SQL (DuckDB dialect) over the raw tables registered as views.
# The rate limiter is stated sequentially, one event after another per user,
# with a recursive CTE; it is the independent check of the burst-based plan.
CLASSIFIED_EVENTS_SQL = """
WITH RECURSIVE
ev AS (SELECT DISTINCT * FROM click_events),
batches AS (
  SELECT batch_id, count(*) AS n FROM ev WHERE batch_id IS NOT NULL GROUP BY batch_id),
checked AS (
  SELECT ev.*,
    CASE WHEN ev.ts IS NOT NULL AND ev.ts <> 0 THEN ev.ts ELSE epoch_ms(ev.ingest_ts) END AS event_ms,
    CASE
      WHEN b.n IS NOT NULL AND (b.n < 1 OR b.n > 50) THEN 'refused_batch'
      WHEN ev.user_id IS NULL OR length(ev.user_id) NOT BETWEEN 1 AND 64 THEN 'bad_user_id'
      WHEN ev.session_id IS NULL OR length(ev.session_id) NOT BETWEEN 1 AND 64 THEN 'bad_session_id'
      WHEN ev.action IS NULL OR ev.action NOT IN ('page_view', 'search', 'filter_apply',
        'product_click', 'cart_add', 'cart_remove', 'wishlist_add', 'checkout', 'purchase')
        THEN 'bad_action'
    END AS pre_reason
  FROM ev LEFT JOIN batches b ON ev.batch_id = b.batch_id),
ordered AS (
  SELECT user_id, event_id, epoch_us(ingest_ts) AS t,
         row_number() OVER (PARTITION BY user_id ORDER BY ingest_ts, event_id) AS rn
  FROM checked WHERE pre_reason IS NULL),
chain(user_id, rn, event_id, wstart, k) AS (
  SELECT user_id, rn, event_id, t, 1 FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.user_id, o.rn, o.event_id,
         CASE WHEN o.t > c.wstart + 60000000 THEN o.t ELSE c.wstart END,
         CASE WHEN o.t > c.wstart + 60000000 THEN 1 ELSE c.k + 1 END
  FROM chain c JOIN ordered o ON o.user_id = c.user_id AND o.rn = c.rn + 1),
classified AS (
  SELECT checked.* EXCLUDE (pre_reason),
         coalesce(pre_reason, CASE WHEN chain.k > 600 THEN 'rate_limited' END) AS reject_reason
  FROM checked LEFT JOIN chain ON checked.event_id = chain.event_id)
"""

INGEST_CLICK_EVENTS_SQL = CLASSIFIED_EVENTS_SQL + """
SELECT event_id, user_id, session_id, action, product_id, category,
       coalesce(device_type, 'unknown') AS device_type,
       coalesce(referral_source, 'direct') AS referral_source,
       event_ms AS ts, ingest_ts, batch_id
FROM classified WHERE reject_reason IS NULL
"""

CLICK_EVENT_REJECTS_SQL = CLASSIFIED_EVENTS_SQL + """
SELECT CAST(ingest_ts AS DATE) AS ingest_date, reject_reason AS reason, count(*) AS events
FROM classified WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

BATCH_ACCEPT_REJECT_SQL = CLASSIFIED_EVENTS_SQL + """
SELECT batch_id, count(*) AS n_events, count(*) NOT BETWEEN 1 AND 50 AS refused,
       count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
FROM classified WHERE batch_id IS NOT NULL GROUP BY batch_id
"""

DEDUPE_CLICK_EVENTS_SQL = "SELECT DISTINCT * FROM click_events"

_VALID_EVENTS_SQL = CLASSIFIED_EVENTS_SQL + """,
valid AS (SELECT * FROM checked WHERE pre_reason IS NULL)
"""

EVENTS_PER_USER_MINUTE_SQL = _VALID_EVENTS_SQL + """
SELECT user_id, date_trunc('minute', make_timestamp(event_ms * 1000)) AS minute_start,
       count(*) AS events
FROM valid GROUP BY ALL
"""

RATE_LIMIT_SLIDING_SQL = _VALID_EVENTS_SQL + """
SELECT event_id, user_id, make_timestamp(event_ms * 1000) AS event_time, recent,
       recent > 600 AS over_limit
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_ms
                               RANGE BETWEEN 60000 PRECEDING AND CURRENT ROW) AS recent
      FROM valid)
"""

RATE_LIMIT_WINDOWS_SQL = CLASSIFIED_EVENTS_SQL + """
SELECT user_id, make_timestamp(wstart) AS window_start, count(*) AS offered,
       count(*) FILTER (WHERE k <= 600) AS accepted, count(*) FILTER (WHERE k > 600) AS rejected
FROM chain GROUP BY ALL
"""

ACCEPTED_EVENTS_SQL = CLASSIFIED_EVENTS_SQL + """,
accepted AS (
  SELECT event_id, user_id, session_id, action, product_id, category,
         coalesce(device_type, 'unknown') AS device_type,
         coalesce(referral_source, 'direct') AS referral_source,
         event_ms, make_timestamp(event_ms * 1000) AS event_time, ingest_ts, batch_id
  FROM classified WHERE reject_reason IS NULL)
"""

LATE_EVENT_AUDIT_SQL = ACCEPTED_EVENTS_SQL + """
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE prior - event_ms > 5000) AS late_events,
       coalesce(max(prior - event_ms) FILTER (WHERE prior - event_ms > 5000), 0) AS max_lateness_ms
FROM (SELECT *, max(event_ms) OVER (PARTITION BY user_id ORDER BY ingest_ts, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM accepted)
GROUP BY user_id
"""
