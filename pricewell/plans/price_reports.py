"""Reports over the price decision log: counts by label, latency, clamps,
fairness across user segments, model versions, experiments, the price
cache, 24-hour price statistics and the dead-letter split.

The log is read once per request_id (redelivered events repeat whole rows).
Every report is an aggregate with a map-side partial step, so a hot SKU or
user costs one partial row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions import scalars as fx
from pricewell.operators import asof, scan, windows
from pricewell.plans import ingest
from pricewell.session import materialize
from pricewell.sources import sinks
from pricewell.sources.tables import read_once

# Latency histogram bounds in seconds (the service's buckets); +Inf is added.
LATENCY_BOUNDS_S = [0.005, 0.01, 0.025, 0.05, 0.1, 0.2, 0.5, 1.0]
P99_TARGET_MS = 200.0
PRICE_CACHE_TTL_S = 60
DAY_US = 86_400_000_000
FAIRNESS_THRESHOLD = 0.20


def price_log(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """The decision log once per request_id, optionally filtered by rows."""
    return read_once(spark, data_dir, "price_log", where)


def requests_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions per (SKU, variant, fallback flag)."""
    return (price_log(spark, data_dir).groupBy("sku_id", "variant_id", "is_fallback")
            .agg(F.count("*").alias("requests")))


def validation_failures_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions per failed validation check."""
    return (price_log(spark, data_dir, F.col("failed_check").isNotNull())
            .groupBy(F.col("failed_check").alias("check_name"))
            .agg(F.count("*").alias("failures")))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative latency histogram per variant (Prometheus ``le`` layout)."""
    log = price_log(spark, data_dir, F.col("latency_ms").isNotNull())
    sec = F.col("latency_ms") / 1000.0
    per_bound = [F.count_if(sec <= b).alias(f"b{i}") for i, b in enumerate(LATENCY_BOUNDS_S)]
    agg = log.groupBy("variant_id").agg(*per_bound, F.count("*").alias("count"),
                                        F.sum(sec).alias("sum_s"))
    cells = [F.struct(F.lit(b).cast("double").alias("le"), F.col(f"b{i}").alias("observations"))
             for i, b in enumerate(LATENCY_BOUNDS_S)]
    cells.append(F.struct(F.lit(None).cast("double").alias("le"),
                          F.col("count").alias("observations")))
    return (agg.select("variant_id", "count", "sum_s", F.explode(F.array(*cells)).alias("c"))
               .select("variant_id", "c.le", "c.observations", "count", "sum_s"))


def values_at_ranks(df: DataFrame, col: str, ranks: list[int], bins: int = 1_000) -> list[float]:
    """Exact order statistics: the values at 1-based ``ranks`` among the finite values of ``col``.

    Each pass counts the values in equal parts of the range that holds a rank
    and goes on with the part it falls in, until that part holds one value.
    So at most ``bins`` rows per rank reach the driver in a pass, with any
    number of rows and ties.
    """
    x = F.col(col)
    low, high = df.agg(F.min(x), F.max(x)).first()
    if not (math.isfinite(low) and math.isfinite(high)):
        raise ValueError(f"{col} holds values that are not finite")
    ranges = {i: (low, high, r) for i, r in enumerate(ranks)}  # with the rank inside the range
    found: dict[int, float] = {}
    while ranges:
        for i, (lo, hi, _) in list(ranges.items()):
            if lo == hi:
                found[i] = float(lo)
                del ranges[i]
        if not ranges:
            break
        # Halves, as the difference of two large values may be infinite.
        parts = [F.when(x.between(lo, hi), F.struct(
            F.lit(i).alias("i"),
            F.least(F.floor((x / 2 - lo / 2) / (hi / 2 - lo / 2) * bins), F.lit(bins - 1)).alias("bin")))
            for i, (lo, hi, _) in ranges.items()]
        counted = (df.select(x, F.explode(F.array_compact(F.array(*parts))).alias("p")).groupBy("p.i", "p.bin")
                   .agg(F.count("*").alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).collect())
        for i, (_, _, rank) in list(ranges.items()):
            for part in sorted((c for c in counted if c["i"] == i), key=lambda c: c["bin"]):
                if rank <= part["n"]:
                    ranges[i] = (part["lo"], part["hi"], rank)
                    break
                rank -= part["n"]
    return [found[i] for i in range(len(ranks))]


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-test style report over all logged decisions.

    p50 is the median (mean of the two middle values for even n); p90, p95
    and p99 are the values at 0-based index floor(n * p) of the sorted
    latencies.  They are exact order statistics found with bounded
    memory (``values_at_ranks``), so the log can be arbitrarily large.
    """
    log = materialize(price_log(spark, data_dir).select("latency_ms"))
    lat = log.filter(F.col("latency_ms").isNotNull())
    head = log.agg(F.count("*").alias("total"),
                   F.count_if(F.col("latency_ms").isNull()).alias("errors"),
                   F.max("latency_ms").alias("max_ms"), F.avg("latency_ms").alias("mean_ms"))
    n = int(head.select((F.col("total") - F.col("errors")).alias("n")).collect()[0]["n"])
    names = ["p50_ms", "p90_ms", "p95_ms", "p99_ms"]
    if n == 0:
        vals = {c: None for c in names}
    else:
        mid = [(n + 1) // 2, n // 2 + 1] if n % 2 == 0 else [(n + 1) // 2]
        tails = [min(n, int(n * p) + 1) for p in (0.90, 0.95, 0.99)]
        got = values_at_ranks(lat, "latency_ms", mid + tails)
        median = (got[0] + got[1]) / 2 if n % 2 == 0 else got[0]
        vals = dict(zip(names, [median, *got[len(mid):]]))
    body = head.select("*", *[F.lit(vals[c]).cast("double").alias(c) for c in names])
    status = F.when(F.col("p99_ms").isNull(), F.lit(None).cast("string")).when(
        F.col("p99_ms") < P99_TARGET_MS, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return body.select(
        "total", "errors",
        F.round(F.col("errors") / F.greatest(F.col("total"), F.lit(1)) * 100.0, 2)
        .alias("error_rate_pct"),
        "p50_ms", "p90_ms", "p95_ms", "p99_ms", "max_ms", "mean_ms", status.alias("status"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate latency percentiles per variant and day in one pass
    (mergeable quantile sketches; relative rank error about 1 / accuracy)."""
    log = price_log(spark, data_dir, F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.95, 0.99], accuracy)
    return (log.groupBy("variant_id", fx.utc_date(F.col("emitted_ts")).alias("day"))
               .agg(F.count("*").alias("n"), q.alias("q"))
               .select("variant_id", "day", "n", F.col("q")[0].alias("p50_ms"),
                       F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p95_ms"),
                       F.col("q")[3].alias("p99_ms")))


def first_errors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first k failed requests in emission order."""
    top = (price_log(spark, data_dir, F.col("error").isNotNull())
           .orderBy("emitted_ts", "request_id").limit(k))
    w = Window.orderBy("emitted_ts", "request_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "request_id",
                      "emitted_ts", "error")


def model_version_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time in service per model version and which one is current."""
    per = (price_log(spark, data_dir).groupBy("model_version")
           .agg(F.min("emitted_ts").alias("first_seen"), F.max("emitted_ts").alias("last_seen"),
                F.count("*").alias("decisions"),
                F.max(F.struct("emitted_ts", "request_id")).alias("_latest")))
    # One row per version: the window over all of them is tiny.
    newest = F.max("_latest").over(Window.partitionBy(F.lit(1)))
    return per.select("model_version", "first_seen", "last_seen", "decisions",
                      (F.col("_latest") == newest).alias("is_current"))


def dlq_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions that failed a validation check: the dead-letter rows."""
    return (price_log(spark, data_dir, F.col("fallback_reason") == "MATH_VALIDATION_FAILED")
            .select("request_id", "user_id", "sku_id", "failed_check", "emitted_ts"))


def append_dlq(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Append the dead-letter rows to the dead-letter table."""
    sinks.append(dlq_events(spark, data_dir), table_dir)


def price_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest served price per (user, SKU) with a 60-second expiry."""
    served = price_log(spark, data_dir, ~F.col("is_fallback"))
    latest = sinks.latest_per_key(
        served.select("user_id", "sku_id", "final_price", "emitted_ts", "request_id"),
        ["user_id", "sku_id"], [F.col("emitted_ts"), F.col("request_id")])
    return latest.select("user_id", "sku_id", "final_price", F.col("emitted_ts").alias("cached_at"),
                         (F.col("emitted_ts") + F.expr(f"INTERVAL {PRICE_CACHE_TTL_S} SECONDS"))
                         .alias("expires_at"))


def upsert_price_cache(spark: SparkSession, data_dir: str, store_dir: str) -> str:
    """Upsert the cache table keyed by (user, SKU); newer prices win."""
    return sinks.merge_latest(spark, price_cache(spark, data_dir), store_dir,
                              ["user_id", "sku_id"], ["cached_at"])


def price_stats_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every served price, the SKU's trailing-24-hour price statistics."""
    served = (price_log(spark, data_dir, ~F.col("is_fallback"))
              .select("request_id", "sku_id", F.unix_micros("emitted_ts").alias("_t"), "final_price"))
    stats = windows.trailing_stats(served, ["sku_id"], "request_id", "_t", F.col("final_price"), DAY_US)
    return stats.select("request_id", "sku_id", F.timestamp_micros("_t").alias("emitted_ts"), "n",
                        F.col("mean").alias("mean_24h"), F.col("std").alias("std_24h"),
                        F.col("low").alias("min_24h"), F.col("high").alias("max_24h"))


def write_latest_price_stats(spark: SparkSession, data_dir: str, store_dir: str) -> str:
    """Store the newest statistics per SKU with a 24-hour expiry."""
    stats = price_stats_24h(spark, data_dir)
    latest = sinks.latest_per_key(stats, ["sku_id"], [F.col("emitted_ts"), F.col("request_id")])
    latest = latest.withColumn("expires_at", F.col("emitted_ts") + F.expr("INTERVAL 24 HOURS"))
    return sinks.merge_latest(spark, latest, store_dir, ["sku_id"], ["emitted_ts", "request_id"])


def _segment_means(served: DataFrame) -> DataFrame:
    per_seg = (served.groupBy("sku_id", fx.utc_date(F.col("emitted_ts")).alias("day"), "user_segment")
               .agg(F.sum("final_price").alias("_sum"), F.count("*").alias("_n")))
    return (per_seg.groupBy("sku_id", "day")
            .agg(F.count("*").cast("int").alias("segments"),
                 (F.sum("_sum") / F.sum("_n")).alias("mean_price"),
                 (F.max(F.col("_sum") / F.col("_n")) - F.min(F.col("_sum") / F.col("_n")))
                 .alias("spread")))


def fairness_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU and day: spread of mean served price across user segments."""
    return _segment_means(price_log(spark, data_dir, ~F.col("is_fallback")))


def check_price_fairness(spark: SparkSession, data_dir: str,
                         threshold: float = FAIRNESS_THRESHOLD) -> DataFrame:
    """Per SKU and day: flag when the segment spread exceeds ``threshold`` of
    the mean served price.  No decision or a single segment passes."""
    s = _segment_means(price_log(spark, data_dir, ~F.col("is_fallback")))
    ratio = F.when(F.col("mean_price") != 0, F.col("spread") / F.abs(F.col("mean_price")))
    return s.select("sku_id", "day", "segments", "mean_price", "spread",
                    ratio.alias("spread_ratio"), F.lit(threshold).alias("threshold"),
                    ((F.col("segments") <= 1) | F.coalesce(ratio <= threshold, F.lit(True)))
                    .alias("passed"))


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and fallback rates per user segment against the overall average."""
    log = price_log(spark, data_dir)
    per = log.groupBy("user_segment").agg(
        F.count("*").alias("decisions"),
        F.count_if(F.col("is_fallback")).alias("_fallbacks"),
        F.sum(F.when(~F.col("is_fallback"), F.col("final_price"))).alias("_sum"),
        F.count_if(~F.col("is_fallback")).alias("_served"))
    # One row per segment: the overall mean is a window over a handful of rows.
    allw = Window.partitionBy(F.lit(1))
    overall = F.sum("_sum").over(allw) / F.sum("_served").over(allw)
    mean = F.when(F.col("_served") > 0, F.col("_sum") / F.col("_served"))
    return per.select("user_segment", "decisions",
                      (F.col("_fallbacks") / F.col("decisions")).alias("fallback_rate"),
                      mean.alias("mean_price"), F.try_divide(mean, overall).alias("price_ratio"))


def with_conversion(log: DataFrame, accepted: DataFrame,
                    hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """``log`` with converted: whether the user buys the SKU within 24 hours after ``emitted_ts``.

    The next purchase after each decision is found with an as-of join on
    reversed time (one shuffle, no pairing of decisions with every purchase of
    the same user and SKU).
    """
    buys = (accepted.filter((F.col("action") == "purchase") & F.col("product_id").isNotNull())
            .select("user_id", F.col("product_id").alias("sku_id"),
                    (-F.col("event_ms") * 1000).alias("_rp"), "event_id"))
    # feed row (-p) <= probe (-e - 1)  <=>  p > e; age < 24 h  <=>  p <= e + 24 h
    log = log.withColumn("_rt", -F.unix_micros("emitted_ts") - 1)
    conv = asof.asof_latest(log, buys, ["user_id", "sku_id"], "_rt", "_rp", "event_id",
                            ["event_id"], DAY_US, "_next_", hot_rows=hot_rows)
    return conv.withColumn("converted", F.col("_next_event_id").isNotNull()).drop("_next_event_id", "_rt")


def experiment_summary(spark: SparkSession, data_dir: str,
                       hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per experiment and variant: decisions, mean served price, 24-hour
    purchase conversion and Welch's t of conversion against control.

    A decision converts when the same user buys the same SKU within 24 hours
    after it.
    """
    log = (price_log(spark, data_dir, F.col("experiment_id").isNotNull())
           .select("request_id", "user_id", "sku_id", "experiment_id", "variant_id",
                   "is_fallback", "final_price", "emitted_ts"))
    conv = with_conversion(log, ingest.stored_events(spark, data_dir, hot_rows=hot_rows), hot_rows)
    per = conv.groupBy("experiment_id", "variant_id").agg(
        F.count("*").alias("decisions"),
        F.count_if(~F.col("is_fallback")).alias("served"),
        F.avg(F.when(~F.col("is_fallback"), F.col("final_price"))).alias("mean_price"),
        F.count_if("converted").alias("conversions"))
    per = per.withColumn("conversion_rate", F.col("conversions") / F.col("decisions"))
    n, p = F.col("decisions"), F.col("conversion_rate")
    per = per.withColumn("_var", F.when(n >= 2, n * p * (1 - p) / (n - 1)))
    ctrl = per.filter(F.col("variant_id") == "control").select(
        "experiment_id", F.col("decisions").alias("_cn"), F.col("conversion_rate").alias("_cp"),
        F.col("_var").alias("_cvar"))
    j = per.join(ctrl, "experiment_id", "left")
    denom = F.sqrt(F.col("_var") / n + F.col("_cvar") / F.col("_cn"))
    t = F.when((F.col("variant_id") != "control") & (n >= 2) & (F.col("_cn") >= 2)
               & (denom > 0), (p - F.col("_cp")) / denom)
    return j.select("experiment_id", "variant_id", "decisions", "served", "mean_price",
                    "conversions", "conversion_rate", t.alias("welch_t"))


_LOG = "log AS (SELECT DISTINCT * FROM price_log)"

REQUESTS_BY_LABEL_SQL = f"""WITH {_LOG}
SELECT sku_id, variant_id, is_fallback, count(*) AS requests FROM log GROUP BY ALL"""

VALIDATION_FAILURES_BY_CHECK_SQL = f"""WITH {_LOG}
SELECT failed_check AS check_name, count(*) AS failures FROM log
WHERE failed_check IS NOT NULL GROUP BY ALL"""

LATENCY_HISTOGRAM_SQL = f"""WITH {_LOG},
l AS (SELECT variant_id, latency_ms / 1000.0 AS s FROM log WHERE latency_ms IS NOT NULL),
b(le) AS (VALUES (0.005), (0.01), (0.025), (0.05), (0.1), (0.2), (0.5), (1.0), (NULL)),
tot AS (SELECT variant_id, count(*) AS count, sum(s) AS sum_s FROM l GROUP BY ALL)
SELECT tot.variant_id, b.le::DOUBLE AS le,
       (SELECT count(*) FROM l WHERE l.variant_id = tot.variant_id
                                 AND (b.le IS NULL OR l.s <= b.le)) AS observations,
       tot.count, tot.sum_s
FROM tot, b"""

LATENCY_SUMMARY_SQL = f"""WITH {_LOG},
l AS (SELECT latency_ms AS x, row_number() OVER (ORDER BY latency_ms) - 1 AS i,
             count(*) OVER () AS n FROM log WHERE latency_ms IS NOT NULL)
SELECT (SELECT count(*) FROM log) AS total,
       (SELECT count(*) FROM log WHERE latency_ms IS NULL) AS errors,
       round((SELECT count(*) FROM log WHERE latency_ms IS NULL) * 100.0
             / greatest((SELECT count(*) FROM log), 1), 2) AS error_rate_pct,
       (SELECT median(x) FROM l) AS p50_ms,
       (SELECT x FROM l WHERE i = floor(n * 0.90)) AS p90_ms,
       (SELECT x FROM l WHERE i = floor(n * 0.95)) AS p95_ms,
       (SELECT x FROM l WHERE i = floor(n * 0.99)) AS p99_ms,
       (SELECT max(x) FROM l) AS max_ms, (SELECT avg(x) FROM l) AS mean_ms,
       CASE WHEN (SELECT x FROM l WHERE i = floor(n * 0.99)) < 200 THEN 'PASS' ELSE 'FAIL' END
         AS status"""

FIRST_ERRORS_SQL = f"""WITH {_LOG}
SELECT row_number() OVER (ORDER BY emitted_ts, request_id) AS rank, request_id, emitted_ts, error
FROM log WHERE error IS NOT NULL ORDER BY emitted_ts, request_id LIMIT 5"""

MODEL_VERSION_LATEST_SQL = f"""WITH {_LOG}
SELECT model_version, min(emitted_ts) AS first_seen, max(emitted_ts) AS last_seen,
       count(*) AS decisions,
       model_version = (SELECT model_version FROM log ORDER BY emitted_ts DESC, request_id DESC
                        LIMIT 1) AS is_current
FROM log GROUP BY model_version"""

DLQ_EVENTS_SQL = f"""WITH {_LOG}
SELECT request_id, user_id, sku_id, failed_check, emitted_ts FROM log
WHERE fallback_reason = 'MATH_VALIDATION_FAILED'"""

PRICE_CACHE_SQL = f"""WITH {_LOG}
SELECT user_id, sku_id, final_price, emitted_ts AS cached_at,
       emitted_ts + INTERVAL 60 SECOND AS expires_at
FROM log WHERE NOT is_fallback
QUALIFY row_number() OVER (PARTITION BY user_id, sku_id
                           ORDER BY emitted_ts DESC, request_id DESC) = 1"""

PRICE_STATS_24H_SQL = f"""WITH {_LOG}
SELECT request_id, sku_id, emitted_ts,
       count(*) OVER w AS n, avg(final_price) OVER w AS mean_24h,
       CASE WHEN count(*) OVER w > 1 THEN stddev_samp(final_price) OVER w END AS std_24h,
       min(final_price) OVER w AS min_24h, max(final_price) OVER w AS max_24h
FROM log WHERE NOT is_fallback
WINDOW w AS (PARTITION BY sku_id ORDER BY emitted_ts
             RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)"""

FAIRNESS_SPREAD_SQL = f"""WITH {_LOG},
seg AS (SELECT sku_id, CAST(emitted_ts AS DATE) AS day, user_segment,
               avg(final_price) AS m, sum(final_price) AS s, count(*) AS c
        FROM log WHERE NOT is_fallback GROUP BY ALL)
SELECT sku_id, day, count(*)::INT AS segments, sum(s) / sum(c) AS mean_price,
       max(m) - min(m) AS spread
FROM seg GROUP BY sku_id, day"""

FAIRNESS_AUDIT_SQL = f"""WITH {_LOG}
SELECT user_segment, count(*) AS decisions,
       count(*) FILTER (WHERE is_fallback) / count(*) AS fallback_rate,
       avg(final_price) FILTER (WHERE NOT is_fallback) AS mean_price,
       avg(final_price) FILTER (WHERE NOT is_fallback)
         / (SELECT avg(final_price) FROM log WHERE NOT is_fallback) AS price_ratio
FROM log GROUP BY user_segment"""

EXPERIMENT_SUMMARY_SQL = ingest.ACCEPTED_EVENTS_SQL + f""", {_LOG},
d AS (
  SELECT l.*, EXISTS (SELECT 1 FROM accepted a WHERE a.action = 'purchase'
           AND a.user_id = l.user_id AND a.product_id = l.sku_id
           AND a.event_ms * 1000 > epoch_us(l.emitted_ts)
           AND a.event_ms * 1000 <= epoch_us(l.emitted_ts) + 86400000000) AS conv
  FROM log l WHERE experiment_id IS NOT NULL),
per AS (
  SELECT experiment_id, variant_id, count(*) AS decisions,
         count(*) FILTER (WHERE NOT is_fallback) AS served,
         avg(final_price) FILTER (WHERE NOT is_fallback) AS mean_price,
         count(*) FILTER (WHERE conv) AS conversions,
         count(*) FILTER (WHERE conv) / count(*) AS conversion_rate,
         CASE WHEN count(*) >= 2 THEN var_samp(conv::INT) END AS v
  FROM d GROUP BY ALL)
SELECT p.experiment_id, p.variant_id, p.decisions, p.served, p.mean_price, p.conversions,
       p.conversion_rate,
       CASE WHEN p.variant_id <> 'control' AND p.decisions >= 2 AND c.decisions >= 2
             AND sqrt(p.v / p.decisions + c.v / c.decisions) > 0
            THEN (p.conversion_rate - c.conversion_rate)
                 / sqrt(p.v / p.decisions + c.v / c.decisions) END AS welch_t
FROM per p LEFT JOIN per c ON c.experiment_id = p.experiment_id AND c.variant_id = 'control'"""
