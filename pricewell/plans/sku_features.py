"""SKU demand and the SKU feature vector as of every product event.

Demand counts page views, product clicks and cart adds of accepted events
(weights 1, 3, 5).  The feature vector joins three time-dependent sources
as of the event, in one pass over each SKU's rows: the trailing-hour demand, the
latest competitor delta (5-minute lifetime) and the latest inventory row
(10-minute lifetime), plus the catalog elasticity.
Every per-SKU ordered step is hot-key aware: one SKU drawing a large share
of events is split into time buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions import scalars as fx
from pricewell.operators import asof, scan, windows
from pricewell.plans import feeds, ingest, user_features
from pricewell.session import materialize
from pricewell.sources import sinks
from pricewell.sources.tables import read_once, read_table

HOUR_MS = 3_600_000
TREND_ORIGIN = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SKU_STORE_TTL_S = 300
POPULAR_K = 10

SKU_FEATURE_COLUMNS = ["demand_velocity_1h", "competitor_price_delta", "inventory_ratio",
                       "days_to_restock", "category_elasticity"]


def _sku_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_events").select(F.col("product_id").alias("sku_id"))


def demand_events(spark: SparkSession, data_dir: str,
                  hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Accepted demand events with their user, ``sku_id`` and demand weight ``w``."""
    return demand_of(ingest.accepted_events(spark, data_dir, hot_rows=hot_rows))


def demand_of(events: DataFrame) -> DataFrame:
    """The demand events among accepted ``events`` (see ``demand_events``)."""
    return (events.filter(F.col("product_id").isNotNull()
                          & F.col("action").isin(list(fx.DEMAND_WEIGHTS)))
              .select("event_id", "user_id", F.col("product_id").alias("sku_id"), "event_ms", "event_time",
                      fx.demand_weight(F.col("action")).cast("long").alias("w")))


def demand_by_sku(spark: SparkSession, data_dir: str,
                  hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Total weighted demand and event count per SKU."""
    return (demand_events(spark, data_dir, hot_rows)
            .groupBy("sku_id").agg(F.sum("w").alias("demand"), F.count("*").alias("events")))


def popular_skus(spark: SparkSession, data_dir: str, k: int = POPULAR_K,
                 hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Top-k SKUs by demand (ties by sku_id): the cold-start list."""
    return most_demanded(demand_by_sku(spark, data_dir, hot_rows), k)


def most_demanded(demand: DataFrame, k: int = POPULAR_K) -> DataFrame:
    """The first k rows of sku_id and ``demand`` by demand, ranked."""
    top = demand.orderBy(F.col("demand").desc(), F.col("sku_id").asc()).limit(k)
    w = Window.orderBy(F.col("demand").desc(), F.col("sku_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sku_id", "demand")


def demand_velocity_rolling(spark: SparkSession, data_dir: str,
                            hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per SKU and minute with demand: the demand of that minute and the 59 before it."""
    minute = F.floor(F.col("event_ms") / 60_000) * 60_000
    per = (demand_events(spark, data_dir, hot_rows).groupBy("sku_id", minute.alias("_ms"))
           .agg(F.sum("w").alias("w")))
    out = windows.trailing_sum(per, ["sku_id"], "_ms", HOUR_MS - 60_000, F.col("w"), "demand_1h",
                               hot_rows=hot_rows, probe=_sku_probe(spark, data_dir))
    return out.select("sku_id", F.timestamp_millis("_ms").alias("minute_start"), "demand_1h",
                      fx.cap_velocity(F.col("demand_1h")).alias("demand_velocity_1h"))


def demand_idle_total(spark: SparkSession, data_dir: str,
                      hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per demand event, the SKU's running demand since the last idle hour:
    a gap of one hour or more resets the total."""
    order = ["event_ms", "event_id"]

    def runs(ev: DataFrame, split: scan.Split) -> DataFrame:
        ev = scan.previous_value(ev, split, order, "event_ms", "_prev")
        opens = F.col("_prev").isNull() | (F.col("event_ms") - F.col("_prev") >= HOUR_MS)
        ev = ev.withColumn("_open", opens)
        ev = scan.running(ev, split, order, {"_g": ("sum", F.col("w"))})
        return scan.running(ev, split, order, {"_g0": ("last", F.when(F.col("_open"),
                                                                      F.col("_g") - F.col("w")))})

    ev = scan.by_heat(materialize(demand_events(spark, data_dir, hot_rows)), ["sku_id"], "event_ms", runs,
                      hot_rows=hot_rows, probe=_sku_probe(spark, data_dir))
    return ev.select("event_id", "sku_id", "event_time",
                     (F.col("_g") - F.col("_g0")).alias("demand_raw"))


def demand_trend(spark: SparkSession, data_dir: str,
                 hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Least-squares slope of hourly demand over the hours with demand."""
    origin_ms = int(TREND_ORIGIN.timestamp() * 1000)
    hourly = (demand_events(spark, data_dir, hot_rows)
              .groupBy("sku_id", F.floor((F.col("event_ms") - origin_ms) / HOUR_MS).alias("x"))
              .agg(F.sum("w").alias("y")))
    return (hourly.groupBy("sku_id")
                  .agg(F.count("*").alias("hours"), F.sum("y").alias("total_demand"),
                       F.regr_slope(F.col("y").cast("double"), F.col("x").cast("double"))
                       .alias("slope"))
                  .withColumn("slope", F.when(F.col("hours") >= 2, F.col("slope"))))


def sku_feature_rows(spark: SparkSession, data_dir: str,
                     hot_rows: int = scan.DEFAULT_HOT_ROWS,
                     accepted: DataFrame | None = None, competitor: DataFrame | None = None,
                     inventory: DataFrame | None = None) -> DataFrame:
    """The five SKU features for every accepted event with a product.
    ``accepted`` (accepted events), ``competitor`` and ``inventory`` (raw feed
    rows) may be passed in; otherwise they are read from ``data_dir``."""
    if accepted is None:
        accepted = ingest.stored_events(spark, data_dir, hot_rows=hot_rows)
    ev = (accepted
          .filter(F.col("product_id").isNotNull())
          .select("event_id", F.col("product_id").alias("sku_id"), (F.col("event_ms") * 1000).alias("_t_us"),
                  F.coalesce(fx.demand_weight(F.col("action")), F.lit(0)).cast("long").alias("w")))
    # Feeds read from the log are kept once each, as hot and other SKUs both read them.
    comp = (materialize(feeds.competitor_rows(spark, data_dir).select("sku_id", "feed_ts", "msg_offset", "delta"))
            if competitor is None
            else feeds.kept_competitor_rows(competitor.dropDuplicates(["msg_offset"])))
    inv = (materialize(feeds.inventory_rows(spark, data_dir).select("sku_id", "feed_ts", "msg_offset", "inventory_ratio",
                                                                    "days_to_restock")) if inventory is None
           else feeds.kept_inventory_rows(inventory.dropDuplicates(["msg_offset"])))
    ev = asof.attach(ev, "sku_id", "_t_us", [
        asof.Trailing(None, "_t_us", "w", "_demand", HOUR_MS * 1000),
        asof.Latest(comp.withColumn("_f_us", F.unix_micros("feed_ts")), "_f_us", "msg_offset",
                    ["delta"], "comp_", feeds.COMPETITOR_TTL_S * 1_000_000),
        asof.Latest(inv.withColumn("_f_us", F.unix_micros("feed_ts")), "_f_us", "msg_offset",
                    ["inventory_ratio", "days_to_restock"], "inv_", feeds.INVENTORY_TTL_S * 1_000_000),
    ], hot_rows=hot_rows, probe_counts=accepted.select(F.col("product_id").alias("sku_id")))
    skus = read_table(spark, data_dir, "skus").select("sku_id", "elasticity")
    ev = ev.join(skus, "sku_id", "left")
    return ev.select(
        "event_id", "sku_id", F.timestamp_micros("_t_us").alias("event_time"),
        F.floor(F.col("_t_us") / 1000).alias("event_ms"),
        fx.cap_velocity(F.col("_demand")).alias("demand_velocity_1h"),
        F.coalesce(F.col("comp_delta"), F.lit(0.0)).alias("competitor_price_delta"),
        F.coalesce(F.col("inv_inventory_ratio"), F.lit(fx.DEFAULT_INVENTORY_RATIO))
        .alias("inventory_ratio"),
        F.coalesce(F.col("inv_days_to_restock"), F.lit(fx.DEFAULT_DAYS_TO_RESTOCK))
        .alias("days_to_restock"),
        F.coalesce(F.round("elasticity", 4), F.lit(fx.DEFAULT_ELASTICITY))
        .alias("category_elasticity"))


def sku_features(spark: SparkSession, data_dir: str,
                 hot_rows: int = scan.DEFAULT_HOT_ROWS,
                 accepted: DataFrame | None = None, competitor: DataFrame | None = None,
                 inventory: DataFrame | None = None) -> DataFrame:
    """SKU demand velocity, competitor delta, inventory and elasticity as of
    every accepted product event."""
    return sku_feature_rows(spark, data_dir, hot_rows, accepted, competitor,
                            inventory).drop("event_ms")


def write_sku_features(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the feature rows partitioned by event date (a rerun replaces them)."""
    sinks.overwrite(sku_features(spark, data_dir).withColumn("event_date", fx.utc_date(F.col("event_time"))),
                    out_dir, partition_by=["event_date"])


def feature_store_rows(features: DataFrame) -> DataFrame:
    """Latest vector per SKU with its 5-minute expiry."""
    latest = sinks.latest_per_key(features.select("sku_id", "event_time", "event_id",
                                                  *SKU_FEATURE_COLUMNS),
                                  ["sku_id"], [F.col("event_time"), F.col("event_id")])
    return latest.select("sku_id", *SKU_FEATURE_COLUMNS, F.col("event_time").alias("updated_at"),
                         (F.col("event_time") + F.expr(f"INTERVAL {SKU_STORE_TTL_S} SECONDS"))
                         .alias("expires_at"))


def sku_feature_store(spark: SparkSession, data_dir: str,
                      hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """The SKU feature lookup table for pricing: latest row per SKU."""
    return feature_store_rows(sku_features(spark, data_dir, hot_rows))


def merge_sku_feature_store(spark: SparkSession, data_dir: str, store_dir: str) -> str:
    """Merge the latest vectors into the keyed store; newer rows win."""
    return sinks.merge_latest(spark, sku_feature_store(spark, data_dir), store_dir,
                              ["sku_id"], ["updated_at"])


# Allowed range per feature: (low, high); None means unbounded on that side.
USER_BOUNDS = {c: (0.0, 1.0) for c in user_features.USER_FEATURE_COLUMNS}
SKU_BOUNDS = {"demand_velocity_1h": (0.0, 500.0), "competitor_price_delta": (None, None),
              "inventory_ratio": (0.0, 1.0), "days_to_restock": (0.0, None),
              "category_elasticity": (None, None)}


def _violations(rows: DataFrame, source: str, bounds: dict) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                         F.col(c).cast("double").alias("value"))
                                for c in bounds]))
    long = rows.select("event_id", cells.alias("_c")).select("event_id", "_c.feature", "_c.value")
    v = F.col("value")
    bad = v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    for name, (lo, hi) in bounds.items():
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (v < lo)
        if hi is not None:
            cond = cond | (v > hi)
        bad = bad | ((F.col("feature") == name) & cond)
    return long.filter(bad).select(F.lit(source).alias("source"), "event_id", "feature", "value")


def feature_bound_violations(spark: SparkSession, data_dir: str,
                             hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Feature values outside their allowed ranges or not finite."""
    acc = ingest.stored_events(spark, data_dir, hot_rows=hot_rows)
    users = user_features.user_features(spark, data_dir, hot_rows, acc)
    skus = sku_features(spark, data_dir, hot_rows, acc)
    return _violations(users, "user", USER_BOUNDS).unionByName(
        _violations(skus, "sku", SKU_BOUNDS))


DEMAND_VELOCITY_ROLLING_SQL = ingest.ACCEPTED_EVENTS_SQL + """,
per AS (
  SELECT product_id AS sku_id, date_trunc('minute', event_time) AS minute_start,
         sum(CASE action WHEN 'page_view' THEN 1 WHEN 'product_click' THEN 3 ELSE 5 END) AS w
  FROM accepted WHERE product_id IS NOT NULL AND action IN ('page_view', 'product_click', 'cart_add')
  GROUP BY ALL)
SELECT sku_id, minute_start, (sum(w) OVER k)::BIGINT AS demand_1h,
       least(500.0, sum(w) OVER k)::DOUBLE AS demand_velocity_1h
FROM per WINDOW k AS (PARTITION BY sku_id ORDER BY minute_start
                      RANGE BETWEEN INTERVAL 59 MINUTES PRECEDING AND CURRENT ROW)
"""

BOOTSTRAP_MULTIPLIERS = {"mean_24h": 0.92, "std_24h": 0.04, "min_24h": 0.70, "max_24h": 1.05}


def bootstrap_price_stats(spark: SparkSession, data_dir: str,
                          hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Seed 24-hour price statistics from base prices for SKUs seen in product
    events that have rules but no served (non-fallback) price yet."""
    seen = (ingest.accepted_events(spark, data_dir, hot_rows=hot_rows)
            .filter(F.col("product_id").isNotNull())
            .select(F.col("product_id").alias("sku_id")).distinct())
    rules = read_table(spark, data_dir, "sku_rules").select("sku_id", "base_price")
    served = read_once(spark, data_dir, "price_log").filter(~F.col("is_fallback")).select("sku_id")
    todo = seen.join(rules, "sku_id").join(served, "sku_id", "left_anti")
    return todo.select("sku_id", *[F.round(F.col("base_price") * m, 2).alias(n)
                                   for n, m in BOOTSTRAP_MULTIPLIERS.items()])


DEMAND_EVENTS_SQL = ingest.ACCEPTED_EVENTS_SQL + """,
demand AS (
  SELECT event_id, product_id AS sku_id, event_ms, event_time,
         CASE action WHEN 'page_view' THEN 1 WHEN 'product_click' THEN 3 ELSE 5 END AS w
  FROM accepted
  WHERE product_id IS NOT NULL AND action IN ('page_view', 'product_click', 'cart_add'))
"""

DEMAND_BY_SKU_SQL = DEMAND_EVENTS_SQL + """
SELECT sku_id, sum(w) AS demand, count(*) AS events FROM demand GROUP BY sku_id
"""

POPULAR_SKUS_SQL = DEMAND_EVENTS_SQL + """
SELECT row_number() OVER (ORDER BY demand DESC, sku_id) AS rank, sku_id, demand
FROM (SELECT sku_id, sum(w) AS demand FROM demand GROUP BY sku_id)
ORDER BY demand DESC, sku_id LIMIT 10
"""

DEMAND_IDLE_TOTAL_SQL = DEMAND_EVENTS_SQL + """,
d1 AS (SELECT *, lag(event_ms) OVER (PARTITION BY sku_id ORDER BY event_ms, event_id) AS prev
       FROM demand),
d2 AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ms - prev >= 3600000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY sku_id ORDER BY event_ms, event_id ROWS UNBOUNDED PRECEDING) AS run
       FROM d1)
SELECT event_id, sku_id, event_time,
       sum(w) OVER (PARTITION BY sku_id, run ORDER BY event_ms, event_id
                    ROWS UNBOUNDED PRECEDING) AS demand_raw
FROM d2
"""

DEMAND_TREND_SQL = DEMAND_EVENTS_SQL + """
SELECT sku_id, count(*) AS hours, sum(y) AS total_demand,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope
FROM (SELECT sku_id, floor((event_ms - epoch_ms(TIMESTAMPTZ '2026-03-01 00:00:00+00')) / 3600000) AS x,
             sum(w) AS y
      FROM demand GROUP BY ALL)
GROUP BY sku_id
"""

_SKU_FEATURES_BASE_SQL = ingest.ACCEPTED_EVENTS_SQL + "," + feeds.KEPT_COMPETITOR_SQL + "," + \
    feeds.KEPT_INVENTORY_SQL + """,
prod AS (
  SELECT event_id, product_id AS sku_id, event_ms, event_time,
         CASE action WHEN 'page_view' THEN 1 WHEN 'product_click' THEN 3
                     WHEN 'cart_add' THEN 5 ELSE 0 END AS w
  FROM accepted WHERE product_id IS NOT NULL),
vel AS (
  SELECT *, sum(w) OVER (PARTITION BY sku_id ORDER BY event_ms
                         RANGE BETWEEN 3600000 PRECEDING AND CURRENT ROW) AS demand
  FROM prod),
comp AS (
  SELECT v.event_id, c.delta, c.feed_ts FROM vel v ASOF LEFT JOIN
    (SELECT sku_id, epoch_us(feed_ts) AS f_us, feed_ts, msg_offset, delta FROM kept_comp
     QUALIFY row_number() OVER (PARTITION BY sku_id, f_us ORDER BY msg_offset DESC) = 1) c
    ON v.sku_id = c.sku_id AND v.event_ms * 1000 >= c.f_us),
inv AS (
  SELECT v.event_id, i.inventory_ratio, i.days, i.feed_ts FROM vel v ASOF LEFT JOIN
    (SELECT sku_id, epoch_us(feed_ts) AS f_us, feed_ts, msg_offset, inventory_ratio, days
     FROM kept_inv
     QUALIFY row_number() OVER (PARTITION BY sku_id, f_us ORDER BY msg_offset DESC) = 1) i
    ON v.sku_id = i.sku_id AND v.event_ms * 1000 >= i.f_us),
sku_feat AS (
  SELECT v.event_id, v.sku_id, v.event_time, v.event_ms,
    round(least(500, v.demand), 2) AS demand_velocity_1h,
    CASE WHEN v.event_ms * 1000 - epoch_us(comp.feed_ts) < 300000000 THEN comp.delta
         ELSE 0.0 END AS competitor_price_delta,
    CASE WHEN v.event_ms * 1000 - epoch_us(inv.feed_ts) < 600000000 THEN inv.inventory_ratio
         ELSE 0.5 END AS inventory_ratio,
    CASE WHEN v.event_ms * 1000 - epoch_us(inv.feed_ts) < 600000000 THEN inv.days
         ELSE 7.0 END AS days_to_restock,
    coalesce(round(s.elasticity, 4), -1.2) AS category_elasticity
  FROM vel v JOIN comp USING (event_id) JOIN inv USING (event_id)
  LEFT JOIN skus s ON s.sku_id = v.sku_id)
"""

SKU_FEATURES_SQL = _SKU_FEATURES_BASE_SQL + """
SELECT event_id, sku_id, event_time, demand_velocity_1h, competitor_price_delta,
       inventory_ratio, days_to_restock, category_elasticity FROM sku_feat
"""

SKU_FEATURE_STORE_SQL = _SKU_FEATURES_BASE_SQL + """
SELECT sku_id, demand_velocity_1h, competitor_price_delta, inventory_ratio, days_to_restock,
       category_elasticity, event_time AS updated_at,
       event_time + INTERVAL 300 SECOND AS expires_at
FROM sku_feat
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY event_time DESC, event_id DESC) = 1
"""

BOOTSTRAP_PRICE_STATS_SQL = ingest.ACCEPTED_EVENTS_SQL + """
SELECT r.sku_id, round(0.92 * r.base_price, 2) AS mean_24h, round(0.04 * r.base_price, 2) AS std_24h,
       round(0.70 * r.base_price, 2) AS min_24h, round(1.05 * r.base_price, 2) AS max_24h
FROM (SELECT DISTINCT product_id FROM accepted WHERE product_id IS NOT NULL) a
JOIN sku_rules r ON r.sku_id = a.product_id
WHERE r.sku_id NOT IN (SELECT sku_id FROM price_log WHERE NOT is_fallback)
"""
