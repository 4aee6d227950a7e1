"""Competitor-price and inventory feeds: validity rules, derived values and
the latest-value tables the pricing service looks up (with expiry)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions import scalars as fx
from pricewell.sources import sinks
from pricewell.sources.tables import read_once

COMPETITOR_TTL_S = 300
INVENTORY_TTL_S = 600

COMPETITOR_TABLE_COLUMNS = ["sku_id", "delta", "our_price", "competitor_price", "feed_ts",
                            "received_ts", "expires_at"]
INVENTORY_TABLE_COLUMNS = ["sku_id", "inventory_ratio", "days_to_restock", "feed_ts",
                           "received_ts", "expires_at"]


def _sku_ok(c):
    return c.isNotNull() & (c != "")


def kept_competitor_rows(feed: DataFrame) -> DataFrame:
    """Valid competitor rows with their delta; zero prices are invalid,
    negative ones are kept."""
    return (feed.filter(_competitor_ok())
                .withColumn("delta", fx.competitor_delta(F.col("our_price"),
                                                          F.col("competitor_price"))))


def kept_inventory_rows(feed: DataFrame) -> DataFrame:
    """Valid inventory rows with stock ratio and restock days (7.0 when missing);
    stock 0 is valid, a reorder point of 0 is not."""
    return (feed.filter(_inventory_ok())
                .withColumn("inventory_ratio",
                            fx.inventory_ratio(F.col("current_stock"), F.col("reorder_point")))
                .withColumn("days_to_restock",
                            F.coalesce(F.round("days_to_restock", 1),
                                       F.lit(fx.DEFAULT_DAYS_TO_RESTOCK))))


def _competitor_ok():
    return (_sku_ok(F.col("sku_id")) & F.col("our_price").isNotNull() & (F.col("our_price") != 0)
            & F.col("competitor_price").isNotNull() & (F.col("competitor_price") != 0))


def _inventory_ok():
    return (_sku_ok(F.col("sku_id")) & F.col("current_stock").isNotNull()
            & F.col("reorder_point").isNotNull() & (F.col("reorder_point") != 0))


def competitor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid competitor rows once per msg_offset (validity checked at the scan)."""
    return kept_competitor_rows(read_once(spark, data_dir, "competitor_feed", _competitor_ok()))


def inventory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid inventory rows once per msg_offset (validity checked at the scan)."""
    return kept_inventory_rows(read_once(spark, data_dir, "inventory_feed", _inventory_ok()))


def _latest_table(kept: DataFrame, value_cols: list[str], ttl_s: int) -> DataFrame:
    latest = sinks.latest_per_key(kept.select("sku_id", *value_cols, "feed_ts", "received_ts",
                                              "msg_offset"),
                                  ["sku_id"], [F.col("received_ts"), F.col("msg_offset")])
    return latest.withColumn("expires_at",
                             F.col("received_ts") + F.expr(f"INTERVAL {ttl_s} SECONDS"))


def competitor_table(kept: DataFrame) -> DataFrame:
    """Latest received valid row per SKU, with its 5-minute expiry
    (``msg_offset`` kept so later merges can order ties)."""
    return _latest_table(kept, ["delta", "our_price", "competitor_price"], COMPETITOR_TTL_S)


def inventory_table_rows(kept: DataFrame) -> DataFrame:
    return _latest_table(kept, ["inventory_ratio", "days_to_restock"], INVENTORY_TTL_S)


def competitor_delta_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest competitor price delta per SKU (positive = we are dearer)."""
    return competitor_table(competitor_rows(spark, data_dir)).select(*COMPETITOR_TABLE_COLUMNS)


def inventory_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stock ratio and restock time per SKU (warehouses not told apart)."""
    return inventory_table_rows(inventory_rows(spark, data_dir)).select(*INVENTORY_TABLE_COLUMNS)


def upsert_competitor_table(spark: SparkSession, rows: DataFrame, store_dir: str) -> str:
    """Merge raw competitor rows into the keyed latest-value store."""
    return sinks.merge_latest(spark, competitor_table(kept_competitor_rows(
        rows.dropDuplicates(["msg_offset"]))), store_dir, ["sku_id"], ["received_ts", "msg_offset"])


def upsert_inventory_table(spark: SparkSession, rows: DataFrame, store_dir: str) -> str:
    """Merge raw inventory rows into the keyed latest-value store."""
    return sinks.merge_latest(spark, inventory_table_rows(kept_inventory_rows(
        rows.dropDuplicates(["msg_offset"]))), store_dir, ["sku_id"], ["received_ts", "msg_offset"])


KEPT_COMPETITOR_SQL = """
kept_comp AS (
  SELECT *, round((our_price - competitor_price) / our_price, 4) AS delta
  FROM (SELECT DISTINCT * FROM competitor_feed)
  WHERE sku_id IS NOT NULL AND sku_id <> '' AND our_price IS NOT NULL AND our_price <> 0
    AND competitor_price IS NOT NULL AND competitor_price <> 0)
"""

KEPT_INVENTORY_SQL = """
kept_inv AS (
  SELECT *, round(least(1.0, current_stock / greatest(reorder_point, 1.0)), 4) AS inventory_ratio,
         coalesce(round(days_to_restock, 1), 7.0) AS days
  FROM (SELECT DISTINCT * FROM inventory_feed)
  WHERE sku_id IS NOT NULL AND sku_id <> '' AND current_stock IS NOT NULL
    AND reorder_point IS NOT NULL AND reorder_point <> 0)
"""

COMPETITOR_DELTA_TABLE_SQL = "WITH " + KEPT_COMPETITOR_SQL + """
SELECT sku_id, delta, our_price, competitor_price, feed_ts, received_ts,
       received_ts + INTERVAL 300 SECOND AS expires_at
FROM kept_comp
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY received_ts DESC, msg_offset DESC) = 1
"""

INVENTORY_TABLE_SQL = "WITH " + KEPT_INVENTORY_SQL + """
SELECT sku_id, inventory_ratio, days AS days_to_restock, feed_ts, received_ts,
       received_ts + INTERVAL 600 SECOND AS expires_at
FROM kept_inv
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY received_ts DESC, msg_offset DESC) = 1
"""
