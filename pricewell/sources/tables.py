"""Declared schemas of the shop's raw tables and their readers.

Every reader applies the declared schema instead of inferring it, so a
drifting file fails loudly at the scan and the parquet reader can prune
columns and push filters down to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLICK_EVENTS = _schema(
    ("event_id", L), ("user_id", S), ("session_id", S), ("action", S), ("product_id", S),
    ("category", S), ("device_type", S), ("referral_source", S), ("ts", L),
    ("ingest_ts", TS), ("batch_id", S))

EVENT_PAYLOADS = _schema(
    ("msg_offset", L), ("msg_partition", I), ("msg_key", S), ("value", S), ("received_ts", TS))

COMPETITOR_FEED = _schema(
    ("msg_offset", L), ("sku_id", S), ("our_price", D), ("competitor_price", D),
    ("competitor", S), ("feed_ts", TS), ("received_ts", TS))

INVENTORY_FEED = _schema(
    ("msg_offset", L), ("sku_id", S), ("warehouse_id", S), ("current_stock", D),
    ("reorder_point", D), ("days_to_restock", D), ("feed_ts", TS), ("received_ts", TS))

SKUS = _schema(
    ("sku_id", S), ("title", S), ("category", S), ("brand", S), ("elasticity", D),
    ("listed_at", TS))

SKU_RULES = _schema(
    ("sku_id", S), ("cost_price", D), ("base_price", D), ("min_margin_pct", D),
    ("max_discount_pct", D), ("price_parity_floor", D), ("price_parity_ceiling", D),
    ("updated_at", TS))

VARIANT = T.StructType([T.StructField("name", S, True), T.StructField("traffic_pct", I, True)])

EXPERIMENTS = _schema(
    ("experiment_id", S), ("variants", T.ArrayType(VARIANT, True)), ("started_at", TS),
    ("ended_at", TS))

PRICE_REQUESTS = _schema(
    ("request_id", L), ("user_id", S), ("sku_id", S), ("experiment_id", S), ("request_ts", TS))

PRICE_LOG = _schema(
    ("request_id", L), ("user_id", S), ("sku_id", S), ("experiment_id", S), ("variant_id", S),
    ("model_version", S), ("user_segment", S), ("raw_price", D), ("final_price", D),
    ("base_price", D), ("is_fallback", B), ("fallback_reason", S), ("failed_check", S),
    ("latency_ms", D), ("error", S), ("emitted_ts", TS))

LISTING_PAGES = _schema(
    ("page_id", L), ("provider", S), ("site", S), ("query", S), ("page_no", I),
    ("fetched_ts", TS), ("html", S))

SCRAPED_LISTINGS = _schema(
    ("source_file", S), ("row_no", I), ("provider", S), ("title", S), ("link", S), ("asin", S),
    ("price", D), ("currency", S), ("rating", D), ("reviews", L), ("image_url", S),
    ("is_prime", B), ("is_sponsored", B))

SCHEMAS: dict[str, T.StructType] = {
    "click_events": CLICK_EVENTS,
    "event_payloads": EVENT_PAYLOADS,
    "competitor_feed": COMPETITOR_FEED,
    "inventory_feed": INVENTORY_FEED,
    "skus": SKUS,
    "sku_rules": SKU_RULES,
    "experiments": EXPERIMENTS,
    "price_requests": PRICE_REQUESTS,
    "price_log": PRICE_LOG,
    "listing_pages": LISTING_PAGES,
    "scraped_listings": SCRAPED_LISTINGS,
}

# Per table, the column whose equal values mark redelivered copies of one row.
COPY_KEYS: dict[str, list[str]] = {
    "click_events": ["event_id"],
    "event_payloads": ["msg_offset"],
    "competitor_feed": ["msg_offset"],
    "inventory_feed": ["msg_offset"],
    "price_requests": ["request_id"],
    "price_log": ["request_id"],
    "scraped_listings": ["source_file", "row_no"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_once(spark: SparkSession, data_dir: str, name: str, where=None) -> DataFrame:
    """Read a table and drop redelivered copies (rows equal in the copy key).

    Copies are whole-row equal, so keeping any one of them is exact, and a
    row filter ``where`` gives the same result before or after the
    de-duplication: it is applied first, so it reaches the parquet scan as a
    pushed filter and fewer rows are shuffled.
    """
    df = read_table(spark, data_dir, name)
    if where is not None:
        df = df.filter(where)
    return df.dropDuplicates(COPY_KEYS[name])
