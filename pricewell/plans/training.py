"""The point-in-time training table of the price model: what was known when each
served price was requested, the price, and what came of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions import pricing as px
from pricewell.functions import scalars as fx
from pricewell.operators import asof, scan
from pricewell.plans import decisions, ingest, price_reports
from pricewell.sources import sinks
from pricewell.sources.tables import read_once

HOUR_US = 3_600_000_000


def served_features(spark: SparkSession, data_dir: str, accepted: DataFrame,
                    hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Served and requested prices with the 13 features as of the request (``_t``, in microseconds).

    Feature rows count at any age; without one, its features are null.
    """
    asked = read_once(spark, data_dir, "price_requests").select("request_id", "request_ts")
    served = (price_reports.price_log(spark, data_dir, ~F.col("is_fallback"))
              .select("request_id", "user_id", "sku_id", "final_price", "emitted_ts").join(asked, "request_id"))
    rows = decisions.features_asof(spark, data_dir, served.withColumn("_t", F.unix_micros("request_ts")), "_t",
                                   hot_rows, None, None, accepted)
    return rows.withColumns({c: F.round(c, 4) for c in px.FEATURES[9:]})


def price_training_set(spark: SparkSession, data_dir: str,
                       hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per served and requested price: its ``served_features``, the price,
    whether the user bought within 24 hours, and the SKU's demand in the hour
    after the request."""
    accepted = ingest.stored_events(spark, data_dir, hot_rows=hot_rows)
    rows = price_reports.with_conversion(served_features(spark, data_dir, accepted, hot_rows), accepted, hot_rows)

    # On reversed time the hour after a request is the trailing one, its own instant left out.
    demand = (accepted.filter(F.col("product_id").isNotNull() & F.col("action").isin(list(fx.DEMAND_WEIGHTS)))
              .select(F.col("product_id").alias("sku_id"), (-F.col("event_ms") * 1000).alias("_r"),
                      fx.demand_weight(F.col("action")).cast("long").alias("w")))
    rows = asof.attach(rows.withColumn("_rt", -F.col("_t") - 1), "sku_id", "_rt",
                       [asof.Trailing(demand, "_r", "w", "demand_next_1h", HOUR_US - 1)], hot_rows=hot_rows)
    return rows.select("request_id", "user_id", "sku_id", "request_ts", *px.FEATURES,
                       "final_price", "converted", "demand_next_1h")


def write_price_training_set(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the training table partitioned by request date (a rerun replaces it)."""
    rows = price_training_set(spark, data_dir)
    sinks.overwrite(rows.withColumn("request_date", fx.utc_date(F.col("request_ts"))), out_dir,
                    partition_by=["request_date"])
