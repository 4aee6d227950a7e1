"""Price requests against the decision events that answer them.

The pricing service emits its events without waiting for a confirmation, so
some get lost and some don't fit the request that they name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.sources.tables import read_once

SHARED = ["user_id", "sku_id", "experiment_id"]


def reconcile_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request or event that is not in order, with its first problem.

    no_request: an event without a request; no_event: a valid request without an
    event; rejected_request: an event for a request without user or SKU;
    mismatch: both name different users, SKUs or experiments.
    """
    asked = read_once(spark, data_dir, "price_requests").select(
        "request_id", "request_ts", F.struct(*SHARED).alias("asked"))
    told = read_once(spark, data_dir, "price_log").select(
        "request_id", "emitted_ts", F.struct(*SHARED).alias("told"))
    valid = F.coalesce((F.length("asked.user_id") > 0) & (F.length("asked.sku_id") > 0), F.lit(False))
    problem = (F.when(F.col("asked").isNull(), "no_request")
                .when(F.col("told").isNull(), F.when(valid, "no_event"))
                .when(~valid, "rejected_request")
                .when(F.col("asked") != F.col("told"), "mismatch"))
    return (asked.join(told, "request_id", "full").withColumn("problem", problem)
            .where("problem is not null").select("request_id", "problem", "request_ts", "emitted_ts"))


RECONCILE_PRICE_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT *, true AS here FROM price_requests),
e AS (SELECT DISTINCT *, true AS here FROM price_log),
j AS (
  SELECT coalesce(r.request_id, e.request_id) AS request_id, r.request_ts, e.emitted_ts,
    CASE WHEN r.here IS NULL THEN 'no_request'
         WHEN e.here IS NULL AND r.user_id <> '' AND r.sku_id <> '' THEN 'no_event'
         WHEN e.here IS NULL THEN NULL
         WHEN r.user_id = '' OR r.sku_id = '' THEN 'rejected_request'
         WHEN r.user_id <> e.user_id OR r.sku_id <> e.sku_id
              OR r.experiment_id IS DISTINCT FROM e.experiment_id THEN 'mismatch' END AS problem
  FROM r FULL JOIN e ON r.request_id = e.request_id)
SELECT request_id, problem, request_ts, emitted_ts FROM j WHERE problem IS NOT NULL"""
