"""Demand forecasts: each SKU's demand one hour ahead, from its level, the
shop's daily rhythm and the SKU's last day.

A SKU's rows are hours of a fixed history, so no SKU is large however many
events it has.
"""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.plans import sku_features
from pricewell.session import materialize, work_root

FORECAST_DAY = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)
HISTORY_DAYS = 13
WARM_UP_DAYS = 6  # without training rows, so that levels have settled
HOUR = 3600
SIGNALS = ["rhythm", "last_day", "last_hours"]


def hourly_signals(demand: DataFrame, day: dt.datetime, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Per SKU with demand before ``day`` and hour of the history and of ``day``: ``actual`` demand
    and what is known before the hour begins.

    * ``level``: mean hourly demand from the history's start to the day before;
    * ``rhythm``: what the hour of the day added to or took from that level in the whole shop, on
      the days before (known late, so that one day's rush isn't taken for a habit);
    * ``last_day``, ``last_hours``: mean demand of the 24 and 3 hours before, less the level.

    ``demand``: sku_id, event_ms, w.
    """
    cut = int(day.timestamp())
    start, end = cut - history_days * 24 * HOUR, cut + 24 * HOUR
    hourly = (demand.filter(F.col("event_ms") < end * 1000)
              .groupBy("sku_id", (F.floor(F.col("event_ms") / (HOUR * 1000)) * HOUR).alias("hour"))
              .agg(F.sum("w").alias("w")))
    hourly = materialize(hourly)
    skus = hourly.filter(F.col("hour") < cut).select("sku_id").distinct()
    hours = F.explode(F.sequence(F.lit(start).cast("long"), F.lit(end - HOUR).cast("long"),
                                 F.lit(HOUR).cast("long")))
    panel = (skus.select("sku_id", hours.alias("hour")).join(hourly, ["sku_id", "hour"], "left")
             .withColumn("actual", F.coalesce("w", F.lit(0).cast("long"))).drop("w"))
    by_hour = Window.partitionBy("sku_id").orderBy("hour")
    today = F.pmod(F.col("hour") - start, F.lit(24 * HOUR))
    known = by_hour.rangeBetween(Window.unboundedPreceding, -HOUR)
    panel = (panel.withColumn("_sum", F.coalesce(F.sum("actual").over(known), F.lit(0)))
                  .withColumn("_midnight", F.col("hour") - today)
                  .withColumn("last_day", F.avg("actual").over(by_hour.rangeBetween(-24 * HOUR, -HOUR)))
                  .withColumn("last_hours", F.avg("actual").over(by_hour.rangeBetween(-3 * HOUR, -HOUR))))
    at_midnight = F.first("_sum").over(Window.partitionBy("sku_id", "_midnight").orderBy("hour"))
    past_hours = (F.col("_midnight") - start) / HOUR
    panel = panel.withColumn("level", F.when(past_hours > 0, at_midnight / past_hours).otherwise(0.0))

    shop = panel.groupBy("hour", "_midnight").agg(F.sum("actual").alias("_w"))  # a row for each hour
    same_hour = Window.partitionBy(F.pmod("hour", F.lit(24 * HOUR))).orderBy("hour")
    earlier_days = Window.partitionBy(F.lit(1)).orderBy("_midnight").rangeBetween(Window.unboundedPreceding, -1)
    share = shop.select("hour", (
        24 * F.sum("_w").over(same_hour.rowsBetween(Window.unboundedPreceding, -1))
        / F.nullif(F.sum("_w").over(earlier_days), F.lit(0)) - 1).alias("_share"))
    return panel.join(share, "hour").select(
        "sku_id", "hour", "actual", "level", (F.col("level") * F.coalesce("_share", F.lit(0.0))).alias("rhythm"),
        *[(F.coalesce(c, F.lit(0.0)) - F.col("level")).alias(c) for c in ("last_day", "last_hours")])


def fit_demand_model(signals: DataFrame) -> PipelineModel:
    """Least squares of demand above the level on the signals; solved exactly, so reruns agree."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=SIGNALS, outputCol="signals"),
        LinearRegression(featuresCol="signals", labelCol="above", solver="normal", regParam=1e-6,
                         fitIntercept=False),
    ]).fit(signals.withColumn("above", F.col("actual") - F.col("level")))


def forecast(demand: DataFrame, day: dt.datetime, model_path: str) -> DataFrame:
    """Forecast each hour of ``day`` with a model fitted on the days before and saved at ``model_path``."""
    cut = int(day.timestamp())
    signals = materialize(hourly_signals(demand, day))
    train = signals.filter(F.col("hour").between(cut - (HISTORY_DAYS - WARM_UP_DAYS) * 24 * HOUR, cut - 1))
    of_day = signals.filter(F.col("hour") >= cut)
    columns = ["sku_id", F.timestamp_seconds("hour").alias("hour_start"), "actual"]
    if train.isEmpty():  # no demand before the day
        return of_day.select(*columns, F.col("level").alias("forecast"))
    model = fit_demand_model(train)
    model.write().overwrite().save(model_path)
    return model.transform(of_day).select(*columns, F.greatest(F.col("level") + F.col("prediction"), F.lit(0.0)).alias("forecast"))


def forecast_demand(spark: SparkSession, data_dir: str, day: dt.datetime = FORECAST_DAY) -> DataFrame:
    """Per SKU and hour of ``day``: its demand and the forecast made just before the hour."""
    name = f"{day:%Y-%m-%d}-{sha256(data_dir.encode()).hexdigest()[:12]}"
    return forecast(sku_features.demand_events(spark, data_dir), day, f"{work_root(spark)}/models/demand/{name}")
