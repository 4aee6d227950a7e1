"""Demand forecasts against the plain mean, and their blindness to later events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricewell.plans import forecasts, sku_features

HISTORY_HOURS = forecasts.HISTORY_DAYS * 24


def test_forecasts_are_no_worse_than_the_mean_and_ignore_later_events(spark, sf, tmp_path):
    day = forecasts.FORECAST_DAY
    cut = int(day.timestamp() * 1000)
    demand = sku_features.demand_events(spark, sf).select("sku_id", "event_ms", "w").persist()
    rows = forecasts.forecast(demand, day, str(tmp_path / "a")).collect()
    before = demand.filter(F.col("event_ms") < cut)
    in_history = F.when(F.col("event_ms") >= cut - HISTORY_HOURS * 3_600_000, F.col("w")).otherwise(0)
    mean = {r.sku_id: r.s / HISTORY_HOURS for r in before.groupBy("sku_id").agg(F.sum(in_history).alias("s")).collect()}
    assert len(rows) == 24 * len(mean) and min(r.forecast for r in rows) >= 0
    reached = sum((r.forecast - r.actual) ** 2 for r in rows)
    assert reached <= 1.02 * sum((mean[r.sku_id] - r.actual) ** 2 for r in rows)

    noon = cut + 12 * 3_600_000
    later = demand.withColumn("w", F.when(F.col("event_ms") >= noon, F.col("w") * 50).otherwise(F.col("w")))
    changed = {(r.sku_id, r.hour_start): r.forecast for r in
               forecasts.forecast(later, day, str(tmp_path / "b")).collect()}
    for r in rows:
        if r.hour_start <= dt.datetime(2026, 3, 14, 12):
            assert abs(changed[r.sku_id, r.hour_start] - r.forecast) < 1e-9


def test_a_daily_rhythm_is_learned(spark, tmp_path):
    day = forecasts.FORECAST_DAY
    cut = int(day.timestamp())
    rows = [(f"s{s}", (cut + h * 3600) * 1000 + 5, (s + 1) * (9 if h % 24 in (18, 19) else 1))
            for s in range(4) for h in range(-HISTORY_HOURS, 24)]
    demand = spark.createDataFrame(rows, "sku_id string, event_ms long, w long")
    got = forecasts.forecast(demand, day, str(tmp_path / "m")).collect()
    assert len(got) == 96
    assert all(abs(r.forecast - r.actual) < 0.2 * r.actual for r in got)
    assert forecasts.forecast(demand.limit(0), day, str(tmp_path / "e")).count() == 0
