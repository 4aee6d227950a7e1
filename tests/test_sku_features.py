from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from pricewell.operators import asof
from pricewell.plans import feeds
from pricewell.plans import sku_features as sk

CASES = [
    ("competitor_delta_table", feeds.competitor_delta_table, feeds.COMPETITOR_DELTA_TABLE_SQL),
    ("inventory_table", feeds.inventory_table, feeds.INVENTORY_TABLE_SQL),
    ("demand_by_sku", sk.demand_by_sku, sk.DEMAND_BY_SKU_SQL),
    ("popular_skus", sk.popular_skus, sk.POPULAR_SKUS_SQL),
    ("demand_idle_total", sk.demand_idle_total, sk.DEMAND_IDLE_TOTAL_SQL),
    ("demand_velocity_rolling", sk.demand_velocity_rolling, sk.DEMAND_VELOCITY_ROLLING_SQL),
    ("demand_trend", sk.demand_trend, sk.DEMAND_TREND_SQL),
    ("sku_features", sk.sku_features, sk.SKU_FEATURES_SQL),
    ("sku_feature_store", sk.sku_feature_store, sk.SKU_FEATURE_STORE_SQL),
    ("bootstrap_price_stats", sk.bootstrap_price_stats, sk.BOOTSTRAP_PRICE_STATS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_sku_jobs_match_sql(spark, sf, name, fn, sql):
    assert_matches_sql(fn(spark, sf), sql, sf)


def test_sku_features_hot_sku_path_matches_sql(spark, sf):
    # Low threshold: the most frequent SKUs are split into time buckets.
    assert_matches_sql(sk.sku_features(spark, sf, hot_rows=1000), sk.SKU_FEATURES_SQL, sf)
    assert_matches_sql(sk.demand_idle_total(spark, sf, hot_rows=1000), sk.DEMAND_IDLE_TOTAL_SQL, sf)


def test_feed_validity_rules(spark):
    from pricewell.sources.tables import COMPETITOR_FEED, INVENTORY_FEED
    t = dt.datetime(2026, 3, 1)
    comp = spark.createDataFrame([
        (1, "a", 100.0, 90.0, None, t, t), (2, "b", 100.0, 110.0, None, t, t),
        (3, "c", 100.0, 0.0, None, t, t), (4, "d", None, 90.0, None, t, t),
        (5, None, 100.0, 90.0, None, t, t), (6, "", 100.0, 90.0, None, t, t)], COMPETITOR_FEED)
    got = {r.sku_id: r.delta for r in feeds.kept_competitor_rows(comp).collect()}
    assert got == {"a": 0.1, "b": -0.1}
    inv = spark.createDataFrame([
        (1, "a", "w", 50.0, 100.0, 3.25, t, t), (2, "b", "w", 0.0, 100.0, None, t, t),
        (3, "c", "w", 500.0, 100.0, 1.0, t, t), (4, "d", "w", 10.0, 0.0, 1.0, t, t),
        (5, "e", "w", None, 10.0, 1.0, t, t), (6, "f", "w", -5.0, 10.0, 1.0, t, t)],
        INVENTORY_FEED)
    got = {r.sku_id: (r.inventory_ratio, r.days_to_restock)
           for r in feeds.kept_inventory_rows(inv).collect()}
    # half-up rounding on the decimal text, as Spark and SQL engines do
    assert got == {"a": (0.5, 3.3), "b": (0.0, 7.0), "c": (1.0, 1.0), "f": (-0.5, 1.0)}


def test_asof_staleness_boundaries(spark):
    t0 = 1_772_323_200_000_000
    feed = spark.createDataFrame([("s", t0, 1, 0.25)], "sku_id string, f_us long, off long, v double")
    probes = spark.createDataFrame(
        [(1, "s", t0), (2, "s", t0 + 299_000_000), (3, "s", t0 + 300_000_000), (4, "s", t0 - 1),
         (5, "x", t0)], "id long, sku_id string, t_us long")
    out = asof.asof_latest(probes, feed, "sku_id", "t_us", "f_us", "off", ["v"], 300_000_000, "f_")
    got = {r.id: r.f_v for r in out.collect()}
    assert got == {1: 0.25, 2: 0.25, 3: None, 4: None, 5: None}


def test_a_trailing_sum_takes_the_probes_own_values(spark):
    rows = [(1, "a", 0, 3), (2, "a", 10, 5), (3, "a", 10, 0), (4, "a", 20, 1), (5, "a", 21, 0), (6, "b", 10, 7)]
    df = spark.createDataFrame(rows, "id long, k string, t long, w long")
    for hot in (1, 1000):
        got = asof.attach(df, "k", "t", [asof.Trailing(None, "t", "w", "n", 10)], hot_rows=hot)
        assert got.columns == ["id", "k", "t", "w", "n"]
        assert {r.id: r.n for r in got.collect()} == {1: 3, 2: 8, 3: 8, 4: 6, 5: 1, 6: 7}
