from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from pricewell.plans import decisions as dc
from pricewell.sources.tables import PRICE_REQUESTS, SKU_RULES

CASES = [
    ("assign_variants", dc.assign_variants, dc.ASSIGN_VARIANTS_SQL),
    ("variant_split", dc.variant_split, dc.VARIANT_SPLIT_SQL),
    ("validate_experiments", dc.validate_experiments, dc.VALIDATE_EXPERIMENTS_SQL),
    ("validate_sku_rules", dc.validate_sku_rules, dc.VALIDATE_SKU_RULES_SQL),
    ("price_rule_audit", dc.price_rule_audit, dc.PRICE_RULE_AUDIT_SQL),
    ("clamps_by_rule", dc.clamps_by_rule, dc.CLAMPS_BY_RULE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_decision_jobs_match_sql(spark, sf, name, fn, sql):
    assert_matches_sql(fn(spark, sf), sql, sf)


RULES = dict(cost=400.0, base=799.0, margin=0.15, discount=0.25)


def test_each_price_check_can_fail(spark):
    # (request, SKU, segment, hour, price, mean and deviation of 24 hours); all made up for the test
    rows = [(1, "floor", "new", 1, 459.99, None, None), (2, "floor", "new", 1, 460.0, None, None),
            (10, "rise", "new", 1, 1000.0, None, None),
            (11, "rise", "new", 2, 790.0, None, None), (12, "rise", "new", 2, 810.0, None, None),
            (20, "bend", "new", 1, 1000.0, None, None), (21, "bend", "new", 2, 1400.0, None, None),
            (22, "bend", "new", 3, 1000.0, None, None), (23, "bend", "new", 4, 1100.0, None, None),
            (30, "fair", "new", 1, 1000.0, None, None), (31, "fair", "vip", 1, 1210.0, None, None),
            (40, "sigma", "new", 1, 1031.0, 1000.0, 10.0), (41, "sigma", "new", 1, 1030.0, 1000.0, 10.0),
            (42, "sigma", "new", 1, 1100.0, 1000.0, 0.0)]
    df = spark.createDataFrame(rows, "request_id long, sku_id string, user_segment string, h int, price double, mean_24h double, std_24h double")
    df = df.select("*", F.make_timestamp(*map(F.lit, (2024, 5, 1)), F.col("h"), F.lit(0), F.lit(0)).alias("emitted_ts"),
                   F.lit(False).alias("is_fallback"), F.col("price").alias("final_price"),
                   F.lit(400.0).alias("cost_price"), F.lit(0.15).alias("min_margin_pct"))
    out = {r.request_id: r.failed_check for r in dc.validated(df).collect()}
    failed = {1: "margin_floor_assert", 11: "monotonicity", 22: "convexity", 31: "fairness", 40: "sigma_bound"}
    assert out == {r[0]: failed.get(r[0]) for r in rows}


def test_candidate_prices_are_validated_once_each(spark, sf):
    out = dc.validate_price(spark, sf).cache()
    expected = dc.read_once(spark, sf, "price_log", F.col("raw_price").isNotNull()).count()
    assert out.count() == expected == out.select("request_id").distinct().count()
    assert out.filter(F.col("passed") != F.col("failed_check").isNull()).count() == 0
    out.unpersist()


def test_variant_assignment_laws(spark):
    from pricewell.sources.tables import EXPERIMENTS
    exps = spark.createDataFrame([
        ("exp_x", [("control", 100)], None, None),
        ("exp_split", [("control", 50), ("gbr_v1", 50)], None, None),
        ("exp_y", [("control", None), ("gbr_v1", 50)], None, None),
        ("exp_empty", [], None, None)], EXPERIMENTS)
    reqs = [(i, f"user_{i:05d}", "exp_split") for i in range(1000)]
    reqs += [(2000 + i, f"user_{i}", "exp_x") for i in range(50)]
    reqs += [(3000 + i, "user_sticky", "exp_split") for i in range(20)]
    reqs += [(4000, "user_x", "exp_y"), (4001, "user_x", "exp_empty"), (4002, "user_x", None),
             (4003, "user_x", "nope")]
    r = spark.createDataFrame(reqs, "request_id long, user_id string, experiment_id string")
    out = {row.request_id: row.variant_id for row in dc.with_variant(r, exps).collect()}
    split = [out[i] for i in range(1000)]
    assert 400 <= split.count("control") <= 600
    assert all(out[2000 + i] == "control" for i in range(50))
    assert len({out[3000 + i] for i in range(20)}) == 1
    assert all(out[k] == "control" for k in (4000, 4001, 4002, 4003))


def test_price_decision_laws(spark, sf):
    d = dc.decide(spark, sf, dc.valid_requests(spark, sf)).cache()
    n_req = dc.valid_requests(spark, sf).count()
    assert d.count() == n_req == d.select("request_id").distinct().count()
    bad = d.filter(
        (F.col("is_fallback") & ((F.col("final_price") != F.col("base_price"))
                                 | (F.col("discount_pct") != 0) | (F.col("ttl_sec") != 30)))
        | (~F.col("is_fallback") & ((F.col("ttl_sec") != 60)
                                    | (F.round("final_price", 2) != F.col("final_price"))))
        | ((F.col("fallback_reason") == "FEATURE_FETCH_FAILED") == (F.col("raw_price").isNotNull())))
    assert bad.count() == 0
    assert d.filter("fallback_reason = 'FEATURE_FETCH_FAILED'").count() > 0
    assert d.filter("NOT is_fallback").count() > 0
    d.unpersist()


def test_null_bounds_of_a_rules_row_never_apply(spark, sf_small, tmp_path):
    # rules, features and requests made up for the test: the competitor asks 380, so the price is capped at 437
    os.symlink(f"{sf_small}/experiments.parquet", tmp_path / "experiments.parquet")
    rules = [("open", 400.0, 500.0, None, None), ("margin", 400.0, 500.0, 0.15, None), ("discount", 400.0, 500.0, None, 0.05)]
    spark.createDataFrame([(*r, None, None, None) for r in rules], SKU_RULES).write.parquet(f"{tmp_path}/sku_rules.parquet")
    t = dt.datetime(2026, 3, 2, 12)
    users = spark.createDataFrame([(1, "u", t, 0.5, 0.5, 0.5, 0.6)], "event_id long, user_id string, event_time timestamp, "
                                  "engagement_score double, intent_prob double, category_affinity double, segment_wtp double")
    skus = spark.createDataFrame([(1, r[0], t, 50.0, 0.24, 0.5, 7.0, -1.2) for r in rules], "event_id long, sku_id string, event_time timestamp, "
                                 "demand_velocity_1h double, competitor_price_delta double, inventory_ratio double, days_to_restock double, category_elasticity double")
    prices = spark.createDataFrame([], "request_id long, sku_id string, emitted_ts timestamp, mean_24h double, std_24h double")
    requests = spark.createDataFrame([(i, "u", r[0], None, t) for i, r in enumerate(rules)], PRICE_REQUESTS)
    tables = dc.FeatureTables(users, skus, prices).within(t, t)
    got = {r.sku_id: (r.final_price, r.is_fallback) for r in dc.decide(spark, str(tmp_path), requests, tables=tables).collect()}
    assert got == {"open": (437.0, False), "margin": (460.0, False), "discount": (437.0, False)}
