from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from pricewell.plans import price_reports as pr

CASES = [
    ("requests_by_label", pr.requests_by_label, pr.REQUESTS_BY_LABEL_SQL),
    ("validation_failures_by_check", pr.validation_failures_by_check,
     pr.VALIDATION_FAILURES_BY_CHECK_SQL),
    ("latency_histogram", pr.latency_histogram, pr.LATENCY_HISTOGRAM_SQL),
    ("latency_summary", pr.latency_summary, pr.LATENCY_SUMMARY_SQL),
    ("first_errors", pr.first_errors, pr.FIRST_ERRORS_SQL),
    ("model_version_latest", pr.model_version_latest, pr.MODEL_VERSION_LATEST_SQL),
    ("dlq_events", pr.dlq_events, pr.DLQ_EVENTS_SQL),
    ("price_cache", pr.price_cache, pr.PRICE_CACHE_SQL),
    ("price_stats_24h", pr.price_stats_24h, pr.PRICE_STATS_24H_SQL),
    ("fairness_spread", pr.fairness_spread, pr.FAIRNESS_SPREAD_SQL),
    ("fairness_audit", pr.fairness_audit, pr.FAIRNESS_AUDIT_SQL),
    ("experiment_summary", pr.experiment_summary, pr.EXPERIMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql(spark, sf, name, fn, sql):
    assert_matches_sql(fn(spark, sf), sql, sf)


def test_values_at_ranks_with_ties_and_outliers(spark):
    values = [5.0] * 500 + [5.0 + i * 1e-12 for i in range(50)] + [-1e300, 1e300, 0.0] + [float(i) for i in range(99)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ranks = [1, 2, 300, 520, 600, len(values)]
    assert pr.values_at_ranks(df, "v", ranks, bins=10) == [sorted(values)[r - 1] for r in ranks]


def test_latency_percentiles_approx_rank_law(spark, sf):
    import duckdb
    import math
    out = {(r.variant_id, r.day): r for r in pr.latency_percentiles_approx(spark, sf).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"""
        SELECT variant_id, CAST(emitted_ts AS DATE) d, list(latency_ms ORDER BY latency_ms)
        FROM (SELECT DISTINCT * FROM '{sf}/price_log.parquet') WHERE latency_ms IS NOT NULL
        GROUP BY ALL""").fetchall()
    assert len(rows) == len(out)
    for variant, day, vals in rows:
        r = out[(variant, day)]
        n = len(vals)
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for p, got in [(0.5, r.p50_ms), (0.9, r.p90_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            target = math.ceil(n * p)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(k - target) <= tol for k in range(ranks[0], ranks[-1] + 1))


def test_latency_summary_fixture(spark):
    from pricewell.sources.tables import PRICE_LOG
    import datetime as dt
    import tempfile
    t = dt.datetime(2026, 3, 1)
    rows = [(i, "u", "s", None, "control", "m1", "organic", 1.0, 1.0, 1.0, False, None, None,
             float(i), None, t) for i in range(1, 11)]
    d = tempfile.mkdtemp(prefix="pricewell-lat-")
    spark.createDataFrame(rows, PRICE_LOG).write.parquet(f"{d}/price_log.parquet")
    r = pr.latency_summary(spark, d).collect()[0]
    assert (r.p50_ms, r.p90_ms, r.p95_ms, r.p99_ms, r.max_ms, r.mean_ms, r.status) == \
        (5.5, 10.0, 10.0, 10.0, 10.0, 5.5, "PASS")


def test_values_at_ranks_exact_with_ties_and_few_bins(spark):
    import random
    rng = random.Random(3)
    vals = [float(rng.choice([1, 2, 2, 3, 5, 8, 13])) + rng.random() * (i % 3 == 0)
            for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    srt = sorted(vals)
    ranks = [1, 2, 2500, 2501, 4500, 4951, 5000]
    for bins in (1_000, 3):
        assert pr.values_at_ranks(df, "x", ranks, bins=bins) == \
            [srt[r - 1] for r in ranks]
