from __future__ import annotations

import datetime as dt

import pytest

from sqlcheck import assert_matches_sql
from pricewell.plans import user_features as uf
from pricewell.sources.tables import CLICK_EVENTS

CASES = [
    ("enrich_click_events", uf.enrich_click_events, uf.ENRICH_CLICK_EVENTS_SQL),
    ("sessionize_events", uf.sessionize_events, uf.SESSIONIZE_EVENTS_SQL),
    ("user_features", uf.user_features, uf.USER_FEATURES_SQL),
    ("user_category_affinity", uf.user_category_affinity, uf.USER_CATEGORY_AFFINITY_SQL),
    ("user_feature_store", uf.user_feature_store, uf.USER_FEATURE_STORE_SQL),
    ("session_summaries", uf.session_summaries, uf.SESSION_SUMMARIES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_user_jobs_match_sql(spark, sf, name, fn, sql):
    assert_matches_sql(fn(spark, sf), sql, sf)


def test_user_features_hot_key_path_matches_sql(spark, sf):
    # Threshold low enough that the busiest users and (user, category) pairs are bucketed.
    assert_matches_sql(uf.user_features(spark, sf, hot_rows=1500), uf.USER_FEATURES_SQL, sf)


def _walk(spark, actions, gaps_ms, category="shoes"):
    t0 = 1_772_323_200_000
    rows, t = [], t0
    for i, (a, g) in enumerate(zip(actions, gaps_ms)):
        t += g
        rows.append((i, "u1", "s1", a, "p1", category, "desktop", "direct", t,
                     dt.datetime(2026, 3, 1), None))
    ev = spark.createDataFrame(rows, CLICK_EVENTS)
    ev = ev.withColumn("event_ms", ev.ts).selectExpr("*", "timestamp_millis(ts) AS event_time")
    return [r.asDict() for r in uf.with_features(ev).orderBy("event_id").collect()]


def test_engagement_walk_cases(spark):
    out = _walk(spark, ["page_view", "cart_add"], [0, 0])
    assert [r["engagement_score"] for r in out] == [0.05, 0.30]
    out = _walk(spark, ["cart_add", "page_view"], [0, 35 * 60_000])
    assert [r["engagement_score"] for r in out] == [0.25, 0.05]
    # exactly 30 minutes stays in the session
    out = _walk(spark, ["cart_add", "page_view"], [0, 30 * 60_000])
    assert [r["engagement_score"] for r in out] == [0.25, 0.30]
    out = _walk(spark, ["purchase", "purchase", "purchase", "cart_remove"], [0, 1, 1, 1])
    assert [r["engagement_score"] for r in out] == [0.5, 1.0, 1.0, 0.9]
    out = _walk(spark, ["cart_remove"], [0])
    assert out[0]["engagement_score"] == -0.1
    out = _walk(spark, ["page_view"] * 5, [5000] * 5, category="books")
    assert [r["category_affinity"] for r in out] == [0.3, 0.51, 0.657, 0.7599, 0.8319]
    out = _walk(spark, ["cart_add"] * 30, [1000] * 30, category="electronics")
    assert out[3]["engagement_score"] == 1.0
    assert all(0 <= r["intent_prob"] <= 1 for r in out)
