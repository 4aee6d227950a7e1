from __future__ import annotations

import pytest
from sqlcheck import assert_matches_sql
from pricewell.plans import ingest

CASES = [
    ("ingest_click_events", ingest.ingest_click_events, ingest.INGEST_CLICK_EVENTS_SQL),
    ("rate_limit_windows", ingest.rate_limit_windows, ingest.RATE_LIMIT_WINDOWS_SQL),
    ("click_event_rejects", ingest.click_event_rejects, ingest.CLICK_EVENT_REJECTS_SQL),
    ("batch_accept_reject", ingest.batch_accept_reject, ingest.BATCH_ACCEPT_REJECT_SQL),
    ("late_event_audit", ingest.late_event_audit, ingest.LATE_EVENT_AUDIT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_ingest_matches_sql(spark, sf, name, fn, sql):
    assert_matches_sql(fn(spark, sf), sql, sf)


@pytest.mark.parametrize("name,fn,sql", CASES[:2], ids=[c[0] for c in CASES[:2]])
def test_ingest_hot_key_path_matches_sql(spark, sf, name, fn, sql):
    # A low threshold makes the busiest users "hot", exercising the bucketed scans.
    assert_matches_sql(fn(spark, sf, hot_rows=300), sql, sf)


def test_sliding_and_minutes_match_sql(spark, sf):
    assert_matches_sql(ingest.rate_limit_sliding(spark, sf, hot_rows=300),
                       ingest.RATE_LIMIT_SLIDING_SQL, sf)
    assert_matches_sql(ingest.events_per_user_minute(spark, sf),
                       ingest.EVENTS_PER_USER_MINUTE_SQL, sf)


def test_dedupe_keeps_one_row_per_event(spark, sf):
    df = ingest.dedupe_click_events(spark, sf)
    assert df.count() == df.select("event_id").distinct().count()
    assert_matches_sql(df, ingest.DEDUPE_CLICK_EVENTS_SQL, sf)


def _events(spark, rows):
    from pricewell.sources.tables import CLICK_EVENTS
    return spark.createDataFrame([tuple(r[f] for f in CLICK_EVENTS.fieldNames()) for r in rows],
                                 CLICK_EVENTS)


def test_limiter_window_chain_and_validation(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1)
    base = dict(session_id="s1", action="page_view", product_id=None, category=None,
                device_type=None, referral_source=None, ts=None, batch_id=None)
    rows = []
    # limit 600: 601 events within one second -> the last is rejected
    for i in range(601):
        rows.append(dict(base, event_id=i, user_id="u1",
                         ingest_ts=t0 + dt.timedelta(milliseconds=i)))
    # exactly 60 s after the window start stays in the window; 60 s + 1 us opens a new one
    rows.append(dict(base, event_id=1000, user_id="u1", ingest_ts=t0 + dt.timedelta(seconds=60)))
    rows.append(dict(base, event_id=1001, user_id="u1",
                     ingest_ts=t0 + dt.timedelta(seconds=60, microseconds=1)))
    rows.append(dict(base, event_id=2000, user_id="", ingest_ts=t0))
    rows.append(dict(base, event_id=2001, user_id="u2", session_id="x" * 65, ingest_ts=t0))
    rows.append(dict(base, event_id=2002, user_id="u2", action="Page_View", ingest_ts=t0))
    rows.append(dict(base, event_id=2003, user_id="u2", ts=0, ingest_ts=t0))
    out = {r.event_id: r.reject_reason
           for r in ingest.classify(_events(spark, rows)).collect()}
    assert out[599] is None and out[600] == "rate_limited"
    assert out[1000] == "rate_limited" and out[1001] is None
    assert out[2000] == "bad_user_id" and out[2001] == "bad_session_id"
    assert out[2002] == "bad_action" and out[2003] is None


def test_copies_of_a_busy_user_count_once(spark):
    """601 events of one minute, each landed twice, made up for the test: only the last is over the limit."""
    rows = spark.range(601).selectExpr(
        "id AS event_id", "'u' AS user_id", "'s' AS session_id", "'search' AS action", "'p' AS product_id",
        "'c' AS category", "'mobile' AS device_type", "'direct' AS referral_source", "0L AS ts",
        "timestamp_millis(1772323200000 + id) AS ingest_ts", "CAST(NULL AS STRING) AS batch_id")
    got = ingest.classify(rows.union(rows)).select("event_id", "reject_reason").collect()
    assert len(got) == 601
    assert [r.event_id for r in got if r.reject_reason] == [600]


def test_stored_events_are_the_accepted_ones_without_unread_columns(spark, sf_small):
    stored = ingest.stored_events(spark, sf_small)
    assert stored.columns == [*ingest.FEATURE_COLUMNS, "event_time"]
    accepted = ingest.accepted_events(spark, sf_small).select(*stored.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, accepted.collect()))
