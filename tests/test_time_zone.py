from __future__ import annotations

import pytest

from sqlcheck import assert_matches_sql
from pricewell.plans import ingest, price_reports, user_features

CASES = [
    (user_features.enrich_click_events, user_features.ENRICH_CLICK_EVENTS_SQL),
    (ingest.click_event_rejects, ingest.CLICK_EVENT_REJECTS_SQL),
    (ingest.events_per_user_minute, ingest.EVENTS_PER_USER_MINUTE_SQL),
    (price_reports.fairness_spread, price_reports.FAIRNESS_SPREAD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_calendar_parts_are_utc_in_any_session_zone(spark, sf, fn, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        away = sorted(map(str, fn(spark, sf).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert away == sorted(map(str, fn(spark, sf).collect()))
    assert_matches_sql(fn(spark, sf), sql, sf)
