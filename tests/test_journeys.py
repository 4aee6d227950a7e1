"""User profiles and the session funnel against plain SQL, and on small walks."""

from __future__ import annotations

import pytest

from pricewell.plans import journeys
from pricewell.sources.sinks import read_store
from pricewell.sources.tables import CLICK_EVENTS
from sqlcheck import assert_matches_sql

T0 = 1_772_323_200_000


@pytest.mark.parametrize("hot_rows", [200_000, 1_500])  # the second cuts the busiest users' events into hours
def test_jobs_match_sql(spark, sf, hot_rows):
    assert_matches_sql(journeys.user_profiles(spark, sf, hot_rows), journeys.USER_PROFILES_SQL, sf)
    assert_matches_sql(journeys.session_funnel(spark, sf, hot_rows), journeys.SESSION_FUNNEL_SQL, sf)


def _log(spark, folder, rows):
    """Store made-up events of (user, action, minute, device) as a click-event table."""
    first = spark.sql("SELECT timestamp '2026-03-01 00:00:00Z' AS t").first().t
    events = [(i, user, "s", action, "p", None, device, "google_ads" if i == 0 else None, T0 + minute * 60_000, first, None)
              for i, (user, action, minute, device) in enumerate(rows)]
    spark.createDataFrame(events, CLICK_EVENTS).write.parquet(f"{folder}/click_events.parquet")
    return str(folder)


def test_steps_count_only_in_order_and_within_a_session(spark, tmp_path):
    folder = _log(spark, tmp_path, [
        ("a", "product_click", 0, None), ("a", "page_view", 1, None), ("a", "cart_add", 2, None),  # viewed
        ("a", "product_click", 60, None),  # a new session, so the earlier view doesn't count
        ("b", "page_view", 0, None), ("b", "search", 1, None), ("b", "product_click", 2, None),
        ("b", "cart_add", 3, None), ("b", "checkout", 4, None), ("b", "purchase", 5, None)])
    got = {r.user_segment: tuple(r)[2:] for r in journeys.session_funnel(spark, folder).collect()}
    assert got == {"paid_acquisition": (1, 1, 0, 0, 0, 0), "organic": (2, 1, 1, 1, 1, 1)}


def test_usual_device_is_the_last_of_equally_frequent_ones(spark, tmp_path):
    folder = _log(spark, tmp_path, [
        ("a", "page_view", 0, "mobile"), ("a", "page_view", 1, "desktop"), ("a", "page_view", 2, None),
        ("a", "page_view", 3, None), ("a", "purchase", 90, None), ("b", "page_view", 0, None), ("c", "page_view", 0, "mobile")])
    store = f"{tmp_path}/profiles"
    journeys.write_user_profiles(spark, folder, store)
    journeys.write_user_profiles(spark, folder, store)  # a rerun replaces the profiles
    got = {r.user_id: (r.device_type, r.referral_source, r.user_segment, r.sessions, r.purchases)
           for r in read_store(spark, store).collect()}
    assert got == {"a": ("desktop", "google_ads", "paid_acquisition", 2, 1),
                   "b": ("unknown", "direct", "organic", 1, 0), "c": ("mobile", "direct", "mobile_browser", 1, 0)}
