"""Closed forms of the batch jobs against plain sequential loops on random
sequences (negative weights, exact-gap ties, clamping and bursts included)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pricewell.functions import scalars as fx
from pricewell.operators import asof, limiter
from pricewell.plans import user_features
from pricewell.sources.tables import CLICK_EVENTS

ACTIONS = list(fx.ACTION_WEIGHTS) + ["unknown_action"]


def _walk(rows):
    """Sequential engagement / hits per user in (ts, event_id) order."""
    out, state = {}, {}
    for r in sorted(rows, key=lambda r: (r[1], r[8], r[0])):
        eid, user, action, cat, t = r[0], r[1], r[3], r[5], r[8]
        last, units, hits, top = state.get(user, (None, 0, {}, 0))
        if last is None or t - last > fx.SESSION_GAP_MS:
            units = 0
        units = min(20, units + fx.ACTION_WEIGHTS.get(action, 1))
        h = None
        if cat is not None:
            h = hits.get(cat, 0) + 1
            hits[cat] = h
            top = max(top, h)
        state[user] = (t, units, hits, top)
        out[eid] = (round(units * 0.05, 4), round(1 - 0.7 ** h, 4) if h else 0.0,
                    round(1 - 0.7 ** top, 4) if top else 0.0)
    return out


def test_engagement_and_affinity_closed_forms(spark):
    rng = random.Random(11)
    rows, t = [], 1_772_323_200_000
    for i in range(1500):
        user = f"u{rng.randrange(4)}"
        t += rng.choice([0, 1, 1000, 60_000, 1_800_000, 1_800_001, 7_200_000])
        rows.append((i, user, "s", rng.choice(ACTIONS), None,
                     rng.choice([None, "a", "b", "B", " a"]), "mobile", "direct", t,
                     dt.datetime(2026, 3, 1), None))
    ev = (spark.createDataFrame(rows, CLICK_EVENTS)
          .selectExpr("*", "ts AS event_ms", "timestamp_millis(ts) AS event_time"))
    want = _walk(rows)
    for hot in (10_000_000, 50):
        got = {r.event_id: (r.engagement_score, r.category_affinity, r.top_affinity)
               for r in user_features.with_features(ev, hot_rows=hot).collect()}
        assert got == want


def _limit(rows, limit, window_us=60_000_000):
    """Sequential anchored limiter over (ingest time, event_id) per user."""
    state, ok = {}, {}
    for eid, user, t in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        start, n = state.get(user, (None, 0))
        if start is None or t > start + window_us:
            start, n = t, 0
        n += 1
        state[user] = (start, n)
        ok[eid] = n <= limit
    return ok


def test_anchored_limiter_matches_loop(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 3, 1)
    raw, t = [], 0
    for i in range(3000):
        t += rng.choice([0, 1, 10_000, 1_000_000, 59_999_999, 60_000_000, 60_000_001, 200_000_000])
        raw.append((i, f"u{rng.randrange(3)}", t))
    rows = [(eid, u, "s", "page_view", None, None, None, None, 1, base + dt.timedelta(microseconds=tu),
             None) for eid, u, tu in raw]
    ev = spark.createDataFrame(rows, CLICK_EVENTS)
    for hot in (10_000_000, 100):
        got = {r.event_id: r.rate_ok for r in
               limiter.anchored_limit(ev, limit=7, hot_rows=hot).collect()}
        assert got == _limit(raw, 7)


def _windows(rows, limit, window_us=60_000_000):
    """Sequential count of the events offered in each window the limiter opens."""
    start, offered = {}, {}
    for _, user, t in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if user not in start or t > start[user] + window_us:
            start[user] = t
        key = (user, start[user])
        offered[key] = offered.get(key, 0) + 1
    return {k: (n, min(n, limit), max(n - limit, 0)) for k, n in offered.items()}


def test_a_user_who_never_pauses_is_limited_in_parallel_pieces(spark):
    rng = random.Random(8)
    raw, t = [], -3_600_000_000  # from before 1970 on
    for i in range(4000):  # hours without a pause: gaps up to exactly one window
        t += rng.choice([0, 1, 1_000_000, 7_000_000, 30_000_000, 59_999_999, 60_000_000])
        raw.append((i, "busy", t))
    raw += [(4000 + i, "steady", i * 1_000_000) for i in range(3000)]  # chains that never meet
    raw += [(8000, "once", 5), (8001, "twice", 5), (8002, "twice", 60_000_006)]
    ev = (spark.createDataFrame(raw, "event_id long, user_id string, t long")
               .withColumn("ingest_ts", F.timestamp_micros("t")))
    for hot in (10_000_000, 100):
        got = {r.event_id: r.rate_ok for r in limiter.anchored_limit(ev, limit=4, hot_rows=hot).collect()}
        assert got == _limit(raw, 4)
        windows_ = (limiter.anchored_windows(ev, limit=4, hot_rows=hot)
                    .withColumn("start", F.unix_micros("window_start")).collect())
        assert len(windows_) == len(_windows(raw, 4))
        assert {(r.user_id, r.start): (r.offered, r.accepted, r.rejected) for r in windows_} == _windows(raw, 4)


def test_filter_on_the_key_of_a_lookup_reaches_its_sources(spark):
    rows = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], "sku string, t long, v long")
    found = asof.asof_latest(rows.select("sku", "t"), rows, "sku", "t", "t", "v", ["v"], None, "f_")
    asked = found.filter(F.col("sku") == "b")
    assert [tuple(r) for r in asked.collect()] == [("b", 2, 20)]
    plan = asked._jdf.queryExecution().optimizedPlan().toString()
    assert "= b)" in plan[plan.index("Window"):]
