"""The training table against plain look-ups in the feature tables and events."""

from __future__ import annotations

import pandas as pd

from pricewell.plans import ingest, sku_features, training, user_features
from pricewell.sources.tables import read_once

HOUR, DAY = pd.Timedelta("1h"), pd.Timedelta("24h")
USER = ["engagement_score", "intent_prob", "category_affinity", "segment_wtp"]


def _asof(probes, rows, key, columns):
    """Of each probe's key the last row at or before its time, by (event_time, event_id)."""
    rows = rows.sort_values(["event_time", "event_id"])[[key, "event_time", *columns]]
    return pd.merge_asof(probes.sort_values("request_ts"), rows, left_on="request_ts", right_on="event_time", by=key)


def test_training_rows_know_only_the_past(spark, sf, tmp_path):
    training.write_price_training_set(spark, sf, f"{tmp_path}/set")
    training.write_price_training_set(spark, sf, f"{tmp_path}/set")  # a rerun replaces it
    got = spark.read.parquet(f"{tmp_path}/set").toPandas().set_index("request_id").sort_index()

    log = read_once(spark, sf, "price_log", "not is_fallback").select("request_id", "user_id", "sku_id", "final_price", "emitted_ts").toPandas()
    want = log.merge(read_once(spark, sf, "price_requests").select("request_id", "request_ts").toPandas(), on="request_id")
    want = _asof(want, user_features.user_features(spark, sf).toPandas(), "user_id", USER).drop(columns="event_time")
    want = _asof(want, sku_features.sku_features(spark, sf).toPandas(), "sku_id", sku_features.SKU_FEATURE_COLUMNS)
    want = want.set_index("request_id").sort_index()
    assert len(got) and list(got.index) == list(want.index)
    for c in [*USER, *sku_features.SKU_FEATURE_COLUMNS, "final_price"]:
        pd.testing.assert_series_equal(got[c], want[c], check_names=False)

    events = ingest.accepted_events(spark, sf).select("user_id", "product_id", "action", "event_time").toPandas()
    buys = {k: g["event_time"] for k, g in events[events.action == "purchase"].groupby(["user_id", "product_id"])}
    weights = events.assign(w=events.action.map({"page_view": 1, "product_click": 3, "cart_add": 5})).dropna(subset=["w", "product_id"])
    demand = {k: g for k, g in weights.groupby("product_id")}
    for i, r in want.iterrows():
        bought = buys.get((r.user_id, r.sku_id), pd.Series(dtype="datetime64[us]"))
        assert got.converted[i] == bool(((bought > r.emitted_ts) & (bought <= r.emitted_ts + DAY)).any())
        near = demand.get(r.sku_id)
        next_hour = 0 if near is None else near.w[(near.event_time > r.request_ts) & (near.event_time <= r.request_ts + HOUR)].sum()
        assert got.demand_next_1h[i] == next_hour
