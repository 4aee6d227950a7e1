"""Requests and decision events that don't fit each other."""

from __future__ import annotations

import datetime as dt

from pricewell.plans import reconcile
from pricewell.sources.tables import PRICE_LOG, PRICE_REQUESTS
from sqlcheck import assert_matches_sql

T = dt.datetime(2026, 3, 1)


def test_matches_sql(spark, sf):
    assert_matches_sql(reconcile.reconcile_price_events(spark, sf), reconcile.RECONCILE_PRICE_EVENTS_SQL, sf)


def test_each_problem(spark, tmp_path):
    # Made-up requests and events; each event names its request's id, user, SKU and experiment.
    asked = [(1, "u", "s", None), (2, "u", "s", "x"), (3, "", "s", None), (4, "u", "", None), (5, "u", "s", None), (6, "u", "s", None)]
    told = [(1, "u", "s", None), (4, "u", "", None), (5, "u ", "s", None), (6, "u", "s", "x"), (7, "u", "s", None), (7, "u", "s", None)]
    spark.createDataFrame([(*r, T) for r in asked], PRICE_REQUESTS).write.parquet(f"{tmp_path}/price_requests.parquet")
    rest = {f.name: None for f in PRICE_LOG}
    events = [{**rest, "request_id": i, "user_id": u, "sku_id": s, "experiment_id": x, "emitted_ts": T} for i, u, s, x in told]
    spark.createDataFrame(events, PRICE_LOG).write.parquet(f"{tmp_path}/price_log.parquet")
    got = {r.request_id: r.problem for r in reconcile.reconcile_price_events(spark, str(tmp_path)).collect()}
    assert got == {2: "no_event", 4: "rejected_request", 5: "mismatch", 6: "mismatch", 7: "no_request"}
