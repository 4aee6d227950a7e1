"""The checks of each price decision: bounds against SQL, the others on made-up decisions."""

from __future__ import annotations

import datetime as dt

from sqlcheck import assert_matches_sql

from pricewell.plans import validation
from pricewell.sources.tables import SCHEMAS


def test_bounds_of_served_prices_match_sql(spark, sf):
    detail = validation.decision_validation_detail(spark, sf).persist()
    served = spark.read.parquet(f"{sf}/price_log.parquet").filter("NOT is_fallback").select("request_id").distinct()
    assert_matches_sql(detail.join(served, "request_id").drop("fairness", "monotonicity", "convexity"),
                       validation.VALIDATION_BOUNDS_SQL, sf)
    row = detail.selectExpr(*[f"count_if({c}) AS {c}" for c in detail.columns[3:]], "count(*) AS n",
                            "count(DISTINCT request_id) AS ids").first()
    assert row.n == row.ids and all(0 < row[c] < row.n for c in detail.columns[3:])


def _tables(spark, folder, **tables):
    for name in ("click_events", "competitor_feed", "sku_rules", "price_log"):
        fields = SCHEMAS[name].fieldNames()
        rows = [tuple(r.get(f) for f in fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_check_looks_back_only(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, 10)

    def decision(i, hours, price, segment="a", **more):
        return {"request_id": i, "user_id": "u", "sku_id": "s", "user_segment": segment, "final_price": price,
                "raw_price": price, "is_fallback": False, "emitted_ts": t0 + dt.timedelta(hours=hours)} | more

    log = [decision(1, 0, 100.0), decision(2, 0.1, 100.0, "b"),
           decision(3, 1.5, 60.0),   # demand rose, the price fell; others paid 100
           decision(4, 2.5, 100.0),
           decision(5, 3.5, 300.0),  # a sharp bend
           # A fallback took this price's place; the parity ceiling holds it at 90.
           decision(6, 40, 1.0, raw_price=120.0, is_fallback=True, fallback_reason="MATH_VALIDATION_FAILED"),
           decision(7, 41, 1.0, raw_price=None, is_fallback=True, fallback_reason="MATH_VALIDATION_FAILED"),
           decision(8, 42, 1.0, is_fallback=True, fallback_reason="TIMEOUT")]
    clicks = [{"event_id": i, "user_id": "u", "session_id": "x", "action": "cart_add", "product_id": "s",
               "ingest_ts": t0 + dt.timedelta(hours=1.2)} for i in range(3)]
    rules = [{"sku_id": "s", "cost_price": 80.0, "min_margin_pct": None, "price_parity_ceiling": 90.0}]
    folder = _tables(spark, tmp_path / "t", price_log=log, click_events=clicks, sku_rules=rules)
    rows = {r.request_id: r for r in validation.decision_validation_detail(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    checks = ["margin_floor_assert", "sigma_bound", "fairness", "monotonicity", "convexity"]
    failed = {i: {c for c in checks if not r[c]} for i, r in rows.items()}
    assert failed[1] == failed[2] == failed[7] == set()
    assert failed[3] == {"fairness", "monotonicity"}
    assert {"convexity", "sigma_bound"} <= failed[5]
    assert rows[6].checked_price == 90.0 and rows[7].checked_price is None
