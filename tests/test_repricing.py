"""The price list against a search over all prices in cents near the allowed range."""

from __future__ import annotations

import math
from decimal import ROUND_CEILING, Decimal

from pricewell.plans import feeds, repricing, sku_features


def test_no_other_allowed_price_earns_more(spark, sf, tmp_path):
    for _ in range(2):  # a rerun replaces the list
        paths = repricing.write_price_list(spark, sf, str(tmp_path / "list"))
    got = {r.sku_id: r for r in spark.read.parquet(paths["prices"]).collect()}
    rules = spark.read.parquet(f"{sf}/sku_rules.parquet").collect()
    refused = {r.sku_id for r in rules if not 0 < r.cost_price < r.base_price}
    assert refused and {r.sku_id for r in spark.read.parquet(paths["refused"]).collect()} == refused
    assert set(got) == {r.sku_id for r in rules} - refused

    elasticity = {r.sku_id: r.elasticity for r in spark.read.parquet(f"{sf}/skus.parquet").collect()}
    delta = {r.sku_id: r.delta for r in feeds.competitor_delta_table(spark, sf).collect()}
    demand = {r.sku_id: r.demand for r in sku_features.demand_by_sku(spark, sf).collect()}
    exact = lambda x: Decimal(repr(x))
    for r in rules:
        if r.sku_id in refused:
            continue
        row, d = got[r.sku_id], demand.get(r.sku_id, 0)
        e = elasticity.get(r.sku_id)
        e = -1.2 if e is None else e
        profit = lambda p: (p - r.cost_price) * (p / r.base_price) ** e
        cap = exact(r.base_price) * (1 - exact(delta.get(r.sku_id, 0.0))) * Decimal("1.15")
        cap = cap if r.price_parity_ceiling is None else min(cap, exact(r.price_parity_ceiling))
        margin = exact(r.cost_price) * (1 + exact(r.min_margin_pct or 0.0))
        low = max([margin, *([] if r.max_discount_pct is None else [exact(r.base_price) * (1 - exact(r.max_discount_pct))]),
                   *([] if r.price_parity_floor is None else [exact(r.price_parity_floor)])])
        if margin >= cap:  # the margin floor wins
            assert row.optimal_price == float(margin.quantize(Decimal("0.01"), ROUND_CEILING))
        else:
            low = min(float(low), float(cap))
            assert low - 0.006 <= row.optimal_price <= float(cap) + 0.006
            tries = [low + (float(cap) - low) * i / 200 for i in range(201)]
            assert profit(row.optimal_price) >= max(map(profit, tries)) - 0.01  # prices are whole cents
        assert math.isclose(row.expected_demand, d * (row.optimal_price / r.base_price) ** e, abs_tol=1e-9)
        assert math.isclose(row.expected_profit, (row.optimal_price - r.cost_price) * row.expected_demand, abs_tol=1e-6)
        assert math.isclose(row.base_profit, (r.base_price - r.cost_price) * d, abs_tol=1e-6)
