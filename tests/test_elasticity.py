"""Elasticities against bisection over all decisions."""

from __future__ import annotations

import math
import random

import pytest

from pricewell.plans import elasticity


def _sums(cells, e):
    """Observed minus expected sum of the sales' log prices at elasticity ``e``, and its variance."""
    gap = variance = 0.0
    for sku in {c[1] for c in cells}:
        own = [(math.log(p), n, sold) for _, s, p, n, sold in cells if s == sku]
        top = max(e * x for x, _, _ in own)
        w = [n * math.exp(e * x - top) for x, n, _ in own]
        mean = sum(a * x for a, (x, _, _) in zip(w, own)) / sum(w)
        spread = sum(a * (x - mean) ** 2 for a, (x, _, _) in zip(w, own)) / sum(w)
        sales = sum(sold for _, _, sold in own)
        gap += sum(sold * x for x, _, sold in own) - sales * mean
        variance += sales * spread
    return gap, variance


def _bisected(cells):
    low, high = -5_000.0, 5_000.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if _sums(cells, middle)[0] > 0 else (low, middle)
    return low, 1 / math.sqrt(_sums(cells, low)[1])


def _fitted(spark, cells):
    rows = spark.createDataFrame(cells, "category string, sku_id string, final_price double, n long, bought long")
    return {r.category: (r.elasticity, r.std_error) for r in elasticity.fit(rows).collect()}


def test_estimates_solve_the_equation(spark):
    rng = random.Random(3)
    cells = []
    for category, true, width in (("falls", -2.0, 1.0), ("rises", 1.0, 0.5), ("steep", -90.0, 0.03)):
        for s in range(12):
            base = rng.uniform(0.1, 5_000)
            for _ in range(8):
                rise = rng.uniform(0, width)
                chance = 0.5 * math.exp(true * (rise if true < 0 else rise - width))
                cells.append((category, f"{category}{s}", base * math.exp(rise), 40, sum(rng.random() < chance for _ in range(40))))
    got = _fitted(spark, cells)
    for category in ("falls", "rises", "steep"):
        assert got[category] == pytest.approx(_bisected([c for c in cells if c[0] == category]), rel=1e-7)

    # Neither other units for a SKU's prices nor SKUs without sales or with one price change anything.
    moved = [(c, s, p * (1_000 if s.endswith("1") else 1), n, b) for c, s, p, n, b in cells]
    moved += [("falls", "unsold", 1.0, 9, 0), ("falls", "unsold", 2.0, 9, 0), ("falls", "steady", 3.0, 9, 4)]
    again = _fitted(spark, moved)
    for category, found in got.items():
        assert again[category] == pytest.approx(found, rel=1e-7)


def test_no_estimate_without_a_single_solution(spark):
    cells = [("dearest only", "a", 1.0, 5, 0), ("dearest only", "a", 2.0, 5, 3), ("cheapest only", "b", 1.0, 5, 1),
             ("cheapest only", "b", 2.0, 5, 0), ("one price", "c", 1.0, 5, 2), ("unsold", "d", 1.0, 5, 0), ("unsold", "d", 2.0, 5, 0),
             ("both ends", "e", 1.0, 5, 1), ("both ends", "e", 2.0, 5, 1)]
    got = _fitted(spark, cells)
    assert set(got) == {"both ends"} and got["both ends"][0] == pytest.approx(0, abs=1e-9)


def test_table_holds_every_category_sold(spark, sf, tmp_path):
    elasticity.write_elasticities(spark, sf, f"{tmp_path}/table")
    got = spark.read.parquet(f"{tmp_path}/table").collect()
    assert len(got) > 3 and any(r.elasticity is not None for r in got)
    assert all(0 <= r.conversions <= r.decisions and (r.elasticity is None) == (r.std_error is None) for r in got)
