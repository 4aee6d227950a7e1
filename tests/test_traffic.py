"""Traffic shares against numerically integrated chances, and the configs written."""

from __future__ import annotations

import numpy as np
import pytest

from pricewell.plans import traffic
from pricewell.sources.tables import read_table

COLUMNS = "experiment_id string, variant_id string, old_pct long, decisions long, conversions long, mean_price double"
GRID = (np.arange(200_000) + 0.5) / 200_000


def _chances(variants):
    """Each variant's chance to earn the most, from the densities of all conversion rates."""
    density = []
    for *_, n, k, _ in variants:
        log = k * np.log(GRID) + (n - k) * np.log1p(-GRID)
        d = np.exp(log - log.max())
        density.append(d / d.sum())
    below = [np.cumsum(d) - d / 2 for d in density]
    price = [v[-1] for v in variants]
    return [float(sum(density[i] * np.prod([np.interp(GRID * price[i] / price[j], GRID, below[j], right=1.0)
                                            for j in range(len(price)) if j != i], axis=0)))
            for i in range(len(price))]


def test_shares_follow_the_chance_to_earn_most(spark):
    variants = [("two", "a", 50, 400, 20, 100.0), ("two", "b", 50, 300, 21, 90.0),
                ("three", "a", 10, 30, 0, 50.0), ("three", "b", 10, 900, 40, 45.0), ("three", "c", 80, 5, 1, 20.0)]
    alone = [("one", "a", 30, 7, 7, 3.0)]
    free = [("free", v, 25, 9, 1, 0.0) for v in "abc"]  # all earn nothing
    waiting = [("waiting", "a", 50, 9, 1, 4.0), ("waiting", "b", 50, None, None, None)]
    rows = variants + alone + free + waiting
    got = {(r.experiment_id, r.variant_id): r for r in traffic.allocate(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert set(got) == {r[:2] for r in rows if r[0] != "waiting"}
    for name in ("two", "three"):
        own = [v for v in variants if v[0] == name]
        for v, chance in zip(own, _chances(own)):
            assert got[v[:2]].prob_best == pytest.approx(chance, abs=0.006)
    assert (got["one", "a"].prob_best, got["one", "a"].traffic_pct) == (1, 100)
    assert [got["free", v].prob_best for v in "abc"] == pytest.approx([1 / 3] * 3)
    for name in ("two", "three", "one", "free"):
        own = [r for (e, _), r in got.items() if e == name]
        assert sum(r.traffic_pct for r in own) == 100
        assert all(abs(r.traffic_pct - 100 * r.prob_best) <= 1 for r in own)

    turned = traffic.allocate(spark.createDataFrame(rows[::-1], COLUMNS)).collect()
    assert {(r.experiment_id, r.variant_id): r for r in turned} == got


def test_new_configs_keep_what_has_no_results(spark, sf, tmp_path):
    traffic.write_experiment_configs(spark, sf, f"{tmp_path}/experiments.parquet")
    old = {r.experiment_id: r for r in read_table(spark, sf, "experiments").collect()}
    new = {r.experiment_id: r for r in read_table(spark, str(tmp_path), "experiments").collect()}
    shares = {}
    for r in traffic.allocate_experiment_traffic(spark, sf).collect():
        shares.setdefault(r.experiment_id, {})[r.variant_id] = r.traffic_pct
    assert shares and set(new) == set(old)
    for name, row in new.items():
        if name in shares:
            assert {v.name: v.traffic_pct for v in row.variants} == shares[name]
            assert [v.name for v in row.variants] == list(dict.fromkeys(v.name for v in old[name].variants))
        else:
            assert row == old[name]
