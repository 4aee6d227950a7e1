"""Feature drift against cumulative shares counted one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pricewell.plans import drift

DAYS = [dt.date(2026, 3, 8), dt.date(2026, 3, 9), dt.date(2026, 3, 10)]


def _distance(a, b):
    a, b = [x for x in a if x is not None], [x for x in b if x is not None]
    if not a or not b:
        return None
    return max(abs(sum(x <= at for x in a) / len(a) - sum(x <= at for x in b) / len(b)) for at in {*a, *b})


def _share(values):
    return sum(x is None for x in values) / len(values) if values else None


def _check(got, rows, features):
    sides = {day: [r for r in rows if r[0] == day] for day in {r[0] for r in rows}}
    base = sides.pop(None, [])
    assert len(got) == len(sides) * len(features)
    for r in got:
        i = 1 + features.index(r.feature)
        day, before = [x[i] for x in sides[r.day]], [x[i] for x in base]
        assert (r.decisions, r.null_share, r.baseline_null_share) == (len(day), _share(day), _share(before))
        assert r.drift == pytest.approx(_distance(day, before), abs=1e-12)


@pytest.mark.parametrize("with_baseline", [True, False])
def test_distance_of_small_samples(spark, with_baseline):
    rng = random.Random(5)
    rows = [(day, rng.choice([None, 0.0, 0.5, 1.0, 2.0]), rng.random(), None, float(day is None))
            for day in ([None] * 3 if with_baseline else []) + DAYS for _ in range(17)]
    columns = ["a", "b", "empty", "apart"]
    table = spark.createDataFrame(rows, "day date, a double, b double, empty double, apart double")
    got = drift.drift(table, columns).collect()
    _check(got, rows, columns)
    assert {r.drift for r in got if r.feature == "apart"} == ({1.0} if with_baseline else {None})


def test_equal_distributions_do_not_drift(spark):
    rows = [(None, x) for x in (0.1, 0.2, 0.3)] + [(DAYS[0], x) for x in (0.1, 0.2, 0.3) * 7]
    assert drift.drift(spark.createDataFrame(rows, "day date, x double"), ["x"]).first().drift == 0
