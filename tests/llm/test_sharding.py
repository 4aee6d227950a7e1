"""Shards by weighted hash tree: balance, gapless slots and what moves when weights change."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pricewell.llm import sharding

N = 20_000


def places(spark, tree):
    return [r.shard for r in spark.range(N).select("id", sharding.drawn_shard(F.col("id"), tree).alias("shard")).orderBy("id").collect()]


def test_a_new_region_takes_documents_only_into_itself(spark):
    for n in (1, 5, 16):
        tree = sharding.even_tree(n)
        old, new = places(spark, tree), places(spark, sharding.with_region(tree, n))
        assert set(old) == set(range(n)) and all(abs(c - N / n) < 5 * (N / n) ** 0.5 for c in Counter(old).values())
        moved = [b for a, b in zip(old, new) if a != b]
        assert set(moved) == {n} and abs(len(moved) - N / (n + 1)) < 5 * (N / (n + 1)) ** 0.5


def test_changed_weights_move_documents_only_where_they_changed(spark):
    tree = [[[(0, 1.0), (1, 2.0)], [(2, 1.0)]], [[(3, 4.0), (4, 0.0)]]]
    old = places(spark, tree)
    share = Counter(old)
    assert 4 not in share and all(abs(share[i] / N - w / 8) < 0.02 for i, w in ((0, 1), (1, 2), (2, 1), (3, 4)))
    # shard 0 gives weight to its neighbour 1: the rack, the region and all others keep what they have
    new = places(spark, [[[(0, 0.5), (1, 2.5)], [(2, 1.0)]], tree[1]])
    assert {(a, b) for a, b in zip(old, new) if a != b} == {(0, 1)}


def test_slots_are_gapless_and_shards_can_be_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "RUN", 50)
    rows = [(i, f"text {i}") for i in range(900)] + [(7, "text 7"), (7, None)] + [(None, "no id")] * 200
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("clash"))
    out = sharding.sharded(df, sharding.even_tree(6))
    sharding.write_shards(out, f"{tmp_path}/shards")
    got = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t in rows)
    for shard in range(6):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in got if r.doc_id is None}) == len({r.shard for r in got if r.doc_id == 7}) == 1
    assert sharding.sharded(df.where("false"), sharding.even_tree(6)).count() == 0
