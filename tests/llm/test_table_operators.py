"""Vector search, web archives and preference pairs on small rows with odd ones among them."""

from __future__ import annotations

import gzip
import hashlib
import random
from base64 import b32encode
from math import floor, inf, nan

import pytest
from pyspark.sql import functions as F

from pricewell.llm import threshold, topk, warc
from pricewell.llm.negatives import hard_negatives
from pricewell.llm.preferences import preference_pairs


def test_top_k_is_that_of_all_scores(spark, monkeypatch):
    monkeypatch.setattr(threshold, "SHARD", 60)
    r = random.Random(1)
    rows = [(i, [r.choice([0.0, 0.25, -0.5, r.gauss(0, 1)]) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(40)] + [(400, None), (500, [1.0, None]), (600, [nan] * 6), (700, [inf] * 6), (800, []), (None, [1.0] * 6), rows[7]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("v", F.lit("clash")).withColumn("shard", F.lit(0))
    whole = {r.vec_id: [floor(1024 * x) for x in r.embedding] for r in df.collect() if r.vec_id is not None and r.vec_id not in (400, 500, 600, 700)}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    v = topk.scaled(df)
    assert sorted(map(tuple, topk.top_k(v.where("vec_id % 100 = 0"), v, 10).collect())) == sorted(want)


def test_top_k_with_few_and_large_vectors(spark):
    v = spark.createDataFrame([(0, [2**61, 5]), (1, [3, 1]), (2, [-3, 1])], "vec_id long, v array<long>")
    got = topk.top_k(v, v, 10).where("query_id = 0").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 3 * 2**61 + 5 if 3 * 2**61 + 5 < 2**63 else 2**63 - 1), (2, -3 * 2**61 + 5)]
    assert topk.top_k(v.where("false"), v, 10).count() == topk.top_k(v, v.where("false"), 10).count() == 0


@pytest.mark.parametrize("shard", [40, 10_000])
def test_hard_negatives_are_those_of_all_scores(spark, monkeypatch, shard):
    monkeypatch.setattr(threshold, "SHARD", shard)
    r = random.Random(3)
    centres = [[r.gauss(0, 40) for _ in range(8)] for _ in range(5)]
    rows = [(i, r.randrange(4), [int(x + r.gauss(0, 15)) for x in r.choice(centres)]) for i in range(400)]
    rows += [(400 + i, i % 3, rows[20][2]) for i in range(30)] + [(500, 77, [1] * 8), (520, 1, [0] * 8), (540, 2, [])]  # ties, a lone label, zeros
    odd = [(601, None, [1] * 8), (602, 1, None), (None, 1, [1] * 8), (603, 1, [1, None]), rows[3]]
    v = spark.createDataFrame(rows + odd, "vec_id long, label long, v array<long>").withColumn("rank", F.lit("clash"))
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = []
    for a, label, q in rows:
        if a % 20 == 0:
            others = sorted((-score(q, u), i, own) for i, own, u in rows if i != a)
            for p, positive, _ in [x for x in others if x[2] == label][:5]:
                near = [(s, i) for s, i, own in others if own != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
                want += [(a, positive, n, i, -p, -s) for n, (s, i) in enumerate(near, 1)]
    assert sorted(map(tuple, hard_negatives(v.where("vec_id % 20 = 0"), v).collect())) == sorted(want)
    assert hard_negatives(v.where("false"), v).count() == hard_negatives(v, v.where("false")).count() == 0


def test_archives_give_every_page_back(spark, tmp_path):
    copies = "<p>copy é</p>"
    rows = [(i, f"http://a.example/{i}", f"<p>{i}</p>" * i) for i in range(20)] + [(100, "u", copies), (101, None, copies), (102, "a b\r\nX: y", copies), (103, "v", None), (104, "w", "")]
    rows += [(200, "long", "x" * 9_000_000), (201, "breaks", "a\r\n\r\nb")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha", F.lit("clash"))
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(pages.repartition(3), folder)
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert len(got) == len(rows) == index.count()
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        assert got[i].payload == (payload if got[i].record_type == "response" else None)
    assert [got[i].refers_to for i in (100, 101, 102, 103, 104, 0, 5)] == [102, 102, None, 104, None, 104, None]
    assert warc.read_records(index.where("page_id = 7"), folder).first().payload == ("<p>7</p>" * 7).encode()
    with gzip.open(next((tmp_path / "archives").iterdir())) as archive:  # any reader of such archives can open it
        assert archive.read(8) == b"WARC/1.1"
    assert warc.read_records(warc.write_archives(pages.where("false"), folder), folder).count() == 0


def test_preference_pairs_of_made_up_chats(spark):
    say = lambda pair, side, *turns: [(pair, side, i, role, text) for i, (role, text) in enumerate(turns)]
    rows = say(1, "chosen", ("user", "hi"), ("assistant", "yes"), ("user", "and"), ("assistant", "good"))
    rows += say(1, "rejected", ("user", "hi"), ("assistant", "yes"), ("user", "and"), ("assistant", "bad"), ("user", "no"))
    rows += say(2, "chosen", ("user", "a")) + say(3, "chosen", (None, None), ("assistant", "x")) + say(3, "rejected", (None, None), ("assistant", "x"))
    rows += rows[:2]  # repeated rows
    df = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string").withColumn("chosen", F.lit(0))
    one, two, three = preference_pairs(df, begin="<{role}>", end=";").orderBy("pair_id").collect()
    assert one.prompt == "<user>hi;<assistant>yes;<user>and;" and one.n_prompt_turns == 3
    assert [tuple(x) for x in one.chosen] == [("<assistant>", False), ("good;", True)]
    assert [tuple(x) for x in one.rejected] == [("<assistant>", False), ("bad;", True), ("<user>", False), ("no;", False)]
    assert (two.prompt, two.rejected) == ("", []) and "".join(x.text for x in two.chosen) == "<user>a;"
    assert three.prompt == "<unknown>;<assistant>x;" and three.chosen == three.rejected == []
    assert preference_pairs(df.where("false")).count() == 0
