"""Every stage of the corpus pipeline on documents without ids, with clashing columns, and on none."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricewell.llm.pieces import MergeTables, default_model

CLASHING = ["score", "lang_pred", "copy_no", "component_id", "n_shingles", "key", "size", "source_size", "target", "copies", "row", "_text"]


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts in two made-up languages; half the rows have no id, and some texts are odd or repeated."""
    r = random.Random(5)
    letters = {"xa": "aeiklmno", "xb": "bcdprstu"}
    rows = []
    for i in range(400):
        lang = r.choice(sorted(letters))
        text = " ".join("".join(r.choices(letters[lang], k=r.randint(2, 8))) for _ in range(r.randint(20, 90)))
        rows.append((i if i % 2 else None, text, lang, r.choice(["a", "a", "a", "b", None]), len(text)))
    rows += [(1000, None, None, "a", None), (None, "", "xa", None, 0), (1002, "12 34", "xb", "b", 5), (None, None, None, None, None)]
    # the password is made up for the test
    rows += [rows[0], rows[1], (1003, rows[3][1] + " password=hunter2hunter2", "xb", "b", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return rows, df.select("*", *(F.lit(f"own {c}").alias(c) for c in CLASHING)).repartition(4)


def words(text):
    return len((text or "").split())


def test_stages_keep_their_documents_and_columns(spark, documents, tmp_path):
    rows, docs = documents
    columns = docs.columns
    kept = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns[: len(columns)] == columns
        kept[name] = docs.collect()
        assert all(r[c] == f"own {c}" for r in kept[name] for c in CLASHING)

    lettered = [r for r in rows if r[1] and any(map(str.isalpha, r[1]))]
    assert Counter((r.doc_id, r.text) for r in kept["languages"]) == Counter(r[:2] for r in lettered)
    truth = {r[1]: r[2] for r in lettered}
    assert sum(r.lang == truth[r.text] for r in kept["languages"]) > 0.98 * len(lettered)
    assert Counter(r.text for r in kept["near duplicates"]) == Counter({r[1] for r in lettered if r[0] != 1003})
    assert {r.text for r in kept["secrets"]} == {r.text for r in kept["near duplicates"]}

    sizes, taken = Counter(), Counter()
    for r in kept["secrets"]:
        sizes[r.source] += words(r.text)
    for r in kept["mix"]:
        taken[r.source] += words(r.text)
    total = sum(sizes.values())
    b, rest = min(3 * sizes["b"], total * 2 / 8), min(3 * sizes[None], total / 8)
    assert abs(taken["b"] - b) < 100 and abs(taken[None] - rest) < 100 and abs(sum(taken.values()) - total) < 300
    tables = MergeTables(default_model())
    assert len(kept["pieces"]) == len(kept["mix"]) and all(tables.decode(r.piece_ids) == r.text for r in kept["pieces"])


def test_secrets_are_marked(spark, documents):
    _, docs = documents
    found = {r.doc_id: r for r in corpus_pipeline.without_secrets(spark, docs, "").where("doc_id in (1000, 1003)").collect()}
    assert found[1003].text.endswith(" [secret]") and found[1003].n_chars == len(found[1003].text) and found[1000].text is None


def test_stages_take_an_empty_table(spark, documents, tmp_path):
    docs = documents[1].where("false")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.schema(stage(spark, docs, "").schema).parquet(f"{tmp_path}/{i}")
        assert docs.count() == 0
