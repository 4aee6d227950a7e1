"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the bytes that followed them in
its training words. A byte costs -log2 of its share in the longest context; if
it never followed there, the context's escape is paid and the next shorter one
is asked. Words are lower-cased and begin with a space, where contexts start
anew, so a text costs the sum of its words. The language under which the whole
text is shortest is predicted.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.llm.words import map_batches, numbered
from pricewell.session import materialize
from pricewell.sources.tables import table_path

CONTEXT = 3  # bytes


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Of each byte of the words, itself below its context as one integer; and where each word starts.

    Places before a word's leading space are 0.
    """
    text = np.frombuffer(b" " + b" ".join(words), np.uint8).astype(np.int64)
    start = np.flatnonzero(text == 32)
    at = np.arange(len(text)) - np.repeat(start, np.diff(np.append(start, len(text))))  # place in the word
    out = text.copy()
    for back in range(1, CONTEXT + 1):
        before = np.zeros_like(text)
        before[back:] = text[:-back]
        out |= np.where(at >= back, before, 0) << (8 * back)
    return out, start


def counted(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of the words, and how often each occurs."""
    code, distinct = numbered(words)
    found, start = grams(distinct)
    times = np.repeat(np.bincount(code), np.diff(np.append(start, len(found))))
    kinds, which = np.unique(found, return_inverse=True)
    return kinds, np.bincount(which, times).astype(np.int64)


class ContextTrees:
    """Frozen statistics of all languages, as sorted tables of code lengths."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: lang, gram (of CONTEXT + 1 bytes), n."""
        self.langs = sorted(counts["lang"].unique())
        self.tables: list[tuple[np.ndarray, ...]] = []
        lang = np.searchsorted(self.langs, counts["lang"].to_numpy())
        for order in range(CONTEXT + 1):
            keys, row = np.unique(counts["gram"].to_numpy() & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            n = np.zeros((len(keys), len(self.langs)))
            np.add.at(n, (row, lang), counts["n"].to_numpy())
            contexts, above = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.langs)))
            np.add.at(total, above, n)
            np.add.at(kinds, above, n > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                direct = np.log2((total + kinds)[above] / n)
            cost = np.where(n > 0, direct, escape[above] + self.bits(keys, order - 1))
            self.tables.append((keys, cost, contexts, escape))

    def bits(self, found: np.ndarray, order: int = CONTEXT) -> np.ndarray:
        """Code length of each gram's last byte in each language."""
        if order < 0:
            return np.full((len(found), len(self.langs)), 8.0)
        keys, cost, contexts, escape = self.tables[order]
        found = found & ((1 << 8 * (order + 1)) - 1)
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        out, new = cost[at], np.flatnonzero(keys[at] != found)
        if len(new):
            above = found[new] >> 8
            at = np.minimum(np.searchsorted(contexts, above), len(contexts) - 1)
            out[new] = np.where((contexts[at] == above)[:, None], escape[at], 0) + self.bits(found[new], order - 1)
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and probability of each text; und and 0 if it has no letter or nothing was learned."""
        lettered = [bool(t) and any(map(str.isalpha, t)) and bool(self.langs) for t in texts]
        words = [t.lower().encode("utf-8", "replace").split() if ok else [] for t, ok in zip(texts, lettered)]
        code, distinct = numbered(chain.from_iterable(words))
        langs, scores = ["und"] * len(texts), [0.0] * len(texts)
        if len(distinct):
            found, start = grams(distinct)
            each = np.add.reduceat(self.bits(found), start)[code]
            full = np.flatnonzero([len(ws) for ws in words])
            ends = np.cumsum([len(words[i]) for i in full])
            total = np.add.reduceat(each, np.append(0, ends[:-1]))
            for i, best, odds in zip(full, total.argmin(1), np.exp2(total.min(1, keepdims=True) - total).sum(1)):
                langs[i], scores[i] = self.langs[best], float(1 / odds)
        return langs, scores


def learn(labelled: DataFrame, rows_per_language: int = 2000) -> ContextTrees:
    """Context trees of the languages in ``labelled`` (doc_id, text, lang).

    Each language learns from at most ``rows_per_language`` whole texts, those
    with the smallest hashed doc_id. Rows with a null text, lang or doc_id
    teach nothing.
    """
    usable = labelled.where("text is not null and lang is not null and doc_id is not null")
    ids = usable.select("doc_id", "lang", F.spark_partition_id().alias("part"))
    for group in (["lang", "part"], ["lang"]):  # so that a frequent language leaves few rows to one task
        first = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        ids = ids.withColumn("n", F.row_number().over(first)).where(F.col("n") <= rows_per_language)
    sample = usable.join(materialize(ids.select("doc_id").distinct()), "doc_id", "left_semi").select("lang", "text")

    def build():
        def step(batch: pa.RecordBatch) -> dict:
            words = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[lang] += text.lower().encode("utf-8", "replace").split()
            out = [(lang, *counted(ws)) for lang, ws in words.items() if ws]
            size = [len(found) for _, found, _ in out]
            none = np.empty(0, np.int64)
            return {"lang": pa.array(np.repeat(np.array([lang for lang, _, _ in out], object), size), pa.string()),
                    "gram": np.concatenate([none, *(found for _, found, _ in out)]), "n": np.concatenate([none, *(n for _, _, n in out)])}
        return step

    counts = map_batches(sample, build, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return ContextTrees(counts.toPandas())  # distinct grams of the sample


def identify(documents: DataFrame, trees: ContextTrees, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, lang_pred and score (0 to 1) of every row; only its whole text is looked at.

    Null and repeated doc_ids make no difference. ``keep`` can't hold the two
    added names; other columns are ignored.
    """
    kept = documents.select(*keep)

    def build():
        def step(batch: pa.RecordBatch) -> dict:
            langs, scores = trees.predict(batch.column(batch.num_columns - 1).to_pylist())
            return {c: batch.column(i) for i, c in enumerate(keep)} | {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())}
        return step

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return map_batches(documents.select(*keep, F.col("text").cast("string").alias("_text")), build, f"{schema}, lang_pred string, score double")


def held_out() -> F.Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; three quarters of the labelled ones may teach."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    found = identify(documents, learn(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
