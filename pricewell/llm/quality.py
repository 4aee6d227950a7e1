"""Quality rules whose cutoffs keep the share of good documents they reject under a bound.

Fixed rules drop short and highly repetitive texts. Further signals get a
cutoff per language from labelled documents: going from lenient to strict, a
cutoff is certified while an exact binomial test shows that it rejects at most
``risk`` of the good documents; the error level is shared by all tests. Of the
certified cutoffs, the one that best tells bad documents from good ones holds.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.words import map_batches, utf8, windows, word_hashes
from pricewell.session import materialize
from pricewell.sources.tables import table_path

STEPS = 200  # cutoffs tried per signal, between shares of 0 and 1
#: Shares that rise as a text gets worse.
SIGNALS = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeats": "n_repeat_words / n_words",
    "dup_lines": "n_dup_lines / n_lines",
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur at least twice in the text."""
    if len(hashes) <= size:
        return 0
    found = windows(hashes, size)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(found, twice)
    inside = np.zeros(len(hashes), bool)
    for i in range(size):
        inside[i : i + len(starts)] |= starts
    return int(inside.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts named by COUNTS, of a whole text in UTF-8."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    inner = np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)  # bytes that don't begin a character
    return (len(words), sum(map(len, words)) - inner, len(text) - len(text.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_words(word_hashes(words)),
            len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")), len(lines))


def measured(documents: DataFrame) -> DataFrame:
    """doc_id, lang and the counts of every document."""
    def build():
        def step(batch: pa.RecordBatch) -> dict:
            counts = zip(*map(text_counts, batch.column(2).to_pylist()))
            return {"doc_id": batch.column(0), "lang": batch.column(1)} | {c: pa.array(v, pa.int64()) for c, v in zip(COUNTS, counts)}
        return step

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), utf8("text")), build,
                       "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS))


def at_most(hits: int, n: int, share: float) -> float:
    """Chance of at most ``hits`` of ``n`` when each has the chance ``share``: the exact binomial sum."""
    return min(1.0, sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(share) + (n - k) * log1p(-share)) for k in range(hits + 1)))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int | None:
    """The step above which a signal rejects, or None.

    ``good`` and ``bad`` count labelled documents by step. Steps are tested in
    one fixed order up to the first that fails, so no further correction for
    their number is due.
    """
    n, best, gain = int(good.sum()), None, 0.0
    lost = caught = 0
    for step in range(len(good) - 1, 0, -1):
        lost, caught = lost + int(good[step]), caught + int(bad[step])
        if at_most(lost, n, risk) > error:
            break
        if (now := caught / max(1, bad.sum()) - lost / max(1, n)) > gain:
            best, gain = step - 1, now
    return best


def steps(signal: str) -> F.Column:
    return F.coalesce(F.least(F.lit(STEPS), F.ceil(F.try_divide(*(F.col(c) for c in SIGNALS[signal].split(" / "))) * STEPS)), F.lit(0)).cast("int")


def cutoffs(counts: DataFrame, labels: DataFrame, risk: float, error: float) -> dict[str, dict[str, int]]:
    """Cutoff by signal and language. A document counts as good if no label calls it bad."""
    labels = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    one = counts.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.explode(F.array(*(F.struct(F.lit(s).alias("signal"), steps(s).alias("step")) for s in SIGNALS))).alias("x"))
    table = one.join(labels, "doc_id").groupBy("lang", "x.signal", "x.step").agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad"))
    tallies: dict[tuple[str, str], np.ndarray] = {}
    for r in table.collect():  # at most STEPS + 1 rows for each signal and language
        tallies.setdefault((r.signal, r.lang), np.zeros((2, STEPS + 1), np.int64))[:, r.step] = r.good, r.bad
    out: dict[str, dict[str, int]] = {s: {} for s in SIGNALS}
    for (signal, lang), (good, bad) in tallies.items():
        if (cut := certified_cutoff(good, bad, risk / len(SIGNALS), error / len(tallies))) is not None:
            out[signal][lang] = cut
    return out


def quality_verdicts(documents: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """doc_id, the counts, base_failed and kept for every row of ``documents`` (doc_id, text, lang).

    ``labels`` has doc_id and quality (0: bad). With chance 1 - ``error``, the
    cutoffs of every language reject at most ``risk`` of its good documents. A
    language with too few labels to show that gets no cutoff. A null text has
    no words and fails the fixed rules; null languages are one stratum.
    """
    counts = materialize(measured(documents))
    rejected = F.lit(False)
    for signal, by_lang in cutoffs(counts, labels, risk, error).items():
        if by_lang:
            cut = F.create_map(*(F.lit(x) for pair in by_lang.items() for x in pair))[F.coalesce("lang", F.lit(""))]
            rejected = rejected | F.coalesce(steps(signal) > cut, F.lit(False))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return counts.select("doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs from the labelled ones."""
    return quality_verdicts(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "labels")))
