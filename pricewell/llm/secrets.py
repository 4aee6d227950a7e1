"""Secret scans: known forms, and other strings that look like random keys.

Known forms are password-like assignments, cloud access keys and long hex
strings. Any other long run of key characters with a letter is a candidate:
its encoding is inferred from the characters, and three tests ask whether its
symbols could be random there (chi-squared for even use, runs about the middle,
serial correlation). Strings shown to be structured, such as names with
numbers, are dismissed. How clear that must be is decided per length band over
all documents, so that at most a set share of the dismissed are expected to be
random after all; short strings need as strong a case as their tests can give.
Strings without a digit have bands of their own, as most are words. Their
alphabets begin with the letters that words use most, and even use also means
no more of the common letter pairs than chance gives.
"""

from __future__ import annotations

import re
from math import erfc, exp, log, log10, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.words import map_batches
from pricewell.session import materialize
from pricewell.sources.tables import table_path

#: Known forms in their order, with the group that holds the secret and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
ORDER = (*KINDS, "random")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
COMMON = "eanistroludhcmpgbfvwkzqyjx"  # letters by their use in European languages
LETTERS = {"lower": COMMON, "upper": COMMON.upper(), "both": COMMON + COMMON.upper(), "base64": COMMON + COMMON.upper() + "+/"}
PLACES, LETTER_PLACES = ([{c: i for i, c in enumerate(x)} for x in kinds.values()] for kinds in (ALPHABETS, LETTERS))
PAIRS = set("""th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro
    ic ne ea ra ce li ch ll be ma si om ur ei ie ge un di sc ht au ss ai et el qu la eu ue em ns os ci ad do ta ac us ca no tr
    pr il ec ut ol nc ct ni pe sh ck rs ig lo po ir na so am""".split())  # common in European languages
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
TENTHS = 300  # p-values are kept as tenths of -log10, up to this
SPANS = "array<struct<start: int, kind: int, stop: int>>"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ORDER, end) of the known forms, in code points."""
    lower = text.lower()
    out = []
    for place, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        if kind != "assign" or any(x in lower for x in ("passw", "secret", "token", "api")):
            out += [(m.start(), place, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(out)


def wordless(key: str) -> float:
    """Bound (Chernoff) on the chance that random letters have as many common pairs as ``key``."""
    pairs = [a + b for a, b in zip(key.lower(), key[1:].lower()) if a.isalpha() and b.isalpha()]
    chance, share = len(PAIRS) / 26**2, sum(p in PAIRS for p in pairs) / max(1, len(pairs))
    if share <= chance:
        return 1.0
    rest = (1 - share) * log((1 - share) / (1 - chance)) if share < 1 else 0.0
    return exp(-len(pairs) * (share * log(share / chance) + rest))


def randomness(key: str) -> float:
    """Chance that a random string of the inferred encoding looks as structured as this one."""
    key = key.rstrip("=").replace("-", "+").replace("_", "/").replace("=", "/")
    places = next(x for x in (PLACES if DIGIT.search(key) else LETTER_PLACES) if x.keys() >= set(key))
    v, k = np.array([places[c] for c in key]), len(places)
    n = len(v)
    bins = min(k, max(2, n // 5))
    share = np.bincount(np.arange(k) * bins // k) / k
    chi = float((np.bincount(v * bins // k, minlength=bins) ** 2 / (n * share)).sum() - n)
    free = bins - 1
    even = erfc(((max(chi, 0) / free) ** (1 / 3) - 1 + 2 / (9 * free)) / sqrt(4 / (9 * free))) / 2
    if not DIGIT.search(key):
        even = min(1.0, 2 * min(even, wordless(key)))
    high = v >= k / 2
    a, b = int(high.sum()), int((~high).sum())
    runs = 1.0 if n < 3 else 0.0
    if a and b and n > 2:
        mean = 2 * a * b / n + 1
        spread = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = erfc(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread / sqrt(2))
    d = v - v.mean()
    serial = erfc(abs(float((d[1:] * d[:-1]).sum() / max((d * d).sum(), 1e-9))) * sqrt(n / 2))
    x = -sum(log(max(p, 1e-100)) for p in (even, runs, serial))
    return min(1.0, exp(-x) * (1 + x + x * x / 2))  # Fisher's combination of three tests


def candidate_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, end, length band, tenths of -log10 p) of strings outside the known spans.

    Bands of strings without a digit are negative.
    """
    out = []
    for m in CANDIDATE.finditer(text):
        if LETTER.search(m[0]) and not any(a < m.end() and m.start() < b for a, _, b in known):
            band = len(m[0]).bit_length() * (1 if DIGIT.search(m[0]) else -1)
            out.append((m.start(), m.end(), band, min(TENTHS, int(-10 * log10(max(randomness(m[0]), 1e-99))))))
    return out


def scanned(documents: DataFrame) -> DataFrame:
    """doc_id, known (spans) and candidates of every document."""
    def build():
        def step(batch: pa.RecordBatch) -> dict:
            known, more = [], []
            for text in batch.column(1).to_pylist():
                known.append(known_spans(text or ""))
                more.append(candidate_spans(text or "", known[-1]))
            spans = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "kind", "stop")]))
            wide = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "stop", "band", "tenths")]))
            return {"doc_id": batch.column(0), "known": pa.array([[dict(zip(("start", "kind", "stop"), x)) for x in xs] for xs in known], spans),
                    "candidates": pa.array([[dict(zip(("start", "stop", "band", "tenths"), x)) for x in xs] for xs in more], wide)}
        return step

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), build,
                       f"doc_id long, known {SPANS}, candidates array<struct<start: int, stop: int, band: int, tenths: int>>")


def dismissals(scans: DataFrame, rate: float) -> dict[int, int]:
    """By band, the tenths from which a candidate is dismissed as structured.

    Benjamini-Hochberg over all candidates of the band, at false-discovery ``rate``.
    """
    table = scans.select(F.explode("candidates").alias("c")).groupBy("c.band", "c.tenths").count()
    tallies: dict[int, np.ndarray] = {}
    for band, tenths, n in table.collect():  # at most TENTHS + 1 rows a band, and two bands for each doubling of length
        tallies.setdefault(band, np.zeros(TENTHS + 1))[tenths] = n
    out = {}
    for band, n in tallies.items():
        clearer = n[::-1].cumsum()[::-1]
        passed = np.flatnonzero((clearer > 0) & (n.sum() * 10 ** (-np.arange(TENTHS + 1) / 10) <= rate * clearer))
        out[band] = int(passed[0]) if len(passed) else TENTHS + 1
    return out


def secret_spans(documents: DataFrame, rate: float = 0.01) -> DataFrame:
    """doc_id, known and found (all spans, in order) of every row of ``documents`` (doc_id, text).

    Spans count code points and exclude their end. A null text counts as
    empty; repeated rows and null doc_ids are scanned like any other.
    """
    scans = materialize(scanned(documents))
    limits = dismissals(scans, rate)
    keep = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.create_map(F.lit(0), F.lit(0))
    added = F.transform(F.filter("candidates", lambda c: c["tenths"] < keep[c["band"]]),
                        lambda c: F.struct(c["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), c["stop"].alias("stop")))
    return scans.select("doc_id", "known", F.array_sort(F.concat("known", added.cast(SPANS))).alias("found"))


def redacted(documents: DataFrame, rate: float = 0.01, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every found span of ``text`` replaced by ``mark``, in its own columns and order.

    Overlapping spans become one mark. The texts are scanned twice: for the
    limits, which need all documents, and to replace.
    """
    limits = dismissals(materialize(scanned(documents)), rate)

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        known = known_spans(text)
        spans = sorted([(a, b) for a, _, b in known] + [(a, b) for a, b, band, tenths in candidate_spans(text, known) if tenths < limits.get(band, TENTHS + 1)])
        parts, at = [], 0
        for a, b in spans:
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join([*parts, text[at:]]) if spans else text

    names = documents.columns
    place = names.index("text")

    def build():
        def step(batch: pa.RecordBatch) -> dict:
            return {c: pa.array(map(clean, x.to_pylist()), pa.string()) if i == place else x for i, (c, x) in enumerate(zip(names, batch.columns))}
        return step

    return map_batches(documents, build, documents.schema)


def digest(spans: str) -> F.Column:
    """kind:start:end of each span, joined with commas."""
    kinds = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and all spans."""
    spans = secret_spans(spark.read.parquet(table_path(data_dir, "documents")))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == ORDER.index(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(digest("known").cast("binary"), 256).alias("base_sha256"), digest("found").alias("spans"))
