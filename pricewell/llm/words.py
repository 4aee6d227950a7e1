"""Words of whole texts and their hashes, for the operators that run in Arrow batches.

A word is a maximal run of characters other than the space and \\t \\n \\v \\f \\r.
On UTF-8 bytes that is exactly what ``bytes.split()`` returns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries of one Python worker's word cache, which starts anew beyond that, and
# the most bytes of a word in it: a text without spaces is one long word.
CACHED_WORDS, CACHED_BYTES = 200_000, 64
BYTES_AT_ONCE = 2 << 20  # of the batches that a function gets; one row may be larger


class WordHashes(dict):
    """64-bit hash of each word, computed once per worker while it is cached."""

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(word)
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = h
        return h


HASHES = WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def numbered(words: Iterable) -> tuple[np.ndarray, list]:
    """The place of each word among the distinct ones, and these in order of appearance."""
    places: defaultdict = defaultdict()
    places.default_factory = places.__len__
    at = np.fromiter(map(places.__getitem__, words), np.int64)
    places.default_factory = None  # else the dictionary holds itself, and its words stay in memory
    return at, list(places)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` successive words, in order."""
    out = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        out = (out * np.uint64(0x9E3779B97F4A7C15)) ^ (out >> np.uint64(29))
        out += hashes[i : len(hashes) - size + 1 + i]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def utf8(column: str) -> Column:
    """The column's UTF-8 bytes; null stays null."""
    return F.col(column).cast("string").cast("binary")


def map_batches(df: DataFrame, build: Callable[[], Callable[[pa.RecordBatch], dict]],
                schema: str) -> DataFrame:
    """Run a function over Arrow batches of ``df``, of a few megabytes each.

    ``build`` runs once per task and returns the function, which gives a
    dictionary with one array for every column of ``schema``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = build()
        for batch in batches:
            rows = max(1, batch.num_rows * BYTES_AT_ONCE // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(step(batch.slice(start, rows)))
        pa.default_memory_pool().release_unused()  # the worker lives on

    return df.mapInArrow(run, schema)
