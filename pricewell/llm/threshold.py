"""Fagin's threshold algorithm over shards of integer vectors.

Vectors are dealt into shards. In a shard every dimension has a list of the
vectors in order of that component. For a query the lists are read side by side,
each from the end that its sign favours, and every vector met is scored in full.
Nothing unseen can score above the sum of the query's products with the last
components read, so the search stops once that bound is strictly below all that
can still count.

Only queries travel to every shard. A task holds one shard at a time and reads
the queries after it, batch by batch, so their number doesn't matter to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD = 16384  # vectors, about


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists as rows, the shorter ones filled up with 0."""
    lists = column.combine_chunks()
    size = lists.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(size), size.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
    return out


def vector(components: list[int | None]) -> np.ndarray:
    return np.array([x or 0 for x in components], np.int64)


class Shard:
    """Vectors with their sorted lists; ``ids`` and ``labels`` go by row."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("vec_id").to_numpy()
        self.labels = table.column("label").to_numpy()
        self.vectors = matrix(table.column("v"))
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)
        self.largest = float(np.abs(self.vectors.astype(float)).max(initial=0))
        self.exact = self.vectors.astype(float)

    def best(self, query: np.ndarray, fits: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least, most) of scores, the k highest-scoring rows in it that fit, and their scores.

        Of equal scores the smaller id comes first.
        """
        n, wide = self.vectors.shape
        query = np.pad(query, (0, max(0, wide - len(query))))[:wide]
        vectors = self.exact  # doubles add integers exactly up to 2**53
        if self.largest * float(np.abs(query.astype(float)).max(initial=0)) * wide >= 2**53:
            vectors, query = self.vectors.astype(object), query.astype(object)
        used = np.flatnonzero(query)
        pull = query[used]
        low, high = (np.array(x, vectors.dtype) for x in zip(*windows))
        unseen, floor = fits.copy(), low.min()
        rows, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
        first = last = np.zeros(len(windows), np.int64)
        start, stop = 0, 16
        while unseen.any():
            stop = min(stop, n)
            met = np.ones(n, bool)
            if len(used):
                ahead = np.where(pull < 0, self.lists[start:stop, used], self.lists[n - stop : n - start, used][::-1])
                met[:] = False
                met[ahead] = True
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            found = vectors[new] @ query
            counts = (found >= floor) & (found <= high.max())
            rows, scores = np.append(rows, new[counts]), np.append(scores, found[counts])
            order = np.lexsort((self.ids[rows], -scores))
            rows, scores = rows[order], scores[order]
            first, end = np.searchsorted(-scores, -high, "left"), np.searchsorted(-scores, -low, "right")
            last = np.minimum(first + k, end)
            floor = min(scores[b - 1] if b - a == k else least for a, b, least in zip(first, last, low))
            if len(used) and (pull * vectors[ahead[-1], used]).sum() < floor:
                break
            start, stop = stop, stop * 2
        return [(rows[a:b], scores[a:b]) for a, b in zip(first, last)]


def search(vectors: DataFrame, n: int, queries: DataFrame, answer: Callable[[Shard, dict], Iterator[tuple]], schema: str) -> DataFrame:
    """All rows that ``answer(shard, query)`` gives for every query and shard.

    ``vectors``: vec_id, label and v of ``n`` rows; ``queries``: the same and any
    other columns. While there are fewer shards than cores, each is kept in as
    many copies as give every core a share of the queries.
    """
    shards = max(1, -(-n // SHARD))
    copies = max(1, -(-2 * vectors.sparkSession.sparkContext.defaultParallelism // shards))
    dealt = lambda m: F.pmod(F.xxhash64("vec_id"), F.lit(m))
    every = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<long>"))
    left = vectors.select("vec_id", "label", "v", dealt(shards).alias("shard"), every(copies).alias("copy"), F.lit(0).alias("asks"))
    right = queries.select("*", every(shards).alias("shard"), dealt(copies).alias("copy"), F.lit(1).alias("asks"))
    both = left.unionByName(right, allowMissingColumns=True).withColumn("place", F.col("shard") * copies + F.col("copy")).drop("shard", "copy")
    names = [part.split()[0] for part in schema.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32()}
    fields = pa.schema([(part.split()[0], types[part.split()[1]]) for part in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, shard = None, [], None
        for batch in batches:
            place, asks = batch.column("place").to_numpy(), batch.column("asks").to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(place) != 0) | (np.diff(asks) != 0)) + 1), len(place)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if place[a] != at:
                    at, parts, shard = place[a], [], None
                if not asks[a]:
                    parts.append(batch.slice(a, b - a))
                elif parts:
                    shard = shard or Shard(pa.Table.from_batches(parts))
                    out = [row for query in batch.slice(a, b - a).to_pylist() for row in answer(shard, query)]
                    columns = zip(*out) if out else [[] for _ in names]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.types)], schema=fields)

    return both.repartition(shards * copies, "place").sortWithinPartitions("place", "asks").mapInArrow(run, schema)
