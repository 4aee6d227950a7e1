"""Exact n-gram Jaccard join and near-duplicate groups, with signature trees.

A document is the set of its distinct word shingles. Two sets link when
100 * |A and B| >= percent * |A or B|. No such pair is lost:

1. Routing. Linking sets of up to u shingles differ in at most d shingles, d
   following from u and the threshold. The hash range is cut into a few more
   parts than d, so linking sets agree on some whole part, and meet in the
   group of its key. A frequent word or line alone makes no two sets meet.
2. Signature trees. The sets of a group are the leaves of a tree whose nodes
   hold the OR of their bitmaps and their range of sizes. Traversing the tree
   against itself drops each pair of nodes whose largest possible overlap
   cannot link, and leaves pairs of sets.
3. Checking. Surviving pairs are compared set by set. A group first hands in
   only the pairs that join two clusters of it; groups where one of these
   proved wrong then hand in all pairs that are still in separate components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.llm.components import components
from pricewell.llm.words import map_batches, utf8, windows, word_hashes
from pricewell.session import materialize
from pricewell.sources.tables import table_path

BITS = 512, 1 << 20  # of a set's bitmap, least and most
FANOUT = 8
CELLS = 1 << 24  # bytes of bitmaps compared at once
TILE = 2048  # larger groups are dealt out as pairs of blocks of about this many sets
EARLIER = 3  # groups of a set that a later one knows of
MARKED = 1 << 25  # bits of the filter that names the documents to compare


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; A-Z count as a-z.

    A text of fewer than ``size`` words has its whole sequence as one shingle.
    """
    words = (text or b"").lower().split()
    return np.unique(windows(word_hashes(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def _bands() -> np.ndarray:
    """Lower bounds of the size bands, each half as large again as the one before."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, low[-1] * 3 // 2))
    return np.array(low)


BANDS = _bands()


@cache
def band_parts(percent: int) -> list[tuple[int, int]]:
    """For each band, into how many parts its hash range is cut, and how many of them may be empty.

    Linking sets differ in fewer parts than there are, by one more than may be
    empty: so they agree on a part with shingles, unless one has more empty
    parts than that, which the number of spare parts makes rare.
    """
    out = []
    for low, high in zip(BANDS.tolist(), BANDS[1:].tolist()):
        differ, spare = 2 * (high - 1) * (100 - percent) // (100 + percent), 2
        for _ in range(3):
            parts = differ + 1 + spare
            empty = parts * exp(-low * percent / 100 / parts)
            spare = min(differ + 2, ceil(1 + empty + 2 * sqrt(empty)))
        out.append((differ + 1 + spare if differ else 0, spare))
    return out


def routing_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linking, unequal sets have at least one in common."""
    n, keys = len(shingles), [np.empty(0, np.uint64)]
    if not n:
        return keys[0]
    mixed = shingles * ((shingles >> np.uint64(17)) | np.uint64(1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    first, last = np.searchsorted(BANDS, [n, 100 * n // percent], side="right") - 1
    for band in range(first, last + 1):
        parts, spare = band_parts(percent)[band]
        if parts:  # else only equal sets link
            edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
            cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
            sums, full = total[cuts[1:]] - total[cuts[:-1]], cuts[1:] > cuts[:-1]
            sums = sums[full]
            if parts - len(sums) > spare:  # the parts on which two sets agree may all be empty
                sums = np.append(sums, np.uint64(0))
            keys.append((sums ^ np.uint64(band)) * np.uint64(0x9E3779B97F4A7C15))
    return np.concatenate(keys)


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each shingle, by its hash; two to four times as many bits as shingles, up to a limit."""
    size = min(BITS[1], max(BITS[0], 2 << len(shingles).bit_length()))
    bits = np.zeros(size, np.uint8)
    bits[shingles & np.uint64(size - 1)] = 1
    return np.packbits(bits).tobytes()


def folded(bitmaps: list[bytes], size: int) -> np.ndarray:
    """The bitmaps as rows of ``size`` bytes, those of larger sets folded to it."""
    out, sizes = np.empty((len(bitmaps), size), np.uint8), np.fromiter(map(len, bitmaps), np.int64)
    for own in np.unique(sizes):
        rows = np.flatnonzero(sizes == own)
        for some in np.array_split(rows, 1 + len(rows) * own // CELLS):
            parts = np.frombuffer(b"".join(bitmaps[i] for i in some), np.uint8).reshape(len(some), -1, size)
            out[some] = np.bitwise_or.reduce(parts, 1)
    return out.view(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays).view(np.int64))


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each set."""
    return np.array([xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets], np.int64)


def shingled(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_id and bitmap of every document."""
    def build():
        def step(batch: pa.RecordBatch) -> dict:
            sets = [shingle_set(text, size) for text in batch.column(1).to_pylist()]
            return {"doc_id": batch.column(0), "n_shingles": pa.array(map(len, sets), pa.int64()), "set_id": _set_ids(sets),
                    "bitmap": pa.array(map(bitmap, sets), pa.binary())}
        return step

    return map_batches(documents.select(F.col("doc_id").cast("long"), utf8("text")), build, "doc_id long, n_shingles long, set_id long, bitmap binary")


def routed(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(set_id, key) for every routing key of every document; a second look at the texts, so that no table of keys is kept."""
    def build():
        def step(batch: pa.RecordBatch) -> dict:
            sets = [shingle_set(text, size) for text in batch.column(0).to_pylist()]
            keys = [routing_keys(s, percent) for s in sets]
            return {"set_id": np.repeat(_set_ids(sets), [len(k) for k in keys]), "key": np.concatenate(keys).view(np.int64)}
        return step

    return map_batches(documents.where("doc_id is not null and text is not null").select(utf8("text")), build, "set_id long, key long")


class SignatureTree:
    """Sets in order of group and size; each node covers FANOUT successive nodes below."""

    def __init__(self, groups: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int):
        self.percent = percent
        spare = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)  # shingles that share their bit
        self.levels = [(bits, sizes, sizes, groups, groups, spare)]
        while len(self.levels[-1][0]) > FANOUT:
            bits, small, large, low, high, spare = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(small, at), np.maximum.reduceat(large, at),
                                np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))

    def may_link(self, level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Which node pairs can hold two linking sets of one group."""
        bits, small, large, low, high, spare = self.levels[level]
        p = self.percent
        ok = np.flatnonzero((low[i] <= high[j]) & (low[j] <= high[i])
                            & (100 * large[i] >= p * small[j]) & (100 * large[j] >= p * small[i]))
        i, j = i[ok], j[ok]
        overlap = np.bitwise_count(bits[i] & bits[j]).sum(1, dtype=np.int64) + np.minimum(spare[i], spare[j])
        return ok[(100 + p) * overlap >= p * (small[i] + small[j])]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions i < j of the sets that may link, in blocks."""
        top = len(self.levels) - 1
        waiting = [(top, *np.triu_indices(len(self.levels[top][0])))]
        most = max(1, CELLS // self.levels[0][0][:1].nbytes)  # pairs held at once
        while waiting:
            level, i, j = waiting.pop()
            if len(i) > most:
                waiting += [(level, i[k : k + most], j[k : k + most]) for k in range(0, len(i), most)]
                continue
            if not level:
                apart = i < j
                i, j = i[apart], j[apart]
            kept = self.may_link(level, i, j)
            i, j = i[kept], j[kept]
            if not level:
                yield i, j
                continue
            below = np.arange(FANOUT * FANOUT)
            a = (i[:, None] * FANOUT + below // FANOUT).ravel()
            b = (j[:, None] * FANOUT + below % FANOUT).ravel()
            real = (a <= b) & (b < len(self.levels[level - 1][0]))
            waiting.append((level - 1, a[real], b[real]))


def _spanning(i: np.ndarray, j: np.ndarray, root: list[int]) -> list[int]:
    """Of the pairs, those that join two clusters; root is kept up to date."""
    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for k, (a, b) in enumerate(zip(i.tolist(), j.tolist())):
        if (a := find(a)) != (b := find(b)):
            root[b] = a
            out.append(k)
    return out


def _met_before(i: np.ndarray, j: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Whether the rows i and j of ``earlier`` have a group in common; 0 is none."""
    out = np.zeros(len(i), bool)
    for a in earlier.T:
        for b in earlier.T:
            out |= (a[i] == b[j]) & (a[i] != 0)
    return out


def candidates(members: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """(grp, a, b): pairs of sets of a group that may link and are in separate components.

    ``members``: grp, doc_id, component, n_shingles, bitmap, earlier0 and on.
    With ``spanning`` a group gives only as many pairs as join its sets into
    clusters.

    Near copies meet in many groups. The columns ``earlier`` name the last few
    groups that a set is in before this one, by number; a pair with one of them
    in common is left to it. The first group that two sets share always looks at them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in _closing(batches):
            table = pa.Table.from_batches([*rest, *([] if batch is None else [batch])]) if rest or batch is not None else None
            if table is None or not table.num_rows:
                continue
            # the last group may go on in the next batch
            groups = table.column("grp").to_numpy()
            n = int(np.searchsorted(groups, groups[-1])) if batch is not None else len(groups)
            rest = table.slice(n).to_batches()
            groups, ids, parts, sizes = (table.column(c).to_numpy()[:n] for c in ("grp", "doc_id", "component", "n_shingles"))
            if n < 2:
                continue
            bitmaps = table.column("bitmap").slice(0, n).to_pylist()
            earlier = np.stack([table.column(f"earlier{k}").to_numpy()[:n] for k in range(EARLIER)], 1)
            begin = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
            least = np.minimum.reduceat(np.fromiter(map(len, bitmaps), np.int64), begin)
            size = np.repeat(least, np.diff(np.append(begin, n)))  # the smallest bitmap of each row's group
            for width in np.unique(least):
                rows = np.flatnonzero(size == width)
                tree = SignatureTree(groups[rows], sizes[rows], folded([bitmaps[i] for i in rows], int(width)), percent)
                root = list(range(len(rows)))
                for i, j in tree.pairs():
                    new = parts[rows[i]] != parts[rows[j]]
                    i, j = i[new], j[new]
                    new = ~_met_before(rows[i], rows[j], earlier)
                    i, j = i[new], j[new]
                    if spanning:
                        kept = _spanning(i, j, root)
                        i, j = i[kept], j[kept]
                    if len(i):
                        a, b = ids[rows[i]], ids[rows[j]]
                        yield pa.RecordBatch.from_pydict({"grp": groups[rows[i]], "a": np.minimum(a, b), "b": np.maximum(a, b)})

    # Dealt by a hash of grp: if members come from a join on grp, Spark leaves out a repartition by grp
    # itself, and may then turn the join into a broadcast that no longer keeps a group in one task.
    dealt = members.select("grp", "doc_id", "component", "n_shingles", "bitmap", *(f"earlier{k}" for k in range(EARLIER))).repartition(F.xxhash64("grp"))
    return dealt.sortWithinPartitions("grp", "n_shingles").mapInArrow(run, "grp long, a long, b long")


def _closing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit for each hashed id: of fixed size, it spares most other documents the comparison."""
    at = ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(MARKED)).alias("at"))
    words = at.groupBy(F.floor(F.col("at") / 32).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 32 as int))")).alias("bits")).toPandas()
    marks = np.zeros(MARKED // 32, np.uint32)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return marks


def compared(documents: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b, linked) for the distinct pairs, from the documents' whole shingle sets."""
    pairs = materialize(pairs.select("a", "b").distinct())
    marks = _marked(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))

    def build():
        def step(batch: pa.RecordBatch) -> dict:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((marks[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1))
            sets = [shingle_set(text, size) for text in batch.column(1).to_pylist()]
            return {"id": batch.column(0), "shingles": _lists([np.empty(0, np.uint64), *sets])[1:]}
        return step

    sets = map_batches(documents.select(F.col("doc_id").cast("long"), utf8("text"), F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKED))).where("doc_id is not null"),
                       build, "id long, shingles array<long>")
    a, b = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(a, "a").join(b, "b").select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), F.size(F.array_intersect("x", "y")).alias("both"))
    return materialize(both.groupBy("a", "b").agg(F.max(F.expr(f"100 * both >= {percent} * (n + m - both)")).alias("linked")))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id for every row of ``documents`` (doc_id, text).

    component_id is the smallest doc_id reachable over links, itself included.
    A null text and one without words have no shingles and link with nothing.
    Rows that repeat a doc_id are one document; a row without doc_id gets the
    component of its text's other copies, or null. Other columns are ignored.
    """
    rows = materialize(shingled(documents, size))
    copies = rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    copies = materialize(copies)

    in_key = Window.partitionBy("key")
    fresh = F.lag("set_id").over(in_key.orderBy("set_id"))  # equal sets count once
    met = routed(documents, size, percent).repartition("key")
    met = met.withColumn("before", fresh).where("before is null or before != set_id")
    met = met.select("key", "set_id", F.count("*").over(in_key).alias("sets"), F.bit_xor(F.xxhash64("set_id")).over(in_key).alias("who"))
    met = materialize(met.where("sets > 1"))
    once = met.groupBy("sets", "who").agg(F.min("key").alias("key")).select("key")  # of keys with the same sets, one
    blocks = F.ceil(F.col("sets") / TILE)
    members = met.join(once, "key").select("set_id", "key", F.pmod(F.xxhash64("set_id"), blocks).alias("own"),
                                           F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    members = members.select("set_id", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("grp")).distinct()
    about = rows.select("set_id", "n_shingles", "bitmap").dropDuplicates(["set_id"]).join(copies, "set_id")
    in_set = Window.partitionBy("set_id").orderBy("grp")
    members = members.select("*", *(F.coalesce(F.lag("grp", k + 1).over(in_set), F.lit(0)).alias(f"earlier{k}") for k in range(EARLIER)))
    members = materialize(members.join(about, "set_id").drop("set_id").withColumnRenamed("first", "doc_id"))

    tried = materialize(candidates(members.withColumn("component", F.col("doc_id")), percent, spanning=True))
    links = compared(documents, tried, size, percent)
    wrong = tried.join(links.where("not linked"), ["a", "b"]).select("grp").distinct()
    equal = rows.join(copies, "set_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = components(links.where("linked").select("a", "b"))
    again = members.join(wrong, "grp", "left_semi").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    more = compared(documents, candidates(again.withColumn("component", F.coalesce("component", "doc_id")), percent, spanning=False), size, percent)
    # the components found so far stand in for their links, which leaves few rounds
    found = components(found.union(more.where("linked").select("a", "b")).union(equal).toDF("a", "b"))

    out = rows.select("doc_id", "n_shingles", "set_id").join(copies, "set_id", "left")
    out = out.withColumn("node", F.coalesce("doc_id", "first")).join(found, "node", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 90 % of their three-word shingles, with their components."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), size=3, percent=90)
