"""Writers: replace-on-rerun outputs, appends, and keyed latest-value stores.

A keyed store deals its rows into buckets by key hash, each a folder of files.
A numbered manifest names the current folder of every bucket.  A merge rewrites
only the buckets in which it has keys, then commits the next manifest; readers
see whole manifests only, those with Spark's ``_SUCCESS`` marker.  Merging the
same rows again yields the same table, so replays after a failure are harmless.
Folders that a merge replaces are deleted if the same process wrote them; older
ones stay until the store's owner removes what the newest manifest doesn't name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.session import exists, materialize, release

SNAPSHOT_PREFIX = "manifest-"
BUCKETS = 16  # of a new store; about one for each gigabyte that it will hold
BUCKET = "store_bucket"


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
              fmt: str = "parquet") -> None:
    """Write ``df`` replacing whatever the previous run left at ``path``."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("append").format(fmt).save(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_snapshots(spark: SparkSession, store_dir: str) -> list[int]:
    """Numbers of the store's complete manifests."""
    fs, root = _fs(spark, store_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(out)


@dataclass
class Manifest:
    """Which folder holds each bucket of a store, and the schema of its rows."""
    number: int = 0
    schema: T.StructType | None = None
    buckets: int = 0
    folders: dict[int, str] = field(default_factory=dict)

    @classmethod
    def newest(cls, spark: SparkSession, store_dir: str) -> Manifest:
        snaps = committed_snapshots(spark, store_dir)
        if not snaps:
            return cls()
        path = f"{store_dir}/{SNAPSHOT_PREFIX}{snaps[-1]:08d}"
        rows = spark.read.schema("bucket int, value string, buckets int").json(path).collect()  # one a bucket, and the schema
        schema = next(r for r in rows if r.bucket == -1)
        return cls(snaps[-1], T.StructType.fromJson(json.loads(schema.value)), schema.buckets,
                   {r.bucket: r.value for r in rows if r.bucket >= 0})

    def read(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        paths = [f for b, f in self.folders.items() if buckets is None or b in buckets]
        return (spark.read.schema(self.schema).parquet(*paths) if paths
                else spark.createDataFrame([], self.schema))

    def commit(self, spark: SparkSession, store_dir: str) -> str:
        rows = [(-1, self.schema.json(), self.buckets), *((b, f, self.buckets) for b, f in self.folders.items())]
        path = f"{store_dir}/{SNAPSHOT_PREFIX}{self.number:08d}"
        (spark.createDataFrame(rows, "bucket int, value string, buckets int").coalesce(1)
         .write.mode("overwrite").json(path))
        return path


def read_store(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The rows of a keyed store, or None if nothing was ever merged into it."""
    manifest = Manifest.newest(spark, store_dir)
    return manifest.read(spark) if manifest.number else None


# Bucket folders that this process wrote, and those of them that a later merge
# has replaced: they are deleted one merge later, when readers have moved on.
_written: set[str] = set()
_replaced: dict[str, list[str]] = {}


def _rewrite(spark: SparkSession, store_dir: str, rows: DataFrame, keys: Sequence[str], touched: DataFrame,
             merge: Callable[[DataFrame, DataFrame], DataFrame]) -> str:
    """Replace the buckets in which ``touched`` has keys by ``merge(old rows, new rows)`` and commit."""
    now = Manifest.newest(spark, store_dir)
    n = now.buckets or BUCKETS
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int").alias(BUCKET)
    hit = {r[0] for r in touched.select(bucket).distinct().collect()}
    if now.number and not hit:
        return f"{store_dir}/{SNAPSHOT_PREFIX}{now.number:08d}"
    schema = now.schema or T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    old = Manifest(now.number, schema, n, now.folders).read(spark, hit)
    part = f"{store_dir}/data-{uuid.uuid4().hex[:12]}"
    merged = merge(old, rows.select(*schema.names))
    merged.select("*", bucket).repartition(n, BUCKET).write.partitionBy(BUCKET).parquet(part)

    folders = dict(now.folders)
    stale = [folders.pop(b) for b in hit if b in folders]
    for b in hit:
        path = f"{part}/{BUCKET}={b}"
        if exists(spark, path):
            folders[b] = path
            _written.add(path)
    path = Manifest(now.number + 1, schema, n, folders).commit(spark, store_dir)
    for folder in _replaced.pop(store_dir, []):
        fs, at = _fs(spark, folder)
        fs.delete(at, True)
        _written.discard(folder)
    _replaced[store_dir] = [f for f in stale if f in _written]
    return path


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` per key.

    A ``max_by`` aggregate rather than a ranking window: it is combined
    map-side, so a very frequent key costs one partial row per task instead
    of one task holding all its rows.  ``order`` should be unique per key.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    picked = (df.groupBy(*keys)
                .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)


def merge_latest(spark: SparkSession, rows: DataFrame, store_dir: str, keys: Sequence[str],
                 order: Sequence[str]) -> str:
    """Upsert ``rows`` into the keyed store: per key the row with the greatest
    ``order`` wins (new or old).  Returns the path of the committed manifest."""
    new = materialize(latest_per_key(rows, keys, [F.col(c) for c in order]))
    path = _rewrite(spark, store_dir, new, keys, new,
                    lambda old, more: latest_per_key(old.unionByName(more), keys, [F.col(c) for c in order]))
    release(new)
    return path


def replace_groups(spark: SparkSession, rows: DataFrame, store_dir: str, group_col: str,
                   groups: DataFrame) -> str:
    """Replace, in the store, every row whose ``group_col`` value is listed in
    ``groups`` by ``rows`` (the recomputed rows of those groups); other rows
    stay.  Replaying the same call gives the same table."""
    gone = materialize(groups.select(group_col).distinct())
    path = _rewrite(spark, store_dir, rows, [group_col], gone,
                    lambda old, more: old.join(gone, group_col, "left_anti").select(*old.columns).unionByName(more))
    release(gone)
    return path
