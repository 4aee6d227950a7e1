"""Assignment of documents to shards by a tree of weighted hash draws.

The tree has regions, in these racks, in these shards. From the top down each
document draws a number for every child by keyed hash, scaled by the child's
weight, and follows the smallest: a child is taken in proportion to its weight. A
draw depends on the document and the child alone, so a changed weight moves
documents only between the child and its siblings, and only ever towards what
gained. A new region takes documents into itself and leaves the others in place.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.session import materialize
from pricewell.sources.tables import table_path

TREE = """array<struct<node:string, weight:double, racks:array<struct<
    node:string, weight:double, shards:array<struct<node:string, weight:double, shard:int>>>>>>"""
RUN = 1 << 20  # rows that are numbered together, about

Tree = Sequence[Sequence[Sequence[tuple[int, float]]]]  # regions of racks of (shard, weight)


def even_tree(shards: int, region: int = 8, rack: int = 4) -> Tree:
    """Shards 0 and up of equal weight, filling racks and regions in order."""
    whole = lambda xs, size: [xs[i : i + size] for i in range(0, len(xs), size)]
    return whole(whole([(i, 1.0) for i in range(shards)], rack), region // rack)


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return [*tree, [[(shard, weight)]]]


def nodes(tree: Tree) -> list[dict]:
    """The tree's nodes, named by their path and as heavy as all below; those of no weight are left out."""
    node = lambda name, below, weight=None, **more: {"node": name, "weight": float(sum(x["weight"] for x in below) if weight is None else weight)} | more
    heavy = lambda found: [x for x in found if x["weight"] > 0]
    regions = []
    for i, region in enumerate(tree):
        racks = []
        for j, rack in enumerate(region):
            shards = heavy(node(f"{i}/{j}/{shard}", (), weight, shard=shard) for shard, weight in rack)
            racks.append(node(f"{i}/{j}", shards, shards=shards))
        racks = heavy(racks)
        regions.append(node(f"{i}", racks, racks=racks))
    return heavy(regions)


def drawn_shard(key: Column, tree: Tree, seed: int = 0) -> Column:
    """The shard of a key: the smallest draw among the regions, then its racks, then its shards."""
    def descend(children: Column) -> Column:
        def draw(node: Column) -> Column:
            u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, node["node"]), 11) + F.lit(0.5)) / float(1 << 53)
            return F.struct((-F.ln(u) / node["weight"]).alias("draw"), node.alias("node"))
        return F.array_min(F.transform(children, draw))["node"]

    return descend(descend(descend(F.from_json(F.lit(json.dumps(nodes(tree))), TREE))["racks"])["shards"])["shard"]


def sharded(documents: DataFrame, tree: Tree, seed: int = 0) -> DataFrame:
    """``documents`` (doc_id and any others) with shard and slot, their number in the shard from 0.

    doc_id, ``seed`` and the tree decide the shard. Rows without doc_id share
    one. Rows that repeat a doc_id get slots of their own, in any order. Existing
    columns of the added names are replaced.
    """
    rows = documents.drop("shard", "slot").withColumn("shard", drawn_shard(F.col("doc_id"), tree, seed))
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    # A shard's rows are numbered in runs, each in its own task, and then the runs one after another.
    runs = -(-rows.count() // RUN) or 1
    rows = rows.withColumn("_run", F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.col("_row"))), F.lit(runs)))
    sizes = rows.groupBy("shard", "_run").agg(F.count("*").alias("_n"))
    before = sizes.select("shard", "_run", (F.sum("_n").over(Window.partitionBy("shard").orderBy("_run")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("doc_id", "_row")) - 1
    return rows.withColumn("_place", place).join(before, ["shard", "_run"]).select(*documents.drop("shard", "slot").columns, "shard", (F.col("_before") + F.col("_place")).alias("slot"))


def write_shards(documents: DataFrame, folder: str) -> None:
    """Write the result of ``sharded`` as a new folder with one subfolder a shard, its files in order of slot."""
    documents.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """The shard of every document, its place there, and where it goes once there is one shard more."""
    raw = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    documents = spark.read.parquet(table_path(data_dir, "documents")).select(
        F.col("doc_id").cast("long"), (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    tree = even_tree(shards)
    placed = sharded(documents, tree)
    grown = drawn_shard(F.col("doc_id"), with_region(tree, shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
