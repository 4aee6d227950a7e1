"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction of (u, v), u > v.

    Large: every neighbour above u is linked with u's smallest neighbour.
    Small: u and its neighbours below u are linked with the smallest of them.
    """
    near = links.select("u", "v")
    if large:
        near = near.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = near.join(least, "u").where("v > u" if large else "v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not large:
        moved = moved.union(least.select("u", F.col("m").alias("v")))
    return moved.where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reached.

    Links of a node with itself, and links with a null end, are ignored. The
    links are contracted until every node hangs directly on its smallest
    one, which takes few rounds even for long chains. Each round is written
    to the shared work folder, so a lost executor costs no earlier round.
    """
    now = materialize(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = None
    while True:
        now = materialize(_star(_star(now, large=True), large=False))
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
