"""Exact top-k search by inner product, with Fagin's threshold algorithm (see ``threshold``).

Each shard of the vectors gives its k best for every query; these are merged.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.llm import threshold
from pricewell.session import materialize
from pricewell.sources.tables import table_path


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the highest inner product.

    Both inputs: vec_id long, v array<long>. A query doesn't find its own id.
    Missing components count as 0; scores beyond a long are cut to its range.
    Rows with a null vec_id or v, or a null in v, take no part; of rows that
    repeat a vec_id, the largest vector counts.
    """
    once = lambda df: materialize(df.where("vec_id is not null and forall(v, x -> x is not null)").groupBy("vec_id").agg(F.max("v").alias("v")).withColumn("label", F.lit(0)))
    queries, vectors = once(queries), once(vectors)

    def nearest(shard: threshold.Shard, query: dict):
        for rows, scores in shard.best(threshold.vector(query["v"]), shard.ids != query["vec_id"], [(-inf, inf)], k):
            for row, score in zip(rows, scores):
                yield query["vec_id"], int(shard.ids[row]), max(-(2**63), min(2**63 - 1, int(score)))

    found = threshold.search(vectors, vectors.count(), queries, nearest, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame, by: int = 1024) -> DataFrame:
    """vec_id and v, the components times ``by`` rounded down; without vectors that hold a null or non-finite one."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & whole).select(F.col("vec_id").cast("long"), F.transform(x, lambda c: F.floor(c * by)).alias("v"))


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector among all others."""
    vectors = scaled(spark.read.parquet(table_path(data_dir, "embeddings")))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)
