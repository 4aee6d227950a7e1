"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

An anchor's positives are its best partners of the same label. A negative counts
as hard for a positive if its score is no higher than the positive's and not far
below. Both are found with the threshold algorithm (see ``threshold``), the
negatives of all of an anchor's positives in one descent.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.llm import threshold
from pricewell.session import materialize

LONG = 2**63 - 1


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both inputs: vec_id long, label long, v array<long>; scores are inner
    products, cut to the range of a long, and ties go to the smaller vec_id. An
    anchor's positives are its best ``positives`` other vectors of its label;
    each gets its best ``negatives`` vectors of other labels among those with
    ``percent`` % of the positive's score to all of it. So a positive with a
    score below 0 has none.

    Rows with a null in any of the three columns, or in v, take no part; of rows that
    repeat a vec_id, the largest counts. Missing components are 0. Other
    columns are ignored. Fewer partners than asked for are all given.
    """
    def once(df: DataFrame) -> DataFrame:
        whole = df.where("vec_id is not null and label is not null and forall(v, x -> x is not null)")
        picked = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(F.struct(F.col("label").cast("long").alias("label"), "v")).alias("x"))
        return materialize(picked.select("vec_id", "x.label", "x.v"))

    vectors, anchors = once(vectors), once(anchors)
    n = vectors.count()
    cut = lambda score: max(-LONG - 1, min(LONG, int(score)))

    def alike(shard: threshold.Shard, anchor: dict):
        fits = (shard.labels == anchor["label"]) & (shard.ids != anchor["vec_id"])
        for rows, scores in shard.best(threshold.vector(anchor["v"]), fits, [(-inf, inf)], positives):
            for row, score in zip(rows, scores):
                yield anchor["vec_id"], int(shard.ids[row]), cut(score)

    found = threshold.search(vectors, n, anchors, alike, "vec_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id"))
    found = found.withColumn("place", place).where(F.col("place") <= positives)
    wanted = found.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))  # a few each
    wanted = materialize(anchors.join(wanted, "vec_id"))

    def unlike(shard: threshold.Shard, anchor: dict):
        pairs = [(p["positive_id"], p["positive_score"]) for p in anchor["positives"] if p["positive_score"] >= 0]
        if not pairs:
            return
        windows = [(-(-percent * score // 100), score) for _, score in pairs]
        best = shard.best(threshold.vector(anchor["v"]), shard.labels != anchor["label"], windows, negatives)
        for (positive, most), (rows, scores) in zip(pairs, best):
            for row, score in zip(rows, scores):
                yield anchor["vec_id"], positive, int(shard.ids[row]), most, cut(score)

    found = threshold.search(vectors, n, wanted, unlike, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
