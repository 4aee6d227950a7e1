"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the mix in proportion to its weight, capped at a
multiple of its own size. A source's documents are first taken as many whole
times as fit into its target. The rest is a sample without replacement: each
document has an inclusion chance, draws a number u by keyed hash, and is ranked
by the odds of u over the odds of its chance; the lowest ranks fill the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.session import materialize
from pricewell.sources.tables import table_path

WORDS = r"[^\x20\x09-\x0D]+"
DIGITS = 12  # bits of the rank that one pass settles


def n_words(text: str) -> Column:
    """Words of a whole text; 0 for null."""
    return F.coalesce(F.size(F.regexp_extract_all(F.col(text), F.lit(WORDS), F.lit(0))), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """``sources`` (source, size, weight) with target: shares of ``total`` by weight, none above ``most`` times its size.

    What capped sources leave goes to the others by weight, until none is above.
    """
    rate, capped = None, -1
    while True:
        over = F.lit(False) if rate is None else F.col("weight") * F.lit(rate) > most * F.col("size")
        n, fixed, weight = sources.agg(F.count_if(over), F.coalesce(F.sum(F.when(over, most * F.col("size"))), F.lit(0.0)),
                                       F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).cast("double")).first()
        if n == capped or not weight:
            break
        capped, rate = n, (total - fixed) / weight
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(rate or 0.0), most * F.col("size")).cast("double"))


def _draws(seed: int) -> tuple[Column, Column]:
    """A document's rank in its source, of 2 * DIGITS bits, and its place among equal ranks."""
    pull = F.try_divide(F.col("open") * F.log1p("size"), "pulled")
    chance = F.least(F.greatest(F.coalesce(pull, F.lit(0.0)), F.lit(1e-9)), F.lit(1 - 1e-9))
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = u / (1 - u) / (chance / (1 - chance))
    return F.floor(odds / (1 + odds) * float(1 << 2 * DIGITS)).cast("long"), F.xxhash64(F.lit(seed + 1), "doc_id", "size")


def limits(documents: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """``sources`` (source, size, target) with what ``taken`` needs to know of each.

    whole copies for every document, and for one more the last rank and the last
    place in it; open is what these have to fill. ``documents``: doc_id, source
    and size of all.
    """
    whole = F.coalesce(F.floor(F.try_divide("target", "size")), F.lit(0)).cast("long")
    pull = F.floor(F.col("size") * F.log1p("size") * 1024).cast("decimal(38,0)")  # sums alike in any order
    pulls = documents.groupBy("source").agg((F.sum(pull).cast("double") / 1024).alias("pulled")).withColumnRenamed("source", "of")
    table = sources.select("source", "size", "target", whole.alias("whole"), (F.col("target") - whole * F.col("size")).alias("open"))
    table = materialize(table.join(pulls, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))

    rank, place = _draws(seed)
    of = table.select(F.col("source").alias("of"), "open", "pulled")
    rows = documents.join(of, F.col("source").eqNullSafe(F.col("of"))).select("source", "size", "open", rank.alias("rank"), place.alias("place"))
    rows = materialize(rows)

    # the rank at which a source is full: by its high digits, then its low ones, then by place
    edge = table.select("source", "open", F.lit(0).cast("long").alias("edge"))
    for digit in (1 << DIGITS, 1):
        sums = rows.withColumnRenamed("source", "of").drop("open").join(edge, F.col("of").eqNullSafe(F.col("source")) & (F.col("rank") >= F.col("edge")) & (F.col("rank") < F.col("edge") + (digit << DIGITS)))
        sums = sums.groupBy("source", "open", F.floor(F.col("rank") / digit).alias("digit")).agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("digit")) - F.col("size")
        full = sums.withColumn("before", before).where("before <= open").groupBy("source").agg(F.max_by(F.struct((F.col("digit") * digit).alias("edge"), (F.col("open") - F.col("before")).alias("open")), "digit").alias("x"))
        edge = materialize(full.select("source", "x.open", "x.edge"))
    edge = edge.select(F.col("source").alias("of"), F.col("open").alias("rest"), "edge")
    same = F.col("source").eqNullSafe(F.col("of"))
    tied = rows.join(edge, same & (F.col("rank") == F.col("edge"))).drop("of")
    fits = F.sum("size").over(Window.partitionBy("source").orderBy("place")) - F.col("size") / 2 <= F.col("rest")
    last = tied.withColumn("fits", fits).groupBy(F.col("source").alias("of"), "edge").agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("last"))
    return materialize(table.join(last, same, "left").drop("of"))


def taken(documents: DataFrame, table: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` (doc_id, source, size and any others) with source_size, target and copies.

    ``table`` comes from ``limits``; with it each document is decided alone. The
    chance of a further copy rises with the logarithm of a document's size. Null
    is a source too. Equal rows draw alike and are taken or left together. Runs
    with one ``seed`` agree.
    """
    of = table.withColumnRenamed("size", "source_size").withColumnRenamed("source", "of")
    rank, place = _draws(seed)
    more = (F.col("open") > 0) & ((rank < F.col("edge")) | (rank == F.col("edge")) & (place <= F.col("last")))
    copies = F.col("whole") + F.when(more, 1).otherwise(0)
    return documents.join(of, F.col("source").eqNullSafe(F.col("of"))).select(*(documents[c] for c in documents.columns), "source_size", "target", copies.alias("copies"))


def weighed(documents: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """source, size and weight of every source: ``weights`` in turn, by code point, null last."""
    sizes = documents.groupBy("source").agg(F.sum("size").alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row a source
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))


def mix_limits(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.0, most: float = 3.0, seed: int = 0) -> DataFrame:
    """For ``taken``: a mix of ``share`` times all words of ``sized`` (doc_id, source, size), sources weighing ``weights`` in turn.

    No document is taken more than ``most`` times, rounded up.
    """
    sources = materialize(weighed(sized, weights))
    total = sources.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return limits(sized, source_targets(sources, total * share, most), seed)


def mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target and copies of every row of ``documents`` (doc_id, text, source).

    A null text has no words.
    """
    sized = materialize(documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), n_words("text").alias("size")))
    return taken(sized, mix_limits(sized, seed=seed), seed)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    out = mix(spark.read.parquet(table_path(data_dir, "documents")))
    return out.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
