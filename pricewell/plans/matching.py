"""Match marketplace listings to the shop's catalog by the words of their titles.

Equal titles are compared once, however many rows have them.  Two sets of
words can only reach the similarity if both hold the same two words among
their rarest ones; such pairs of words are the index.  So words that most
titles share bring no titles together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.session import materialize
from pricewell.sources.tables import read_once, read_table

MIN_SIMILARITY_PCT = 80


def title_words(title: Column) -> Column:
    """The title's distinct runs of letters and digits in lower case, sorted."""
    runs = F.regexp_extract_all(title, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def _indexed(titles: DataFrame, frequency: DataFrame, min_pct: int) -> DataFrame:
    """Each set of ``words`` under every pair of its rarest words; a single word is a key itself.

    A partner shares at least ``min_pct`` percent of the set, so the two rarest
    shared words are among its rarest ``n - shared + 2``.
    """
    ranked = (titles.select("words", F.explode("words").alias("word")).join(frequency, "word", "left")
              .groupBy("words").agg(F.array_sort(F.collect_list(
                  F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("ranked")))
    size = F.size("words")
    shared = F.ceil(size * min_pct / 100).cast("int")
    rare = F.slice(F.transform("ranked", lambda r: r["word"]), 1, size - shared + 2)
    pairs = F.flatten(F.transform(rare, lambda a, i: F.transform(
        F.slice(rare, i + 2, F.size(rare)), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    alone = F.array(F.struct(F.col("words")[0].alias("a"), F.lit("").alias("b")))
    return ranked.select("words", F.explode(F.when(size == 1, alone).otherwise(pairs)).alias("key"))


def similar_titles(left: DataFrame, right: DataFrame, min_pct: int = MIN_SIMILARITY_PCT) -> DataFrame:
    """All pairs (``words``, ``other_words``) of distinct word sets of ``left`` and ``right`` (column
    ``words``) whose shared words make at least ``min_pct`` percent (over 50) of their union."""
    left, right = (t.select("words").filter(F.size("words") > 0).distinct() for t in (left, right))
    frequency = right.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    other = _indexed(right, frequency, min_pct).withColumnRenamed("words", "other_words")
    n, m = F.size("words"), F.size("other_words")
    shared = F.size(F.array_intersect("words", "other_words"))
    return (_indexed(left, frequency, min_pct).join(other, "key")
            .filter((100 * F.least(n, m) >= min_pct * F.greatest(n, m))
                    & (100 * shared >= min_pct * (n + m - shared)))
            .select("words", "other_words", (shared / (n + m - shared)).alias("similarity")).distinct())


def match_listings_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed listing with every SKU of a similar title, and the listing's own price."""
    listings = materialize(read_once(spark, data_dir, "scraped_listings").select(
        "source_file", "row_no", "asin", "price", "currency", title_words(F.col("title")).alias("words")))
    catalog = materialize(read_table(spark, data_dir, "skus").select(
        "sku_id", title_words(F.col("title")).alias("other_words")))
    alike = similar_titles(listings, catalog.withColumnRenamed("other_words", "words"))
    return (listings.join(alike, "words").join(catalog, "other_words")
            .select("source_file", "row_no", "sku_id", "asin", F.round("similarity", 4).alias("similarity"),
                    "price", "currency"))


MATCH_LISTINGS_TO_CATALOG_SQL = r"""
WITH l AS (SELECT DISTINCT source_file, row_no, asin, price, currency,
             list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS a
           FROM scraped_listings),
s AS (SELECT sku_id,
        list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS b
      FROM skus),
pairs AS (SELECT *, len(list_intersect(a, b)) AS shared FROM l, s WHERE len(a) > 0 AND len(b) > 0)
SELECT source_file, row_no, sku_id, asin, round(shared / (len(a) + len(b) - shared), 4) AS similarity,
       price, currency
FROM pairs WHERE 5 * shared >= 4 * (len(a) + len(b) - shared)"""
