"""Prepares a text corpus for training: each stage hands a documents table to the next.

Stages: language identification, near-duplicate removal, redaction of secrets,
mixing of sources, and tokenization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm import jaccard, language, mixing, pieces, secrets
from pricewell.session import fresh_dir, materialize
from pricewell.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the corpus teaches; ``lang`` becomes the one predicted from the text.

    Texts that are null or have no letter go.
    """
    whole = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")  # any column names
    found = language.identify(whole, language.learn(docs), keep=("row", "text")).where("lang_pred != 'und'")
    own = {"lang": F.col("lang_pred"), "text": F.col("text")}
    return found.select(*(own.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def unused(name: str, docs: DataFrame) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id.

    Of rows that repeat a doc_id one stays. Each row without doc_id counts as a
    document of its own, which stays only if no other of its group has one.
    """
    key = unused("key", docs)
    number = F.xxhash64(F.monotonically_increasing_id())  # spread, so as not to meet a doc_id
    unnamed = materialize(docs.where("doc_id is null").withColumn(key, number))
    keyed = docs.where("doc_id is not null").withColumn(key, F.col("doc_id").cast("long")).union(unnamed)
    groups = materialize(jaccard.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id"))

    # groups called after a row without doc_id, though another has one
    strays = unnamed.select(key)
    misnamed = groups.join(strays.toDF("component_id"), "component_id", "left_semi").join(strays, key, "left_anti")
    first = materialize(misnamed.groupBy("component_id").agg(F.min(key).alias(key)))
    gone = groups.where(F.col(key) != F.col("component_id")).select(key).distinct().join(first, key, "left_anti")
    gone = materialize(gone.union(first.select("component_id")))
    repeated = materialize(groups.groupBy(key).count().where("count > 1").select(key))
    left = keyed.join(gone, key, "left_anti")
    if repeated.isEmpty():
        return left.select(docs.columns)
    once = left.join(repeated, key, "left_semi").dropDuplicates([key])
    return left.join(repeated, key, "left_anti").select(docs.columns).union(once.select(docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars follows the text."""
    clean = secrets.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it; those it takes no time go.

    A last column, copy_no or if that is taken a longer name, numbers the copies.
    """
    whole = F.struct(*docs.columns).alias("row")
    named = F.xxhash64("doc_id", "text", "source").alias("doc_id")  # tells rows without doc_id apart
    sized = docs.select(named, F.col("source").cast("string"), mixing.n_words("text").alias("size"), whole)
    copies = mixing.taken(sized, mixing.mix_limits(materialize(sized.drop("row")))).where("copies > 0")
    return copies.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(unused("copy_no", docs)))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their piece ids under merge-dropout, drawn anew for each copy; the last column numbers these."""
    *_, number = docs.columns
    return pieces.encoded(docs, copy=number).drop(number)


STAGES = [
    ("languages", known_language),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", mixed_by_source),
    ("pieces", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
