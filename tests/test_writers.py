from __future__ import annotations

from pyspark.sql import functions as F

from pricewell.plans import feeds, ingest, listings, user_features
from pricewell.sources import sinks


def _same(a, b):
    cols = sorted(a.columns)
    return sorted(map(tuple, a.select(*cols).collect())) == sorted(map(tuple, b.select(*cols).collect()))


def test_ingest_writer_replaces_on_rerun(spark, sf_small, tmp_path):
    out = str(tmp_path / "ingest")
    paths = ingest.write_ingested(spark, sf_small, out)
    first = spark.read.parquet(paths["events"]).count()
    ingest.write_ingested(spark, sf_small, out)
    again = spark.read.parquet(paths["events"])
    assert again.count() == first == ingest.ingest_click_events(spark, sf_small).count()
    assert "event_date" in again.columns
    q = spark.read.parquet(paths["quarantine"])
    assert q.filter(F.col("reject_reason").isNull()).count() == 0


def test_keyed_store_merge_is_idempotent(spark, sf_small, tmp_path):
    store = str(tmp_path / "users")
    user_features.merge_user_feature_store(spark, sf_small, store)
    one = sinks.read_store(spark, store)
    user_features.merge_user_feature_store(spark, sf_small, store)
    two = sinks.read_store(spark, store)
    assert _same(one, two)
    assert _same(two, user_features.user_feature_store(spark, sf_small))


def test_feed_store_newer_rows_win(spark, sf_small, tmp_path):
    store = str(tmp_path / "comp")
    rows = spark.read.parquet(f"{sf_small}/competitor_feed.parquet")
    early = rows.filter(F.col("msg_offset") % 2 == 0)
    feeds.upsert_competitor_table(spark, early, store)
    feeds.upsert_competitor_table(spark, rows, store)
    feeds.upsert_competitor_table(spark, early, store)
    got = sinks.read_store(spark, store).select(*feeds.COMPETITOR_TABLE_COLUMNS)
    assert _same(got, feeds.competitor_delta_table(spark, sf_small))


def test_listing_files_round_trip(spark, sf, tmp_path):
    paths = listings.write_listings(spark, sf, str(tmp_path / "listings"))
    rows = listings.listings_from_pages(spark, sf)
    back = spark.read.json(paths["json"])
    assert back.count() == rows.count()
    slugs = {r.query_slug for r in back.select("query_slug").distinct().collect()}
    assert slugs == {r.query_slug for r in rows.select("query_slug").distinct().collect()}
    csv = spark.read.option("header", True).csv(paths["csv"])
    assert csv.count() == rows.count()


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = spark.range(500).select(F.col("id").alias("k"), F.lit(1).alias("version"), F.col("id").cast("string").alias("v"))
    sinks.merge_latest(spark, rows, store, ["k"], ["version"])
    before = sinks.Manifest.newest(spark, store)
    one = spark.createDataFrame([(7, 2, "new")], "k long, version int, v string")
    for _ in range(3):  # replays change nothing
        sinks.merge_latest(spark, one, store, ["k"], ["version"])
        sinks.merge_latest(spark, rows.where("k = 7"), store, ["k"], ["version"])
    after = sinks.Manifest.newest(spark, store)
    assert len(before.folders) == sinks.BUCKETS
    assert sum(before.folders[b] != after.folders[b] for b in after.folders) == 1
    got = {r.k: r.v for r in sinks.read_store(spark, store).collect()}
    assert got == {i: "new" if i == 7 else str(i) for i in range(500)}
    assert len(list((tmp_path / "store").glob("data-*/*=*"))) <= sinks.BUCKETS + 2  # replaced folders go

    sinks.replace_groups(spark, one.where("false"), store, "k", one)
    assert sinks.read_store(spark, store).count() == 499
    empty = str(tmp_path / "empty")
    sinks.merge_latest(spark, one.where("false"), empty, ["k"], ["version"])
    assert sinks.read_store(spark, empty).count() == 0
