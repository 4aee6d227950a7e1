"""Marketplace listing jobs: parse captured search pages into listing rows,
write them per query slug, cap items per query, crawl frontier, search
URLs, and the reader for landed listing files of drifting schema.

Parsing is per page inside ``mapInPandas`` (pages are independent, so it
scales with the number of pages); everything after it is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.functions import listing_html
from pricewell.sources import sinks
from pricewell.sources.tables import read_table

MAX_ITEMS = 50

LISTING = ("asin string, title string, link string, price double, currency string, rating double, "
           "reviews long, image_url string, is_prime boolean, is_sponsored boolean")
RAW_CARDS = ("page_id long, position int, asin string, title string, link string, price_text string, "
             "rating_text string, reviews_text string, image_url string, card_text string")


def _provider(c):
    return F.lower(F.trim(c))


def clean_col(c):
    """Column form of the text cleaning rule (Unicode white space runs)."""
    return F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), r"(?U)\s+", " "))


def slugify_col(c):
    slug = F.regexp_replace(F.lower(clean_col(c)), "[^a-z0-9]+", "-")
    slug = F.regexp_replace(slug, "^-+|-+$", "")
    return F.when(slug == "", F.lit("query")).otherwise(slug)


def _number(c, pattern: str, kind: str):
    """The text left without ``pattern`` as a number, null if it is none."""
    return F.regexp_replace(c, pattern, "").try_cast(kind)


def _card_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in RAW_CARDS.split(", ")]
    for pages in batches:
        cards = [card | {"page_id": page.page_id} for page in pages.itertuples()
                 for card in listing_html.PROVIDERS[page.parser](page.html, page.site)]
        yield pd.DataFrame(cards, columns=names)


def parse_cards(pages: DataFrame) -> DataFrame:
    """Listing rows of every page whose provider has a parser.

    The parser only finds a card's texts; the fields are made of them here."""
    p = (pages.withColumn("parser", _provider(F.col("provider")))
              .filter(F.col("parser").isin(list(listing_html.PROVIDERS)))
              .select("page_id", "parser", "site", "html"))
    raw = p.mapInPandas(_card_texts, RAW_CARDS)
    price = clean_col(F.col("price_text"))
    sign = F.regexp_extract(price, r"(?U)[^\d\s,.]", 0)
    words = F.lower("card_text")
    return raw.select(
        "page_id", "position", clean_col(F.col("asin")).alias("asin"),
        clean_col(F.col("title")).alias("title"), "link",
        _number(price, "[^0-9.]", "double").alias("price"), F.nullif(sign, F.lit("")).alias("currency"),
        F.regexp_extract(F.coalesce("rating_text", F.lit("")), r"\d+(\.\d+)?", 0).try_cast("double").alias("rating"),
        _number(F.col("reviews_text"), "[^0-9]", "long").alias("reviews"),
        clean_col(F.col("image_url")).alias("image_url"), words.contains("prime").alias("is_prime"),
        words.contains("sponsored").alias("is_sponsored")).filter("asin != '' and title != ''")


def parse_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows extracted from captured search pages."""
    return parse_cards(read_table(spark, data_dir, "listing_pages"))


def listings_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed listings with page context and the query slug."""
    pages = read_table(spark, data_dir, "listing_pages")
    cards = parse_cards(pages)
    ctx = pages.select("page_id", _provider(F.col("provider")).alias("provider"), "query",
                       slugify_col(F.col("query")).alias("query_slug"), "page_no", "fetched_ts")
    return cards.join(ctx, "page_id").select(
        "page_id", "position", "provider", "query", "query_slug", "page_no", "fetched_ts",
        "asin", "title", "link", "price", "currency", "rating", "reviews", "image_url",
        "is_prime", "is_sponsored")


def unsupported_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose provider has no parser: reported, not fatal."""
    pages = read_table(spark, data_dir, "listing_pages")
    return (pages.filter(~_provider(F.col("provider")).isin(list(listing_html.PROVIDERS)))
                 .select("page_id", "provider", "query", "page_no"))


def write_listings(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write listings as JSON and CSV (with header), one folder per query
    slug, plus the unsupported-page report.  A rerun replaces the output."""
    rows = listings_from_pages(spark, data_dir)
    paths = {"json": f"{out_dir}/json", "csv": f"{out_dir}/csv",
             "unsupported": f"{out_dir}/unsupported_pages"}
    rows.write.mode("overwrite").partitionBy("query_slug").json(paths["json"])
    (rows.withColumn("fetched_ts", F.date_format("fetched_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
         .write.mode("overwrite").partitionBy("query_slug").option("header", True)
         .csv(paths["csv"]))
    sinks.overwrite(unsupported_pages(spark, data_dir), paths["unsupported"])
    return paths


def listings_max_items(spark: SparkSession, data_dir: str, max_items: int = MAX_ITEMS) -> DataFrame:
    """The first ``max_items`` listings per provider and query slug, in page
    and position order.  The rank filter is pushed below the shuffle as a
    per-partition group limit, so a large query sends few rows."""
    rows = listings_from_pages(spark, data_dir)
    w = Window.partitionBy("provider", "query_slug").orderBy("fetched_ts", "page_id", "position")
    return (rows.withColumn("item_no", F.row_number().over(w).cast("int"))
                .filter(F.col("item_no") <= max_items)
                .select("provider", "query_slug", "item_no", "page_id", "position", "asin",
                        "title"))


def _next_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        urls = [listing_html.next_page(h, s) for h, s in zip(pdf["html"], pdf["site"])]
        yield pd.DataFrame({"page_id": pdf["page_id"].astype("int64"), "next_url": urls})


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's enabled next-page link, for the crawl frontier."""
    pages = read_table(spark, data_dir, "listing_pages").select("page_id", "site", "html")
    return pages.mapInPandas(_next_pages, "page_id long, next_url string")


def form_encode(c):
    """UTF-8 form encoding: letters, digits and ``_.-~`` kept, space as ``+``,
    every other byte as ``%XX``.  Java's encoder also keeps ``*`` and escapes
    ``~``; both are put right."""
    e = F.url_encode(c)
    return F.replace(F.replace(e, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search URL each captured page corresponds to."""
    pages = read_table(spark, data_dir, "listing_pages")
    return pages.select("page_id", F.concat(F.col("site"), F.lit("/s?k="), form_encode(F.col("query")),
                                            F.lit("&page="), F.col("page_no").cast("string"))
                        .alias("search_url"))


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listing rows of drifting schema as one table, with the query
    slug and file format taken from the file path."""
    rows = read_table(spark, data_dir, "scraped_listings")
    slug = F.regexp_extract("source_file", r"output/([^/]*)", 1)
    fmt = F.lower(F.regexp_extract("source_file", r"\.([^./]*)$", 1))
    return rows.select("source_file", "row_no", slug.alias("query_slug"),
                       fmt.alias("file_format"), "provider", "title", "link", "asin", "price",
                       "currency", "rating", "reviews", "image_url", "is_prime", "is_sponsored")


def read_listing_outputs(spark: SparkSession, csv_paths: list[str],
                         json_paths: list[str]) -> DataFrame:
    """Read listing files written by scrapers (CSV with header, JSON arrays)
    of drifting schema into one table; files without a provider column get
    null provider."""
    fields = T.StructType.fromDDL(LISTING).fields
    schema = T.StructType([T.StructField("provider", T.StringType()), *fields])
    # Each file is read with its own header, then aligned by column name.
    frames = []
    for path in csv_paths:
        raw = spark.read.option("header", True).csv(path)
        frames.append(raw.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields
                                   if f.name in raw.columns]))
    for path in json_paths:
        raw = spark.read.option("multiLine", True).json(path)
        frames.append(raw.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields
                                   if f.name in raw.columns]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per query slug and provider, plus a total per slug (provider null)."""
    rows = listings_from_pages(spark, data_dir)
    return (rows.rollup("query_slug", "provider").agg(F.count("*").alias("listings"))
                .filter(F.col("query_slug").isNotNull()))


READ_LISTING_FILES_SQL = """
SELECT source_file, row_no, regexp_extract(source_file, 'output/([^/]*)', 1) AS query_slug,
       lower(regexp_extract(source_file, '\\.([^./]*)$', 1)) AS file_format,
       provider, title, link, asin, price, currency, rating, reviews, image_url, is_prime,
       is_sponsored
FROM scraped_listings"""
