"""Listings matched to the catalog, against a comparison of all pairs."""

from __future__ import annotations

import random

from sqlcheck import assert_matches_sql

from pricewell.plans import matching


def test_matches_equal_all_pairs_sql(spark, sf):
    assert_matches_sql(matching.match_listings_to_catalog(spark, sf),
                       matching.MATCH_LISTINGS_TO_CATALOG_SQL, sf)


def test_similar_titles_equal_a_loop(spark):
    rng = random.Random(3)
    common = [f"w{i}" for i in range(14)]  # few words, so many titles come close to each other

    def titles(n):
        return [sorted(rng.sample(common, rng.choice([1, 2, 4, 5, 6, 9, 10, 12]))) for _ in range(n)] + [[]]

    a, b = titles(150), titles(150)
    got = {(tuple(r.words), tuple(r.other_words)) for r in matching.similar_titles(
        *(spark.createDataFrame([(t,) for t in s], "words array<string>") for s in (a, b))).collect()}
    want = {(tuple(x), tuple(y)) for x in a for y in b
            if x and y and 5 * len(set(x) & set(y)) >= 4 * len(set(x) | set(y))}
    assert got == want and any(x != y for x, y in got)


def test_words_ignore_case_order_and_punctuation(spark):
    titles = ["Café-Tisch  2000, café", "2000 TISCH café", "cafe tisch 2000", " – ", None]
    words = [r[0] for r in spark.createDataFrame([(t,) for t in titles], "t string")
             .select(matching.title_words(matching.F.col("t"))).collect()]
    assert words[0] == words[1] == ["2000", "café", "tisch"] and words[2] != words[0]
    assert words[3] == [] and words[4] is None
