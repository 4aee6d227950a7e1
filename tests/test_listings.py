from __future__ import annotations

import datetime as dt
from urllib.parse import quote_plus

from sqlcheck import assert_matches_sql
from pricewell.functions import listing_html as lh
from pricewell.plans import listings as ls
from pricewell.sources.tables import LISTING_PAGES

SITE = "https://shop.example"


def _card(asin, body):
    return f'<div data-component-type="s-search-result" data-asin="{asin}">{body}</div>'


# Made-up search pages for the test, one card per fall-back markup.
PAGE = "<html><body>" + "".join([
    _card("A1", '<h2><a href="/x/dp/A1"><span>  Full\u00a0card\n</span></a></h2>'
                '<img class="s-image" src=" https://img/a1.jpg "/>'
                '<span class="a-price"><span class="a-offscreen">\u20b91,54,900</span></span>'
                '<span class="a-icon-alt">4.5 out of 5 stars</span>'
                '<span class="a-size-base s-underline-text">1,234</span> Prime'),
    _card("", '<h2><a href="/dp/B"><span>No asin</span></a></h2>'),
    _card("A3", '<a href="/dp/A3">no title markup</a>'),
    _card("A4", '<a class="a-link-normal" href="//cdn.example/gp/A4">'
                '<span class="a-size-medium">Second title markup</span></a>'
                '<span class="a-price"><span class="a-offscreen">12,99 \u20ac</span></span>'
                '<span aria-label="2 ratings">(1.2K)</span> Sponsored'),
    _card("A5", '<a href="https://other.example/p"><h2>Third title markup</h2></a>'
                '<span class="a-price"><span class="a-offscreen">$1,299.50</span></span>'),
    _card("A6", '<h2><span>no link at all</span></h2><a><h2>Title without href</h2></a>'),
]) + '<a class="s-pagination-next" href="/s?k=x&page=2">Next</a></body></html>'
PAGE_DISABLED = '<a class="s-pagination-next s-pagination-disabled" href="/s?page=3">N</a>'


def _cards(spark, *pages):
    made = spark.createDataFrame([(i, "bazaar", SITE, page) for i, page in enumerate(pages)],
                                 "page_id long, provider string, site string, html string")
    return ls.parse_cards(made).collect()


def test_card_fallbacks(spark):
    rows = {r["asin"]: r for r in _cards(spark, PAGE)}
    assert set(rows) == {"A1", "A4", "A5", "A6"}
    a1 = rows["A1"]
    assert (a1["position"], a1["title"], a1["link"]) == (1, "Full card", SITE + "/x/dp/A1")
    assert (a1["currency"], a1["price"], a1["rating"], a1["reviews"]) == ("\u20b9", 154900.0, 4.5, 1234)
    assert a1["image_url"] == "https://img/a1.jpg" and a1["is_prime"] and not a1["is_sponsored"]
    a4 = rows["A4"]
    assert a4["title"] == "Second title markup" and a4["link"] == "https://cdn.example/gp/A4"
    assert (a4["currency"], a4["price"], a4["reviews"], a4["is_sponsored"]) == ("\u20ac", 1299.0, 12, True)
    assert rows["A5"]["title"] == "Third title markup" and rows["A5"]["price"] == 1299.5
    assert rows["A6"]["link"] == SITE and rows["A6"]["image_url"] == ""
    assert lh.next_page(PAGE, SITE) == SITE + "/s?k=x&page=2"
    assert lh.next_page(PAGE_DISABLED, SITE) is None
    assert lh.next_page("<p>none</p>", SITE) is None


def test_odd_numbers(spark):
    prices = ["1.2.3", "", "Rs 5", "free"]
    title = '<h2><a><span>T</span></a></h2><span class="a-icon-alt">none</span>'
    page = "".join(_card(f"P{i}", f'{title}<span class="a-price"><span class="a-offscreen">{p}</span></span>')
                   for i, p in enumerate(prices))
    rows = sorted(_cards(spark, page), key=lambda r: r.position)
    assert [(r.currency, r.price) for r in rows] == [(None, None), (None, None), ("R", 5.0), ("f", None)]
    assert {(r.rating, r.reviews) for r in rows} == {(None, None)}


def test_listing_jobs_on_pages(spark, tmp_path):
    t = dt.datetime(2026, 3, 3)
    pages = [(1, " Bazaar ", SITE, "  PlayStation 5 ", 1, t, PAGE),
             (2, "bazaar", SITE, "PlayStation 5", 2, t + dt.timedelta(seconds=1), PAGE),
             (3, "flipkart", SITE, "phone", 1, t, PAGE)]
    spark.createDataFrame(pages, LISTING_PAGES).write.parquet(str(tmp_path / "listing_pages.parquet"))
    d = str(tmp_path)
    rows = ls.listings_from_pages(spark, d).collect()
    assert len(rows) == 8 and {r.query_slug for r in rows} == {"playstation-5"}
    assert {r.provider for r in rows} == {"bazaar"}
    assert [r.page_id for r in ls.unsupported_pages(spark, d).collect()] == [3]
    counts = {(r.query_slug, r.provider): r.listings for r in ls.provider_counts(spark, d).collect()}
    assert counts == {("playstation-5", "bazaar"): 8, ("playstation-5", None): 8}
    top = ls.listings_max_items(spark, d, max_items=5).orderBy("item_no").collect()
    assert [(r.page_id, r.position) for r in top] == [(1, 1), (1, 4), (1, 5), (1, 6), (2, 1)]
    links = {r.page_id: r.next_url for r in ls.next_page_links(spark, d).collect()}
    assert links[1] == SITE + "/s?k=x&page=2"
    out = ls.write_listings(spark, d, str(tmp_path / "out"))
    assert spark.read.json(out["json"]).count() == 8


def test_search_urls_match_form_encoding(spark, sf):
    got = {r.page_id: r.search_url for r in ls.search_urls(spark, sf).collect()}
    import duckdb
    for pid, site, q, no in duckdb.sql(
            f"SELECT page_id, site, query, page_no FROM '{sf}/listing_pages.parquet'").fetchall():
        assert got[pid] == f"{site}/s?k={quote_plus(q)}&page={no}"
    df = spark.createDataFrame([("a b*~é/&",)], "q string")
    assert df.select(ls.form_encode(df.q)).collect()[0][0] == quote_plus("a b*~é/&")


def test_read_listing_files_matches_sql(spark, sf):
    assert_matches_sql(ls.read_listing_files(spark, sf), ls.READ_LISTING_FILES_SQL, sf)


def test_parse_whole_pages(spark, sf):
    rows = ls.parse_listing_cards(spark, sf).collect()
    assert rows and all(r.asin and r.title for r in rows)
    keys = [(r.page_id, r.position) for r in rows]
    assert len(keys) == len(set(keys))


def test_read_listing_outputs_with_drifting_columns(spark, tmp_path):
    # Made-up listing files: one CSV without a provider column, one JSON array with it.
    csv = tmp_path / "a.csv"
    csv.write_text("title,link,asin,price,currency,rating,reviews,image_url,is_prime,is_sponsored\n"
                   "Lamp,https://s/dp/A,A,12.5,$,4.1,,https://i/a.jpg,True,False\n"
                   "Desk,https://s/dp/B,B,,,,,https://i/b.jpg,False,False\n")
    js = tmp_path / "b.json"
    js.write_text('[{"provider": "bazaar", "title": "Pen", "link": "https://s/dp/C", "asin": "C",'
                  ' "price": 1.0, "currency": "$", "rating": null, "reviews": 3,'
                  ' "image_url": "", "is_prime": false, "is_sponsored": true}]')
    rows = ls.read_listing_outputs(spark, [str(csv)], [str(js)]).collect()
    by = {r.asin: r for r in rows}
    assert set(by) == {"A", "B", "C"}
    assert by["A"].provider is None and by["A"].price == 12.5 and by["A"].is_prime is True
    assert by["B"].price is None and by["B"].currency is None
    assert by["C"].provider == "bazaar" and by["C"].reviews == 3
