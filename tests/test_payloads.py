from __future__ import annotations

from sqlcheck import assert_matches_sql
from pricewell.plans import payloads as pl


def test_parse_event_payloads_matches_sql(spark, sf):
    assert_matches_sql(pl.parse_event_payloads(spark, sf), pl.PARSE_EVENT_PAYLOADS_SQL, sf)


def test_parser_branches(spark):
    # Made-up messages, one per branch of the parser.
    rows = [(1, '{"user_id":"u1","action":"page_view","ts":1704067200000}'),
            (2, '{"user_id":"u1","action":"page_view"}'),
            (3, '{"user_id":null,"action":"page_view","ts":1}'),
            (4, 'not json'), (5, '[1,2]'), (6, ''), (7, '{"user_id":"u","action":"a","ts":"5"}'),
            (8, '{"user_id":" É","action":"PAGE_VIEW ","ts":-1,"extra":{"a":[1]}}'),
            (9, '{"user_id":"u","action":"a","ts":5} and more'),
            (10, '{"user_id":"u","action":"a","ts":5}] more'),
            (11, '{"user_id":"u","action":"a","ts":5},{"user_id":"v"}'),
            (12, '{"user_id":"u","action":"a","ts":5,"ts":6} \n'), (13, '5'), (14, ' ')]
    df = spark.createDataFrame(rows, "msg_offset long, value string")
    got = {r.msg_offset: r.reason for r in pl.classify_payloads(df).collect()}
    assert got == {1: None, 2: "bad_ts", 3: "bad_user_id", 4: "not_json", 5: "not_object",
                   7: "bad_ts", 8: None, 9: "not_json", 10: "not_json", 11: "not_json", 12: None,
                   13: "not_object", 14: "not_json"}
    kept = {r.msg_offset: r for r in pl.parse_messages(df).collect()}
    assert kept[1].device_type == "unknown" and kept[1].referral_source == "direct"
    assert kept[8].user_id == " É" and kept[8].action == "PAGE_VIEW " and kept[8].ts == -1
    assert kept[12].ts == 6


def test_topic_rows_round_trip_through_the_parser(spark, sf_small):
    from pricewell.plans import ingest
    from pricewell.streaming import topics
    acc = ingest.ingest_click_events(spark, sf_small).drop("event_id", "ingest_ts", "batch_id")
    rows = topics.to_topic_rows(acc)
    msgs = rows.selectExpr("monotonically_increasing_id() AS msg_offset", "value")
    back = pl.parse_messages(msgs)
    assert back.count() == acc.count()
    cols = ["user_id", "session_id", "action", "product_id", "category", "device_type",
            "referral_source", "ts"]
    assert back.select(*cols).exceptAll(acc.select(*cols)).count() == 0
