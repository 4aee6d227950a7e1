"""Raw click-event messages (JSON text) to typed events, with a quarantine.

Each message is parsed once into a VARIANT (``try_parse_json``), which
keeps the JSON type of every value, so the job can tell an integer ``ts``
from a quoted one and a string ``user_id`` from a number or a null without
parsing again.  Invalid JSON, text after the value, arrays, bare scalars,
missing or null required keys and a non-integer ``ts`` go to the quarantine
with a reason; empty messages are dropped.  Of a repeated key the last value
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.session import materialize, release
from pricewell.sources import sinks
from pricewell.sources.tables import read_once

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
EVENT_COLUMNS = ["msg_offset", "user_id", "session_id", "action", "product_id", "category",
                 "device_type", "referral_source", "ts"]


def _type_of(v, key: str):
    """JSON type of a key's value; ``ABSENT`` when the key is missing."""
    return F.coalesce(F.expr(f"schema_of_variant(variant_get({v}, '$[0].{key}', 'variant'))"),
                      F.lit("ABSENT"))


def _string(v, key: str):
    return F.expr(f"try_variant_get({v}, '$[0].{key}', 'string')")


def classify_payloads(messages: DataFrame) -> DataFrame:
    """Non-empty messages with ``reason`` (null when kept) and typed fields.

    The parser stops at the end of a value and ignores what follows.  So a
    message is parsed as the first element of an array whose second one is the
    message's own hash: only when nothing follows the value is the hash there.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    m = (messages.filter(F.col("value").isNotNull() & (F.col("value") != ""))
                 .withColumn("_v", F.expr("try_parse_json(concat('[', value, ',\"', md5(value), '\"]'))")))
    top = F.expr("schema_of_variant(variant_get(_v, '$[0]', 'variant'))")
    whole = F.expr("try_variant_get(_v, '$[1]', 'string') = md5(value)")
    reason = (F.when(~F.coalesce(whole, F.lit(False)), F.lit("not_json"))
               .when(~top.startswith("OBJECT"), F.lit("not_object"))
               .when(_type_of("_v", "user_id") != "STRING", F.lit("bad_user_id"))
               .when(_type_of("_v", "action") != "STRING", F.lit("bad_action"))
               .when(~_type_of("_v", "ts").isin(INTEGER_TYPES), F.lit("bad_ts")))
    return m.select(
        "msg_offset", "value", reason.alias("reason"),
        _string("_v", "user_id").alias("user_id"), _string("_v", "session_id").alias("session_id"),
        _string("_v", "action").alias("action"), _string("_v", "product_id").alias("product_id"),
        _string("_v", "category").alias("category"),
        F.coalesce(_string("_v", "device_type"), F.lit("unknown")).alias("device_type"),
        F.coalesce(_string("_v", "referral_source"), F.lit("direct")).alias("referral_source"),
        F.expr("try_variant_get(_v, '$[0].ts', 'bigint')").alias("ts"))


def kept(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("msg_offset", "value", "reason")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed events of the kept messages."""
    return kept(classify_payloads(messages))


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages with their raw value and reason."""
    return rejected(classify_payloads(messages))


def parse_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click events from raw topic messages, one row per kept offset."""
    return parse_messages(read_once(spark, data_dir, "event_payloads"))


def write_parsed_payloads(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write parsed events and the quarantine; a rerun replaces both."""
    parsed = materialize(classify_payloads(read_once(spark, data_dir, "event_payloads")))
    paths = {"events": f"{out_dir}/events", "quarantine": f"{out_dir}/quarantine"}
    sinks.overwrite(kept(parsed), paths["events"])
    sinks.overwrite(rejected(parsed), paths["quarantine"])
    release(parsed)
    return paths


PARSE_EVENT_PAYLOADS_SQL = """
WITH m AS (SELECT DISTINCT msg_offset, value FROM event_payloads WHERE value <> ''),
k AS (
  SELECT * FROM m
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.user_id') = 'VARCHAR' AND json_type(value, '$.action') = 'VARCHAR'
    AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
    AND try_cast(json_extract(value, '$.ts') AS BIGINT) IS NOT NULL)
SELECT msg_offset, json_extract_string(value, '$.user_id') AS user_id,
       json_extract_string(value, '$.session_id') AS session_id,
       json_extract_string(value, '$.action') AS action,
       json_extract_string(value, '$.product_id') AS product_id,
       json_extract_string(value, '$.category') AS category,
       coalesce(json_extract_string(value, '$.device_type'), 'unknown') AS device_type,
       coalesce(json_extract_string(value, '$.referral_source'), 'direct') AS referral_source,
       CAST(json_extract(value, '$.ts') AS BIGINT) AS ts
FROM k"""
