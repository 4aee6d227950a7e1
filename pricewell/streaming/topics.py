"""Kafka adapters for the streaming jobs.

Reading a topic gives the same columns as the ``event_payloads`` table, so
``payloads.classify_payloads`` and the streaming parser take it unchanged;
writing sends events as JSON keyed by user id, so one user's events stay in
one partition and keep their order.  Both need Spark's Kafka connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "latest") -> DataFrame:
    """A topic as (msg_offset, msg_partition, msg_key, value, received_ts)."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("received_ts"))


def to_topic_rows(events: DataFrame, key_col: str = "user_id") -> DataFrame:
    """Events as Kafka rows: key = ``key_col``, value = the row as JSON, times in full microseconds."""
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return events.select(F.col(key_col).cast("string").alias("key"),
                         F.to_json(F.struct(*events.columns), times).alias("value"))


def write_topic(events: DataFrame, servers: str, topic: str, checkpoint_dir: str,
                key_col: str = "user_id"):
    """Start a stream that appends ``events`` to a topic (JSON, keyed)."""
    return (to_topic_rows(events, key_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("kafka.compression.type", "gzip")
            .option("checkpointLocation", checkpoint_dir)
            .start())
