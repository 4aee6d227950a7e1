"""How far the price model's features have moved since the weeks it learned from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions import pricing as px
from pricewell.functions import scalars as fx
from pricewell.operators import scan
from pricewell.plans import ingest, training
from pricewell.session import materialize

BASELINE_END = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def feature_drift(spark: SparkSession, data_dir: str, baseline_end: dt.datetime = BASELINE_END,
                  hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per feature and day from ``baseline_end`` on: how the served prices' features
    differ from those of all earlier requests (see ``drift``)."""
    accepted = ingest.stored_events(spark, data_dir, hot_rows=hot_rows)
    rows = training.served_features(spark, data_dir, accepted, hot_rows)
    day = F.when(F.col("request_ts") >= F.lit(baseline_end), fx.utc_date(F.col("request_ts")))
    return drift(rows.select(day.alias("day"), *px.FEATURES), px.FEATURES)


def drift(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per feature and day, the distance of its distribution from that of the rows without a day.

    The distance is the greatest difference between the two cumulative shares
    (Kolmogorov-Smirnov), nulls left out; it is null if a side has no value.
    Rows are first counted by feature, day and value.  Features are rounded to
    four decimals, so the ordered steps see few rows however many there were.
    """
    named = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                                for f in features]))
    counts = materialize(rows.select("day", named.alias("f")).groupBy("f.feature", "day", "f.x")
                         .agg(F.count("*").alias("n")))
    is_base, known = F.col("day").isNull(), F.col("x").isNotNull()
    base = counts.where(is_base).groupBy("feature").agg(
        F.sum("n").alias("base_rows"), F.sum(F.when(known, F.col("n"))).alias("base_known"))
    days = counts.where(~is_base).groupBy("feature", "day").agg(
        F.sum("n").alias("decisions"), F.sum(F.when(known, F.col("n"))).alias("day_known"))

    # Between two values of a day only the baseline's share grows, so the difference
    # is greatest at one of the day's values or just before it.
    same_x = Window.partitionBy("feature", "x")
    up_to_x = Window.partitionBy("feature").orderBy("x")
    base_n = F.when(is_base, F.col("n")).otherwise(0)
    steps = (counts.where(known)
             .withColumn("base_to", F.sum(base_n).over(up_to_x)).withColumn("base_at", F.sum(base_n).over(same_x))
             .where(~is_base)
             .withColumn("day_to", F.sum("n").over(Window.partitionBy("feature", "day").orderBy("x"))))
    steps = steps.join(days, ["feature", "day"]).join(base, "feature")
    at = F.abs(F.col("day_to") / F.col("day_known") - F.col("base_to") / F.col("base_known"))
    before = F.abs((F.col("day_to") - F.col("n")) / F.col("day_known")
                   - (F.col("base_to") - F.col("base_at")) / F.col("base_known"))
    # A baseline without values makes both null.
    most = steps.groupBy("feature", "day").agg(F.max(F.greatest(at, before)).alias("drift"))

    def nulls(n: str, of: str):
        return (F.col(of) - F.coalesce(n, F.lit(0))) / F.col(of)

    return (days.join(base, "feature", "left").join(most, ["feature", "day"], "left")
            .select("feature", "day", "decisions", nulls("day_known", "decisions").alias("null_share"),
                    nulls("base_known", "base_rows").alias("baseline_null_share"), "drift"))
