"""Experiment traffic moved towards the variants that are likely to earn most."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import scan
from pricewell.plans import price_reports
from pricewell.sources import sinks
from pricewell.sources.tables import read_table

DRAWS = 200_000  # an error of 0.01 is then nine standard deviations
BLOCK = 2_000_000  # numbers drawn at a time


def allocate_experiment_traffic(spark: SparkSession, data_dir: str,
                                hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per variant of each usable experiment: its results, the probability that it
    earns the most per decision, and the traffic share that follows from it.

    A variant earns its mean served price times a conversion rate known from its
    decisions so far.  An experiment gives no rows before each of its variants
    has served a price.
    """
    configured = (read_table(spark, data_dir, "experiments")
                  .where("size(variants) > 0 and not exists(variants, v -> v.traffic_pct is null)")
                  .select("experiment_id", F.inline("variants"))
                  .groupBy("experiment_id", F.col("name").alias("variant_id"))
                  .agg(F.sum("traffic_pct").alias("old_pct")))
    results = price_reports.experiment_summary(spark, data_dir, hot_rows).select(
        "experiment_id", "variant_id", "decisions", "conversions", "mean_price")
    return allocate(configured.join(results, ["experiment_id", "variant_id"], "left"))


def allocate(variants: DataFrame) -> DataFrame:
    """``variants`` with prob_best and traffic_pct, without the experiments that lack a mean price."""
    columns = ["variant_id", "old_pct", "decisions", "conversions", "mean_price"]
    known = F.col("mean_price").isNotNull() & ~F.isnan("mean_price")
    whole = (variants.groupBy("experiment_id")
             .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("v"), F.min(known).alias("ready"))
             .where("ready").select("experiment_id", "v"))  # a config is one row, so its variants are few
    given = whole.select("experiment_id", "v", *[F.col(f"v.{c}").alias(c) for c in columns[2:]])
    shares = given.mapInPandas(_shares, "experiment_id string, v array<struct<variant_id: string, old_pct: bigint, "
                               "decisions: bigint, conversions: bigint, mean_price: double>>, "
                               "prob_best array<double>, traffic_pct array<int>")
    return (shares.select("experiment_id", F.inline(F.arrays_zip("v", "prob_best", "traffic_pct")))
            .select("experiment_id", "v.*", "prob_best", "traffic_pct"))


def _shares(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        best = [prob_best(np.asarray(r.decisions, float), np.asarray(r.conversions, float),
                          np.asarray(r.mean_price, float), crc32(r.experiment_id.encode()))
                for r in frame.itertuples()]
        yield frame[["experiment_id", "v"]].assign(prob_best=best, traffic_pct=[whole_percents(p) for p in best])


def prob_best(decisions: np.ndarray, conversions: np.ndarray, price: np.ndarray, seed: int) -> list[float]:
    """How often each variant earns the most when conversion rates are drawn from what is known of them.

    Variants that earn equally much share a draw.
    """
    rng = np.random.default_rng(seed)
    won, left = np.zeros(len(price)), DRAWS
    while left:
        n = min(left, max(1, BLOCK // len(price)))
        earned = price * rng.beta(1 + conversions, 1 + decisions - conversions, (n, len(price)))
        best = earned == earned.max(axis=1, keepdims=True)
        won += (best / best.sum(axis=1, keepdims=True)).sum(axis=0)
        left -= n
    return (won / DRAWS).tolist()


def whole_percents(shares: list[float]) -> list[int]:
    """Shares of 1 as whole percents that sum to 100: rounded down, then the largest rests up."""
    percents = [math.floor(100 * s) for s in shares]
    by_rest = sorted(range(len(shares)), key=lambda i: percents[i] - 100 * shares[i])
    for i in by_rest[:100 - sum(percents)]:
        percents[i] += 1
    return percents


def write_experiment_configs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write all experiment configs, with the new traffic where there is one (a rerun replaces them).

    Variants keep their order, as it decides which users a variant gets; a
    repeated name has all its traffic where it comes first.
    """
    split = (allocate_experiment_traffic(spark, data_dir).groupBy("experiment_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("variant_id", "traffic_pct"))).alias("split")))
    experiments = read_table(spark, data_dir, "experiments")
    names = F.array_distinct(F.transform("variants", lambda v: v["name"]))
    moved = F.transform(names, lambda n: F.struct(n.alias("name"), F.col("split")[n].alias("traffic_pct")))
    sinks.overwrite(experiments.join(split, "experiment_id", "left")
                    .withColumn("variants", F.when(F.col("split").isNotNull(), moved).otherwise(F.col("variants")))
                    .select(experiments.columns), out_dir)
