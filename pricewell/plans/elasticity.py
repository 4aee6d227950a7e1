"""Price elasticities learned from served prices and the purchases that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import scan
from pricewell.plans import ingest, price_reports
from pricewell.session import materialize, release
from pricewell.sources import sinks
from pricewell.sources.tables import read_table

MAX_PASSES = 200
TOLERANCE = 1e-10  # of an estimate, relative


def estimate_elasticities(spark: SparkSession, data_dir: str,
                          hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per catalog category: served decisions, those followed by a purchase, and the price elasticity.

    See ``fit`` for the estimate.  Prices that are not positive and finite take no part.
    """
    price = F.col("final_price")
    served = (price_reports.price_log(spark, data_dir, ~F.col("is_fallback") & (price > 0) & (price < float("inf")))
              .select("request_id", "user_id", "sku_id", "final_price", "emitted_ts")
              .join(read_table(spark, data_dir, "skus").select("sku_id", "category"), "sku_id"))
    accepted = ingest.accepted_events(spark, data_dir, hot_rows=hot_rows)
    judged = price_reports.with_conversion(served, accepted, hot_rows)
    prices = materialize(judged.groupBy("category", "sku_id", "final_price").agg(
        F.count("*").alias("n"), F.count_if("converted").alias("bought")))
    counts = prices.groupBy("category").agg(F.sum("n").alias("decisions"), F.sum("bought").alias("conversions"))
    return counts.join(fit(prices), "category", "left").select(
        "category", "decisions", "conversions", "elasticity", "std_error")


def fit(prices: DataFrame) -> DataFrame:
    """The elasticity of each category that has one, with its standard error.

    ``prices`` has category, sku_id, final_price, n decisions at that price and
    how many of them ``bought``.  A SKU's chance of a sale is taken to be
    proportional to price^e, with a factor of its own for each SKU; e is the
    most likely value given how many sales each SKU had.  At that e the log
    prices of the sales add up to their expected sum.  There is no estimate
    if all sales were at their SKU's highest price, or all at its lowest.

    The expected sum grows with e, so each pass over the prices narrows the
    range that holds e, by a Newton step where that stays inside the range.
    """
    logs = F.log("final_price")
    spans = (prices.groupBy("category", "sku_id")
             .agg(F.min(logs).alias("low"), F.max(logs).alias("high"), F.sum("bought").alias("sales"))
             .where("sales > 0 and low < high"))
    # x: log price above the SKU's lowest
    cells = materialize(prices.join(spans, ["category", "sku_id"]).select(
        "category", "sku_id", "n", "bought", (logs - F.col("low")).alias("x"), (F.col("high") - F.col("low")).alias("span")))
    state = materialize(
        cells.groupBy("category").agg(F.max("span").alias("scale"), F.max((F.col("bought") > 0) & (F.col("x") > 0)).alias("above"),
                                      F.max((F.col("bought") > 0) & (F.col("x") < F.col("span"))).alias("below"))
        .where("above and below")
        .select("category", "scale", F.lit(0.0).alias("e"), F.lit(float("-inf")).alias("least"),
                F.lit(float("inf")).alias("most"), F.lit(None).cast("double").alias("variance"), F.lit(False).alias("done")))
    for _ in range(MAX_PASSES):
        if state.where("not done").isEmpty():
            break
        narrowed = materialize(_narrowed(cells, state))
        release(state)
        state = narrowed
    else:
        raise ArithmeticError(f"elasticities did not settle in {MAX_PASSES} passes")
    return state.select("category", F.col("e").alias("elasticity"), F.try_divide(F.lit(1.0), F.sqrt("variance")).alias("std_error"))


def _narrowed(cells: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` after one more pass over the prices of the categories not done."""
    # Relative to the SKU's greatest weight, so that none overflows.
    weight = F.col("n") * F.exp(F.col("e") * F.col("x") - F.greatest(F.col("e") * F.col("span"), F.lit(0.0)))
    x = F.col("x")
    skus = (cells.join(state.where("not done").select("category", "e"), "category").groupBy("category", "sku_id")
            .agg(F.sum("bought").alias("sales"), F.sum(F.col("bought") * x).alias("seen"), F.sum(weight).alias("w"),
                 F.sum(weight * x).alias("wx"), F.sum(weight * x * x).alias("wxx")))
    mean = F.col("wx") / F.col("w")
    sums = skus.groupBy("category").agg(
        F.sum(F.col("seen") - F.col("sales") * mean).alias("gap"),  # falls as e grows
        F.sum(F.col("sales") * F.greatest(F.col("wxx") / F.col("w") - mean * mean, F.lit(0.0))).alias("v"))
    e, gap = F.col("e"), F.col("gap")
    found = (state.join(sums, "category", "left")
             .withColumn("least", F.when(gap >= 0, e).otherwise(F.col("least")))
             .withColumn("most", F.when(gap <= 0, e).otherwise(F.col("most"))))
    reach = 2 * F.greatest(F.abs(e), 1 / F.col("scale"))  # how far one step may go
    newton = e + F.greatest(-reach, F.least(reach, F.try_divide(gap, F.col("v"))))
    newton = F.coalesce(newton, e + F.signum(gap) * reach)
    inside = (newton > F.col("least")) & (newton < F.col("most"))
    following = F.when(inside, newton).otherwise((F.col("least") + F.col("most")) / 2)
    step = F.least(F.abs(newton - e), F.abs(following - e))
    settled = (gap == 0) | (step <= TOLERANCE * F.greatest(F.abs(e), 1 / F.col("scale")))
    return found.select(
        "category", "scale", F.when(F.col("done") | settled, e).otherwise(following).alias("e"), "least", "most",
        F.when(F.col("done"), F.col("variance")).otherwise(F.col("v")).alias("variance"),
        (F.col("done") | settled).alias("done"))


def write_elasticities(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the elasticity table for pricing (a rerun replaces it)."""
    sinks.overwrite(estimate_elasticities(spark, data_dir), out_dir)
