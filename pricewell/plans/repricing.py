"""Catalog repricing: the most profitable price that each SKU's business rules allow.

With elasticity e, demand at price p is D * (p / base) ** e, so profit
(p - cost) * demand is greatest at p = cost * e / (1 + e) if e < -1, and else
rises for ever: then the rules alone bound the price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions import pricing as px
from pricewell.functions import scalars as fx
from pricewell.operators import scan
from pricewell.plans import feeds, sku_features
from pricewell.session import materialize, release
from pricewell.sources import sinks
from pricewell.sources.tables import read_table


def _exact(c: Column) -> Column:
    return c.cast("decimal(18,6)")


def refusal() -> Column:
    """Why a rules row can't be priced; null if it can."""
    return (F.when(~F.coalesce(F.col("cost_price") > 0, F.lit(False)), F.lit("cost_not_positive"))
             .when(~F.coalesce(F.col("base_price") > F.col("cost_price"), F.lit(False)), F.lit("base_not_above_cost")))


def allowed_price(best: Column, competitor: Column) -> Column:
    """``best`` (null: as high as allowed) within the bounds of the rules row, in exact decimals.

    The competitor's price caps every price; the margin floor wins all conflicts.
    """
    base, cost = _exact(F.col("base_price")), _exact(F.col("cost_price"))
    one = F.lit(1).cast("decimal(18,6)")
    lowest = F.greatest(best.cast("decimal(28,10)"), base * (one - _exact(F.col("max_discount_pct"))),
                        _exact(F.col("price_parity_floor")))
    cap = F.least(competitor * F.lit(str(px.COMPETITOR_CAP)).cast("decimal(4,2)"), _exact(F.col("price_parity_ceiling")))
    price = F.when(best.isNull(), cap).otherwise(F.least(lowest, cap))
    margin = cost * (one + _exact(F.coalesce("min_margin_pct", F.lit(0.0))))
    cents = F.when(margin > price, F.ceil(margin * 100) / 100).otherwise(F.round(price, 2))
    return cents.cast("double")


def priced_rules(spark: SparkSession, data_dir: str,
                 hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Every rules row with its price and expectations, or the reason for its refusal."""
    skus = read_table(spark, data_dir, "skus").select("sku_id", F.col("elasticity").alias("_e"))
    comp = feeds.competitor_delta_table(spark, data_dir).select("sku_id", "delta")
    demand = sku_features.demand_by_sku(spark, data_dir, hot_rows).select("sku_id", "demand")
    r = (read_table(spark, data_dir, "sku_rules").withColumn("reason", refusal())
         .join(skus, "sku_id", "left").join(comp, "sku_id", "left").join(demand, "sku_id", "left"))
    e = F.coalesce("_e", F.lit(fx.DEFAULT_ELASTICITY))
    best = F.when(e < -1, F.col("cost_price") * e / (1 + e))
    competitor = _exact(F.col("base_price")) * (F.lit(1).cast("decimal(18,6)") - _exact(F.coalesce("delta", F.lit(0.0))))
    r = r.withColumn("optimal_price", F.when(F.col("reason").isNull(), allowed_price(best, competitor)))
    d = F.coalesce("demand", F.lit(0)).cast("double")
    expected = d * F.pow(F.col("optimal_price") / F.col("base_price"), e)
    return r.select("sku_id", "cost_price", "base_price", "optimal_price", expected.alias("expected_demand"),
                    ((F.col("optimal_price") - F.col("cost_price")) * expected).alias("expected_profit"),
                    ((F.col("base_price") - F.col("cost_price")) * d).alias("base_profit"), "reason")


def _price_list(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("reason").isNull()).drop("reason", "cost_price")


def optimize_prices(spark: SparkSession, data_dir: str,
                    hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """The new price list: one row per usable rules row."""
    return _price_list(priced_rules(spark, data_dir, hot_rows))


def write_price_list(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the price list and the refused rules with their reason; a rerun replaces both."""
    rows = materialize(priced_rules(spark, data_dir))
    paths = {"prices": f"{out_dir}/prices", "refused": f"{out_dir}/refused"}
    sinks.overwrite(_price_list(rows), paths["prices"])
    sinks.overwrite(rows.filter(F.col("reason").isNotNull()).select("sku_id", "cost_price", "base_price", "reason"), paths["refused"])
    release(rows)
    return paths
