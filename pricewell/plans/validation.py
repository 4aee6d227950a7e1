"""All validation checks of each price decision, judged only by what was known before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions import pricing as px
from pricewell.functions import scalars as fx
from pricewell.operators import asof, scan, windows
from pricewell.plans import feeds, sku_features
from pricewell.session import materialize
from pricewell.sources.tables import read_once, read_table

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def _earlier_hours(served: DataFrame, demand: DataFrame) -> DataFrame:
    """Per SKU and hour with served prices: their mean, the mean of the hour with prices before it,
    the hour's demand, and ``_end``, from when on all this is known."""
    def hour(t_us):
        return (t_us - F.pmod(t_us, F.lit(HOUR_US))).alias("_hour")

    prices = served.groupBy("sku_id", hour(F.col("_t"))).agg(F.avg("final_price").alias("before"))
    wanted = demand.groupBy("sku_id", hour(F.col("_t"))).agg(F.sum("w").alias("demand_before"))
    by_hour = Window.partitionBy("sku_id").orderBy("_hour")  # at most a row for each hour
    return (prices.withColumn("earlier", F.lag("before").over(by_hour)).join(wanted, ["sku_id", "_hour"], "left")
            .select("sku_id", (F.col("_hour") + HOUR_US).alias("_end"), "before", "earlier",
                    F.coalesce("demand_before", F.lit(0)).alias("demand_before")))


def decision_validation_detail(spark: SparkSession, data_dir: str,
                               hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Which of the five checks each decision that reached validation passes.

    The checked price is the served one or, if a failed validation put a
    fallback in its place, the model's price under the SKU's rules.  A check
    without anything to compare with passes.

    * margin_floor_assert: at least the cost plus the least margin;
    * sigma_bound: within ``SIGMA_K`` standard deviations of the mean of the
      SKU's prices served in the 24 hours before;
    * fairness: within ``FAIRNESS_MAX_DEVIATION`` of the mean of those served to
      other user segments, if the user's own segment was served too;
    * monotonicity: not more than ``DEMAND_SLACK`` below the last full hour with
      prices if the trailing hour's demand is higher than that hour's;
    * convexity: no sharper bend than ``BEND_MAX`` over the last two such hours.
    """
    log = materialize(read_once(spark, data_dir, "price_log",
                                ~F.col("is_fallback") | (F.col("fallback_reason") == "MATH_VALIDATION_FAILED"))
                      .select("request_id", "sku_id", "user_segment", "raw_price", "final_price", "is_fallback",
                              F.unix_micros("emitted_ts").alias("_t")))
    price = F.when(~F.col("is_fallback"), F.col("final_price"))

    def day_before(keys: list[str], prefix: str) -> DataFrame:
        stats = windows.trailing_stats(log, keys, "request_id", "_t", price, DAY_US, itself=False)
        return stats.select("request_id", *[F.col(c).alias(prefix + c) for c in ("n", "mean", "std")])

    demand = materialize(sku_features.demand_events(spark, data_dir, hot_rows)
                         .select("sku_id", (F.col("event_ms") * 1000).alias("_t"), "w"))
    competitor = feeds.competitor_rows(spark, data_dir).withColumn("_f", F.unix_micros("feed_ts"))
    hours = _earlier_hours(log.filter(~F.col("is_fallback")), demand).withColumn("_order", F.lit(0))
    known = asof.attach(log, "sku_id", "_t", [
        asof.Latest(competitor, "_f", "msg_offset", ["delta"], "c_", feeds.COMPETITOR_TTL_S * 1_000_000),
        asof.Latest(hours, "_end", "_order", ["before", "earlier", "demand_before"], ""),
        asof.Trailing(demand, "_t", "w", "demand", HOUR_US),
    ], hot_rows=hot_rows)
    rules = read_table(spark, data_dir, "sku_rules").drop("updated_at")
    d = (known.join(rules, "sku_id", "left").join(day_before(["sku_id"], "all_"), "request_id")
              .join(day_before(["sku_id", "user_segment"], "own_"), "request_id"))

    ruled = px.clamp(F.col("raw_price"), F.col("cost_price"), F.col("base_price"), F.col("min_margin_pct"),
                     F.col("max_discount_pct"), F.col("price_parity_floor"), F.col("price_parity_ceiling"),
                     fx.competitor_price(F.col("c_delta"), F.col("base_price")))["rule_price"]
    d = d.withColumn("checked_price", F.when(~F.col("is_fallback"), F.col("final_price"))
                                       .when(F.col("raw_price").isNotNull(), ruled))
    checked, n_others = F.col("checked_price"), F.col("all_n") - F.col("own_n")
    others = F.when((F.col("own_n") > 0) & (n_others > 0),
                    (F.col("all_n") * F.col("all_mean") - F.col("own_n") * F.col("own_mean")) / n_others)
    checks = {
        "margin_floor_assert": px.check_margin_floor(checked, F.col("cost_price"), F.col("min_margin_pct")),
        "sigma_bound": px.check_sigma_bound(checked, F.col("all_mean"), F.col("all_std")),
        "fairness": px.check_fairness(checked, others),
        "monotonicity": px.check_rising(checked, F.col("demand"), F.col("before"), F.col("demand_before")),
        "convexity": px.check_bend(checked, F.col("before"), F.col("earlier")),
    }
    return d.select("request_id", "sku_id", "checked_price",
                    *[F.coalesce(ok, F.lit(True)).alias(name) for name, ok in checks.items()])


# The price, the margin floor and the sigma bound; the other checks have laws of their own.
VALIDATION_BOUNDS_SQL = f"""
WITH log AS (SELECT DISTINCT * FROM price_log),
served AS (SELECT * FROM log WHERE NOT is_fallback),
stats AS (
  SELECT l.request_id, avg(s.final_price) AS mean, stddev_samp(s.final_price) AS std
  FROM served l JOIN served s ON s.sku_id = l.sku_id AND s.emitted_ts < l.emitted_ts
    AND s.emitted_ts >= l.emitted_ts - INTERVAL 24 HOURS
  GROUP BY l.request_id)
SELECT l.request_id, l.sku_id, l.final_price AS checked_price,
       coalesce(CAST(l.final_price AS DECIMAL(18,6)) >= CAST(r.cost_price AS DECIMAL(18,6))
                * (1 + CAST(r.min_margin_pct AS DECIMAL(18,6))), true) AS margin_floor_assert,
       coalesce(std < 1e-9 OR abs(l.final_price - mean) <= {px.SIGMA_K} * std, true) AS sigma_bound
FROM served l LEFT JOIN sku_rules r ON r.sku_id = l.sku_id LEFT JOIN stats ON stats.request_id = l.request_id"""
