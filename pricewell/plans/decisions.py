"""Price requests to audited decisions, and the checks around them.

One lazy plan per request table: A/B variant → user and SKU features as of
the request (as-of joins against the feature rows, with the stores'
lifetimes) → rules (defaults when missing) → linear price score →
business-rule clamp → validation checks → fallback → discount.  Failures
that a service would raise become columns feeding the fallback reason.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions import pricing as px
from pricewell.functions import scalars as fx
from pricewell.operators import asof, scan
from pricewell.plans import feeds, ingest, price_reports, sku_features, user_features
from pricewell.session import materialize
from pricewell.sources import sinks
from pricewell.sources.tables import read_once, read_table

USER_TTL_US = user_features.USER_STORE_TTL_S * 1_000_000
SKU_TTL_US = sku_features.SKU_STORE_TTL_S * 1_000_000
STATS_TTL_US = 86_400_000_000
DECISION_COLUMNS = ["request_id", "user_id", "sku_id", "variant_id", "model_version",
                    "final_price", "base_price", "discount_pct", "is_fallback",
                    "fallback_reason", "ttl_sec"]


# ----------------------------------------------------------------- variants

def experiment_ranges(experiments: DataFrame) -> DataFrame:
    """Per usable experiment, each variant's bucket range [lo, hi) from the
    cumulative traffic shares in listed order."""
    usable = F.size("variants") > 0
    usable = usable & (F.size(F.filter("variants", lambda v: v["traffic_pct"].isNull())) == 0)
    ranges = F.transform(
        "variants",
        lambda v, i: F.struct(
            v["name"].alias("name"),
            F.aggregate(F.slice("variants", 1, i), F.lit(0),
                        lambda acc, x: acc + x["traffic_pct"]).alias("lo"),
            F.aggregate(F.slice("variants", 1, i + 1), F.lit(0),
                        lambda acc, x: acc + x["traffic_pct"]).alias("hi")))
    return experiments.filter(usable).select("experiment_id", ranges.alias("_ranges"))


def with_variant(requests: DataFrame, experiments: DataFrame) -> DataFrame:
    """Add ``variant_id``: control without a usable experiment, otherwise the
    variant whose range holds the sticky bucket (control past the total)."""
    r = requests.join(experiment_ranges(experiments), "experiment_id", "left")
    bucket = px.variant_bucket(F.col("experiment_id"), F.col("user_id"))
    hit = F.filter("_ranges", lambda x: (bucket >= x["lo"]) & (bucket < x["hi"]))
    return (r.withColumn("variant_id", F.coalesce(F.try_element_at(hit, F.lit(1))["name"], F.lit("control")))
             .drop("_ranges"))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests once per request_id, without empty user or SKU ids."""
    req = read_once(spark, data_dir, "price_requests")
    return req.filter((F.length("user_id") > 0) & (F.length("sku_id") > 0))


def assign_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sticky A/B variant per price request."""
    req = read_once(spark, data_dir, "price_requests").filter(F.length("user_id") > 0)
    exps = read_table(spark, data_dir, "experiments")
    return with_variant(req, exps).select("request_id", "user_id", "experiment_id", "variant_id")


def variant_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and requests per experiment variant."""
    return (assign_variants(spark, data_dir).groupBy("experiment_id", "variant_id")
            .agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("requests")))


def validate_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment configs that would send every user to control."""
    exps = read_table(spark, data_dir, "experiments")
    total = F.aggregate("variants", F.lit(0).cast("long"),
                        lambda acc, v: acc + F.coalesce(v["traffic_pct"], F.lit(0)).cast("long"))
    nulls = F.size(F.filter("variants", lambda v: v["traffic_pct"].isNull()))
    return exps.select("experiment_id", F.size("variants").alias("n_variants"),
                       total.alias("total_pct"),
                       ((F.size("variants") > 0) & (nulls == 0)).alias("usable"))


def validate_sku_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rules row: base above cost, and whether the SKU is in the catalog."""
    rules = read_table(spark, data_dir, "sku_rules")
    skus = read_table(spark, data_dir, "skus").select("sku_id").withColumn("_in", F.lit(True))
    above = F.col("base_price") > F.col("cost_price")
    return (rules.join(skus, "sku_id", "left")
                 .select("sku_id", above.alias("base_above_cost"),
                         F.coalesce("_in", F.lit(False)).alias("in_catalog"),
                         above.alias("valid")))


# ------------------------------------------------------------ rule audit

def price_rule_audit(spark: SparkSession, data_dir: str,
                     hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Re-apply the rule clamp to logged model prices; which limits bind and
    whether the served price agrees."""
    log = (read_once(spark, data_dir, "price_log",
                     ~F.col("is_fallback") & F.col("raw_price").isNotNull())
           .select("request_id", "sku_id", "raw_price", "final_price",
                   F.unix_micros("emitted_ts").alias("_t")))
    rules = read_table(spark, data_dir, "sku_rules").filter(
        F.col("min_margin_pct").isNotNull() & F.col("max_discount_pct").isNotNull())
    log = log.join(rules, "sku_id")
    comp = feeds.competitor_rows(spark, data_dir).withColumn("_f", F.unix_micros("feed_ts"))
    log = asof.asof_latest(log, comp, "sku_id", "_t", "_f", "msg_offset", ["delta"],
                           feeds.COMPETITOR_TTL_S * 1_000_000, "c_", hot_rows=hot_rows)
    competitor = fx.competitor_price(F.col("c_delta"), F.col("base_price"))
    c = px.clamp(F.col("raw_price"), F.col("cost_price"), F.col("base_price"),
                 F.col("min_margin_pct"), F.col("max_discount_pct"),
                 F.col("price_parity_floor"), F.col("price_parity_ceiling"), competitor)
    return log.select(
        "request_id", "sku_id", "raw_price", c["rule_price"].alias("rule_price"), "final_price",
        c["margin_floor_applied"].alias("margin_floor_applied"),
        c["discount_cap_applied"].alias("discount_cap_applied"),
        c["parity_applied"].alias("parity_applied"),
        c["competitor_cap_applied"].alias("competitor_cap_applied"),
        (F.abs(c["rule_price"] - F.col("final_price")) < 0.005).alias("matches"))


def clamps_by_rule(spark: SparkSession, data_dir: str,
                   hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """How often each business-rule limit binds on logged model prices."""
    a = price_rule_audit(spark, data_dir, hot_rows)
    flags = {"margin_floor": "margin_floor_applied", "discount_cap": "discount_cap_applied",
             "parity": "parity_applied", "competitor_delta": "competitor_cap_applied"}
    agg = a.agg(*[F.count_if(F.col(f)).alias(r) for r, f in flags.items()])
    cells = F.array(*[F.struct(F.lit(r).alias("rule_type"), F.col(r).alias("clamps"))
                      for r in flags])
    return agg.select(F.explode(cells).alias("c")).select("c.rule_type", "c.clamps")


# ------------------------------------------------------ features as of time

@dataclass(frozen=True)
class FeatureTables:
    """Feature rows over time: of users, of SKUs, and the SKUs' 24-hour price statistics.

    Written once (or kept by the streaming feature jobs), they serve any number
    of decision runs.
    """
    users: DataFrame
    skus: DataFrame
    prices: DataFrame | None = None

    def within(self, first: dt.datetime, last: dt.datetime) -> FeatureTables:
        """Only the rows that can be alive for requests from ``first`` to ``last``."""
        def near(rows: DataFrame, time: str, ttl_us: int) -> DataFrame:
            return rows.filter(F.col(time).between(F.lit(first) - dt.timedelta(microseconds=ttl_us), F.lit(last)))
        return FeatureTables(near(self.users, "event_time", USER_TTL_US), near(self.skus, "event_time", SKU_TTL_US),
                             near(self.prices, "emitted_ts", STATS_TTL_US))


def feature_tables(spark: SparkSession, data_dir: str, hot_rows: int = scan.DEFAULT_HOT_ROWS,
                   with_prices: bool = True) -> FeatureTables:
    """The feature tables of everything logged so far, stored in the work folder."""
    acc = ingest.stored_events(spark, data_dir, hot_rows=hot_rows)
    return FeatureTables(materialize(user_features.user_features(spark, data_dir, hot_rows, acc)
                                     .select("event_id", "user_id", "event_time", *user_features.STORE_COLUMNS)),
                         materialize(sku_features.sku_features(spark, data_dir, hot_rows, acc)),
                         materialize(price_reports.price_stats_24h(spark, data_dir)) if with_prices else None)


def features_asof(spark: SparkSession, data_dir: str, probes: DataFrame, time_us: str,
                  hot_rows: int = scan.DEFAULT_HOT_ROWS, user_ttl_us: int | None = USER_TTL_US,
                  sku_ttl_us: int | None = SKU_TTL_US, accepted: DataFrame | None = None,
                  tables: FeatureTables | None = None) -> DataFrame:
    """Attach the 13-feature vector as of ``time_us`` to probes keyed by
    user_id and sku_id; ``user_hit`` / ``sku_hit`` tell whether a feature
    row was alive (30 min for users, 5 min for SKUs; None: of any age) at that
    instant.  ``accepted`` may pass in accepted events stored by the caller,
    ``tables`` the feature rows themselves."""
    user_counts = sku_counts = None
    if tables is None:
        # Both feature jobs start from the accepted events: compute them once.
        acc = ingest.stored_events(spark, data_dir, hot_rows=hot_rows) if accepted is None else accepted
        user_counts = acc.select("user_id").unionByName(probes.select("user_id"))
        sku_counts = acc.filter(F.col("product_id").isNotNull()).select(F.col("product_id").alias("sku_id"))
        users = user_features.user_features(spark, data_dir, hot_rows, acc)
        skus = sku_features.sku_features(spark, data_dir, hot_rows, acc)
    else:
        users, skus = tables.users, tables.skus
    users = users.withColumn("_f", F.unix_micros("event_time"))
    skus = skus.withColumn("_f", F.unix_micros("event_time"))
    out = asof.asof_latest(probes, users, "user_id", time_us, "_f", "event_id",
                           ["engagement_score", "intent_prob", "category_affinity", "segment_wtp",
                            "event_id"], user_ttl_us, "u_", hot_rows=hot_rows, probe_counts=user_counts)
    out = materialize(out)  # one row per probe; the search by SKU reads it several times
    if sku_counts is not None:
        sku_counts = sku_counts.unionByName(out.select("sku_id"))
    out = asof.asof_latest(out, skus, "sku_id", time_us, "_f", "event_id",
                           [*sku_features.SKU_FEATURE_COLUMNS, "event_id"], sku_ttl_us, "s_",
                           hot_rows=hot_rows, probe_counts=sku_counts)
    t = F.timestamp_micros(F.col(time_us))
    tsin, tcos = fx.cyclic(fx.hour_of_day(t), 24)
    dsin, dcos = fx.cyclic(fx.day_of_week(t), 7)
    feats = [F.col(f"u_{c}").alias(c) for c in
             ["engagement_score", "intent_prob", "category_affinity", "segment_wtp"]]
    feats += [F.col(f"s_{c}").alias(c) for c in sku_features.SKU_FEATURE_COLUMNS]
    feats += [tsin.alias("time_of_day_sin"), tcos.alias("time_of_day_cos"),
              dsin.alias("day_of_week_sin"), dcos.alias("day_of_week_cos")]
    keep = [c for c in out.columns if not c.startswith(("u_", "s_"))]
    return out.select(*keep, *feats, F.col("u_event_id").isNotNull().alias("user_hit"),
                      F.col("s_event_id").isNotNull().alias("sku_hit"))


def feature_hit_rate(spark: SparkSession, data_dir: str,
                     hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Hits and misses of user-feature, SKU-feature and rules lookups."""
    req = valid_requests(spark, data_dir).withColumn("_t", F.unix_micros("request_ts"))
    rules = read_table(spark, data_dir, "sku_rules").select("sku_id").withColumn("_r", F.lit(True))
    f = features_asof(spark, data_dir, req.select("request_id", "user_id", "sku_id", "_t"), "_t",
                      hot_rows).join(rules, "sku_id", "left")
    agg = f.agg(F.count("*").alias("n"), F.count_if("user_hit").alias("user"),
                F.count_if("sku_hit").alias("sku"), F.count_if(F.col("_r").isNotNull())
                .alias("rules"))
    cells = F.array(*[F.struct(F.lit(k).alias("key_type"), F.col(k).alias("hits"))
                      for k in ["user", "sku", "rules"]])
    return (agg.select("n", F.explode(cells).alias("c"))
               .select("c.key_type", F.col("n").alias("requests"), "c.hits",
                       (F.col("n") - F.col("c.hits")).alias("misses"),
                       F.when(F.col("n") > 0, F.col("c.hits") / F.col("n")).alias("hit_rate")))


# ------------------------------------------------------------ decisions

def _price_stats_asof(spark: SparkSession, data_dir: str, probes: DataFrame, time_us: str,
                      hot_rows: int, tables: FeatureTables | None = None) -> DataFrame:
    stats = price_reports.price_stats_24h(spark, data_dir) if tables is None else tables.prices
    stats = stats.withColumn("_f", F.unix_micros("emitted_ts"))
    return asof.asof_latest(probes, stats, "sku_id", time_us, "_f", "request_id",
                            ["mean_24h", "std_24h"], STATS_TTL_US, "ps_", hot_rows=hot_rows)


def decide(spark: SparkSession, data_dir: str, requests: DataFrame,
           hot_rows: int = scan.DEFAULT_HOT_ROWS, tables: FeatureTables | None = None) -> DataFrame:
    """Decisions for valid requests (one per request_id) with all audit
    columns: raw price, clamp flags, failed check.  Features come from
    ``tables`` if given, else from the raw tables."""
    exps = read_table(spark, data_dir, "experiments")
    r = with_variant(requests, exps).withColumn("_t", F.unix_micros("request_ts"))
    r = features_asof(spark, data_dir, r, "_t", hot_rows, tables=tables)
    r = _price_stats_asof(spark, data_dir, r, "_t", hot_rows, tables)
    rules = read_table(spark, data_dir, "sku_rules").select(
        "sku_id", "cost_price", "base_price", "min_margin_pct", "max_discount_pct",
        "price_parity_floor", "price_parity_ceiling").withColumn("_has_rules", F.lit(True))
    r = r.join(rules, "sku_id", "left")
    has_rules = F.col("_has_rules").isNotNull()
    cost = F.coalesce("cost_price", F.lit(px.DEFAULT_COST))
    base = F.coalesce("base_price", F.lit(px.DEFAULT_BASE))
    # Defaults stand in for a missing rules row; a null bound of an existing one never applies.
    margin = F.when(has_rules, F.col("min_margin_pct")).otherwise(px.DEFAULT_MIN_MARGIN)
    discount = F.when(has_rules, F.col("max_discount_pct")).otherwise(px.DEFAULT_MAX_DISCOUNT)
    r = r.withColumn("_base", base)
    hit = F.col("user_hit") & F.col("sku_hit")
    raw = F.when(hit, px.linear_price(F.col("_base")))
    r = r.withColumn("raw_price", raw)
    competitor = fx.competitor_price(F.col("competitor_price_delta"), F.col("_base"))
    c = px.clamp(F.col("raw_price"), cost, F.col("_base"), margin, discount,
                 F.col("price_parity_floor"), F.col("price_parity_ceiling"), competitor)
    r = r.withColumn("_price", c["rule_price"])
    checks = {
        "margin_floor_assert": px.check_margin_floor(F.col("_price"), cost, margin),
        "monotonicity": px.check_monotonicity(),
        "convexity": px.check_convexity(),
        "fairness": px.check_fairness(F.col("_price"), F.col("ps_mean_24h")),
        "sigma_bound": px.check_sigma_bound(F.col("_price"), F.col("ps_mean_24h"),
                                            F.col("ps_std_24h")),
    }
    r = r.withColumn("failed_check", F.when(hit, px.first_failed(checks)))
    reason = (F.when(~hit, F.lit("FEATURE_FETCH_FAILED"))
               .when(F.col("failed_check").isNotNull(), F.lit("MATH_VALIDATION_FAILED")))
    r = r.withColumn("fallback_reason", reason)
    fallback = F.col("fallback_reason").isNotNull()
    # A feature miss is answered before rules are defaulted: no rules row
    # means a base price of 0.0 there.
    base_out = F.when(~hit & ~has_rules, F.lit(0.0)).otherwise(F.col("_base"))
    final = F.when(fallback, base_out).otherwise(F.col("_price"))
    return r.select(
        "request_id", "user_id", "sku_id", "experiment_id", "request_ts", "variant_id",
        F.lit(px.MODEL_VERSION).alias("model_version"), "raw_price",
        final.alias("final_price"), base_out.alias("base_price"),
        F.when(fallback, F.lit(0.0)).otherwise(fx.discount_pct(base_out, final))
        .alias("discount_pct"),
        fallback.alias("is_fallback"), "fallback_reason", "failed_check",
        F.when(fallback, F.lit(30)).otherwise(F.lit(60)).alias("ttl_sec"),
        c["margin_floor_applied"].alias("margin_floor_applied"),
        c["discount_cap_applied"].alias("discount_cap_applied"),
        c["parity_applied"].alias("parity_applied"),
        c["competitor_cap_applied"].alias("competitor_cap_applied"),
        "segment_wtp", *px.FEATURES[4:], *px.FEATURES[:3])


def price_decisions(spark: SparkSession, data_dir: str,
                    hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """One audited decision per valid price request."""
    return decide(spark, data_dir, valid_requests(spark, data_dir), hot_rows).select(
        *DECISION_COLUMNS)


def cache_served(decided: DataFrame, store_dir: str) -> str:
    """Upsert served prices into the cache per user and SKU, for 60 seconds each."""
    served = decided.filter(~F.col("is_fallback")).select(
        "user_id", "sku_id", "final_price", F.col("request_ts").alias("cached_at"),
        (F.col("request_ts") + F.expr("INTERVAL 60 SECONDS")).alias("expires_at"), "request_id")
    return sinks.merge_latest(decided.sparkSession, served, store_dir, ["user_id", "sku_id"],
                              ["cached_at", "request_id"])


PRICING_EVENT_COLUMNS = ["request_id", "user_id", "sku_id", "final_price", "base_price", "variant_id",
                         "model_version", "is_fallback", "request_ts"]


def write_decisions(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write decisions, one pricing event per decision (fallbacks included),
    the dead-letter rows of failed validations, and upsert the price cache."""
    d = decide(spark, data_dir, valid_requests(spark, data_dir)).persist()
    try:
        paths = {k: f"{out_dir}/{k}" for k in ["decisions", "pricing_events", "dlq", "cache"]}
        sinks.overwrite(d.select(*DECISION_COLUMNS), paths["decisions"])
        sinks.append(d.select(*PRICING_EVENT_COLUMNS), paths["pricing_events"])
        sinks.append(d.filter(F.col("failed_check").isNotNull())
                      .select("request_id", "user_id", "sku_id", "failed_check", "request_ts"),
                     paths["dlq"])
        cache_served(d, paths["cache"])
    finally:
        d.unpersist()
    return paths


def validated(candidates: DataFrame) -> DataFrame:
    """Add failed_check (the first of ``CHECK_ORDER``, or null) and passed to candidate prices.

    ``candidates``: sku_id, user_segment, emitted_ts, price (the candidate),
    is_fallback, final_price, cost_price, min_margin_pct, mean_24h, std_24h.

    * margin floor: against the SKU's cost and least margin;
    * monotonicity and convexity: against the mean candidates of the SKU's one
      and two active hours before; an hour's demand is its number of candidates;
    * fairness: against the mean price served that day to the other segments;
    * sigma bound: against the trailing 24 hours' served prices.

    A check without anything to compare with passes.  Hours and days are
    aggregated first, so a popular SKU has few rows in any window or join side.
    """
    c = candidates.withColumn("_hour", F.date_trunc("hour", "emitted_ts")).withColumn("_day", F.to_date("emitted_ts"))
    by_time = Window.partitionBy("sku_id").orderBy("_hour")
    hours = c.groupBy("sku_id", "_hour").agg(F.count("*").alias("_demand"), F.avg("price").alias("_mean"))
    hours = hours.select("sku_id", "_hour", "_demand", F.lag("_demand").over(by_time).alias("_demand_before"),
                         F.lag("_mean").over(by_time).alias("_before"), F.lag("_mean", 2).over(by_time).alias("_earlier"))
    own = (c.filter(~F.col("is_fallback")).groupBy("sku_id", "_day", "user_segment")
            .agg(F.sum("final_price").alias("_own"), F.count("*").alias("_n_own")))
    day = own.groupBy("sku_id", "_day").agg(F.sum("_own").alias("_all"), F.sum("_n_own").alias("_n_all"))
    c = (c.join(hours, ["sku_id", "_hour"], "left").join(day, ["sku_id", "_day"], "left")
          .join(own, ["sku_id", "_day", "user_segment"], "left"))
    n_others = F.col("_n_all") - F.coalesce("_n_own", F.lit(0))
    others = F.when(n_others > 0, (F.col("_all") - F.coalesce("_own", F.lit(0.0))) / n_others)
    price = F.col("price")
    failed = px.first_failed({
        "margin_floor_assert": px.check_margin_floor(price, F.col("cost_price"), F.col("min_margin_pct")),
        "monotonicity": px.check_rising(price, F.col("_demand"), F.col("_before"), F.col("_demand_before")),
        "convexity": px.check_bend(price, F.col("_before"), F.col("_earlier")),
        "fairness": px.check_fairness(price, others),
        "sigma_bound": px.check_sigma_bound(price, F.col("mean_24h"), F.col("std_24h")),
    })
    return c.select(*candidates.columns, failed.alias("failed_check"), failed.isNull().alias("passed"))


def validate_price(spark: SparkSession, data_dir: str,
                   hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Run the five checks of ``validated`` on each logged candidate price.

    The candidate is the model's price under the SKU's rules, whether it was
    served or a fallback took its place.  SKUs without rules have default
    costs and limits and the logged base price.
    """
    log = (read_once(spark, data_dir, "price_log", F.col("raw_price").isNotNull())
           .select("request_id", "sku_id", "user_segment", "raw_price", "final_price", "is_fallback",
                   "emitted_ts", F.col("base_price").alias("_logged_base"),
                   (F.unix_micros("emitted_ts") - 1).alias("_t")))
    rules = read_table(spark, data_dir, "sku_rules").select(
        "sku_id", "base_price", "max_discount_pct", "price_parity_floor", "price_parity_ceiling",
        F.col("cost_price").alias("_cost"), F.col("min_margin_pct").alias("_margin"))
    log = _price_stats_asof(spark, data_dir, log.join(rules, "sku_id", "left"), "_t", hot_rows)
    cost = F.coalesce("_cost", F.lit(px.DEFAULT_COST))
    margin = F.coalesce("_margin", F.lit(px.DEFAULT_MIN_MARGIN))
    rule = px.clamp(F.col("raw_price"), cost, F.coalesce("base_price", "_logged_base"), margin,
                    F.coalesce("max_discount_pct", F.lit(px.DEFAULT_MAX_DISCOUNT)),
                    F.col("price_parity_floor"), F.col("price_parity_ceiling"), F.lit(None).cast("double"))
    candidates = log.select(
        "request_id", "sku_id", "user_segment", "emitted_ts", rule["rule_price"].alias("price"),
        "final_price", "is_fallback", cost.alias("cost_price"), margin.alias("min_margin_pct"),
        F.col("ps_mean_24h").alias("mean_24h"), F.col("ps_std_24h").alias("std_24h"))
    return validated(candidates).drop("cost_price", "min_margin_pct")


VARIANT_RANGES_SQL = """
ranges AS (
  SELECT experiment_id, v.name AS name,
         sum(v.traffic_pct) OVER (PARTITION BY experiment_id ORDER BY i) - v.traffic_pct AS lo,
         sum(v.traffic_pct) OVER (PARTITION BY experiment_id ORDER BY i) AS hi
  FROM (SELECT experiment_id, unnest(variants) AS v, generate_subscripts(variants, 1) AS i
        FROM experiments
        WHERE len(variants) > 0
          AND len(list_filter(variants, lambda x: x.traffic_pct IS NULL)) = 0)),
assigned AS (
  SELECT r.*, coalesce((SELECT g.name FROM ranges g WHERE g.experiment_id = r.experiment_id
      AND (CAST(('0x' || substr(md5(r.experiment_id || ':' || r.user_id), 1, 8)) AS BIGINT) % 100)
          >= g.lo
      AND (CAST(('0x' || substr(md5(r.experiment_id || ':' || r.user_id), 1, 8)) AS BIGINT) % 100)
          < g.hi), 'control') AS variant_id
  FROM (SELECT DISTINCT * FROM price_requests WHERE length(user_id) > 0) r)
"""

ASSIGN_VARIANTS_SQL = "WITH " + VARIANT_RANGES_SQL + """
SELECT request_id, user_id, experiment_id, variant_id FROM assigned"""

VARIANT_SPLIT_SQL = "WITH " + VARIANT_RANGES_SQL + """
SELECT experiment_id, variant_id, count(DISTINCT user_id) AS users, count(*) AS requests
FROM assigned GROUP BY ALL"""

VALIDATE_EXPERIMENTS_SQL = """
SELECT experiment_id, len(variants)::INT AS n_variants,
       coalesce(list_sum(list_transform(variants, lambda x: coalesce(x.traffic_pct, 0))), 0)::BIGINT
         AS total_pct,
       len(variants) > 0 AND len(list_filter(variants, lambda x: x.traffic_pct IS NULL)) = 0 AS usable
FROM experiments"""

VALIDATE_SKU_RULES_SQL = """
SELECT r.sku_id, r.base_price > r.cost_price AS base_above_cost,
       r.sku_id IN (SELECT sku_id FROM skus) AS in_catalog, r.base_price > r.cost_price AS valid
FROM sku_rules r"""

PRICE_RULE_AUDIT_SQL = "WITH " + feeds.KEPT_COMPETITOR_SQL + """,
log AS (SELECT DISTINCT * FROM price_log),
a0 AS (
  SELECT l.request_id, l.sku_id, l.raw_price, l.final_price, l.emitted_ts, r.cost_price,
         r.base_price, r.min_margin_pct, r.max_discount_pct, r.price_parity_floor AS pf,
         r.price_parity_ceiling AS pc
  FROM log l JOIN sku_rules r ON r.sku_id = l.sku_id
  WHERE NOT l.is_fallback AND l.raw_price IS NOT NULL
    AND r.min_margin_pct IS NOT NULL AND r.max_discount_pct IS NOT NULL),
a1 AS (
  SELECT a0.*, CASE WHEN epoch_us(a0.emitted_ts) - c.f_us < 300000000
                    THEN a0.base_price * (1 - c.delta) END AS comp
  FROM a0 ASOF LEFT JOIN
    (SELECT sku_id, epoch_us(feed_ts) AS f_us, delta FROM kept_comp
     QUALIFY row_number() OVER (PARTITION BY sku_id, f_us ORDER BY msg_offset DESC) = 1) c
    ON a0.sku_id = c.sku_id AND epoch_us(a0.emitted_ts) >= c.f_us),
a2 AS (
  SELECT *, CAST(cost_price AS DECIMAL(20,6)) * (1 + CAST(min_margin_pct AS DECIMAL(20,6))) AS mf,
         base_price * (1 - max_discount_pct) AS df,
         CASE WHEN comp IS NULL THEN pc WHEN pc IS NULL THEN comp * 1.15
              ELSE least(comp * 1.15, pc) END AS cap
  FROM a1),
a3 AS (
  SELECT *, CASE WHEN cap IS NULL THEN greatest(raw_price, df, coalesce(pf, raw_price))
                 ELSE least(greatest(raw_price, df, coalesce(pf, raw_price)), cap) END AS p
  FROM a2)
SELECT request_id, sku_id, raw_price,
       CASE WHEN mf::DOUBLE > p THEN (ceil(mf * 100) / 100)::DOUBLE ELSE round(p, 2) END AS rule_price,
       final_price,
       raw_price < mf::DOUBLE AS margin_floor_applied,
       raw_price < df AS discount_cap_applied,
       coalesce(raw_price < pf, false) OR coalesce(raw_price > pc, false) AS parity_applied,
       coalesce(raw_price > comp * 1.15, false) AS competitor_cap_applied,
       abs(CASE WHEN mf::DOUBLE > p THEN (ceil(mf * 100) / 100)::DOUBLE ELSE round(p, 2) END
           - final_price) < 0.005 AS matches
FROM a3"""

CLAMPS_BY_RULE_SQL = "WITH audit AS (" + PRICE_RULE_AUDIT_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT 'margin_floor' AS rule_type, count(*) FILTER (WHERE margin_floor_applied) AS clamps FROM audit
UNION ALL SELECT 'discount_cap', count(*) FILTER (WHERE discount_cap_applied) FROM audit
UNION ALL SELECT 'parity', count(*) FILTER (WHERE parity_applied) FROM audit
UNION ALL SELECT 'competitor_delta', count(*) FILTER (WHERE competitor_cap_applied) FROM audit"""
