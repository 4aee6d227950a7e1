"""Ordered per-key scans that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task.  Keys with more than ``hot_rows`` rows are found first with one
aggregate (its result has at most ``rows / hot_rows`` entries, a proven
bound).  Rows of those keys are cut into time buckets of ``bucket_ms``; the
scan runs per (key, bucket) in parallel and the value carried in from
earlier buckets comes from a per-bucket summary (one row per non-empty
bucket, bounded by the key's time span, not by its row count).  All other
keys stay in one bucket, COLD, and behave like the plain window.  When no key is hot
the plan is the plain window with no summary and no extra join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.session import materialize

BUCKET = "_bkt"
COLD = -(1 << 62)  # below the bucket of every time, those before 1970 included
DEFAULT_HOT_ROWS = 200_000
DEFAULT_BUCKET_MS = 3_600_000
# Up to this many hot values of a single-column key are inlined into the plan
# as a set-membership test; otherwise the hot-key list is joined (AQE
# broadcasts it only if it measures small).
MAX_INLINE_HOT_KEYS = 1_000


@dataclass(frozen=True)
class Split:
    """Outcome of hot-key detection: whether any key is bucketed, and which ones
    if that can be told from the key alone."""
    keys: tuple[str, ...]
    any_hot: bool
    is_hot: Column | None = None


def time_bucket(time_ms: Column, bucket_ms: int = DEFAULT_BUCKET_MS) -> Column:
    """The bucket of a hot key's row."""
    return F.floor(time_ms / bucket_ms).cast("long")


def add_buckets(df: DataFrame, keys: Sequence[str], time_ms: Column | str,
                hot_rows: int = DEFAULT_HOT_ROWS, bucket_ms: int = DEFAULT_BUCKET_MS,
                probe: DataFrame | None = None) -> tuple[DataFrame, Split]:
    """Add ``_bkt``: a time bucket for hot keys, COLD for all others.

    ``probe`` is a cheaper DataFrame with the same key columns whose per-key
    row counts bound those of ``df`` (for example the raw table before
    filters and de-duplication, reading only the key columns).  Bucketing a
    key that is not hot is still exact, so a bound suffices.
    """
    keys = tuple(keys)
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    src = df if probe is None else probe
    counts = src.groupBy(*keys).count().filter(F.col("count") > hot_rows).select(*keys)
    found = _hot_keys(src, keys, hot_rows, counts)
    if not found:
        return df.withColumn(BUCKET, F.lit(COLD)), Split(keys, False)
    bucket = time_bucket(t, bucket_ms)
    if len(keys) == 1 and len(found) <= MAX_INLINE_HOT_KEYS:
        # A set-membership test on the one key column (hashed for many values).
        values = [row[keys[0]] for row in found if row[keys[0]] is not None]
        is_hot = F.col(keys[0]).isNotNull() & F.col(keys[0]).isin(values) if values else F.lit(False)
        if len(values) < len(found):
            is_hot = is_hot | F.col(keys[0]).isNull()
        return (df.withColumn(BUCKET, F.when(is_hot, bucket).otherwise(F.lit(COLD))),
                Split(keys, True, is_hot))
    hot = counts.withColumn("_hot", F.lit(True))
    out = (df.join(hot, list(keys), "left")
             .withColumn(BUCKET, F.when(F.col("_hot"), bucket).otherwise(F.lit(COLD)))
             .drop("_hot"))
    return out, Split(keys, True)


_FOUND: dict = {}


def _hot_keys(src: DataFrame, keys: tuple, hot_rows: int, counts: DataFrame) -> list:
    """Collect at most MAX_INLINE_HOT_KEYS + 1 hot keys.  Results are reused
    for an identical probe plan within the session (a stale list costs speed
    only: bucketing is exact for any key)."""
    memo = (src.sparkSession.sparkContext.applicationId, src.semanticHash(), keys, hot_rows)
    if memo not in _FOUND:
        if len(_FOUND) > 256:
            _FOUND.clear()
        _FOUND[memo] = counts.limit(MAX_INLINE_HOT_KEYS + 1).collect()
    return _FOUND[memo]


def by_heat(df: DataFrame, keys: Sequence[str], time_ms: Column | str,
            pipeline: Callable[[DataFrame, Split], DataFrame],
            hot_rows: int = DEFAULT_HOT_ROWS, bucket_ms: int = DEFAULT_BUCKET_MS,
            probe: DataFrame | None = None) -> DataFrame:
    """Run a per-key ``pipeline(frame, split)`` separately on cold and hot keys.

    Rows of cold keys get bucket COLD and a split without hot keys, so their
    pipeline is made of plain windows; rows of hot keys get time buckets and
    the bucketed scans.  Every step of ``pipeline`` must work per key of
    ``keys`` (or of a finer key starting with them), so the two parts never
    need each other's rows.  Only hot rows pay for the bucketed path and its
    materialized steps.
    """
    marked, split = add_buckets(df, keys, time_ms, hot_rows=hot_rows, bucket_ms=bucket_ms,
                                probe=probe)
    if not split.any_hot:
        return pipeline(marked, split)
    # A condition on the key alone reaches the source of ``df`` through steps ordered or joined by
    # that key, so each part computes its own rows only.
    is_hot = F.col(BUCKET) != COLD if split.is_hot is None else split.is_hot
    cold = pipeline(marked.filter(~is_hot).withColumn(BUCKET, F.lit(COLD)), Split(split.keys, False))
    hot = pipeline(materialize(marked.filter(is_hot)), split)
    return cold.unionByName(hot)


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def previous_value(df: DataFrame, split: Split, order: Sequence[str | Column],
                   value: str, out: str) -> DataFrame:
    """``out`` = ``value`` of the previous row of the same key in ``order``.

    ``value`` must be non-decreasing in ``order`` (a time or a running max),
    so a bucket's last row holds its largest value.
    """
    keys = list(split.keys)
    if not split.any_hot:
        w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
        return df.withColumn(out, F.lag(value).over(w))
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(*_order_cols(order))
    local = df.withColumn("_lag", F.lag(value).over(w))
    summary = local.groupBy(*part).agg(F.max(value).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = summary.select(*part, F.lag("_last").over(ws).alias("_carry"))
    return materialize(local.join(carry, part, "left")
                            .withColumn(out, F.coalesce("_lag", "_carry"))
                            .drop("_lag", "_carry"))


def running(df: DataFrame, split: Split, order: Sequence[str | Column],
            specs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Running aggregates per key in ``order``, current row included.

    ``specs`` maps an output name to (kind, expression); kind is ``sum``,
    ``max`` or ``last`` (the last non-null value so far).
    """
    keys = list(split.keys)
    ordc = _order_cols(order)
    if not split.any_hot:
        w = Window.partitionBy(*keys).orderBy(*ordc).rowsBetween(Window.unboundedPreceding, 0)
        cols = []
        for name, (kind, expr) in specs.items():
            agg = {"sum": F.sum, "max": F.max}.get(kind)
            if agg is not None:
                cols.append(agg(expr).over(w).alias(name))
            elif kind == "last":
                cols.append(F.last(expr, ignorenulls=True).over(w).alias(name))
            else:
                raise ValueError(f"unknown running aggregate kind: {kind}")
        return df.select("*", *cols)

    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(*ordc).rowsBetween(Window.unboundedPreceding, 0)
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    local_cols, summary_aggs, carry_cols = [], [], []
    for name, (kind, expr) in specs.items():
        loc = f"_l_{name}"
        if kind == "sum":
            local_cols.append(F.sum(expr).over(w).alias(loc))
            summary_aggs.append(F.sum(expr).alias(f"_t_{name}"))
            carry_cols.append(F.sum(f"_t_{name}").over(ws).alias(f"_c_{name}"))
        elif kind == "max":
            local_cols.append(F.max(expr).over(w).alias(loc))
            summary_aggs.append(F.max(expr).alias(f"_t_{name}"))
            carry_cols.append(F.max(f"_t_{name}").over(ws).alias(f"_c_{name}"))
        elif kind == "last":
            local_cols.append(F.last(expr, ignorenulls=True).over(w).alias(loc))
            summary_aggs.append(
                F.max_by(expr, F.when(expr.isNotNull(), F.struct(*ordc))).alias(f"_t_{name}"))
            carry_cols.append(F.last(f"_t_{name}", ignorenulls=True).over(ws).alias(f"_c_{name}"))
        else:
            raise ValueError(f"unknown running aggregate kind: {kind}")

    local = df.select("*", *local_cols)
    # Summaries come from the window's output, which is already partitioned
    # by (key, bucket): the aggregate adds no exchange of the large side.
    carry = local.groupBy(*part).agg(*summary_aggs).select(*part, *carry_cols)
    joined = local.join(carry, part, "left")
    finals = []
    for name, (kind, _) in specs.items():
        loc, car = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            finals.append((loc + F.coalesce(car, F.lit(0))).alias(name))
        elif kind == "max":
            finals.append(F.greatest(loc, car).alias(name))
        else:
            finals.append(F.coalesce(loc, car).alias(name))
    keep = [c for c in joined.columns if not c.startswith(("_l_", "_c_"))]
    # The result references its input twice (window and summary); chained
    # scans would multiply the plan, so the hot path checkpoints each step.
    return materialize(joined.select(*keep, *finals))
