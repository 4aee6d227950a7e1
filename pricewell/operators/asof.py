"""As-of lookups: attach to each probe row what several feeds say at its time.

Spark has no ASOF keyword.  Probes and the rows of all feeds are unioned into
one stream per key, ordered by time with feed rows sorting before a probe at
the same instant (a value written at the probe's own instant is visible).  The
running "last non-null value" of a feed then is its as-of match; a trailing sum
is a running sum in which every value is taken back after its time.  That is
one shuffle for all feeds with no row explosion, and it goes through the
hot-key-aware scan, so a very frequent key is split into time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.operators import scan


@dataclass(frozen=True)
class Latest:
    """Adds ``{prefix}{v}`` for each column of ``values``: that of the row with the
    greatest (``time_us``, ``order``) at or before the probe, if the probe is less
    than ``max_age_us`` younger (None: of any age); null otherwise."""
    rows: DataFrame
    time_us: str
    order: str
    values: Sequence[str]
    prefix: str
    max_age_us: int | None = None


@dataclass(frozen=True)
class Trailing:
    """Adds ``out``: the sum of the long column ``value`` over the rows from
    ``length_us`` before the probe up to its time, ties included; 0 without any.
    ``rows`` None stands for the probes themselves."""
    rows: DataFrame | None
    time_us: str
    value: str
    out: str
    length_us: int


def _with_sums_taken_back(frame: DataFrame, sums: dict[str, int]) -> DataFrame:
    """``frame`` with each value of the columns ``sums`` in a row of its own, sorting before probes, and
    taken back in another one after the column's length of time."""
    t, kind = F.col("_asof_t"), F.col("_asof_kind")

    def row(at: Column, of: Column, **values: Column) -> Column:
        return F.struct(at.alias("_asof_t"), of.alias("_asof_kind"),
                        *[values.get(c, F.lit(None)).cast("long").alias(c) for c in sums])

    no_value = F.coalesce(*sums).isNull()
    rows = [F.when((kind == 1) | no_value, row(t, kind))]
    for c, length in sums.items():
        rows += [F.when(F.col(c).isNotNull(), row(at, F.lit(0), **{c: v}))
                 for at, v in ((t, F.col(c)), (t + length + 1, -F.col(c)))]
    rest = [c for c in frame.columns if c not in ("_asof_t", "_asof_kind", *sums)]
    return frame.select(*rest, F.explode(F.array_compact(F.array(*rows))).alias("_x")).select(*rest, "_x.*")


def attach(probes: DataFrame, key: str | Sequence[str], probe_time_us: str,
           feeds: Sequence[Latest | Trailing], hot_rows: int = scan.DEFAULT_HOT_ROWS,
           probe_counts: DataFrame | None = None) -> DataFrame:
    """``probes`` with the columns of all ``feeds``, whose rows have the same ``key`` columns.

    ``probe_counts`` (a cheap DataFrame with the key column) bounds per-key
    row counts for hot-key detection.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pcols = [c for c in probes.columns if c not in (*keys, probe_time_us)]
    knames = [f"_asof_k{i}" for i in range(len(keys))]
    named = [F.col(k).alias(n) for k, n in zip(keys, knames)]
    both = probes.select(*named, F.col(probe_time_us).alias("_asof_t"), F.lit(1).alias("_asof_kind"),
                         F.lit(None).cast("long").alias("_asof_ord"),
                         *[F.col(c).alias(f"_asof_p_{c}") for c in pcols],
                         *[F.when(F.col(f.value) != 0, F.col(f.value)).alias(f"_asof_v{i}")
                           for i, f in enumerate(feeds) if isinstance(f, Trailing) and f.rows is None])
    running: dict[str, tuple[str, Column]] = {}
    found: list[Column] = []
    for i, feed in enumerate(feeds):
        value, last, time = f"_asof_v{i}", f"_asof_l{i}", F.col(feed.time_us)
        if isinstance(feed, Latest):
            payload = F.struct(*[F.col(v).alias(v) for v in feed.values], time.alias("_ft"))
            rows = feed.rows.select(*named, time.alias("_asof_t"), F.lit(0).alias("_asof_kind"),
                                    F.col(feed.order).cast("long").alias("_asof_ord"), payload.alias(value))
            running[last] = ("last", F.col(value))
            fresh = F.col(last).isNotNull()
            if feed.max_age_us is not None:
                fresh &= F.col("_asof_t") - F.col(f"{last}._ft") < feed.max_age_us
            found += [F.when(fresh, F.col(f"{last}.{v}")).alias(f"{feed.prefix}{v}") for v in feed.values]
        else:
            running[last] = ("sum", F.coalesce(F.col(value), F.lit(0).cast("long")))
            found.append(F.col(last).alias(feed.out))
            if feed.rows is None:
                continue
            rows = feed.rows.select(*named, time.alias("_asof_t"), F.lit(0).alias("_asof_kind"),
                                    F.lit(None).cast("long").alias("_asof_ord"), F.col(feed.value).alias(value))
        both = both.unionByName(rows, allowMissingColumns=True)
    counts = None if probe_counts is None else probe_counts.select(*named)

    # The key comes from the column that the scan goes by: a later filter on it then reaches the sources.
    kept = {c: f"_asof_p_{c}" for c in pcols} | {probe_time_us: "_asof_t"} | dict(zip(keys, knames))
    kept = {c: kept[c] for c in probes.columns}
    sums = {f"_asof_v{i}": f.length_us for i, f in enumerate(feeds) if isinstance(f, Trailing)}

    def match(frame: DataFrame, split: scan.Split) -> DataFrame:
        if sums:
            if not split.any_hot:
                frame = frame.repartition(*knames)  # dealt first, rows that take values back needn't move
            frame = _with_sums_taken_back(frame, sums)
            if split.any_hot:
                frame = frame.withColumn(scan.BUCKET, scan.time_bucket(F.col("_asof_t") / 1000))
        frame = scan.running(frame, split, ["_asof_t", "_asof_kind", "_asof_ord"], running)
        return frame.filter(F.col("_asof_kind") == 1).select(*[F.col(at).alias(c) for c, at in kept.items()], *found)

    return scan.by_heat(both, knames, F.col("_asof_t") / 1000, match, hot_rows=hot_rows,
                        probe=counts)


def asof_latest(probes: DataFrame, feed: DataFrame, key: str | Sequence[str], probe_time_us: str,
                feed_time_us: str, feed_order: str, values: Sequence[str], max_age_us: int | None,
                prefix: str, hot_rows: int = scan.DEFAULT_HOT_ROWS,
                probe_counts: DataFrame | None = None) -> DataFrame:
    """``attach`` with one ``Latest`` feed."""
    return attach(probes, key, probe_time_us,
                  [Latest(feed, feed_time_us, feed_order, values, prefix, max_age_us)],
                  hot_rows=hot_rows, probe_counts=probe_counts)
