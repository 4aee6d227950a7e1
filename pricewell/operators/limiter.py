"""Per-user rate limit with anchored windows, in landing order.

A user's first event opens a window; the first event landing more than
``window_us`` after the current window's start opens the next one; within a
window only the first ``limit`` events pass.  Which window an event falls in
does not depend on the limit, only on this chain of window starts.

The chain is sequential, but it restarts at every gap longer than the
window: the event after such a gap always opens a window.  So events are cut
into *bursts* at those gaps (a parallel, hot-key-aware scan), and a burst
with at most ``limit`` events passes whole without any sequential work.
Other bursts are walked, each in a grouped pandas step with a binary search
per window.

A window with more than ``limit`` events touches two intervals of fixed time of
its own length, and has more than half the limit in one of them.  Users without
such an interval, nearly all of them, pass without any ordering.

A user who never pauses makes one burst of any length.  Bursts above
``hot_rows`` events are therefore cut into pieces of time that are walked in
parallel.  Where the chain enters a piece is known only after the piece
before it, so each piece first says, for every event at which the chain could
enter, where it would enter the next piece.  These jumps are followed in
doubling steps: after k steps the first 2^k entries of a burst are known.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.operators import scan
from pricewell.session import materialize

WINDOW_US = 60_000_000
LIMIT = 600
PIECE_WINDOWS = 10  # length of a piece of a long burst, in windows


def with_bursts(df: DataFrame, user: str, time_col: str, tiebreak: str, window_us: int,
                hot_rows: int, probe: DataFrame | None) -> DataFrame:
    """Events with their time ``_t_us``, their burst's number ``_burst``, its events ``_n`` and its
    first and last time, written once as several branches read them."""
    order = ["_t_us", tiebreak]
    sizes = {"_n": F.count(F.lit(1)), "_first": F.min("_t_us"), "_last": F.max("_t_us")}

    def bursts(frame: DataFrame, split: scan.Split) -> DataFrame:
        frame = scan.previous_value(frame, split, order, "_t_us", "_prev_us")
        opens = F.col("_prev_us").isNull() | (F.col("_t_us") - F.col("_prev_us") > window_us)
        frame = scan.running(frame, split, order, {"_burst": ("sum", opens.cast("int"))})
        if split.any_hot:  # a burst may be larger than one task should sort
            found = frame.groupBy(user, "_burst").agg(*[c.alias(n) for n, c in sizes.items()])
            return frame.join(found, [user, "_burst"])
        per_burst = Window.partitionBy(user, "_burst")
        return frame.select("*", *[c.over(per_burst).alias(n) for n, c in sizes.items()])

    ev = df.withColumn("_t_us", F.unix_micros(F.col(time_col)))
    ev = scan.by_heat(ev, [user], F.col("_t_us") / 1000, bursts, hot_rows=hot_rows, probe=probe)
    return materialize(ev.drop("_prev_us", scan.BUCKET))


def _assign(t: np.ndarray, first: int, end: int, window_us: int) -> tuple[np.ndarray, int]:
    """Window starts of the sorted times ``t`` when a window opens at position ``first`` and none
    opens at or after time ``end``; also the position where the next window would open."""
    start = np.zeros(len(t), dtype=np.int64)
    i = first
    while i < len(t) and t[i] < end:
        j = int(np.searchsorted(t, t[i] + window_us, side="right"))
        start[i:j] = t[i]
        i = j
    return start, i


def _window_starts(events: DataFrame, user: str, tiebreak: str, window_us: int, hot_rows: int) -> DataFrame:
    """(tiebreak, window_start_us) of every event of ``events``, which holds whole bursts."""
    def whole(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_t_us", kind="mergesort")
        start, _ = _assign(pdf["_t_us"].to_numpy(), 0, np.iinfo(np.int64).max, window_us)
        return pd.DataFrame({tiebreak: pdf[tiebreak].to_numpy(), "window_start_us": start})

    events = events.select(user, "_burst", tiebreak, "_t_us", "_n", "_first", "_last")
    schema = f"{tiebreak} long, window_start_us long"
    short = events.filter(F.col("_n") <= hot_rows).groupBy(user, "_burst").applyInPandas(whole, schema)
    longest = events.filter(F.col("_n") > hot_rows).agg(F.max(F.col("_last") - F.col("_first"))).first()[0]
    if longest is None:
        return short
    long = events.filter(F.col("_n") > hot_rows)
    return short.unionByName(_long_bursts(long, user, tiebreak, window_us, longest))


def _long_bursts(events: DataFrame, user: str, tiebreak: str, window_us: int, longest_us: int) -> DataFrame:
    """``_window_starts`` for bursts walked in pieces.

    No gap in a burst exceeds a window.  So the chain enters every piece within two windows of the
    piece's begin, or not at all if it is the last; a piece also sees that much of the next one.
    """
    width = PIECE_WINDOWS * window_us
    margin = 2 * window_us
    piece = F.floor((F.col("_t_us") - F.col("_first")) / width)
    into = (F.col("_t_us") - F.col("_first")) % width
    seen_by = F.when((piece > 0) & (into < margin), F.array(piece, piece - 1)).otherwise(F.array(piece))
    pieces = (events.withColumn("_piece", F.explode(seen_by))
                    .withColumn("_end", F.col("_first") + (F.col("_piece") + 1) * width))
    keys = [user, "_burst", "_piece"]

    def jumps(pdf: pd.DataFrame) -> pd.DataFrame:
        t, end = np.sort(pdf["_t_us"].to_numpy()), int(pdf["_end"].iloc[0])
        after = np.searchsorted(t, t + window_us, side="right")
        leaves = np.arange(len(t) + 1)  # where the chain through each event first passes the end
        for i in range(int(np.searchsorted(t, end)) - 1, -1, -1):
            leaves[i] = leaves[after[i]]
        entries = np.unique(t[t < end - width + margin])
        to = leaves[np.searchsorted(t, entries)]
        found = to < len(t)
        return pd.DataFrame({user: pdf[user].iloc[0], "_burst": pdf["_burst"].iloc[0],
                             "_piece": pdf["_piece"].iloc[0], "_at": entries[found], "_to": t[to[found]]})

    times = pieces.select(*keys, "_end", "_t_us").distinct()
    jump = materialize(times.groupBy(*keys).applyInPandas(
        jumps, f"{user} string, _burst long, _piece long, _at long, _to long"))
    entered = events.select(user, "_burst", F.lit(0).cast("long").alias("_piece"),
                            F.col("_first").alias("_at")).distinct()
    step = 1
    for _ in range(math.ceil(math.log2(longest_us // width + 1))):
        on = [user, "_burst", "_piece", "_at"]
        further = entered.join(jump, on).select(user, "_burst", (F.col("_piece") + step).alias("_piece"),
                                                F.col("_to").alias("_at"))
        entered = materialize(entered.unionByName(further))
        onward = jump.select(user, "_burst", (F.col("_piece") - step).alias("_piece"),
                             F.col("_at").alias("_to"), F.col("_to").alias("_next"))
        jump = materialize(jump.join(onward, [user, "_burst", "_piece", "_to"])
                               .select(*on, F.col("_next").alias("_to")))
        step *= 2

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_t_us", kind="mergesort")
        t, end = pdf["_t_us"].to_numpy(), int(pdf["_end"].iloc[0])
        first = int(np.searchsorted(t, int(pdf["_at"].iloc[0])))
        start, last = _assign(t, first, end, window_us)
        return pd.DataFrame({tiebreak: pdf[tiebreak].to_numpy()[first:last],
                             "window_start_us": start[first:last]})

    return (pieces.join(entered, keys).groupBy(*keys)
                  .applyInPandas(walk, f"{tiebreak} long, window_start_us long"))


def busy_users(df: DataFrame, user: str = "user_id", time_col: str = "ingest_ts", window_us: int = WINDOW_US,
               limit: int = LIMIT) -> DataFrame:
    """The only users of ``df`` who may exceed the limit, written once."""
    interval = F.floor(F.unix_micros(time_col) / window_us)
    return materialize(df.groupBy(user, interval.alias("_interval")).count()
                         .filter(2 * F.col("count") > limit).select(user).distinct())


def over_limit(df: DataFrame, user: str = "user_id", time_col: str = "ingest_ts", tiebreak: str = "event_id",
               window_us: int = WINDOW_US, limit: int = LIMIT, hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """``tiebreak`` of the events of ``df`` that the limiter rejects, written once; ``df`` is as in
    ``anchored_limit``, best with the events of ``busy_users`` only."""
    asked = materialize(df.select(user, time_col, tiebreak).dropDuplicates([tiebreak]))
    ev = with_bursts(asked, user, time_col, tiebreak, window_us, hot_rows, None)
    heavy = ev.filter(F.col("_n") > limit)
    in_window = Window.partitionBy(user, "window_start_us").orderBy("_t_us", tiebreak)
    return materialize(heavy.join(_window_starts(heavy, user, tiebreak, window_us, hot_rows), tiebreak)
                            .withColumn("_place", F.row_number().over(in_window))
                            .filter(F.col("_place") > limit).select(tiebreak))


def anchored_limit(df: DataFrame, user: str = "user_id", time_col: str = "ingest_ts",
                   tiebreak: str = "event_id", window_us: int = WINDOW_US, limit: int = LIMIT,
                   hot_rows: int = scan.DEFAULT_HOT_ROWS,
                   probe: DataFrame | None = None) -> DataFrame:
    """Add ``rate_ok``: whether each event passes the anchored per-user limit.

    Of rows with equal ``tiebreak`` (an event id), which must be copies, one is
    kept.  ``probe`` is a cheaper DataFrame with the columns ``user`` and
    ``time_col`` and at least the rows of ``df``.
    """
    busy = busy_users(df if probe is None else probe, user, time_col, window_us, limit)
    once = df.repartition(tiebreak).dropDuplicates([tiebreak])  # dealt first, each row is sorted once only
    if busy.isEmpty():
        return once.withColumn("rate_ok", F.lit(True))
    # Only ids and times of busy users are walked; what exceeds the limit is then marked by its id.
    over = over_limit(df.join(busy, user, "left_semi"), user, time_col, tiebreak, window_us, limit, hot_rows)
    return (once.join(over.withColumn("rate_ok", F.lit(False)), tiebreak, "left")
                .withColumn("rate_ok", F.coalesce("rate_ok", F.lit(True))))


def anchored_windows(df: DataFrame, user: str = "user_id", time_col: str = "ingest_ts",
                     tiebreak: str = "event_id", window_us: int = WINDOW_US, limit: int = LIMIT,
                     hot_rows: int = scan.DEFAULT_HOT_ROWS,
                     probe: DataFrame | None = None) -> DataFrame:
    """Every window the limiter opens: the user, ``window_start``, and how many events were
    ``offered``, ``accepted`` and ``rejected`` in it.  ``df`` is as in ``anchored_limit``."""
    ev = with_bursts(df.select(user, time_col, tiebreak), user, time_col, tiebreak, window_us, hot_rows,
                     probe)
    # Most bursts are short: their times fit a row, so the chain is folded over them without Python.
    times = F.col("times")
    chain = F.aggregate(times, F.slice(times, 1, 1), lambda starts, t: F.when(
        t > F.element_at(starts, -1) + window_us, F.concat(starts, F.array(t))).otherwise(starts))
    light = (ev.filter(F.col("_n") <= limit).groupBy(user, "_burst")
               .agg(F.array_sort(F.collect_list("_t_us")).alias("times"))
               .select(user, "times", F.explode(chain).alias("window_start_us"))
               .select(user, "window_start_us", F.size(F.filter(times, lambda t: t.between(
                   F.col("window_start_us"), F.col("window_start_us") + window_us))).alias("events")))
    heavy = ev.filter(F.col("_n") > limit)
    starts = _window_starts(heavy, user, tiebreak, window_us, hot_rows)
    placed = light.unionByName(heavy.join(starts, tiebreak).select(user, "window_start_us",
                                                                   F.lit(1).alias("events")))
    return (placed.groupBy(user, F.timestamp_micros("window_start_us").alias("window_start"))
                  .agg(F.sum("events").alias("offered"))
                  .select(user, "window_start", "offered",
                          F.least("offered", F.lit(limit)).cast("long").alias("accepted"),
                          F.greatest(F.col("offered") - limit, F.lit(0)).cast("long").alias("rejected")))
