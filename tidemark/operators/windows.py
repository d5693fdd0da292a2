"""Trailing lookback windows onto a grid of instants.

A dataset with a lookback ``L`` sees, at each grid instant ``T``, the input
rows with ``T - L <= ts <= T``.  Instead of a range join (which Spark can only
plan as a nested loop) or a window function partitioned by a key (which puts a
hot key in one task), every input row is sent to the grid instants whose
window holds it.  On a grid of step ``s`` that is at most ``L / s + 1``
instants per row, so the expansion is bounded by the definition, not by the
data.  The result is keyed by ``(T, key)`` and aggregated with map-side
partial aggregation, so no key and no instant ends up in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import timefns as tf


def window_targets(df: DataFrame, ts_col: str, anchor, step_seconds: int, offset_seconds: int,
                   end, out_col: str = "timestamp") -> DataFrame:
    """Add ``out_col``: one row per grid instant ``T`` whose window ``[T - offset, T]`` holds ``ts_col``.

    The grid is ``anchor + k * step`` for ``k >= 0`` up to ``end``.  A row
    whose instant is not on the grid still lands in every window that covers
    it.  Rows that fall in no window are dropped.
    """
    anchor, end = tf.to_datetime(anchor), tf.to_datetime(end)
    if end < anchor:
        return df.withColumn(out_col, F.lit(None).cast("timestamp_ntz")).where(F.lit(False))
    step = step_seconds * tf.MICROS_PER_SECOND
    offset = offset_seconds * tf.MICROS_PER_SECOND
    base = tf.epoch_micros(tf.ts_lit(anchor))
    last_k = int((end - anchor).total_seconds() * tf.MICROS_PER_SECOND) // step
    diff = tf.epoch_micros(ts_col) - base
    # T >= ts: the first grid index at or after the instant.
    k_lo = F.greatest(-F.floor(-diff / F.lit(step)), F.lit(0)).cast("bigint")
    # T - offset <= ts: the last grid index whose window still reaches back to it.
    k_hi = F.least(F.floor((diff + F.lit(offset)) / F.lit(step)), F.lit(last_k)).cast("bigint")
    ks = F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi)).otherwise(F.array().cast("array<bigint>"))
    return (df.withColumn("_k", F.explode(ks))
            .withColumn(out_col, tf.from_epoch_micros(base + F.col("_k") * F.lit(step)))
            .drop("_k"))


def exact_mean_2dp(value: Column | str) -> tuple[list[Column], Column]:
    """Aggregates and final expression of a mean rounded half up to 2 decimals.

    The mean is taken in decimal arithmetic over the values' shortest decimal
    text, so a tie such as ``x.xx5`` rounds up instead of falling whichever way
    the binary double happens to lie.  Any NaN in the group makes the mean NaN.
    Returns the partial aggregates (to put in ``agg``) and the expression that
    finishes them.
    """
    v = tf.col_of(value)
    aggs = [
        F.avg(F.when(~F.isnan(v), v.cast("decimal(24,8)"))).alias("_mean"),
        F.max(F.isnan(v).cast("int")).alias("_any_nan"),
    ]
    final = (F.when(F.col("_any_nan") == 1, F.lit(float("nan")))
             .otherwise(F.round(F.col("_mean"), 2).cast("double")))
    return aggs, final


def trailing_mean(df: DataFrame, key: str, value: str, anchor: dt.datetime, step_seconds: int,
                  offset_seconds: int, end: dt.datetime, with_points: bool = False) -> DataFrame:
    """Mean of ``value`` per grid instant and ``key`` over the window ``[T - offset, T]``.

    ``df`` has ``timestamp``, ``key`` and ``value`` with one row per
    ``(timestamp, key)``.  A window with fewer points than its length is fine;
    one with none gives no row.
    """
    aggs, final = exact_mean_2dp(value)
    targets = window_targets(df.select(F.col("timestamp").alias("_ts"), key, value), "_ts",
                             anchor, step_seconds, offset_seconds, end)
    points = [F.count(F.lit(1)).alias("points")] if with_points else []
    out = targets.groupBy("timestamp", key).agg(*points, *aggs)
    cols = ["timestamp", key] + (["points"] if with_points else [])
    return out.select(*cols, final.alias("average"))
