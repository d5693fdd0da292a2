"""Joins between a dataset's grid and its dependencies.

* exact instant: an equi join on ``timestamp``;
* trailing lookback ``[T - L, T]``: every dependency row is sent to the grid
  instants whose window holds it (:func:`window_targets`), or met by the
  windows when the grid is not a plain arithmetic sequence;
* alignment of several dependencies: each is reduced to one row per ``T``
  before the joins, so no cross product between dependencies is formed;
* gaps: grid instants whose window holds no dependency row (an anti join).

A time-range join between two arbitrary instant sets is bucketed on a width of
at least the range, so it plans as an equi join plus a bounds filter instead
of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import timefns as tf
from tidemark.session import bounded_broadcast
from tidemark.operators.running import running
from tidemark.operators.windows import window_targets

__all__ = ["window_targets", "dependency_join", "lookback_pairs", "collect_window", "window_gaps",
           "range_semi_join", "range_pairs", "asof_instants"]


def dependency_join(grid: DataFrame, dep: DataFrame) -> DataFrame:
    """Dependency rows at exactly each grid instant (inner equi join); repeated rows stay.

    The grid is sized by its calendar, so it is broadcast once its row count
    is checked, and the dependency rows are never shuffled by instant.
    """
    return dep.join(bounded_broadcast(grid.select("timestamp")), "timestamp", "inner")


def lookback_pairs(grid: DataFrame | None, dep: DataFrame, anchor, step_seconds: int, offset_seconds: int,
                   end) -> DataFrame:
    """``(T, dependency row)`` for every dependency row in the window ``[T - offset, T]`` of each ``T``.

    The dependency keeps its own instant as ``dep_timestamp``.  ``anchor``,
    ``step_seconds`` and ``end`` describe the arithmetic sequence that holds
    the grid.  Without ``grid`` the whole sequence counts and each row is sent
    to its windows.  With it (a calendar that skips instants), each of its
    windows is sent to the one or two stretches of time that it touches, so
    rows are never copied for windows that the calendar leaves out.
    """
    rows = dep.withColumnRenamed("timestamp", "dep_timestamp")
    if grid is None:
        return window_targets(rows, "dep_timestamp", anchor, step_seconds, offset_seconds, end)
    width = max(offset_seconds, step_seconds) * tf.MICROS_PER_SECOND
    since = tf.add_seconds("timestamp", -offset_seconds)
    touched = F.array_distinct(F.array(_bucket(since, width), _bucket(F.col("timestamp"), width)))
    windows = grid.select("timestamp").distinct().withColumn("_bucket", F.explode(touched))
    pairs = rows.withColumn("_bucket", _bucket(F.col("dep_timestamp"), width)).join(bounded_broadcast(windows), "_bucket")
    return pairs.where(F.col("dep_timestamp").between(since, F.col("timestamp"))).drop("_bucket")


def collect_window(pairs: DataFrame, fields: list[str], order: list[str], alias: str,
                   split_by: list[str] | None = None) -> DataFrame:
    """One row per ``T`` with ``alias``: the window's rows as structs of ``fields`` ordered by ``order``.

    The array holds one cross-section per instant of the lookback, so its
    size is bounded by the window length times the width of a cross-section.
    ``split_by`` columns (such as the ticker) give one row per ``T`` and key
    instead, so a wide cross-section is never gathered into one array.
    """
    keyed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(f) for f in fields])
    ordered = F.array_sort(F.collect_list(keyed))
    return pairs.groupBy("timestamp", *(split_by or [])).agg(
        F.transform(ordered, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(alias))


def window_gaps(grid: DataFrame, dep: DataFrame, anchor, step_seconds: int, offset_seconds: int,
                end) -> DataFrame:
    """Grid instants whose window ``[T - offset, T]`` holds no dependency row."""
    covered = window_targets(dep.select(F.col("timestamp").alias("_ts")).distinct(), "_ts",
                             anchor, step_seconds, offset_seconds, end).select("timestamp")
    return grid.select("timestamp").join(covered, "timestamp", "left_anti")


def asof_instants(grid: DataFrame, stored: DataFrame) -> DataFrame:
    """``timestamp, dep_timestamp``: for each grid instant the latest stored instant at or before it, however old.

    Grid instants before the first stored one are left out.  Only distinct instants are sorted, never rows.
    """
    marks = stored.select("timestamp", F.col("timestamp").alias("_at"), F.lit(False).alias("_grid")).distinct().unionByName(
        grid.select("timestamp", F.lit(None).cast("timestamp_ntz").alias("_at"), F.lit(True).alias("_grid")))
    carried = running(marks, [], "timestamp", {"dep_timestamp": "_at"}, F.max)
    return carried.where(F.col("_grid") & F.col("dep_timestamp").isNotNull()).select("timestamp", "dep_timestamp")


def _bucket(ts: Column, width_micros: int) -> Column:
    return F.floor(tf.epoch_micros(ts) / F.lit(width_micros)).cast("bigint")


def range_pairs(left: DataFrame, left_ts: str, right: DataFrame, right_ts: str, offset_seconds: int) -> DataFrame:
    """Pairs with ``left_ts - offset <= right_ts <= left_ts``, planned as a bucketed equi join.

    Buckets are ``max(offset, 1 s)`` wide.  A right row covers the instants
    ``[right_ts, right_ts + offset]``, which touch at most two buckets, so it
    is copied at most twice; the left side is not copied.
    """
    width = max(offset_seconds, 1) * tf.MICROS_PER_SECOND
    r = right.withColumn("_b0", _bucket(F.col(right_ts), width)).withColumn(
        "_b1", _bucket(tf.add_seconds(right_ts, offset_seconds), width))
    r = r.withColumn("_bucket", F.explode(F.array_distinct(F.array("_b0", "_b1")))).drop("_b0", "_b1")
    lft = left.withColumn("_bucket", _bucket(F.col(left_ts), width))
    lo = tf.add_seconds(left_ts, -offset_seconds)
    return lft.join(r, "_bucket").where(F.col(right_ts).between(lo, F.col(left_ts))).drop("_bucket")


def range_semi_join(left: DataFrame, left_ts: str, right: DataFrame, right_ts: str, offset_seconds: int,
                    anti: bool = False) -> DataFrame:
    """Left rows with (or, with ``anti``, without) a right instant in ``[left_ts - offset, left_ts]``.

    Both sides are first reduced to distinct instants, so repeated rows do not
    multiply the join.
    """
    lk = left.select(F.col(left_ts).alias("_l")).distinct()
    rk = right.select(F.col(right_ts).alias("_r")).distinct()
    hit = range_pairs(lk, "_l", rk, "_r", offset_seconds).select("_l").distinct()
    how = "left_anti" if anti else "left_semi"
    return left.join(hit, F.col(left_ts) == F.col("_l"), how)
