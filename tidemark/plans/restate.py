"""Rebuild stored rows that were written before their inputs were complete or corrected.

Every stored row carries the time it was written.  An instant is outdated once something that it is built
from arrived or was written later than one of its rows.  Only such instants are built again.  The new rows
are checked before any old one goes, and carry the time of this run, so a rerun finds nothing outdated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timefns as tf
from tidemark.operators.windows import exact_mean_2dp, window_targets
from tidemark.plans.backfill import finished_rows, grid_for
from tidemark.plans.builders import BUILDERS, Builder, BuildRequest, Definition, Sources
from tidemark.session import bounded_broadcast, fresh_path, work_dir
from tidemark.sources.dataset_store import DatasetStore


def rebuild_outdated(spark: SparkSession, store: DatasetStore, d: Definition, renewed: DataFrame, sources: Sources, start, end,
                     deps: dict[str, tuple[DataFrame, int]] | None = None, builder: Builder | None = None,
                     created_at: dt.datetime | None = None, report_path: str | None = None) -> DataFrame:
    """Replace the rows of outdated grid instants of ``[start, end]`` and return the new ones.

    ``renewed`` has ``timestamp`` and ``renewed_at``: when the newest input of an instant came.  ``deps`` gives
    dependencies' rows and lookbacks by name.  ``report_path`` gets each replaced instant with the number of rows
    removed there.  Instants without stored rows are none of this job's business: a backfill builds them.
    """
    work_dir(spark)
    lo = max(tf.to_datetime(start), d.start_date)
    grid, anchor, step = grid_for(spark, d, lo, end, sources)
    stored = (store.read(d.name, d.version, list(d.fields), lo, end, d.daily)
              .groupBy("timestamp").agg(F.min("created_at").alias("written_at"), F.count(F.lit(1)).alias("rows_removed")))
    outdated = (stored.join(bounded_broadcast(grid), "timestamp", "left_semi").join(renewed, "timestamp")
                .where("renewed_at > written_at").select("timestamp", "rows_removed").checkpoint())
    req = BuildRequest(d, outdated.select("timestamp"), anchor, step, lo, tf.to_datetime(end), sources=sources)
    for name, (rows, offset) in (deps or {}).items():
        req.deps[name], req.offsets[name] = rows, offset
    new = finished_rows((builder or BUILDERS[d.builder])(req), d, created_at)
    if not outdated.isEmpty():
        if report_path:
            outdated.write.mode("append").parquet(report_path)
        store.replace(d.name, d.version, list(d.fields), outdated, new, fresh_path(spark, "replace"), d.daily)
    return new


def restate_late_days(spark: SparkSession, store: DatasetStore, d: Definition, sources: Sources, start, end,
                      created_at: dt.datetime | None = None, report_path: str | None = None) -> DataFrame:
    """Rebuild the stored days of a bar dataset for which a priced print arrived after one of their rows was written."""
    day = sources.ticks.where(F.col("price").isNotNull() & (F.col("ts") >= tf.ts_lit(max(tf.to_datetime(start), d.start_date)))
                              & (F.col("ts") < tf.ts_lit(tf.to_datetime(end) + dt.timedelta(days=1))))
    arrived = day.groupBy(tf.day_start("ts").alias("timestamp")).agg(F.max("received_at").alias("renewed_at"))
    return rebuild_outdated(spark, store, d, arrived, sources, start, end, created_at=created_at, report_path=report_path)


def finite(column: str):
    return F.abs(column) < float("inf")  # false for NaN, null for null


def newest(rows: DataFrame, value: str) -> DataFrame:
    """One usable value for each instant and ticker: the one written last."""
    pick = F.max_by(value, F.struct("created_at", "row_idx", value)).alias(value)
    return rows.where(finite(value)).groupBy("timestamp", "ticker").agg(pick)


def newest_closes(req: BuildRequest) -> DataFrame:
    """Each ticker's close from its newest bar at exactly the instant."""
    (bars,) = req.deps.values()
    return newest(bars.join(bounded_broadcast(req.instants), "timestamp", "left_semi"), "close")


def average_of_last_closes(req: BuildRequest) -> DataFrame:
    """Each ticker's mean close over the lookback, one close an instant: the last in the order of its rows."""
    ((name, closes),) = req.deps.items()
    once = closes.where(finite("close")).groupBy("timestamp", "ticker").agg(F.max_by("close", "row_idx").alias("close"))
    aggregates, mean = exact_mean_2dp("close")
    seen = window_targets(once.withColumnRenamed("timestamp", "_at"), "_at", req.anchor, req.step_seconds, req.offsets[name], req.end)
    return (seen.join(bounded_broadcast(req.instants), "timestamp", "left_semi").groupBy("timestamp", "ticker").agg(*aggregates)
            .select("timestamp", "ticker", mean.alias("average")))


# How datasets are rebuilt from corrected inputs, by their builder name.  A first build takes the rows written first.
REBUILDERS: dict[str, Builder] = {"close.py": newest_closes, "mavg.py": average_of_last_closes}


def cascade_rebuild(spark: SparkSession, store: DatasetStore, chain: list[tuple[Definition, Definition, int]], sources: Sources, start, end,
                    created_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Rebuild derived datasets whose input was rewritten after them; the new rows of each by dataset name.

    ``chain`` lists ``(dataset, dependency, lookback offset in seconds)`` with each dependency before its
    dependents.  A level is stored before the next one looks at it, so a rebuilt row counts as a rewritten input.
    """
    out = {}
    for d, dep, offset in chain:
        rows = store.read(dep.name, dep.version, list(dep.fields), start, end, dep.daily)
        rows = rows.where(tf.is_midnight("timestamp")) if d.daily else rows
        _, anchor, step = grid_for(spark, d, max(tf.to_datetime(start), d.start_date), end, sources)
        written = rows.where(finite("close")).groupBy(F.col("timestamp").alias("_at")).agg(F.max("created_at").alias("_written"))
        renewed = window_targets(written, "_at", anchor, step, offset, end).groupBy("timestamp").agg(F.max("_written").alias("renewed_at"))
        out[d.name] = rebuild_outdated(spark, store, d, renewed, sources, start, end, {dep.name: (rows, offset)}, REBUILDERS[d.builder], created_at)
    return out
