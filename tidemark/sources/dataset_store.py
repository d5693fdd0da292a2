"""A folder of typed dataset tables: one Parquet table per dataset version.

Layout: ``<root>/<name>/<version>/period=<p>/part-*.parquet`` with columns
``timestamp, row_idx, <declared fields>, created_at``.  ``period`` is the month
(``YYYY-MM``) for daily and coarser steps and the day (``YYYY-MM-DD``) for finer
ones, so a time filter prunes whole folders before any file is opened.

Writes are Spark writes only: an append is one ``mode("append")`` job, and a
delete rewrites the touched periods with dynamic partition overwrite.  Plain
Parquet has no transaction log, so one writer per dataset version is assumed
and a crash during a job commit can leave part of a batch (repair: delete the
range and fill it again).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import timefns as tf
from tidemark.functions.payloads import SPARK_TYPES
from tidemark.session import bounded_broadcast


class NoRowsInRange(LookupError):
    """A delete matched no stored row."""


def row_schema(fields: list[tuple[str, str]]) -> T.StructType:
    """Stored columns of a dataset with the given declared fields."""
    return T.StructType(
        [T.StructField("timestamp", T.TimestampNTZType()), T.StructField("row_idx", T.IntegerType())]
        + [T.StructField(n, SPARK_TYPES[t]) for n, t in fields]
        + [T.StructField("created_at", T.TimestampNTZType())])


def stored_schema(fields: list[tuple[str, str]]) -> T.StructType:
    """Stored columns plus the ``period`` partition column (text, so it is never re-typed on read)."""
    return T.StructType(row_schema(fields).fields + [T.StructField("period", T.StringType())])


def period_of(ts, daily: bool):
    """Partition value of an instant: its month for daily steps, its day for finer ones."""
    return F.date_format(ts, "yyyy-MM" if daily else "yyyy-MM-dd")


class DatasetStore:
    """Typed tables of dataset versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def _exists(self, path: str) -> bool:
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(jpath)

    def read(self, name: str, version: str, fields: list[tuple[str, str]], start=None, end=None,
             daily: bool = True) -> DataFrame:
        """Stored rows of one dataset version, optionally within ``[start, end]``.

        A dataset never written reads as an empty frame of its declared
        schema.  A range also filters on ``period``, which prunes partitions.
        """
        path = self.path(name, version)
        if not self._exists(path):
            return self.spark.createDataFrame([], row_schema(fields))
        df = self.spark.read.schema(stored_schema(fields)).parquet(path).where(F.col("timestamp").isNotNull())
        if start is not None:
            lo, hi = tf.to_datetime(start), tf.to_datetime(end)
            fmt = "%Y-%m" if daily else "%Y-%m-%d"
            df = df.where(F.col("period").between(lo.strftime(fmt), hi.strftime(fmt))
                          & F.col("timestamp").between(tf.ts_lit(lo), tf.ts_lit(hi)))
        return df.drop("period")

    def append(self, name: str, version: str, rows: DataFrame, daily: bool = True) -> None:
        """Append ``rows`` (stored columns) in one write job; no existing row is changed.

        Rows are rebalanced on ``period`` first, so each period is written by
        few tasks (few files) while adaptive execution still splits a large one.
        """
        (rows.withColumn("period", period_of(F.col("timestamp"), daily)).hint("rebalance", "period")
         .write.mode("append").partitionBy("period").parquet(self.path(name, version)))

    def delete_range(self, name: str, version: str, fields: list[tuple[str, str]], start, end,
                     scratch: str, daily: bool = True, missing_ok: bool = False) -> dict:
        """Remove the rows with ``start <= timestamp <= end`` and report what was removed.

        The report (count and the actual first and last removed instant) is
        computed before any file changes.  The survivors of the touched periods
        are staged under ``scratch`` (a fresh folder of this run), then written
        back in one write with dynamic partition overwrite.  No matching row is an error
        unless ``missing_ok``.
        """
        lo, hi = tf.to_datetime(start), tf.to_datetime(end)
        hit = self.read(name, version, fields, lo, hi, daily)
        summary = hit.agg(F.count(F.lit(1)).alias("rows_deleted"), F.min("timestamp").alias("start"),
                          F.max("timestamp").alias("end")).first().asDict()
        if summary["rows_deleted"] == 0:
            if missing_ok:
                return summary
            raise NoRowsInRange(f"{name} {version} has no rows in [{lo}, {hi}]")
        periods = hit.select(period_of(F.col("timestamp"), daily).alias("period"))
        self._rewrite(name, version, fields, periods, lambda df: df.where(~F.col("timestamp").between(tf.ts_lit(lo), tf.ts_lit(hi))), None, scratch)
        return summary

    def replace(self, name: str, version: str, fields: list[tuple[str, str]], instants: DataFrame, rows: DataFrame, scratch: str,
                daily: bool = True) -> None:
        """Put ``rows`` (stored columns) in the place of every row stored at ``instants``; all other rows stay as they are.

        ``instants`` and ``rows`` must not be computed from the files that this replaces: checkpoint them first.
        """
        new = rows.withColumn("period", period_of(F.col("timestamp"), daily))
        periods = instants.select(period_of(F.col("timestamp"), daily).alias("period")).unionByName(new.select("period"))
        self._rewrite(name, version, fields, periods, lambda df: df.join(bounded_broadcast(instants.select("timestamp")), "timestamp", "left_anti"), new, scratch)

    def _rewrite(self, name: str, version: str, fields: list[tuple[str, str]], periods: DataFrame, keep: Callable[[DataFrame], DataFrame],
                 new: DataFrame | None, scratch: str) -> None:
        """Write the touched periods again: what ``keep`` leaves of them, and ``new`` rows.

        The outcome is staged under ``scratch`` and then written over the periods at once.  Each touched period
        gets one row without an instant, which readers pass over, so that a period left empty is written too.
        """
        schema, path = stored_schema(fields), self.path(name, version)
        touched = sorted(r["period"] for r in periods.distinct().collect())
        full = self.spark.read.schema(schema).parquet(path).where(F.col("period").isin(*touched) & F.col("timestamp").isNotNull())
        blank = self.spark.createDataFrame([(p,) for p in touched], "period string")
        out = keep(full).unionByName(blank, allowMissingColumns=True)
        if new is not None:
            out = out.unionByName(new)
        out.select(*schema.names).write.mode("errorifexists").partitionBy("period").parquet(scratch)
        (self.spark.read.schema(schema).parquet(scratch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(path))


def default_created_at() -> dt.datetime:
    """The write time stamped on every row of one job (naive, microseconds)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
