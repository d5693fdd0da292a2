"""Stored dataset rows: range and instant scans, and stored instants.

Typed rows (such as the daily OHLC bars) live in tables with one column per
field; every other dataset lives in the stored-record table, one JSON payload
per row.  Both carry ``dataset_name``, ``dataset_version`` and ``timestamp``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timefns as tf
from tidemark.session import BROADCAST_ROW_LIMIT

DAILY_BARS = "eq-daily-ohlc"
# Datasets whose rows are kept in a typed table rather than as JSON records.
TYPED_DATASETS = (DAILY_BARS,)


def of_version(df: DataFrame, name: str, version: str) -> DataFrame:
    """Rows of one dataset version (names and versions compare exactly)."""
    return df.where((F.col("dataset_name") == name) & (F.col("dataset_version") == version))


def scan_range(df: DataFrame, name: str, version: str, start, end) -> DataFrame:
    """Rows of one dataset version with ``start <= timestamp <= end``, no calendar check.

    A bare date bound means midnight, so a bare ``end`` leaves out the rest of
    that day.  ``end < start`` gives no rows.
    """
    return of_version(df, name, version).where(
        F.col("timestamp").between(tf.ts_lit(start), tf.ts_lit(end)))


def scan_timestamps(spark: SparkSession, df: DataFrame, name: str, version: str,
                    instants: Iterable[dt.datetime] | DataFrame) -> DataFrame:
    """Rows of one dataset version at exactly the listed instants.

    A repeated instant adds nothing; an empty list gives nothing.  A list is
    turned into a small table and semi-joined, so it never multiplies rows.
    """
    if isinstance(instants, DataFrame):
        wanted = instants.select(F.col(instants.columns[0]).alias("_at")).distinct()
    else:
        values = sorted({tf.to_datetime(v) for v in instants})
        if not values:
            return of_version(df, name, version).where(F.lit(False))
        wanted = spark.createDataFrame([(v,) for v in values], "_at timestamp_ntz")
        if len(values) <= BROADCAST_ROW_LIMIT:
            wanted = F.broadcast(wanted)
    return of_version(df, name, version).join(wanted, F.col("timestamp") == F.col("_at"), "left_semi")


def stored_instants(daily_bars: DataFrame, series_rows: DataFrame) -> DataFrame:
    """``(dataset_name, dataset_version, timestamp)`` of every stored row, typed or JSON.

    Rows of typed datasets are taken from the typed table and all others from
    the record table; repeats are kept (one per stored row).
    """
    cols = ["dataset_name", "dataset_version", "timestamp"]
    typed = daily_bars.where(F.col("dataset_name").isin(*TYPED_DATASETS)).select(*cols)
    records = series_rows.where(~F.col("dataset_name").isin(*TYPED_DATASETS)).select(*cols)
    return typed.unionByName(records)


def all_stored_instants(daily_bars: DataFrame, series_rows: DataFrame) -> DataFrame:
    """Instants of every row of both tables, whatever the dataset."""
    cols = ["dataset_name", "dataset_version", "timestamp"]
    return daily_bars.select(*cols).unionByName(series_rows.select(*cols))


def at_midnight(df: DataFrame) -> DataFrame:
    """Rows stored at an exact midnight; off-grid instants are left out."""
    return df.where(tf.is_midnight("timestamp"))


def first_written(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the values of the earliest written row (``created_at``, then ``row_idx``).

    A cross-section appended twice then counts once.  Implemented as a
    ``min_by`` aggregate, so it combines map-side before the shuffle.
    """
    pick = F.min_by(F.struct(*[F.col(v) for v in values]), F.struct("created_at", "row_idx"))
    return df.groupBy(*keys).agg(pick.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def definition(catalog: DataFrame, name: str, version: str):
    """The definitions-table row of one dataset version; a dataset not declared is an error."""
    row = catalog.where((F.col("name") == name) & (F.col("version") == version)).first()
    if row is None:
        raise DatasetNotFound(f"dataset {name} {version} is not declared")
    return row


class DatasetNotFound(LookupError):
    """The dataset version is not declared."""


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when nothing was ever written there."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
