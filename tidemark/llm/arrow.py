"""Helpers for operators that read texts in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_path

# Rows and bytes of one Arrow batch.  Rows are whole documents, pages or archives, so batches are kept small.
BATCH_ROWS, BATCH_BYTES = 256, "16m"

_built: dict[str, Any] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of whole documents small enough for a task's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder; the shuffle files that it was made from are dropped at once."""
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = fresh_path(spark, "step"), spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def per_worker(name: str, build: Callable[[], Any]) -> Any:
    """What ``build`` makes, kept under ``name`` while a Python worker serves the operator that asked for it.

    Tasks that follow each other in a worker reuse it.  Before a new object is built, those of other
    operators are dropped, and so are all but the newest of this one, so that the tables of earlier
    stages do not stay in memory beside it.
    """
    if name not in _built:
        own = [n for n, (module, _) in _built.items() if module == build.__module__]
        for old in set(_built) - set(own[-1:]):
            del _built[old]
        _built[name] = build.__module__, build()
    return _built[name][1]


def keyed(df: DataFrame, key: str, value: str) -> DataFrame:
    """Only the two named columns, as ``key`` and ``value``: other columns cannot clash with ours."""
    return df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{value}`").alias("value"))


def key_type(df: DataFrame, key: str) -> str:
    """The SQL type of a column."""
    return df.schema[key].dataType.simpleString()


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as the empty text."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def as_texts(column: pa.Array) -> list[str]:
    """A string column; null counts as the empty text."""
    return ["" if x is None else x for x in column.to_pylist()]


def int_lists(rows: Iterable[Any], dtype: Any = np.int32) -> pa.ListArray:
    """Rows of integers as an Arrow list column."""
    rows = [np.asarray(r, dtype) for r in rows]
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.zeros(0, dtype)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def each_batch(work: Callable[..., dict[str, Any]], *arguments: Any) -> Callable:
    """A function for ``mapInArrow`` that keeps ``key`` and adds the columns ``work(batch, ...)`` returns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = work(batch, *arguments)
            yield pa.RecordBatch.from_pydict({"key": batch.column("key")} | made)
    return run
