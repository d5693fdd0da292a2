"""Named Parquet tables in one folder, and the declared schemas of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tables a folder of this project holds, one Parquet table each.
TABLE_NAMES = ("trade_ticks", "daily_bars", "series_rows", "vendor_replies", "build_requests",
               "dataset_catalog", "dataset_links", "market_closures", "custom_sessions")

TRADE_TICKS_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

VENDOR_REPLIES_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Typed layout of stored bar rows (the daily OHLC dataset and its kin).
BAR_STORE_SCHEMA = T.StructType([
    T.StructField("dataset_name", T.StringType()),
    T.StructField("dataset_version", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """The tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
