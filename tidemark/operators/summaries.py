"""Summaries of stored datasets: stored instants, coverage, range summaries, presence.

Every summary is an aggregate with partial (map-side) aggregation, so the
stored tables are reduced before any shuffle.  Grids per declared dataset are
built from the definitions table, which is bounded by the number of declared
datasets, not by the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.functions import timefns as tf
from tidemark.session import work_dir

KEY = ["dataset_name", "dataset_version"]


def definitions(catalog: DataFrame) -> list:
    """Rows of the definitions table (one per declared dataset version)."""
    return catalog.dropDuplicates(["name", "version"]).collect()


def catalog_grids(spark: SparkSession, catalog: DataFrame, start, end, closures: DataFrame,
                  sessions: DataFrame, clamp_to_start_date: bool) -> DataFrame:
    """``dataset_name, dataset_version, timestamp`` of every declared dataset's grid in ``[start, end]``.

    With ``clamp_to_start_date`` each grid starts at ``max(start, start_date)``.
    A grid anchored after ``end`` is empty.  The grids are checkpointed to the
    shared folder: their size is set by the calendars, and as one materialized
    table a later join against stored rows reads the stored table once instead
    of once per declared dataset.
    """
    start, end = tf.to_datetime(start), tf.to_datetime(end)
    parts = []
    for d in definitions(catalog):
        lo = max(start, tf.to_datetime(d["start_date"])) if clamp_to_start_date else start
        tf.step_seconds(d["granularity"])  # an unsupported step is an error, not a dataset without gaps
        grid = cal.calendar_grid(spark, d["calendar"], d["granularity"], lo, end, closures, sessions)
        parts.append(grid.select(F.lit(d["name"]).alias("dataset_name"),
                                 F.lit(d["version"]).alias("dataset_version"), "timestamp"))
    if not parts:
        return spark.createDataFrame([], "dataset_name string, dataset_version string, timestamp timestamp_ntz")
    work_dir(spark)
    return reduce(DataFrame.unionByName, parts).checkpoint()


def existing_timestamps(stored: DataFrame, start, end) -> DataFrame:
    """Distinct ``(dataset_name, dataset_version, timestamp)`` of stored rows in ``[start, end]``."""
    return (stored.where(F.col("timestamp").between(tf.ts_lit(start), tf.ts_lit(end)))
            .select(*KEY, "timestamp").distinct())


def coverage_counts(grid: DataFrame, returned: DataFrame, build_data: bool = False) -> DataFrame:
    """One row: the grid's size, the distinct returned instants and the partial flag.

    Counts are compared, not sets: off-grid rows count as returned.  A read
    that built first is never partial.
    """
    total = grid.agg(F.count(F.lit(1)).alias("total_timestamps"))
    got = returned.agg(F.countDistinct("timestamp").alias("returned_timestamps"))
    partial = F.lit(False) if build_data else F.col("returned_timestamps") < F.col("total_timestamps")
    return total.crossJoin(got).withColumn("partial", partial)


def range_summary(stored: DataFrame, declared: DataFrame, start, end) -> DataFrame:
    """Rows, first and last instant in ``[start, end]`` per dataset declared or stored.

    A dataset with no row in the range reports ``0, null, null``.
    """
    in_range = stored.where(F.col("timestamp").between(tf.ts_lit(start), tf.ts_lit(end)))
    sums = in_range.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"),
                                      F.max("timestamp").alias("last_ts"))
    keys = declared.select(*KEY).unionByName(stored.select(*KEY)).distinct()
    return (keys.join(sums, KEY, "left")
            .select(*KEY, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "first_ts", "last_ts"))


def dataset_presence(declared: DataFrame, stored: DataFrame) -> DataFrame:
    """Each declared dataset with ``has_data`` and its place in the listing (name, then version as text).

    The stored keys are reduced with a distinct aggregate that combines
    map-side, so each partition sends at most one row per dataset.
    """
    present = stored.select(*KEY).distinct().withColumn("has_data", F.lit(True))
    listing = Window.orderBy(F.col("dataset_name").cast("binary"), F.col("dataset_version").cast("binary"))
    return (declared.select(*KEY).distinct().join(present, KEY, "left")
            .select(F.col("dataset_name").alias("name"), F.col("dataset_version").alias("version"),
                    F.coalesce("has_data", F.lit(False)).alias("has_data"),
                    (F.row_number().over(listing) - 1).cast("int").alias("position")))


def catalog_coverage(grids: DataFrame, stored: DataFrame, declared: DataFrame, start, end) -> DataFrame:
    """Per declared dataset: grid size, distinct stored instants in range and the partial flag."""
    totals = grids.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total_timestamps"))
    got = (stored.where(F.col("timestamp").between(tf.ts_lit(start), tf.ts_lit(end)))
           .groupBy(*KEY).agg(F.countDistinct("timestamp").alias("returned_timestamps")))
    out = (declared.select(*KEY).distinct().join(totals, KEY, "left").join(got, KEY, "left")
           .select(F.col("dataset_name").alias("name"), F.col("dataset_version").alias("version"),
                   F.coalesce("total_timestamps", F.lit(0)).cast("bigint").alias("total_timestamps"),
                   F.coalesce("returned_timestamps", F.lit(0)).cast("bigint").alias("returned_timestamps")))
    return out.withColumn("partial", F.col("returned_timestamps") < F.col("total_timestamps"))


def missing_timestamps(grids: DataFrame, stored: DataFrame) -> DataFrame:
    """Grid instants of each dataset with no stored row at exactly that instant (an anti join).

    Stored instants are made distinct first (map-side), so copies of one
    cross-section never pile up on one join key.
    """
    stored_at = stored.select(*KEY, "timestamp").distinct()
    return grids.join(stored_at, [*KEY, "timestamp"], "left_anti")
