"""Shapes of a read: nesting cross-sections, flattening them, ordering and paging.

A cross-section is the set of rows sharing one instant.  Its order is made
explicit by ``row_idx`` (then ``created_at`` for repeated appends), never
left to file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import bounded_broadcast, work_dir

ROW_FIELDS = ("row_idx", "ticker", "open", "high", "low", "close")


def nest_by_timestamp(rows: DataFrame, fields=ROW_FIELDS) -> DataFrame:
    """One row per instant with ``data``: its rows ordered by ``row_idx``, then ``created_at``.

    Only the rows of one instant meet in one group, so the array is bounded
    by the width of a cross-section.
    """
    keyed = F.struct(F.col("row_idx"), F.col("created_at"), *[F.col(f) for f in fields if f != "row_idx"])
    ordered = F.array_sort(F.collect_list(keyed))
    data = F.transform(ordered, lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return rows.groupBy("timestamp").agg(data.alias("data"))


def flatten_rows(nested: DataFrame) -> DataFrame:
    """One row per element of ``data``: the instant, the 0-based position and the element's fields."""
    return (nested.select("timestamp", F.posexplode("data").alias("pos", "e"))
            .select("timestamp", F.col("pos").cast("int").alias("pos"), "e.*"))


def global_positions(rows: DataFrame, keys: list[str], out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based place of each row in the order of ``keys``.

    The rows are range-partitioned and sorted on every key, so a key value
    holding a large share of the rows is split across partitions rather than
    sorted in one task.  Each row's place is its index within its sorted
    partition plus the number of rows in the partitions before it; the
    per-partition counts are one row per partition.  The numbered rows are
    checkpointed so that the numbering and the counts come from one
    evaluation of the sort.
    """
    work_dir(rows.sparkSession)
    numbered = (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id())
                .checkpoint())
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: bounded by the partition count.
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_seq") - F.col("_first")).cast("bigint"))
            .drop("_part", "_seq", "_first", "_offset"))


def with_position(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``: the 0-based place of each row in the order ``timestamp, *order``."""
    return global_positions(rows, ["timestamp", *order])


def number_within(rows: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: the 0-based number of each row within its ``group`` value, in ``order``.

    Like a row number over a window partitioned by ``group``, but a group
    holding a large share of the rows is not numbered in one task: rows get
    their place in the global order of ``(group, *order)``, minus the first
    place in their group.
    """
    positioned = global_positions(rows, [group, *order], "_pos")
    starts = positioned.groupBy(group).agg(F.min("_pos").alias("_start"))
    return (positioned.join(bounded_broadcast(starts), group)
            .withColumn(out, (F.col("_pos") - F.col("_start")).cast("int")).drop("_pos", "_start"))


def newest_page(rows: DataFrame, page: int, size: int = 50) -> DataFrame:
    """Rows at the instants ranked ``size * page + 1`` to ``size * (page + 1)``, newest first.

    The page of instants is a top-k (``orderBy`` then ``offset`` and
    ``limit``), which Spark runs as a per-partition top-k and a small merge;
    only that page, at most ``size`` instants, is broadcast back to the rows.
    ``rank`` is an instant's place from 1 in the whole order.
    """
    instants = (rows.select("timestamp").distinct()
                .orderBy(F.col("timestamp").desc()).offset(size * page).limit(size))
    ranked = instants.select(
        "timestamp",
        (F.lit(size * page) + F.row_number().over(Window.orderBy(F.col("timestamp").desc()))).cast("int")
        .alias("rank"))
    return rows.join(F.broadcast(ranked), "timestamp")


def first_row(rows: DataFrame, values: list[str]) -> DataFrame:
    """Per instant, the values of the row with the smallest ``row_idx``, then earliest ``created_at``."""
    pick = F.min_by(F.struct(*[F.col(v) for v in values]), F.struct("row_idx", "created_at"))
    return rows.groupBy("timestamp").agg(pick.alias("_v")).select("timestamp", *[F.col(f"_v.{v}").alias(v)
                                                                              for v in values])
