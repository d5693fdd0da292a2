"""Running totals over ordered rows that are spread over range partitions.

A window function needs all rows of its group in one task.  Here rows are range-partitioned by group and
order, so a group of any size covers several partitions.  Each partition is totalled on its own, and the
totals of the partitions before it, one row for each partition and group in it, are added afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import bounded_broadcast, work_dir


def running(rows: DataFrame, group: list[str], order: str, columns: dict[str, str], reduce: Callable[[str], Column] = F.sum) -> DataFrame:
    """Add, for each ``new: value`` of ``columns``, ``reduce`` of ``value`` over the group's rows up to this one.

    Rows that tie in ``order`` see each other.  ``reduce`` is ``F.sum``, ``F.max`` or ``F.min``; where no value is known yet the result is null.
    """
    work_dir(rows.sparkSession)
    keys = [*group, order]
    parts = rows.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy("_part", *group).orderBy(order)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part", *group).agg(*[reduce(v).alias(f"_t{i}") for i, v in enumerate(columns.values())])
    totals = totals.select("_part", *group, *[reduce(f"_t{i}").over(before).alias(f"_b{i}") for i in range(len(columns))])
    inside = parts.select("*", *[reduce(v).over(own).alias(f"_o{i}") for i, v in enumerate(columns.values())])
    both = inside.join(bounded_broadcast(totals), ["_part", *group])
    joined = {n: F.aggregate(F.array_compact(F.array(f"_b{i}", f"_o{i}")), F.lit(0).cast("bigint"), lambda a, b: a + b) if reduce is F.sum
              else F.array_max(F.array(f"_b{i}", f"_o{i}")) if reduce is F.max else F.array_min(F.array(f"_b{i}", f"_o{i}"))
              for i, n in enumerate(columns)}
    return both.select(*rows.columns, *[c.alias(n) for n, c in joined.items()])
