"""Session settings and shared-folder helpers used by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows below which a side table may be broadcast.  Tables that are bounded by
# definition (calendars, dataset definitions) are far below it; anything that
# grows with the data is checked against it before a broadcast hint is given.
BROADCAST_ROW_LIMIT = 2_000_000

# Rows that one task should hold in hash tables or sort buffers.
ROWS_PER_TASK = 500_000


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the time arithmetic relies on.

    Instants are naive (TIMESTAMP_NTZ).  Some Spark conversions between naive
    and zoned time still consult the session zone, so it is fixed to UTC.
    Adaptive execution re-plans joins and coalesces partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with
    no such setting gets a fresh temporary folder, as tests do.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            master = spark.sparkContext.master or ""
            if not master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder")
            current = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven below ``limit``.

    Beyond the limit the frame is returned unchanged, so Spark plans a
    shuffled join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def task_count(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` over so that each gets about :data:`ROWS_PER_TASK` of them, and every core has one.

    Partitions sized by their compressed bytes may hold many times more rows than a task has memory for.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
