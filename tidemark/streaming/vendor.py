"""Vendor replies ingested as a stream into the vendor-close dataset, with upsert.

Each micro-batch keeps, per session and ticker, its latest successful reply
and writes that choice to a change log partitioned by batch id (a replayed
batch overwrites its own partition, so a restart repeats nothing).  The
current dataset is the latest entry per session and ticker across the log,
which is an upsert resolved on read: a later reply replaces an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import vendor
from tidemark.sources.tables import VENDOR_REPLIES_SCHEMA


def read_replies(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Vendor reply files of ``source_dir`` as a stream, in file order, with the declared schema."""
    return (spark.readStream.schema(VENDOR_REPLIES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def batch_choices(batch: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session and ticker of one batch, the latest successful reply and what it holds.

    ``kind`` is ``close`` (a usable close), ``empty`` (an empty array) or
    ``quarantine`` (no usable close).
    """
    chosen = vendor.chosen_replies(batch.join(sessions.select(F.col("date").alias("session_date")),
                                              "session_date", "left_semi"))
    latest = batch.select("reply_id", "fetched_at")
    read = vendor.read_closes(chosen).join(latest, "reply_id")
    kind = (F.when(F.col("close").isNotNull(), "close").when(F.col("empty"), "empty").otherwise("quarantine"))
    return read.select("session_date", "ticker", "reply_id", "fetched_at", kind.alias("kind"), "close")


def start_vendor_closes(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                        sessions: DataFrame, files_per_trigger: int = 1) -> StreamingQuery:
    """Start the reply stream; it processes what is available and stops."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        choices = batch_choices(batch, sessions).withColumn("batch_id", F.lit(batch_id))
        (choices.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(log_dir))

    return (read_replies(spark, source_dir, files_per_trigger).writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(upsert).trigger(availableNow=True).start())


def current_closes(spark: SparkSession, log_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(closes, quarantine)`` as of the latest reply per session and ticker in the change log."""
    log = spark.read.parquet(log_dir)
    latest = log.groupBy("session_date", "ticker").agg(
        F.max_by(F.struct("kind", "close", "reply_id"), F.struct("fetched_at", "reply_id")).alias("r"))
    flat = latest.select(F.col("session_date").cast("timestamp_ntz").alias("timestamp"), "ticker", "r.*")
    closes = flat.where(F.col("kind") == "close").select("timestamp", "ticker", "close")
    quarantine = flat.where(F.col("kind") == "quarantine").select("timestamp", "ticker", "reply_id")
    return closes, quarantine
