"""Replies of a market-data vendor: choosing a reply and reading its close.

Each fetch attempt is one row.  For a (session date, ticker) the usable reply
is the successful one (HTTP 200) fetched last, ties broken by the larger
``reply_id``.  Its body is a JSON array of daily records; the first record is
taken whatever its date.  An empty array means no data (suspended or closed).
A close may be a JSON number or a string holding a decimal number; any other
value makes the pair unusable, and it is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import timefns as tf
from tidemark.functions.payloads import whole_json, wrap

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def chosen_replies(replies: DataFrame) -> DataFrame:
    """The latest successful reply per ``(session_date, ticker)``.

    A max-by aggregate with map-side partial aggregation; no sort of all
    attempts is needed.
    """
    ok = replies.where(F.col("status") == 200)
    pick = F.max_by(F.struct("reply_id", "body"), F.struct("fetched_at", "reply_id"))
    return (ok.groupBy("session_date", "ticker").agg(pick.alias("r"))
            .select("session_date", "ticker", F.col("r.reply_id").alias("reply_id"), F.col("r.body").alias("body")))


def close_value(v: Column) -> Column:
    """Close as a double from a variant: a finite JSON number, or a string holding a decimal number."""
    t = F.schema_of_variant(v)
    numeric = (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    text = tf.strip(F.try_variant_get(v, "$", "string"))
    value = (F.when(numeric, F.try_variant_get(v, "$", "double"))
             .when((t == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double")))
    return F.when(F.abs(value) < float("inf"), value)


def read_closes(chosen: DataFrame) -> DataFrame:
    """Classify chosen replies: ``close`` when usable, ``empty`` when the array is empty.

    Only the first element is looked at.  A pair whose body is not one JSON
    array, or has no usable close, has ``empty = false`` and a null close.
    """
    parsed = (chosen.select("*", F.inline(F.array(F.struct(wrap(F.col("body")).alias("_w")))))
              .select("*", F.inline(F.array(F.struct(whole_json(F.col("_w")).alias("_v"))))).drop("_w"))
    array = F.schema_of_variant("_v").startswith("ARRAY")
    records = F.when(array, F.col("_v").cast("array<variant>"))
    return (parsed.withColumn("empty", F.coalesce(F.size(records) == 0, F.lit(False)))
            .withColumn("close", F.when(array, close_value(F.try_variant_get("_v", "$[0].close", "variant")))).drop("_v"))


def vendor_closes(replies: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(closes, quarantine)`` for the session dates in ``sessions`` (column ``date``).

    ``closes`` has ``timestamp, ticker, close``; ``quarantine`` has
    ``timestamp, ticker, reply_id`` of pairs whose chosen reply has no usable
    close.  Empty replies appear in neither.
    """
    read = (read_closes(chosen_replies(replies))
            .join(sessions.select(F.col("date").alias("session_date")), "session_date", "left_semi")
            .withColumn("timestamp", F.col("session_date").cast("timestamp_ntz")))
    closes = read.where(F.col("close").isNotNull()).select("timestamp", "ticker", "close")
    quarantine = read.where(F.col("close").isNull() & ~F.col("empty")).select("timestamp", "ticker", "reply_id")
    return closes, quarantine
