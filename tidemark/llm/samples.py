"""Bounded, repeatable samples of labelled documents to train classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: Column, parts: int) -> Column:
    """CRC-32 of the id's text modulo ``parts``: the fold of a document, the same in every run."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(parts)).cast("int")


def labelled_texts(documents: DataFrame, labels: DataFrame, *, key: str, text: str, label: str, parts: int,
                   held_out: int, per_class: int) -> DataFrame:
    """``order, label, value``: whole texts of at most ``per_class`` documents for each of the labels 0 and 1.

    Documents of the ``held_out`` fold and rows without a label are never taken.  Which are taken
    depends only on a hash of the id.  The ids are few enough to broadcast, so no text is shuffled.
    """
    usable = (labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label"))
              .where(F.col("key").isNotNull() & F.col("label").isin(0, 1) & (remainder(F.col("key"), parts) != held_out))
              .select("key", "label", F.xxhash64(F.col("key").cast("string")).alias("order")))
    chosen = reduce(DataFrame.unionAll, (usable.where(F.col("label") == k).orderBy("order", "key").limit(per_class) for k in (0, 1)))
    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("value"))
    return texts.join(F.broadcast(chosen), "key").select("order", "label", "value")
