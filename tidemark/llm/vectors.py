"""Vectors as whole numbers, so that products and distances are exact and equal on every machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components of this size or more take a vector out: products of longer ones would no longer be exact in doubles.
LARGEST = 4096


def whole_vectors(rows: DataFrame, vector: str, scale: int, others: dict[str, str], multiple: int = 1) -> DataFrame:
    """``vector`` as ``array<int>`` holding ``floor(scale * x)``, beside the columns that ``others`` maps to new names.

    Rows take no part if the vector is null or holds a null, a number that is not finite, or one of
    ``LARGEST`` or more in size.  Shorter vectors are filled with zeros to the length of the longest,
    rounded up to a ``multiple``.
    """
    v = F.col(f"`{vector}`")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    kept = rows.where(v.isNotNull() & ~bad).select(
        *[F.col(f"`{old}`").alias(new) for old, new in others.items()],
        F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))
    longest = -(-(kept.agg(F.max(F.size("vector"))).first()[0] or 1) // multiple) * multiple
    zeros = F.array_repeat(F.lit(0), F.lit(longest) - F.size("vector"))
    return kept.withColumn("vector", F.when(F.size("vector") < longest, F.concat("vector", zeros)).otherwise(F.col("vector")))
