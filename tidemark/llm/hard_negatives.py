"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Anchors that point the same way form a cluster.  For each cluster the candidates are sorted once by an
upper bound of their inner product with any member: with angle ``a`` between candidate and centre and
``b`` the widest angle of a member, no product exceeds ``|candidate| |member| cos(a - b)``.  Every member
walks down that one list and stops as soon as the bound shows that nothing below can enter its answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.vectors import whole_vectors
from tidemark.session import work_dir

SCALE = 256
# Candidates and askers that meet in one task.
ROW_BLOCK, ASKER_BLOCK = 65_536, 4_096
_ANY = 1 << 60  # beyond every score
_FOUND = "anchor bigint, positive bigint, found bigint, score bigint"


@dataclass
class Side:
    """Candidates or askers of one block: ids, labels and vectors, row by row."""

    key: np.ndarray
    label: np.ndarray
    vector: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Side:
        flat = table.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64)
        return cls(table.column("key").to_numpy(), table.column("label").to_numpy(), flat.reshape(len(table), -1))


def clusters(x: np.ndarray) -> list[np.ndarray]:
    """Members of each cluster of vectors that point the same way; about the square root of their number."""
    unit = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1)
    centres = unit[np.linspace(0, len(x) - 1, max(1, int(len(x) ** 0.5))).astype(int)]
    for _ in range(3):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return [m for m in (np.flatnonzero(nearest == c) for c in range(len(centres))) if len(m)]


def walk(asks: Side, low: np.ndarray, high: np.ndarray, rows: Side, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(asker, row, score)`` of the ``k`` best rows of each asker with a score from ``low`` to ``high``.

    Only rows of the asker's own label count, or only those of others.  Equal scores are ordered by id.
    """
    scores, found = np.full((len(asks.key), k), -np.inf), np.full((len(asks.key), k), -1)
    norms, lengths = np.linalg.norm(rows.vector, axis=1), np.linalg.norm(asks.vector, axis=1)
    for members in clusters(asks.vector):
        centre = (asks.vector[members] / np.maximum(lengths[members, None], 1)).sum(0)
        centre /= max(np.linalg.norm(centre), 1e-12)
        widest = np.arccos(np.clip(asks.vector[members] @ centre / np.maximum(lengths[members], 1), -1, 1)).max()
        apart = np.arccos(np.clip(rows.vector @ centre / np.maximum(norms, 1), -1, 1))
        bound = norms * (np.cos(np.maximum(apart - widest, 0)) + 1e-7)  # the rounding of an angle near 0 is far smaller
        ranked, at, step = np.argsort(-bound, kind="stable"), 0, 256
        while at < len(ranked):
            need = np.maximum(low[members], scores[members, -1])
            members = members[lengths[members] * bound[ranked[at]] >= need]
            if not len(members):
                break
            part = ranked[at:at + step]
            product, need = asks.vector[members] @ rows.vector[part].T, np.maximum(low[members], scores[members, -1])
            fits = (product >= need[:, None]) & (product <= high[members, None])
            who, what = np.nonzero(fits)
            right = (((asks.label[members[who]] == rows.label[part[what]]) == same_label)
                     & (asks.key[members[who]] != rows.key[part[what]]))
            who, what = who[right], what[right]
            keep_best(scores, found, members[who], part[what], product[who, what], rows.key)
            at, step = at + step, min(2 * step, 8192)
    asker, place = np.nonzero(found >= 0)
    return asker, found[asker, place], scores[asker, place].astype(np.int64)


def keep_best(scores: np.ndarray, found: np.ndarray, asker: np.ndarray, row: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
    """Merge new rows into the sorted best lists of their askers."""
    touched = np.unique(asker)
    k = scores.shape[1]
    asker = np.concatenate([asker, np.repeat(touched, k)])
    row, score = np.concatenate([row, found[touched].ravel()]), np.concatenate([score, scores[touched].ravel()])
    order = np.lexsort((key[row], -score, asker))
    asker, row, score = asker[order], row[order], score[order]
    place = np.arange(len(asker)) - np.searchsorted(asker, asker)
    best = place < k
    scores[asker[best], place[best]], found[asker[best], place[best]] = score[best], row[best]


def best_rows(asks: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor, positive, found, score, rank``: for each asker its ``k`` best rows, from 1.

    Askers and rows are dealt over blocks, and every block of one side meets every block of the other,
    so no task holds more than one of each.  Only ``k`` rows of an asker leave a block.
    """
    row_blocks, ask_blocks = (-(-df.count() // size) or 1 for df, size in ((rows, ROW_BLOCK), (asks, ASKER_BLOCK)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("key", "positive"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    blank = F.lit(None).cast("bigint")
    rows = rows.select(F.lit(False).alias("asks"), "key", blank.alias("positive"), "label", blank.alias("low"), blank.alias("high"), "vector")
    meeting = dealt(rows, "row_block", row_blocks, "ask_block", ask_blocks).unionByName(
        dealt(asks.withColumn("asks", F.lit(True)), "ask_block", ask_blocks, "row_block", row_blocks))

    def search(block: pa.Table) -> pa.Table:
        asking = block.column("asks").to_numpy()
        ours, theirs = (block.filter(pa.array(mask)) for mask in (asking, ~asking))
        if not len(ours) or not len(theirs):
            return pa.table({n: pa.array([], pa.int64()) for n in ("anchor", "positive", "found", "score")})
        found = Side.of(theirs)
        low, high = (ours.column(n).to_numpy().astype(np.float64) for n in ("low", "high"))
        asker, row, score = walk(Side.of(ours), low, high, found, k, same_label)
        return pa.table({"anchor": ours.column("key").take(pa.array(asker)), "positive": ours.column("positive").take(pa.array(asker)),
                         "found": found.key[row], "score": score})

    order = Window.partitionBy("anchor", "positive").orderBy(F.col("score").desc(), "found")
    return (meeting.groupBy("row_block", "ask_block").applyInArrow(search, _FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(rows: DataFrame, anchors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor, positive, rank, negative, positive_score, negative_score`` for every anchor and positive.

    An anchor's positives are its best rows of the same label.  Their negatives are the best rows of other
    labels whose score is between the two shares, in percent, of the positive's score.  A score is the inner
    product of ``floor(256 * x)``; equal scores are ordered by id.  A positive without such rows, as one with
    a score below 0, gives no row.  Ids and labels are whole numbers.  Rows without an id, a label or a usable vector (see
    :func:`~tidemark.llm.vectors.whole_vectors`) take no part; of rows that share an id, the least
    (by label, then vector) does.
    """
    work_dir(rows.sparkSession)
    ids = anchors.select(F.col(f"`{key}`").cast("bigint").alias("key")).distinct()
    usable = rows.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull())
    usable = (whole_vectors(usable, vector, SCALE, {key: "key", label: "label"})
              .groupBy(F.col("key").cast("bigint").alias("key")).agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("r"))
              .select("key", "r.label", "r.vector").checkpoint())
    asks = usable.join(ids, "key", "left_semi")
    unbounded = asks.select("key", F.lit(None).cast("bigint").alias("positive"), "label", F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high"), "vector")
    close = best_rows(unbounded, usable, positives, True).select(
        F.col("anchor").alias("key"), F.col("found").alias("positive"), F.col("score").alias("positive_score")).checkpoint()
    least, most = percent
    banded = (asks.join(close.where("positive_score >= 0"), "key")
              .withColumn("low", F.expr(f"({least} * positive_score + 99) div 100")).withColumn("high", F.expr(f"({most} * positive_score) div 100")))
    far = best_rows(banded.select("key", "positive", "label", "low", "high", "vector"), usable, negatives, False)
    return (far.join(close.withColumnRenamed("key", "anchor"), ["anchor", "positive"])
            .select("anchor", "positive", "rank", F.col("found").alias("negative"), "positive_score", F.col("score").alias("negative_score")))
