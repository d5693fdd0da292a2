"""Quality classifier: hashed word n-gram logistic regression, trained by follow-the-regularised-leader.

A text is the bag of its words, runs of symbols and adjacent pairs of them, hashed to weight numbers.
A pair of equal words counts as "repeated", whatever the word.  A score is one sparse dot product.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import as_texts, each_batch, int_lists, key_type, keyed, per_worker, small_batches
from tidemark.llm.samples import labelled_texts, remainder

BITS = 18
# Training texts of each label.  Their n-gram counts are what the driver receives.
PER_CLASS = 2_500
ROUNDS, ALPHA, BETA, L1, L2 = 4, 0.5, 1.0, 0.02, 0.1
REMEMBERED = 400_000
FOLDS, HELD_OUT = 4, 2

_token = re.compile(r"\w+|[^\w\s]+").findall


class TokenHashes(dict):
    """A stable hash by token, bounded in size."""

    def __missing__(self, token: str) -> int:
        value = zlib.crc32(token.encode())
        if len(token) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[token] = value
        return value


def ngrams(text: str, hashes: TokenHashes) -> np.ndarray:
    """Weight numbers of a text's words and word pairs, one for each occurrence.  Number 0 is the bias."""
    words = np.fromiter(map(hashes.__getitem__, _token(text)), np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    pairs[words[:-1] == words[1:]] = 1
    both = np.concatenate([words * np.uint64(0xD6E8FEB86659FD93), pairs * np.uint64(0xFF51AFD7ED558CCD)])
    return (both >> np.uint64(64 - BITS)).astype(np.int64)


def score(text: str, weights: np.ndarray, hashes: TokenHashes) -> float:
    """Probability of label 1.  A text without words has the score of the bias alone."""
    found = ngrams(text, hashes)
    margin = weights[0] + weights[found].sum() / np.sqrt(max(1, len(found)))
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def train(rows: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weights learnt one text at a time; ``rows`` are label, weight numbers and their values."""
    n, z = np.zeros(1 << BITS), np.zeros(1 << BITS)
    rows = list(rows)
    order = np.random.default_rng(7)

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(ROUNDS):
        for i in order.permutation(len(rows)):
            label, at, x = rows[i]
            w = weights(z[at], n[at])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    return weights(z, n).astype(np.float32)


def example(label: int, at: list[int], counts: list[int]) -> tuple[int, np.ndarray, np.ndarray]:
    """A training row, with the bias and the same scaling as a score."""
    values = np.asarray(counts, np.float64)
    keep = np.asarray(at, np.int64)
    values = np.concatenate([[1.0], values / np.sqrt(max(1, values.sum()))])
    return label, np.concatenate([[0], keep]), values


def _count(batch: pa.RecordBatch) -> dict:
    hashes = per_worker("token hashes", TokenHashes)
    found = [np.unique(ngrams(t, hashes), return_counts=True) for t in as_texts(batch.column("value"))]
    return {"at": int_lists(a for a, _ in found), "counts": int_lists(c for _, c in found)}


def train_quality(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                  label: str = "quality", per_class: int = PER_CLASS) -> np.ndarray:
    """Weights from at most ``per_class`` labelled documents of each label outside the held-out fold.

    Without any labelled document all weights are 0, and every score is 0.5.
    """
    small_batches(documents.sparkSession)
    texts = labelled_texts(documents, labels, key=key, text=text, label=label, parts=FOLDS, held_out=HELD_OUT, per_class=per_class)
    counted = texts.select(F.struct("order", "label").alias("key"), "value").mapInArrow(
        each_batch(_count), "key struct<order: bigint, label: int>, at array<int>, counts array<int>")
    rows = sorted(counted.collect(), key=lambda r: tuple(r["key"]))
    return train(example(r["key"]["label"], r["at"], r["counts"]) for r in rows)


def score_quality(documents: DataFrame, weights: np.ndarray, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, held_out, score`` of each whole text; null counts as the empty text."""
    spark = documents.sparkSession
    small_batches(spark)
    shared, name = spark.sparkContext.broadcast(weights), uuid.uuid4().hex

    def work(batch):
        hashes, w = per_worker("token hashes", TokenHashes), per_worker(name, lambda: shared.value)
        return {"score": pa.array([score(t, w, hashes) for t in as_texts(batch.column("value"))], pa.float64())}

    return (keyed(documents, key, text).mapInArrow(each_batch(work), f"key {key_type(documents, key)}, score double")
            .select(F.col("key").alias(key), (remainder(F.col("key"), FOLDS) == HELD_OUT).alias("held_out"), "score"))
