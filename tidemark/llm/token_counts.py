"""Token counts of whole texts, without a shuffle of their pre-tokens.

Most pre-tokens are a few frequent words.  They are found in a bounded sample of the texts, and their token
counts are worked out once and broadcast as a small hash table.  Every other pre-token is encoded where it is
met and remembered in that worker.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import as_texts, key_type, keyed, per_worker, small_batches
from tidemark.llm.byte_bpe import SPLIT, tokenizer_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# Frequent pre-tokens in the broadcast table (about 2 MB), and about how many texts they are looked for in.
# These bound only how much is known beforehand; counts never depend on them.
FREQUENT, SAMPLE_TEXTS = 30_000, 5_000
# Other pre-tokens that one worker remembers; when full, they are forgotten and learnt again.
REMEMBERED, PIECE_LENGTH = 400_000, 64


class Lengths(dict):
    """Token counts by pre-token: the frequent ones given, the others encoded when first met."""

    def __init__(self, tokenizer: Any, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent
        self.split = regex.compile(SPLIT).findall
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))).search if special else lambda _: None

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= PIECE_LENGTH:
            if len(self) >= REMEMBERED + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text; one that holds a special token's string is left to the library."""
        if self.special(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.__getitem__, self.split(text)))


def load_tokenizer(path: str) -> Any:
    """The tokenizer of a JSON file, on one thread: Spark runs the tasks side by side."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent pre-tokens of a partition; when too many are held, the rarer ones are let go."""
    split, pieces = regex.compile(SPLIT).findall, Counter()
    for batch in batches:
        for text in as_texts(batch.column("value")):
            pieces.update(split(text))
            if len(pieces) > REMEMBERED:
                pieces = Counter(dict(pieces.most_common(REMEMBERED // 2)))
    found = [(p, n) for p, n in pieces.most_common(FREQUENT) if len(p) <= PIECE_LENGTH]
    yield pa.RecordBatch.from_pydict({"piece": pa.array([p for p, _ in found], pa.string()), "n": pa.array([n for _, n in found], pa.int64())})


def frequent_pieces(texts: DataFrame) -> list[str]:
    """The most frequent pre-tokens of the texts in the column ``value``, all of which are equally likely to be in the sample."""
    sample = texts.select("value").where(F.pmod(F.xxhash64("value"), F.lit(max(1, texts.count() // SAMPLE_TEXTS))) == 0)
    lists = sample.mapInArrow(_frequent, "piece string, n bigint")
    merged = lists.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT)
    return [r.piece for r in merged.select("piece").collect()]


def count_tokens(documents: DataFrame, *, key: str = "doc_id", text: str = "text", folder: str | None = None,
                 tokenizer: str = TOKENIZER_FILE) -> DataFrame:
    """``key, n_bytes, n_tokens`` of each whole text, for a byte-level BPE tokenizer file.

    No begin or end tokens are added; a special token's string inside a text counts as that token,
    which is the library's default.  Null and empty texts have 0 bytes and 0 tokens.
    """
    spark = documents.sparkSession
    small_batches(spark)
    pairs = keyed(documents, key, text)
    known = Lengths(load_tokenizer(tokenizer_path(folder, tokenizer)), {})
    shared = spark.sparkContext.broadcast({p: known[p] for p in frequent_pieces(pairs)})

    def count(batches):
        path = tokenizer_path(folder, tokenizer)
        lengths = per_worker(f"lengths {path}", lambda: Lengths(load_tokenizer(path), shared.value))
        for batch in batches:
            texts = as_texts(batch.column("value"))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(map(lengths.count, texts), pa.int64())})

    return pairs.mapInArrow(count, f"key {key_type(documents, key)}, n_bytes bigint, n_tokens bigint").withColumnRenamed("key", key)
