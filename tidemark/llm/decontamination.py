"""Benchmark decontamination: find test questions and answers inside training documents.

Both sides are normalised to lower-case words.  Every run of ``window`` consecutive words of an item
is a pattern of one Aho-Corasick automaton, so a document is scanned once however many items there
are, and matches are mapped back to positions in the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import as_bytes, int_lists, key_type, keyed, per_worker, small_batches

WINDOW = 10
# Bytes of item text in one automaton.  An item's words are repeated in up to ``window`` patterns and
# a trie node takes 32 bytes, so this keeps an automaton near 300 MB at worst.  A longer benchmark is
# split over several automata, each in a pass of its own.
BLOCK_BYTES = 1 << 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))


def normalise(text: bytes) -> bytes:
    """Lower-case words of a UTF-8 text with one space before, between and after them."""
    words = text.translate(_LETTERS).split()
    return b" " + b" ".join(words) + b" " if words else b""


def build_automaton(items: Iterable[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """One automaton over the word windows of all items; a match gives its word count and its items."""
    patterns: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normalise((text or "").encode()).decode("latin-1").split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            owners = patterns.setdefault(f" {' '.join(part)} ", (len(part), set()))[1]
            if item is not None:
                owners.add(item)
    automaton = ahocorasick.Automaton()
    for pattern, found in patterns.items():
        automaton.add_word(pattern, found)
    if patterns:
        automaton.make_automaton()
    return automaton


def merge_runs(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open runs joined where they touch or overlap."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def matches(text: bytes, automaton: ahocorasick.Automaton) -> tuple[list[tuple[int, int]], set[str]]:
    """Runs of word numbers inside matched windows, and the items they belong to."""
    found = list(automaton.iter(text.decode("latin-1"))) if text and len(automaton) else []
    if not found:
        return [], set()
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in found]).tolist()
    return (merge_runs({(end - n, end) for end, (_, (n, _)) in zip(ends, found)}),
            set().union(*(items for _, (_, items) in found)))


def _scan(batches: Iterator[pa.RecordBatch], name: str, items: Any, window: int, last: bool) -> Iterator[pa.RecordBatch]:
    automaton = per_worker(name, lambda: build_automaton(items.value, window))
    for batch in batches:
        counts, runs, owners, spans = [], [], [], []
        earlier = zip(batch.column("runs").to_pylist(), batch.column("items").to_pylist())
        for text, (had, owned) in zip(as_bytes(batch.column("value")), earlier):
            flat = normalise(text)
            new, found = matches(flat, automaton)
            merged = merge_runs([*new, *zip(had[::2], had[1::2])])
            counts.append(max(0, flat.count(b" ") - 1))
            runs.append([x for run in merged for x in run])
            owners.append(sorted({*owned, *found}))
            if last:
                at = [m.span() for m in WORD.finditer(text.decode())] if merged else []
                spans.append([{"start": at[a][0], "end": at[b - 1][1]} for a, b in merged])
        made = {"key": batch.column("key")}
        if not last:
            made["value"] = batch.column("value")
        made |= {"n_words": pa.array(counts, pa.int64()), "runs": int_lists(runs),
                 "items": pa.array(owners, pa.list_(pa.string()))}
        if last:
            made["spans"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        yield pa.RecordBatch.from_pydict(made)


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document's words that lie in a passage of a benchmark item.

    Returns ``key, n_words, n_hit, items, spans``: the number of words, the number inside matched
    windows, the matched items (as strings, sorted) and the matched character spans of the original
    text.  An item shorter than ``window`` words is one window.  Null and empty texts have no words;
    an item without words matches nothing; an item without an id marks words but is not listed.
    Documents never move: the benchmark is sent to them in blocks of about ``block_bytes``.
    """
    spark = documents.sparkSession
    small_batches(spark)
    questions = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("text"))
    size = questions.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    kind = key_type(documents, key)
    out = keyed(documents, key, text).select(
        "key", "value", F.expr("cast(array() as array<int>)").alias("runs"),
        F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        part = questions.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        last = block == blocks - 1
        schema = (f"key {kind}, " + ("" if last else "value string, ") + "n_words bigint, runs array<int>, items array<string>"
                  + (", spans array<struct<start: int, end: int>>" if last else ""))

        def scan(batches, name=uuid.uuid4().hex, shared=shared, last=last):
            return _scan(batches, name, shared, window, last)

        out = out.mapInArrow(scan, schema)
    hit = F.expr("aggregate(sequence(0, size(runs) div 2 - 1), 0L, (n, i) -> n + runs[2 * i + 1] - runs[2 * i])")
    return out.select(F.col("key").alias(key), "n_words", F.when(F.size("runs") > 0, hit).otherwise(F.lit(0).cast("bigint")).alias("n_hit"), "items", "spans")
