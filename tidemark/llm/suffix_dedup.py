"""Suffix-array deduplication: remove every passage that also occurs anywhere else.

Sorting every suffix of a corpus is not affordable, and not needed.  The least hash of the byte groups at
the start of a passage picks one position in it, an anchor, and equal passages pick the same one.  So
only suffixes at anchors are sorted, and of these only the ones whose first bytes, their context, occur
more than once.

A passage is ``PASSAGE`` bytes long.  Where a number of words is given, it ends after that many whole words
if they are shorter.  Its end depends on nothing but the text from its start on, so that equal passages
still pick the same anchor.

The sort is a distributed merge sort.  Each task sorts its suffixes and writes them as runs in which a
suffix leaves out the bytes it shares with the one before it.  The runs are exchanged by range and merged
by a loser tree that knows how many bytes each suffix shares with the last one out and compares only what
comes after them.  Suffixes that share their context then lie side by side, and their passages are compared.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import as_bytes, each_batch, int_lists, key_type, keyed, small_batches
from tidemark.llm.decontamination import merge_runs
from tidemark.llm.jaccard_join import runs
from tidemark.llm.shingles import mixed, powers
from tidemark.session import fresh_path

PASSAGE = 400
# Positions among which a passage's anchor is picked (a power of two), and the bytes of a hashed group.
CHOICES, GROUP = 256, 8
CONTEXT = PASSAGE - CHOICES + 1
NEVER = 1 << 62
# Starts of passages worked on at once, suffix bytes sorted at once in a task, and suffix bytes of one range.
CHUNK, RUN_BYTES, RANGE_BYTES = 1 << 20, 48 << 20, 32 << 20
SPLITTERS = 4_096


class Marks(NamedTuple):
    """Anchors of a text: each serves the passages that start from ``first`` to ``last``."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    context: np.ndarray
    whole: np.ndarray
    end: np.ndarray
    inside: np.ndarray


def context_bytes(words: int | None) -> int:
    """Length of a context: it fits into the shortest passage, words of one letter, and leaves a few choices."""
    return min(CONTEXT, 2 * words - GROUP + 1) if words else CONTEXT


def passage_ends(text: np.ndarray, words: int | None, inside: bool) -> np.ndarray:
    """The end of the passage from each start, as far as the text holds whole passages.

    Words are parted by ASCII white space.  ``inside`` tells that the text begins within a word.
    """
    ends = np.arange(PASSAGE, len(text) + PASSAGE if words else len(text) + 1)
    if words and len(text):
        edges = np.diff(np.concatenate([[False], text > 32, [False]]).astype(np.int8))
        firsts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if inside and text[0] > 32:
            firsts, stops = firsts[1:], stops[1:]
        reached = np.full(len(firsts) + 1, NEVER)  # by the number of words that begin before the start
        reached[:max(0, len(stops) - words + 1)] = stops[words - 1:]
        ends = np.minimum(ends, np.repeat(reached, np.diff(np.concatenate([[-1], firsts, [len(text) - 1]]))))
    return ends[:np.searchsorted(ends, len(text), "right")]


def least_in(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The least value in the window of the given width from each position."""
    least, step, widest = np.zeros(len(widths), values.dtype), 1, widths.max()
    while step <= widest:
        now = np.flatnonzero((widths >= step) & (widths < 2 * step))
        least[now] = np.minimum(values[now], values[now + widths[now] - step])
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return least


def anchors(text: bytes, words: int | None = None) -> Marks:
    """Anchors of all passages of a text, with hashes of their context and of all bytes their passages cover."""
    parts = [_anchors(np.frombuffer(text, np.uint8, min(CHUNK + PASSAGE - 1, len(text) - i), i), i, words, i > 0 and text[i - 1] > 32)
             for i in range(0, len(text), CHUNK)]
    parts = [p for p in parts if p]
    return Marks(*map(np.concatenate, zip(*parts))) if parts else Marks(*[np.zeros(0, np.int64)] * 7)


def _anchors(text: np.ndarray, offset: int, words: int | None, inside: bool) -> Marks | None:
    ends = passage_ends(text, words, inside)[:CHUNK]
    if not len(ends):
        return None
    up, down = powers(len(text) + 1)
    size = context_bytes(words)
    groups = np.lib.stride_tricks.sliding_window_view(text, GROUP)
    groups = np.ascontiguousarray(groups[:len(text) - size + 1]).view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15)
    least = ((groups ^ (groups >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(least), dtype=np.uint64)  # of equal hashes, the first position
    least = least_in(least, np.minimum(ends - np.arange(len(ends)) - size + 1, CHOICES))
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    last = np.concatenate([first[1:] - 1, [len(at) - 1]])
    at = at[first]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * up[:len(text)])])
    end = ends[last]
    within = np.where(first > 0, text[first - 1] > 32, inside).astype(np.int64)
    context = mixed((sums[at + size] - sums[at]) * down[at])
    shape = (within << 16 | (last - first) << 8 | (at - first)).astype(np.uint64)
    whole = mixed((sums[end] - sums[first]) * down[first] + shape)
    return Marks(at + offset, first + offset, last + offset, context.astype(np.int64), whole.astype(np.int64), end + offset, within)


class Suffix(NamedTuple):
    """A suffix at an anchor, as far as its passages reach, and the bytes before it that they cover.

    ``starts`` is the number of its passages; ``inside`` tells that the first one begins within a word.
    """

    text: bytes
    before: bytes
    repeated: bool
    context: int
    whole: int
    starts: int = 0
    inside: bool = False


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common start of two texts that share at least ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def write_run(suffixes: list[Suffix]) -> bytes:
    """Sorted suffixes, each without the bytes it shares with the one before it."""
    lengths = [0, *(shared(a.text, b.text) for a, b in zip(suffixes, suffixes[1:]))]
    numbers = np.array([(n, len(s.text), len(s.before), s.repeated, s.context, s.whole, s.starts, s.inside) for n, s in zip(lengths, suffixes)], np.int64)
    tails = b"".join(s.text[n:] + s.before for n, s in zip(lengths, suffixes))
    body = len(suffixes).to_bytes(8, "little") + np.ascontiguousarray(numbers.T).tobytes() + tails
    return len(body).to_bytes(8, "little") + pa.compress(body, codec="zstd", asbytes=True)


def read_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """Suffixes of a run, each with the number of bytes it shares with the one before it."""
    body = pa.decompress(run[8:], int.from_bytes(run[:8], "little"), codec="zstd", asbytes=True)
    count = int.from_bytes(body[:8], "little")
    numbers = np.frombuffer(body, np.int64, 8 * count, 8).reshape(8, count)
    text, at = b"", 8 + 64 * count
    for start in range(0, count, 1024):
        for n, length, before, repeated, context, whole, starts, inside in numbers[:, start:start + 1024].T.tolist():
            middle = at + length - n
            text = text[:n] + body[at:middle]
            at = middle + before
            yield n, Suffix(text, body[middle:at], bool(repeated), context, whole, starts, bool(inside))


def merge(sorted_runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs with a loser tree; each suffix comes with the bytes it shares with the one before it.

    Every waiting suffix is kept with the length it shares with the last one out.  Of two, the one that
    shares more comes first; only when both share equally much are the bytes after that compared.
    """
    size = 1 << max(0, len(sorted_runs) - 1).bit_length()
    heads: list[Any] = [next(r, None) for r in sorted_runs] + [None] * (size - len(sorted_runs))
    known = [0] * size  # shared with the last suffix out; at first nothing is out

    def winner(a: int, b: int) -> tuple[int, int]:
        """The first and the second of two runs by their next suffix."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        s, t = x[1].text, y[1].text
        n = shared(s, t, known[a])
        first, second = (a, b) if s[n:n + 1] <= t[n:n + 1] else (b, a)
        known[second] = n
        return first, second

    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            return node - size
        first, losers[node] = winner(play(2 * node), play(2 * node + 1))
        return first

    top = play(1)
    while heads[top] is not None:
        yield known[top], heads[top][1]
        heads[top] = next(sorted_runs[top], None)
        known[top] = heads[top][0] if heads[top] else 0
        node = (top + size) // 2
        while node:
            top, losers[node] = winner(top, losers[node])
            node //= 2


def repeats(group: list[Suffix], words: int | None = None) -> Iterator[tuple[Suffix, list[int]]]:
    """Of suffixes that share their context, what passages that occur more than once cover, as starts and ends in turn."""
    different: dict[int, tuple[Suffix, bool]] = {}
    for s in group:
        different[s.whole] = (s, s.repeated or s.whole in different)
    if len(different) == 1:
        (s, repeated), = different.values()
        if repeated:
            yield s, [0, len(s.before) + len(s.text)]
        return
    hashes, reaches = [], []
    for s, _ in different.values():
        text = np.frombuffer(s.before + s.text, np.uint8)
        up, down = powers(len(text) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * up[:len(text)])])
        ends = passage_ends(text, words, s.inside)[:s.starts]
        lengths = (ends - np.arange(len(ends))).astype(np.uint64)
        hashes.append(mixed((sums[ends] - sums[:len(ends)]) * down[:len(ends)] + lengths))
        reaches.append(ends)
    _, number, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    often = np.split(count[number] > 1, np.cumsum([len(h) for h in hashes])[:-1])
    for (s, repeated), found, ends in zip(different.values(), often, reaches):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], found | repeated, [False]]).astype(np.int8)))
        if len(edges):
            edges[1::2] = ends[edges[1::2] - 1]
            yield s, edges.tolist()


def _mark(batch: pa.RecordBatch, words: int | None) -> dict:
    """Anchors of each text; ``start`` is given for a few of them, by hash, to choose ranges from."""
    rows, size = [], context_bytes(words)
    for text in as_bytes(batch.column("value")):
        m = anchors(text, words)
        place = (m.at << 26) | (m.inside << 25) | ((m.end - m.at) << 16) | ((m.at - m.first) << 8) | (m.at - m.last)
        start = [text[a:a + size] if h & 1023 == 0 else None for a, h in zip(m.at.tolist(), m.context.tolist())]
        rows.append((m.context, m.whole, place, start))
    contexts, wholes, places, starts = zip(*rows) if rows else ([], [], [], [])
    return {"context": int_lists(contexts, np.int64), "whole": int_lists(wholes, np.int64), "place": int_lists(places, np.int64),
            "start": pa.array(starts, pa.list_(pa.binary()))}


def _write_runs(batches: Iterator[pa.RecordBatch], splitters: list[bytes], context: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the suffixes at the wanted places; equal ones of a task become one marked as repeated."""
    held: dict[tuple[int, int], Suffix] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        ranges: dict[int, list[Suffix]] = {}
        for s in sorted(held.values()):
            ranges.setdefault(bisect_right(splitters, s.text[:context]), []).append(s)
        for number, suffixes in ranges.items():
            yield pa.RecordBatch.from_pydict({"range": pa.array([number], pa.int32()), "run": pa.array([write_run(suffixes)], pa.binary())})

    for batch in batches:
        for text, marks in zip(as_bytes(batch.column("value")), batch.column("marks").to_pylist()):
            for mark in marks:
                place, name = mark["place"], (mark["context"], mark["whole"])
                if name in held:
                    held[name] = held[name]._replace(repeated=True)
                    continue
                at = place >> 26
                first, last, end = at - (place >> 8 & 255), at - (place & 255), at + (place >> 16 & 511)
                held[name] = Suffix(text[at:end], text[first:at], False, *name, last - first + 1, bool(place >> 25 & 1))
                size += end - first + 200
            if size > RUN_BYTES:
                yield from flush()
                held.clear()
                size = 0
    yield from flush()


def _merge_ranges(batches: Iterator[pa.RecordBatch], words: int | None) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each range and judge each group of suffixes that share their context."""
    schema = pa.schema([("context", pa.int64()), ("whole", pa.int64()), ("covered", pa.list_(pa.int32()))])
    size = context_bytes(words)
    for table in runs(batches, ["range"]):
        rows: list[dict] = []
        group: list[Suffix] = []

        def judge() -> None:
            rows.extend({"context": s.context, "whole": s.whole, "covered": covered} for s, covered in repeats(group, words))

        for common, suffix in merge([read_run(r) for r in table.column("run").to_pylist()]):
            if common < size and group:
                judge()
                group = []
                if len(rows) > 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            group.append(suffix)
        if group:
            judge()
        yield pa.RecordBatch.from_pylist(rows, schema)


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """What is left of a text when its spans are taken out."""
    ends = [0, *(end for _, end in spans)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)]))


def characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without the UTF-8 characters that they hold only in part."""
    whole = []
    for start, end in spans:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if start < end:
            whole.append((start, end))
    return whole


def _remove(batch: pa.RecordBatch) -> dict:
    sizes, removed, all_spans, digests, texts = [], [], [], [], []
    for text, starts in zip(as_bytes(batch.column("value")), batch.column("spans").to_pylist()):
        spans = merge_runs((s["start"], s["end"]) for s in starts or [])
        kept = without(text, spans)
        sizes.append(len(text)), removed.append(len(text) - len(kept)), digests.append(hashlib.sha256(kept).hexdigest())
        all_spans.append([{"start": a, "end": b} for a, b in spans])
        texts.append(without(text, characters(text, spans)).decode())
    return {"n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
            "spans": pa.array(all_spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(texts, pa.string())}


def remove_repeats(documents: DataFrame, *, key: str = "doc_id", text: str = "text", words: int | None = None) -> DataFrame:
    """Each document without the bytes of any ``PASSAGE``-byte string that also starts anywhere else in the corpus.

    With ``words`` (8 or more), strings of that many whole words go too, however short the words are.

    Returns ``key, n_bytes, n_removed, spans, kept_sha256, kept``: the spans are the maximal removed runs of
    bytes, the digest is that of the remaining bytes, and ``kept`` is the remaining text, in which a
    character that was removed only in part stays whole.  All copies of a passage go, the first one too.
    A null text is empty; texts shorter than a passage stay.  Ids must be unique; a row without an id is
    not compared and stays whole.
    """
    if words is not None and words < GROUP:
        raise ValueError(f"a passage needs at least {GROUP} words")
    spark = documents.sparkSession
    small_batches(spark)
    kind, pairs = key_type(documents, key), keyed(documents, key, text)
    named = pairs.where("key is not null")
    path = fresh_path(spark, "anchors")
    (named.mapInArrow(each_batch(_mark, words), f"key {kind}, context array<bigint>, whole array<bigint>, place array<bigint>, start array<binary>")
     .select("key", F.explode(F.arrays_zip("context", "whole", "place", "start")).alias("m")).select("key", "m.*")
     .write.option("compression", "zstd").parquet(path))
    marks = spark.read.parquet(path)
    ranges = marks.count() * (PASSAGE + CHOICES // 2) // RANGE_BYTES + 1
    some = sorted(r[0] for r in marks.where("start is not null").groupBy("context").agg(F.any_value("start").alias("start"))
                  .orderBy(F.xxhash64("context")).limit(SPLITTERS).select("start").collect())
    splitters = sorted({bytes(some[i * len(some) // ranges]) for i in range(1, ranges)}) if some else []
    places = marks.drop("start")
    repeated = places.groupBy("context").agg(F.count("*").alias("n")).where("n > 1").select("context")
    wanted = (places.join(repeated, "context").groupBy("key").agg(F.collect_list(F.struct("context", "whole", "place")).alias("marks")))
    sorted_runs = named.join(wanted, "key").select("value", "marks").mapInArrow(lambda b: _write_runs(b, splitters, context_bytes(words)), "range int, run binary")
    judged = (sorted_runs.repartition("range").sortWithinPartitions("range")
              .mapInArrow(lambda b: _merge_ranges(b, words), "context bigint, whole bigint, covered array<int>"))
    first = F.shiftright("place", 26) - F.shiftright("place", 8).bitwiseAND(255)
    pieces = F.transform(F.expr("sequence(0, size(covered) - 2, 2)"), lambda i: F.struct(
        (first + F.get("covered", i)).alias("start"), (first + F.get("covered", i + 1)).alias("end")))
    spans = places.join(judged, ["context", "whole"]).select("key", F.explode(pieces).alias("span")).groupBy("key").agg(F.collect_list("span").alias("spans"))
    schema = (f"key {kind}, n_bytes bigint, n_removed bigint, kept_sha256 string, spans array<struct<start: bigint, end: bigint>>, kept string")
    nothing = F.expr("cast(null as array<struct<start: bigint, end: bigint>>)").alias("spans")
    whole = named.join(spans, "key", "left").select("key", "value", "spans").unionByName(pairs.where("key is null").select("key", "value", nothing))
    return whole.mapInArrow(each_batch(_remove), schema).select(F.col("key").alias(key), "n_bytes", "n_removed", "spans", "kept_sha256", "kept")
