"""Keep a passage of many words only in the first document that holds it.

Two equal runs of ``WORDS`` words choose the same group of ``SEED`` words in them, the one with the least
hash (their seed).  So documents that share a run also share its seed, and only places with a shared seed
are looked at.  A place is the seed with the words around it that a run through the seed can reach.

* Places that are equal in full need no search: the first document keeps them.
* Unequal places around one seed are a reference shard.  Its suffix automaton grows document by document,
  in the order of ids.  Each document is first streamed through it: the matching statistics, the length of
  the longest match that ends at each word, show which runs an earlier document holds.
* A seed with very many unequal places is cut into its runs, which are then compared as equal places are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import as_bytes, small_batches, written
from tidemark.llm.shingles import mixed, powers

WORDS, SEED = 13, 5
# Words before a seed that a run through it can hold, and all words of a place.
BEFORE, PLACE = WORDS - SEED, 2 * WORDS - SEED
# Places of one shard; beyond that a seed is cut into runs.
SHARD = 2_000
# Bytes of text that are hashed together.
TOGETHER = 1 << 20
_factors = np.random.default_rng(31).integers(0, 1 << 63, PLACE, np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the number of words up to the end of each text."""
    flat = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    blank = (flat == 32) | ((flat >= 9) & (flat <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    up, down = powers(len(flat) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * up[:len(flat)])])
    ends = np.cumsum([len(t) + 1 for t in texts]) + 1
    return mixed((sums[stops] - sums[starts]) * down[starts]), np.searchsorted(starts, ends)


def seeds(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, position, seed, place)`` of every seed: the text's number, the word in it, and two hashes."""
    if len(words) < WORDS:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    text = np.searchsorted(ends, np.arange(len(words)), side="right")
    groups = mixed(sum(words[i:len(words) - SEED + 1 + i] * _factors[i] for i in range(SEED)))
    runs = np.flatnonzero(text[:len(words) - WORDS + 1] == text[WORDS - 1:])
    least = np.lib.stride_tricks.sliding_window_view(groups, BEFORE + 1)[runs].argmin(1)
    at = np.unique(runs + least)
    around = at[:, None] + np.arange(-BEFORE, PLACE - BEFORE)
    first = np.concatenate([[0], ends])[text[at]]
    inside = (around >= first[:, None]) & (around < ends[text[at]][:, None])
    place = mixed((np.where(inside, words[np.clip(around, 0, len(words) - 1)], 0) * _factors).sum(1, dtype=np.uint64))
    return text[at], at - first, groups[at], place


def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds of each document."""
    for batch in batches:
        texts, start = as_bytes(batch.column("text")), 0
        while start < len(texts):
            stop, size = start + 1, len(texts[start])
            while stop < len(texts) and size + len(texts[stop]) < TOGETHER:
                size, stop = size + len(texts[stop]), stop + 1
            text, at, seed, place = seeds(*word_hashes(texts[start:stop]))
            own = pa.array(text + start)
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc").take(own), "copy": batch.column("copy").take(own), "at": at.astype(np.int32),
                                              "seed": seed.view(np.int64), "place": place.view(np.int64)})
            start = stop


def cut_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the asked places of each document; places of a crowded seed as single runs."""
    for batch in batches:
        out: list[tuple] = []
        for doc, copy, text, places in zip(*(batch.column(n).to_pylist() for n in ("doc", "copy", "text", "places"))):
            words, _ = word_hashes([text.encode()])
            for p in places:
                start, stop = max(p["at"] - BEFORE, 0), min(p["at"] - BEFORE + PLACE, len(words))
                if p["crowded"]:
                    out += [(doc, copy, i, int(mixed((words[i:i + WORDS] * _factors[:WORDS]).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0]), None)
                            for i in range(start, stop - WORDS + 1)]
                else:
                    out.append((doc, copy, start, p["seed"], words[start:stop].tobytes()))
        columns = list(zip(*out)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_pydict({n: pa.array(c, t) for n, c, t in zip(("doc", "copy", "start", "seed", "words"), columns, kinds)})


class SuffixAutomaton:
    """All word sequences inside the texts added so far; every state stands for sequences that end at the same places."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[int]) -> None:
        """Add a text."""
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._exactly(last, word, known)
                continue
            state = self._state({}, 0, self.length[last] + 1)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = state
                last = self.link[last]
            if last >= 0:
                self.link[state] = self._exactly(last, word, self.next[last][word])
            last = state

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _exactly(self, before: int, word: int, state: int) -> int:
        """The state whose longest sequence is that of ``before`` and the word; split off if it is not there yet."""
        length = self.length[before] + 1
        if self.length[state] == length:
            return state
        apart = self._state(dict(self.next[state]), self.link[state], length)
        self.link[state] = apart
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = apart
            before = self.link[before]
        return apart

    def matches(self, words: list[int]) -> Iterator[int]:
        """For each word, the length of the longest sequence ending there that occurs in a text."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def stream_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that an earlier document of the same shard holds.  Rows come sorted by seed, then document."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(n).to_pylist() for n in ("seed", "doc", "copy", "start", "words")))

    found: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_pydict({n: pa.array(c, t) for n, c, t in zip(
            ("doc", "copy", "start", "stop"), columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))})

    for _, shard in groupby(rows(), key=lambda r: r[0]):
        earlier = SuffixAutomaton()
        for doc, places in groupby(shard, key=lambda r: r[1]):
            texts = [(copy, start, np.frombuffer(words, np.uint64).tolist()) for _, _, copy, start, words in places]
            for copy, start, words in texts:
                ends = [i for i, n in enumerate(earlier.matches(words), 1) if n >= WORDS]
                if ends:  # runs in one place overlap, as all go through its seed
                    found.append((doc, copy, start + ends[0] - WORDS, start + ends[-1]))
            for _, _, words in texts:
                earlier.add(words)
        if len(found) > 50_000:
            yield batch()
            found.clear()
    yield batch()


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the marked words out of each text."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(as_bytes(batch.column("text")), batch.column("spans").to_pylist()):
            words = text.split()
            stay = np.ones(len(words), bool)
            for s in spans or ():
                stay[max(s["start"], 0):s["stop"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            kept.append(b" ".join(words if not removed[-1] else [words[i] for i in np.flatnonzero(stay)]).decode())
        yield pa.RecordBatch.from_pydict({"key": batch.column("doc"), "n_words": pa.array(counts, pa.int64()),
                                          "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})


def with_first(places: DataFrame, by: list[str]) -> DataFrame:
    """Add ``first``: the earliest document that holds an equal place, where the columns ``by`` decide what is equal.

    The first holders are written down before the join, so that Spark can split a place that very many documents share.
    """
    return places.join(written(places.groupBy(*by).agg(F.min("doc").alias("first"))), by)


def keep_first_passages(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_removed, kept``: each document without the runs of ``WORDS`` words that an earlier one holds.

    Words are what ASCII white space separates, compared as they are; kept words are joined by one space.  Ids are whole numbers, and
    "earlier" means a smaller id.  Runs are judged on the input: a passage that is removed here still counts for later documents.  A
    null text has no words.  Documents without an id keep everything and remove nothing elsewhere.  Documents that share an id are cut
    each on its own, never because of each other.
    """
    spark = documents.sparkSession
    small_batches(spark)
    docs = documents.select(F.col(f"`{key}`").cast("bigint").alias("doc"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).withColumn("copy", F.xxhash64("text"))
    found = docs.where("doc is not null").mapInArrow(find_seeds, "doc bigint, copy bigint, at int, seed bigint, place bigint")
    shared = written(found.groupBy("seed").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), (F.min("place") == F.max("place")).alias("alike"))
                     .where("first < last").drop("last"))
    places = written(found.join(shared, "seed").where("not alike or doc > first"))
    whole = [F.col("at") - BEFORE, F.col("at") - BEFORE + PLACE]
    marks = [places.where("alike").select("doc", "copy", *whole)]
    unlike = written(with_first(places.where("not alike").drop("first"), ["seed", "place"]).select("doc", "copy", "at", "seed", "first"))
    marks.append(unlike.where("doc > first").select("doc", "copy", *whole))
    holders = unlike.where("doc = first")
    crowded = holders.groupBy("seed").agg(F.count("*").alias("n")).where(F.col("n") > SHARD).select("seed", F.lit(True).alias("crowded"))
    asked = (holders.join(crowded, "seed", "left").groupBy("doc", "copy")
             .agg(F.collect_list(F.struct("at", "seed", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("places")))
    cut = written(docs.join(asked, ["doc", "copy"]).select("doc", "copy", "text", "places")
                  .mapInArrow(cut_places, "doc bigint, copy bigint, start int, seed bigint, words binary"))
    marks.append(cut.where("words is not null").repartition("seed").sortWithinPartitions("seed", "doc")
                 .mapInArrow(stream_shards, "doc bigint, copy bigint, start int, stop int"))
    marks.append(with_first(cut.where("words is null").drop("words"), ["seed"]).where("doc > first").select("doc", "copy", "start", F.col("start") + WORDS))
    spans = marks[0].union(marks[1]).union(marks[2]).union(marks[3]).toDF("doc", "copy", "start", "stop")
    spans = spans.groupBy("doc", "copy").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    kind = documents.schema[key].dataType.simpleString()
    return (docs.join(spans, ["doc", "copy"], "left").select("doc", "text", "spans")
            .mapInArrow(cut_words, "key bigint, n_words bigint, n_removed bigint, kept string").withColumn("key", F.col("key").cast(kind)))
