"""N-gram Jaccard join: documents whose sets of five-word shingles are alike.

Documents with the same set are one text.  Texts that share a band of MinHash values are compared value
by value, and a pair is dropped as soon as the chance that it reaches the threshold, given the matches
so far, is below ``TOLERANCE``.  What is left forms candidate groups; in each group all pairs that
survive the same test are verified on their exact shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import as_bytes, each_batch, key_type, keyed, small_batches
from tidemark.llm.components import connected_components
from tidemark.llm.shingles import HASHES, minhashes, mixed, shingles
from tidemark.session import work_dir

THRESHOLD, TOLERANCE = 0.8, 1e-3
# At similarity 0.8, two texts share none of 25 bands of 5 values once in 20,000 times.
BANDS, BAND_VALUES = 25, 5
STEP = 32
# Texts that are compared in one task; a larger bucket or group is split into pairs of blocks.
BUCKET_BLOCK, GROUP_BLOCK = 4_096, 1_024


def needed_matches(threshold: float, tolerance: float) -> list[int]:
    """Fewest matches after each ``STEP`` values with which a pair can still reach the threshold.

    The similarity starts as equally likely anywhere from 0 to 1; values are compared by one byte, so
    others match once in 256 times too.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    match = s + (1 - s) / 256
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        k = np.arange(n + 1)[:, None]
        log_chance = k * np.log(match) + (n - k) * np.log1p(-match)
        chance = np.exp(log_chance - log_chance.max(1, keepdims=True))
        reach = chance[:, s >= threshold].sum(1) / chance.sum(1)
        needed.append(int(np.argmax(reach >= tolerance)))
    return needed


def survivors(one: np.ndarray, others: np.ndarray, needed: list[int]) -> np.ndarray:
    """Which of ``others`` may reach the threshold with ``one``, looking at more values only while they may."""
    alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for i, least in enumerate(needed):
        part = slice(i * STEP, (i + 1) * STEP)
        matches = matches + (others[alive, part] == one[part]).sum(1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
        if not len(alive):
            break
    return alive


def runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Rows that are equal in ``names``, from batches in which such rows follow each other."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = list(zip(*(table.column(n).to_pylist() for n in names)))
        cuts = [0] + [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]] + [len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and keys[start] != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.concat_tables(held)


def in_blocks(df: DataFrame, counts: DataFrame, group: str, size: int) -> DataFrame:
    """Give each row the pairs of blocks ``i <= j`` of its group in which it must meet others.

    A group of at most ``size`` rows is the one pair (0, 0).  ``own`` is the row's block.
    """
    blocks = counts.select(group, F.ceil(F.col("n") / size).alias("blocks"))
    return (df.join(blocks, group).withColumn("own", F.pmod(F.xxhash64("text_id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("blocks", "other"))


def facing(group: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with the rows it must be compared with: later ones, or those of the other block."""
    own, i, j = group.column("own").to_numpy(), group.column("i")[0].as_py(), group.column("j")[0].as_py()
    for row in range(len(own)):
        if i == j:
            yield row, np.arange(row + 1, len(own))
        elif own[row] == i:
            yield row, np.flatnonzero(own == j)


def sketches(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(group), HASHES)


def find(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _sign(batch: pa.RecordBatch) -> dict:
    """The set's digest, its bands and one byte of each MinHash value; null for texts without words."""
    digests, bands, bytes_ = [], [], []
    for text in as_bytes(batch.column("value")):
        found = shingles(text)
        if not len(found):
            digests.append(None), bands.append(None), bytes_.append(None)
            continue
        least = minhashes(found)
        rows = least[:BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES).astype(np.uint64)
        band = np.arange(1, BANDS + 1, dtype=np.uint64)
        for column in rows.T:
            band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + column)
        digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
        bands.append(band.astype(np.int64))
        bytes_.append((least >> np.uint32(24) ^ least).astype(np.uint8).tobytes())
    return {"digest": pa.array(digests, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64())), "sketch": pa.array(bytes_, pa.binary())}


def candidate_links(texts: DataFrame, needed: list[int]) -> DataFrame:
    """Enough pairs ``a, b`` of surviving texts to connect all texts of a bucket that survive with each other."""
    kind = key_type(texts, "text_id")
    bands = texts.select("text_id", F.explode("bands").alias("band"))
    counts = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = in_blocks(bands, counts, "band", BUCKET_BLOCK).join(texts.select("text_id", "sketch"), "text_id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["band", "i", "j"]):
            s, ids, parent = sketches(group), group.column("text_id"), list(range(len(group)))
            pairs = []
            for row, others in facing(group):
                for other in others[survivors(s[row], s[others], needed)].tolist():
                    a, b = find(parent, row), find(parent, other)
                    if a != b:
                        parent[b] = a
                        pairs.append((row, other))
            if pairs:
                a, b = (ids.take(list(side)).combine_chunks() for side in zip(*pairs))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return (met.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
            .select("band", "i", "j", "own", "text_id", "sketch").mapInArrow(link, f"a {kind}, b {kind}").distinct())


def verified(group: pa.Table, needed: list[int], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a group, how many documents it is linked to, and a text that stands for its links."""
    s, copies = sketches(group), group.column("copies").to_numpy()
    sets = [shingles(t) for t in as_bytes(group.column("value").combine_chunks())]
    sizes = np.array([len(x) for x in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, number, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[number]
    bits = np.zeros((len(sets), shared.sum() // 8 + 1), np.uint8)
    at = shared[number]
    np.bitwise_or.at(bits, (owner[at], column[at] >> 3), (1 << (column[at] & 7)).astype(np.uint8))
    links, parent = np.zeros(len(sets), np.int64), list(range(len(sets)))
    for row, others in facing(group):
        near = others[survivors(s[row], s[others], needed)]
        for start in range(0, len(near), 256):
            part = near[start:start + 256]
            both = np.bitwise_count(bits[part] & bits[row]).sum(1, dtype=np.int64)
            part = part[both >= threshold * (sizes[part] + sizes[row] - both)]
            links[row] += copies[part].sum()
            links[part] += copies[row]
            for other in part.tolist():
                a, b = sorted((find(parent, row), find(parent, other)))
                parent[b] = a
    return links, np.array([find(parent, x) for x in range(len(sets))])


def similar_documents(documents: DataFrame, *, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """``key, class_id, n_links`` for every document.

    ``n_links`` is the number of other documents whose similarity is at least ``threshold``; documents
    that links connect, directly or through others, have the same ``class_id``, the least id among them.
    Null and empty texts have no shingles: each is a class of its own without links.  A text of fewer
    than five words is one shingle.  Ids must be unique and not null.
    """
    spark = documents.sparkSession
    small_batches(spark)
    work_dir(spark)
    kind, needed, pairs = key_type(documents, key), needed_matches(threshold, tolerance), keyed(documents, key, text)
    signed = pairs.mapInArrow(each_batch(_sign), f"key {kind}, digest binary, bands array<bigint>, sketch binary").checkpoint()
    texts = (signed.where("digest is not null").groupBy("digest")
             .agg(F.min("key").alias("text_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")))
    texts = texts.checkpoint()
    groups = connected_components(candidate_links(texts, needed)).select(F.col("node").alias("text_id"), F.col("component").alias("candidates"))
    sizes = groups.groupBy("candidates").agg(F.count("*").alias("n"))
    members = in_blocks(groups, sizes, "candidates", GROUP_BLOCK).join(texts.select("text_id", "copies", "sketch"), "text_id")
    members = members.join(pairs.withColumnRenamed("key", "text_id"), "text_id")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["candidates", "i", "j"]):
            links, roots = verified(group, needed, threshold)
            linked = np.flatnonzero(links)
            ids = group.column("text_id")
            yield pa.RecordBatch.from_pydict({"a": ids.take(linked).combine_chunks(), "b": ids.take(roots[linked]).combine_chunks(),
                                              "links": pa.array(links[linked], pa.int64())})

    links = (members.repartition("candidates", "i", "j").sortWithinPartitions("candidates", "i", "j")
             .select("candidates", "i", "j", "own", "text_id", "copies", "sketch", "value")
             .mapInArrow(verify, f"a {kind}, b {kind}, links bigint").checkpoint())
    classes = connected_components(links).withColumnRenamed("node", "text_id")
    counted = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    judged = (texts.select("digest", "text_id", "copies").join(classes, "text_id", "left").join(counted, "text_id", "left")
              .select("digest", F.coalesce("component", "text_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.select("key", "digest").join(judged, "digest", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))
