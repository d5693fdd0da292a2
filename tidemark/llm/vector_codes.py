"""Short codes for vectors: each vector is cut into parts, and each part is named by its nearest codebook entry.

The codebooks come from exact k-means over all rows.  Every block of rows keeps one metric tree for each
part, built from the middle out: anchors that lie far apart take the points nearest to them, are split
further below and merged into larger balls above.  A ball knows the sum and number of its points.  In each
round the entries descend the trees.  An entry that cannot be nearest to any point of a ball is struck from
the list that its children inherit, and once one entry is left, the ball's sum and number go to it whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import whole_vectors
from tidemark.session import bounded_broadcast, work_dir

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
# Rows under one set of trees, and points of a ball that is not split further.
BLOCK, LEAF = 8_192, 64


@dataclass
class Balls:
    """A metric tree as arrays, root first; each ball holds the points from ``start`` to ``stop``."""

    start: np.ndarray
    stop: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    sums: np.ndarray
    children: np.ndarray  # two balls, or -1 for a leaf


def anchored(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Split members among anchors, each the point that was farthest from its own anchor before."""
    x, owner = points[members], np.zeros(len(members), np.int64)
    gap = ((x - x[0]) ** 2).sum(1)
    for anchor in range(1, max(2, min(int(len(x) ** 0.5), 2 * len(x) // LEAF))):
        far = gap.argmax()
        if gap[far] == 0:
            break
        own = ((x - x[far]) ** 2).sum(1)
        nearer = own < gap
        owner[nearer], gap[nearer] = anchor, own[nearer]
    groups = [members[owner == a] for a in range(owner.max() + 1)]
    return [g for g in groups if len(g)]


def grown(points: np.ndarray, members: np.ndarray):
    """A tree of pairs whose leaves are arrays of members; equal points stay in one leaf."""
    groups = anchored(points, members) if len(members) > LEAF else [members]
    if len(groups) == 1:
        return members
    trees, sizes = [grown(points, g) for g in groups], np.array([len(g) for g in groups], float)
    centres = np.array([points[g].mean(0) for g in groups])
    spans = np.array([((points[g] - c) ** 2).sum(1).max() ** 0.5 for g, c in zip(groups, centres)])

    def around(i: int) -> np.ndarray:
        """Radius of a ball around ball ``i`` and each other one."""
        reach = (np.sqrt(((centres - centres[i]) ** 2).sum(1)) + spans + spans[i]) / 2
        reach = np.maximum(np.maximum(reach, spans), spans[i])
        reach[(sizes == 0) | (np.arange(len(sizes)) == i)] = np.inf
        return reach

    costs = np.array([around(i) for i in range(len(trees))])
    for _ in range(len(trees) - 1):
        i, j = np.unravel_index(costs.argmin(), costs.shape)
        spans[i] = costs[i, j]
        centres[i] = (centres[i] * sizes[i] + centres[j] * sizes[j]) / (sizes[i] + sizes[j])
        trees[i], sizes[i], sizes[j] = (trees[i], trees[j]), sizes[i] + sizes[j], 0
        costs[j, :] = costs[:, j] = np.inf
        costs[i, :] = costs[:, i] = around(i)
    return trees[i]


def metric_tree(points: np.ndarray) -> tuple[Balls, np.ndarray]:
    """The balls over whole-number points, and the order of the points that they refer to."""
    order: list[np.ndarray] = []
    spans: list[list[int]] = []
    children: list[list[int]] = []
    waiting, at = [(grown(points, np.arange(len(points))), -1, 0)], 0
    while waiting:  # first in, last out: a ball is followed by all that it holds
        tree, parent, side = waiting.pop()
        if parent >= 0:
            children[parent][side] = len(spans)
        children.append([-1, -1])
        if isinstance(tree, tuple):
            waiting += [(tree[1], len(spans), 1), (tree[0], len(spans), 0)]
            spans.append([at, -1])
        else:
            order.append(tree)
            spans.append([at, at + len(tree)])
            at += len(tree)
    for ball in range(len(spans) - 1, -1, -1):
        if spans[ball][1] < 0:
            spans[ball][1] = spans[children[ball][1]][1]
    placed, (start, stop) = np.concatenate(order), np.array(spans).T
    x = points[placed]
    sums = np.array([x[a:b].sum(0) for a, b in spans])
    centre = sums / (stop - start)[:, None]
    radius = np.array([((x[a:b] - c) ** 2).sum(1).max() ** 0.5 for (a, b), c in zip(spans, centre)])
    return Balls(start, stop, centre, radius, sums, np.array(children)), placed


def owned(balls: Balls, points: np.ndarray, book: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """``(first, entry, ball)``: whole balls with their nearest entry, then single points with ``ball`` None.

    ``points`` are in the order of the tree.  Of equally near entries the first is taken.
    """
    apart = np.sqrt(((book[:, None] - book) ** 2).sum(2).astype(float))
    first = np.array([not (apart[e, :e] == 0).any() for e in range(len(book))])
    nodes, lists = np.zeros(1, np.int64), first[None]
    while len(nodes):
        gaps = np.where(lists, ((balls.centre[nodes, None] - book) ** 2).sum(2), np.inf)
        near = gaps.argmin(1)
        least = gaps[np.arange(len(nodes)), near, None]
        # Even at the point of the ball that suits an entry best, the nearest one stays ahead by more than rounding.
        lists = lists & (gaps - least <= 2 * balls.radius[nodes, None] * apart[near] + 1e-9 * (least + 1) + 1e-9 * np.where(lists, gaps, 0))
        alone = lists.sum(1) == 1
        yield balls.start[nodes[alone]], near[alone], nodes[alone]
        nodes, lists = nodes[~alone], lists[~alone]
        leaf = balls.children[nodes, 0] < 0
        if leaf.any():
            sizes = (balls.stop - balls.start)[nodes[leaf]]
            which = np.repeat(balls.start[nodes[leaf]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            gaps = ((points[which, None] - book) ** 2).sum(2)
            gaps[~np.repeat(lists[leaf], sizes, axis=0)] = np.iinfo(np.int64).max
            yield which, gaps.argmin(1), None
        nodes, lists = balls.children[nodes[~leaf]].ravel(), np.repeat(lists[~leaf], 2, axis=0)


def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows, each with its ids, its labels and the trees of all parts."""
    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        x = rows.column("vector").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(rows), PARTS, -1)
        trees = [(*metric_tree(x[:, p]), x[:, p].astype(np.int32)) for p in range(PARTS)]
        ends = pa.array([0, len(rows)], pa.int32())
        lists = {n: pa.ListArray.from_arrays(ends, rows.column(n).combine_chunks()) for n in ("key", "label")}
        return pa.RecordBatch.from_pydict(lists | {"trees": pa.array([pickle.dumps(trees)], pa.binary())})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            room = BLOCK - sum(map(len, held))
            held.append(batch.slice(0, room))
            batch = batch.slice(room)
            if sum(map(len, held)) == BLOCK:
                yield block(held)
                held = []
    if held:
        yield block(held)


def centres_after(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry becomes the mean, rounded down, of the parts nearest to it."""
    width = books.shape[2]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column("trees").to_pylist():
                for part, (balls, order, x) in enumerate(pickle.loads(trees)):
                    x = x[order].astype(np.int64)
                    for first, entry, ball in owned(balls, x, books[part]):
                        np.add.at(sums[part], entry, x[first] if ball is None else balls.sums[ball])
                        np.add.at(counts[part], entry, 1 if ball is None else (balls.stop - balls.start)[ball])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry],
                                          "sums": pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))})

    found = (blocks.select("trees").mapInArrow(gather, "part bigint, entry bigint, n bigint, sums array<bigint>")
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)]))
    after = books.copy()
    for r in found.collect():  # one row for each entry
        after[r.part, r.entry] = [int(r[f"s{i}"]) // r.n for i in range(width)]
    return after


def compress_vectors(rows: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``key, label, code, error, label_error`` of every usable row, and the codebooks by part, entry and position.

    Vectors are cut into ``PARTS`` equal parts of ``floor(4096 * x)``.  Codebooks start from the rows of the
    ``ENTRIES`` least ids (nulls last, equal ids by vector), or from all rows if there are fewer.  ``code`` has
    two hex digits for each part, ``error`` is the squared distance between a vector and its entries, and
    ``label_error`` its sum over all rows of the same label; rows without a label count as one.  Rows without
    a usable vector (see :func:`~tidemark.llm.vectors.whole_vectors`) are left out; repeated rows all stay.
    """
    work_dir(rows.sparkSession)
    kept = whole_vectors(rows, vector, SCALE, {key: "key", label: "label"}, PARTS)
    kinds = {n: kept.schema[n].dataType.simpleString() for n in ("key", "label")}
    least = kept.orderBy(F.col("key").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    width = len(least[0].vector) // PARTS if least else 0
    books = np.array([r.vector for r in least], np.int64).reshape(len(least), PARTS, width).transpose(1, 0, 2)
    blocks = kept.mapInArrow(planted, f"key array<{kinds['key']}>, label array<{kinds['label']}>, trees binary").checkpoint()
    for _ in range(ROUNDS if least else 0):
        books = centres_after(blocks, books)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column("trees").to_pylist()):
                keys, labels = (batch.column(n).slice(i, 1).flatten() for n in ("key", "label"))
                codes, errors = np.zeros((len(keys), PARTS), np.uint8), np.zeros(len(keys), np.int64)
                for part, (balls, order, x) in enumerate(pickle.loads(trees)):
                    x, nearest = x[order].astype(np.int64), np.zeros(len(keys), np.int64)
                    for first, entry, ball in owned(balls, x, books[part]):
                        if ball is not None:
                            sizes = (balls.stop - balls.start)[ball]
                            first = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                            entry = np.repeat(entry, sizes)
                        nearest[first] = entry
                    codes[order, part] = nearest
                    errors[order] += ((x - books[part][nearest]) ** 2).sum(1)
                yield pa.RecordBatch.from_pydict({"key": keys, "label": labels, "code": [c.tobytes().hex() for c in codes], "error": errors})

    coded = blocks.mapInArrow(name, f"key {kinds['key']}, label {kinds['label']}, code string, error bigint").checkpoint()
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(totals), F.col("label").eqNullSafe(F.col("_label"))).drop("_label"), books
