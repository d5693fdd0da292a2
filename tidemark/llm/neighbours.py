"""Approximate nearest neighbours by multiprobe hashing on random projections.

Each of ``TABLES`` hash tables cuts a few Gaussian (2-stable) projections into cells of equal width.
A query visits the buckets of a table in the order of the estimated chance that a near neighbour lies
there, until the chances add up to a share.  That share is fitted on the true neighbours of some queries, which
one pass over all rows finds.  Queries and rows that meet in a bucket are compared by one matrix product; the
tables' candidates are merged and ranked by exact score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir

TABLES, WIDTH, SEED = 8, 1.5, 3
# Rows of one bucket on average, and rows and queries that meet in one task; larger buckets are split.
BUCKET_ROWS, BLOCK_ROWS = 4_000, 4_096
# Queries whose true neighbours the visited share is fitted on, and the recall to reach there.
SAMPLE_QUERIES, RECALL = 200, 0.95
_SPAN = np.arange(-4, 4)  # cells of one projection; unit vectors hardly ever lie outside
_phi = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2 ** 0.5)), otypes=[float])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Hashing:
    """Projections of all tables, and the order in which a query visits buckets.

    Rows are scaled by the largest norm and get one more component that makes them unit vectors, so
    the largest inner product is the smallest distance whatever the norms are.
    """

    def __init__(self, dimensions: int, rows: int, largest: float):
        self.largest = largest
        self.cuts = max(1, round(log(max(rows / BUCKET_ROWS, 1)) / log(2.3)))
        rng = np.random.default_rng(SEED)
        self.lines = rng.standard_normal((dimensions + 1, TABLES * self.cuts))
        self.shift = rng.random(TABLES * self.cuts) * WIDTH
        self.near, self.share = 0.5, 1.0

    def places(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Positions on every projection, as (row, table, projection)."""
        norms = np.linalg.norm(x, axis=1, keepdims=True)
        scaled = x / (norms if query else self.largest)
        last = np.zeros_like(norms) if query else np.sqrt(np.clip(1 - (norms / self.largest) ** 2, 0, None))
        return (np.hstack([scaled, last]) @ self.lines + self.shift).reshape(len(x), TABLES, self.cuts)

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """Bucket number of each row in each table."""
        cells = np.clip(np.floor(self.places(x) / WIDTH), _SPAN[0], _SPAN[-1]).astype(np.int64) - _SPAN[0]
        return (cells * len(_SPAN) ** np.arange(self.cuts)).sum(2)

    def probes(self, x: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each query and table, buckets in the order of estimated success, and the chances added up before each."""
        shift = self.shift.reshape(TABLES, self.cuts)
        centre = (self.places(x, query=True) - shift) * self.near + shift
        edges = np.concatenate([[-np.inf], _SPAN[1:] * WIDTH, [np.inf]])
        chances = np.diff(_phi((edges - centre[..., None]) / max(1e-3, (1 - self.near ** 2) ** 0.5)), axis=3)
        for i in range(len(x)):
            for table in range(TABLES):
                chance, bucket = np.ones(1), np.zeros(1, np.int64)
                for j in range(self.cuts):
                    chance = np.multiply.outer(chance, chances[i, table, j]).ravel()
                    bucket = np.add.outer(bucket, np.arange(len(_SPAN)) * len(_SPAN) ** j).ravel()
                    keep = np.flatnonzero(chance > 1e-6 * chance.max())
                    chance, bucket = chance[keep], bucket[keep]
                order = np.argsort(-chance, kind="stable")
                yield i, table, bucket[order], np.cumsum(chance[order]) - chance[order]

    def fit(self, queries: np.ndarray, whose: np.ndarray, neighbours: np.ndarray) -> None:
        """Choose how much each query visits, so that known neighbours are found; ``whose`` numbers the query of each."""
        if not len(neighbours):
            return
        close = (queries[whose] * neighbours).sum(1) / np.linalg.norm(queries[whose], axis=1) / self.largest
        self.near = float(np.clip(np.median(close), 0.05, 0.98))
        where, needed = self.buckets(neighbours), np.full(len(neighbours), np.inf)
        for i, table, buckets, before in self.probes(queries):
            chance, own = dict(zip(buckets.tolist(), before.tolist())), np.flatnonzero(whose == i)
            needed[own] = np.minimum(needed[own], [chance.get(b, 1.0) for b in where[own, table].tolist()])
        self.share = float(np.quantile(needed, RECALL)) + 1e-9


def true_neighbours(rows: DataFrame, names: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of largest inner product with each of a few queries: the query's number and the vector of each.

    Every row is compared; a partition passes on only its best ``k`` for each query.
    """
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, kept = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k, queries.shape[1]))
        for batch in batches:
            x = matrix(batch.column("vector"))
            fresh = np.where(names[:, None] == batch.column("key").to_numpy(), -np.inf, queries @ x.T)
            both = np.hstack([scores, fresh])
            for i, places in enumerate(np.argpartition(-both, k - 1, axis=1)[:, :k]):
                old, new = places[places < k], places[places >= k] - k
                scores[i], kept[i] = both[i, np.concatenate([old, new + k])], np.vstack([kept[i, old], x[new]])
        who, place = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_pydict({"query": pa.array(who, pa.int32()), "score": scores[who, place],
                                          "vector": pa.array(list(kept[who, place]), pa.list_(pa.float64()))})

    found = rows.mapInArrow(best, "query int, score double, vector array<double>")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    table = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "vector").toArrow()
    return table.column("query").to_numpy(), matrix(table.column("vector")) if len(table) else np.zeros((0, queries.shape[1]))


def best_of(group: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows for each query of one bucket, by exact score; the rows' own ids are left out."""
    asked = group.column("asks").to_numpy()
    ids, x = group.column("key").to_numpy(), matrix(group.column("vector"))
    queries, found = np.flatnonzero(asked), np.flatnonzero(~asked)
    out: list[tuple] = []
    rows, names = x[found], ids[found]
    for start in range(0, len(queries) if len(found) else 0, 256):
        part = queries[start:start + 256]
        rough = x[part] @ rows.T
        for q, line in zip(part, rough):
            line[names == ids[q]] = -np.inf
            if len(line) > k:
                # all rows that tie with the k-th stay, so that equal scores are ordered by id
                near = np.flatnonzero(line >= np.partition(line, -k)[-k] - 1e-9)
            else:
                near = np.arange(len(line))
            near = near[np.isfinite(line[near])]
            exact = (rows[near] * x[q]).sum(1)
            order = np.lexsort((names[near], -exact))[:k]
            out.append((np.full(len(order), ids[q]), names[near][order], exact[order]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query", "neighbour", "score"), columns)))


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query, rank, neighbour, score``: for each query the ``k`` rows of largest inner product found.

    Ids are whole numbers, each given once; a row is never its own neighbour.  Equal scores are ordered
    by id.  Vectors that are null, all zero, or hold a null or a number that is not finite take no part,
    on either side; nor do those of another length than most (of two equally common lengths the greater
    counts).  Buckets of any size are searched whole: large ones are split over several tasks.  A query
    whose buckets hold fewer than ``k`` rows is compared with all rows.
    """
    spark = rows.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(f"`{vector}`")
        bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.where(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)).select(
            F.col(f"`{key}`").cast("bigint").alias("key"), v.cast("array<double>").alias("vector"))

    schema = "query bigint, rank int, neighbour bigint, score double"
    rows, queries = usable(rows), usable(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    common = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("count"), F.max(square).alias("largest")).orderBy(F.desc("count"), F.desc("n")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    dimensions, count, largest = common
    rows, queries = (df.where(F.size("vector") == dimensions) for df in (rows, queries))
    hashing = Hashing(dimensions, count, largest ** 0.5)
    some = queries.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_QUERIES).toArrow()
    if len(some):
        asked = matrix(some.column("vector"))
        hashing.fit(asked, *true_neighbours(rows, some.column("key").to_numpy(), asked, k))
    shared = spark.sparkContext.broadcast(hashing)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.buckets(matrix(batch.column("vector")))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "vector": batch.column("vector"),
                "buckets": pa.array((found * TABLES + np.arange(TABLES)).tolist(), pa.list_(pa.int64()))})

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited: list[list[int]] = [[] for _ in range(len(batch))]
            for i, table, buckets, before in shared.value.probes(matrix(batch.column("vector"))):
                visited[i] += (buckets[before < shared.value.share] * TABLES + table).tolist()
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "vector": batch.column("vector"),
                                              "buckets": pa.array(visited, pa.list_(pa.int64()))})

    placed = "key bigint, vector array<double>, buckets array<bigint>"
    work_dir(spark)
    held = rows.mapInArrow(place, placed).select("key", "vector", F.explode("buckets").alias("bucket"))
    asked = queries.mapInArrow(visit, placed).select("key", "vector", F.explode("buckets").alias("bucket"))
    found = best_in_buckets(held, asked, k).checkpoint()
    enough = found.groupBy("query").count().where(F.col("count") >= min(k, count)).select(F.col("query").alias("key"))
    short = queries.join(enough, "key", "left_anti")
    if short.isEmpty():
        return found
    whole = F.lit(-1).cast("bigint").alias("bucket")  # one bucket that holds every row
    rest = best_in_buckets(rows.select("*", whole), short.select("*", whole), k)
    return found.join(enough, found.query == enough.key, "left_semi").unionByName(rest)


def best_in_buckets(held: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``query, rank, neighbour, score``: the ``k`` best of the rows that share a bucket with each query.

    Both sides have ``key, vector, bucket``.  A large bucket is cut into blocks that meet in tasks of their own.
    """
    blocks = (held.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
              .join(asked.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("query_blocks")), "bucket"))

    def spread(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        """Deal each side's rows over its own blocks and copy them to every block of the other side."""
        return (df.join(blocks, "bucket").withColumn(own, F.pmod(F.xxhash64("key"), F.col(f"{own}s")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}s") - 1)))
                .select("bucket", "row_block", "query_block", F.lit(asks).alias("asks"), "key", "vector"))

    meeting = spread(held, "row_block", "query_block", False).unionByName(spread(asked, "query_block", "row_block", True))
    found = meeting.groupBy("bucket", "row_block", "query_block").applyInArrow(
        lambda group: best_of(group, k), "query bigint, neighbour bigint, score double")
    merged = found.groupBy("query", "neighbour").agg(F.max("score").alias("score"))
    # A query has at most k candidates from each block it visited.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "neighbour", "score"))), 1, k)
    return (merged.groupBy("query").agg(best.alias("best")).select("query", F.posexplode("best").alias("rank", "b"))
            .select("query", (F.col("rank") + 1).alias("rank"), "b.neighbour", "b.score"))
