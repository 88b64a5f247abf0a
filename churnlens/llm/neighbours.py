"""Nearest neighbours through vantage-point trees, one for each shard of the vectors.

A tree splits its vectors by their distance to one of them, the vantage point,
into a near and a far half.  The triangle inequality then tells how near the
vectors of a half can be to a query at best, and a half that can't improve the
query's list is left out.  A relaxed search also leaves out halves that could
improve it only a little: those whose bound, multiplied by a factor above one,
exceeds the query's current last distance.  A factor of one is exact.

Queries are no special case of size: they are dealt to the shards in sorted
streams behind the shard's own vectors, and searched in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.sources.tables import table_path

NEIGHBOURS = 10
#: Vectors of one shard, and of one leaf of its tree; queries searched at once.
SHARD_VECTORS, LEAF_VECTORS, BLOCK_QUERIES = 100_000, 256, 512
#: Even few vectors are dealt to this many shards, of a thousand each at least, so that the search runs in parallel.
PARALLEL_SHARDS = 32
#: How much a bound is stretched before it is compared; 1 is exact search.
RELAXED = 1.2


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of `a` to every row of `b`, in double precision, without cancellation."""
    found = np.empty((len(a), len(b)))
    for i in range(0, len(a), 64):
        found[i:i + 64] = np.sqrt(np.square(a[i:i + 64, None] - b[None]).sum(axis=2))
    return found


@dataclass
class _Node:
    vantage: int
    near: _Node | np.ndarray
    far: _Node | np.ndarray
    #: Smallest and largest distance from the vantage point to the vectors of either half.
    spans: tuple[tuple[float, float], tuple[float, float]]


class VantageTree:
    """Distinct vectors with the ids that have each; only an id list's first `most` can ever be among the nearest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int, seed: int = 0):
        order = np.argsort(ids, kind="stable")
        self.vectors, of = np.unique(vectors[order], axis=0, return_inverse=True)
        by_vector = np.argsort(of.ravel(), kind="stable")
        self.ids, self.first = ids[order][by_vector], np.searchsorted(of.ravel()[by_vector], np.arange(len(self.vectors) + 1))
        self.squares = np.square(self.vectors).sum(axis=1)
        self.least = self.ids[self.first[:-1]]
        self.most, self.rng = most, np.random.default_rng(seed)
        self.root = self._grow(np.arange(len(self.vectors)))

    def _grow(self, members: np.ndarray) -> _Node | np.ndarray:
        if len(members) <= LEAF_VECTORS:
            return members
        vantage = int(self.rng.choice(members))
        away = distances(self.vectors[vantage][None], self.vectors[members])[0]
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        return _Node(vantage, *(self._grow(members[h]) for h in halves), spans=tuple((away[h[0]], away[h[-1]]) for h in halves))

    def search(self, queries: np.ndarray, relaxed: float) -> tuple[np.ndarray, np.ndarray]:
        """The nearest `most` distinct vectors of each query: their distances and numbers, unordered; -1 where there are fewer."""
        best = np.full((len(queries), self.most), np.inf), np.full((len(queries), self.most), -1)
        self._visit(self.root, np.arange(len(queries)), queries, best, relaxed)
        return best

    def _visit(self, node: _Node | np.ndarray, rows: np.ndarray, queries: np.ndarray, best: tuple[np.ndarray, np.ndarray], relaxed: float) -> None:
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            self._look_through(node, rows, queries, best)
            return
        away = distances(queries[rows], self.vectors[node.vantage][None])[:, 0]
        bounds = [np.maximum(0, np.maximum(low - away, away - high)) for low, high in node.spans]
        near_first = away <= (node.spans[0][1] + node.spans[1][0]) / 2
        for half, first in ((0, near_first), (1, ~near_first), (1, near_first), (0, ~near_first)):
            # Rounding must not cut a vector that is exactly as far as the last one.
            open_ = first & (bounds[half] * relaxed <= best[0][rows, -1] * (1 + 1e-9))
            self._visit((node.near, node.far)[half], rows[open_], queries, best, relaxed)


    def _look_through(self, members: np.ndarray, rows: np.ndarray, queries: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> None:
        """Improve the lists of some queries with the vectors of a leaf."""
        # Squared distances by matrix product are quick but rounded; those that may be small enough are then computed exactly.
        squares = np.square(queries[rows]).sum(axis=1)[:, None] + self.squares[members]
        rough = squares - 2 * queries[rows] @ self.vectors[members].T
        limit = np.square(best[0][rows, -1])
        if len(members) > self.most:
            limit = np.minimum(limit, np.partition(rough, self.most - 1, axis=1)[:, self.most - 1])
        row, column = np.nonzero(rough <= limit[:, None] + 1e-9 * squares)
        if not len(row):
            return
        place = self.most + np.arange(len(row)) - np.searchsorted(row, row)
        found = np.full((len(rows), place.max() + 1), np.inf)
        number = np.full(found.shape, -1)
        found[:, :self.most], number[:, :self.most] = best[0][rows], best[1][rows]
        found[row, place] = np.sqrt(np.square(queries[rows[row]] - self.vectors[members[column]]).sum(axis=1))
        number[row, place] = members[column]
        # A vector of smaller id wins a tie at the end of the list.
        keep = np.lexsort((self.least[number], found), axis=1)[:, :self.most]
        best[0][rows], best[1][rows] = np.take_along_axis(found, keep, axis=1), np.take_along_axis(number, keep, axis=1)


def _search_shards(most: int, relaxed: float):
    """From a shard's rows, its vectors before the queries: the nearest ones of each query in the shard."""
    def found(tree: VantageTree, queries: pa.Table) -> pa.RecordBatch:
        own, vectors = queries.column("id").to_numpy(), _matrix(queries.column("vector"))
        away, number = tree.search(vectors, relaxed)
        out = []
        for query, spots, values in zip(own.tolist(), number, away, strict=True):
            near = [(d, i) for d, v in zip(values.tolist(), spots.tolist(), strict=True) if v >= 0
                    for i in tree.ids[tree.first[v]:min(tree.first[v + 1], tree.first[v] + most)].tolist() if i != query]
            out += [(query, i, d) for d, i in sorted(near)[:most - 1]]
        query, i, d = zip(*out, strict=True) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(i, pa.int64()), pa.array(d, pa.float64())], ["query_id", "vec_id", "score"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, held, waiting = None, None, [], []
        for batch in batches:
            cuts = np.flatnonzero(np.diff(batch.column("shard").to_numpy() * 2 + batch.column("is_query").to_numpy())) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                part = batch.slice(a, b - a)
                if not part.num_rows:
                    continue
                if part["shard"][0].as_py() != shard or (waiting and not part["is_query"][0].as_py()):
                    if waiting:
                        yield found(tree, pa.Table.from_batches(waiting))
                    shard, tree, held, waiting = part["shard"][0].as_py(), None, [], []
                if not part["is_query"][0].as_py():
                    held.append(part)
                    continue
                if tree is None and held:
                    own = pa.Table.from_batches(held)
                    tree, held = VantageTree(own.column("id").to_numpy(), _matrix(own.column("vector")), most), []
                if tree is None:
                    continue  # a shard without vectors
                waiting.append(part)
                if sum(w.num_rows for w in waiting) >= BLOCK_QUERIES:
                    yield found(tree, pa.Table.from_batches(waiting))
                    waiting = []
        if waiting:
            yield found(tree, pa.Table.from_batches(waiting))
    return rows


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy().reshape(len(c), -1) for c in vectors.chunks if len(c)])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, relaxed: float = RELAXED,
                       shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The `neighbours` nearest rows of `vectors` for each row of `queries`, but for the row with the query's own id.

    Both have id (long) and vector (array of numbers); other columns are
    ignored.  Nearest is the smallest Euclidean distance, ties to the smaller
    id.  Returns query_id, rank (from 1), vec_id and score (the distance).
    Vectors that are null, empty or zero or hold a null or non-finite component,
    and rows without an id, take no part; the rest must be equally long.  An
    exactly repeated row counts once.  Queries with fewer candidates get all.
    """
    usable = lambda df: (df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
                         .where("id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    vectors, queries = usable(vectors), usable(queries).distinct()
    count = vectors.count()
    shards = max(1, -(-count // shard_vectors), min(PARALLEL_SHARDS, count // 1000))
    own = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("is_query"), "id", "vector").distinct()
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("is_query"), "id", "vector")
    found = (own.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
             .mapInArrow(_search_shards(neighbours + 1, relaxed), "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("id % 100 = 0"))
