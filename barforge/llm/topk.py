"""Exact search for the vectors with the highest integer inner products.

Three phases with a uniform threshold. The components are cut into slices, and a vector's score
is the sum of its scores in the slices.

1. Every task lists, for each query and slice, the vectors with the best scores in that slice, and
   looks up their full scores. The k-th best of all of them is a safe cutoff: k vectors reach it.
2. The cutoffs are broadcast. A vector that reaches the cutoff has at least the cutoff divided by the
   number of slices in some slice; every task collects these vectors.
3. Their full scores are resolved exactly, and those that reach the cutoff are ranked.

Queries are taken in batches of bounded size, each against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.session import materialize

SLICES = 4
#: Queries per batch, which bounds what is broadcast, and queries scored at once within a task.
BATCH = 16_384
TOGETHER = 256
LARGEST = 3.0e38


def usable(vectors: DataFrame, vec_id: str, components: str) -> DataFrame:
    """Rows with an id and finite components only, as (vec_id, x)."""
    finite = F.forall(components, lambda x: F.coalesce((x >= -LARGEST) & (x <= LARGEST), F.lit(False)))
    return vectors.where(F.col(vec_id).isNotNull() & (F.size(components) > 0) & finite).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(components).alias("x"))


def matrices(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids in rising order and the scaled whole-number components, for each vector length in the batch."""
    ids, x = batch.column(0).to_numpy(), batch.column(1)
    size = np.diff(x.offsets.to_numpy())
    flat = np.floor(scale * x.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    start = np.cumsum(size) - size
    for n in np.unique(size):
        rows = np.flatnonzero(size == n)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        yield ids[rows], flat[start[rows][:, None] + np.arange(n)]


def products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Exact whole-number inner products. Floating-point sums are exact below 2**53; larger ones are added as integers."""
    if not q.size or np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * q.shape[1] < 2**53:
        return (q @ v.T).astype(np.int64)
    return q.astype(np.int64) @ v.astype(np.int64).T


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row; of equal scores the first columns."""
    n = scores.shape[1]
    if k >= n:
        return np.tile(np.arange(n), (len(scores), 1))
    least = np.partition(scores, n - k, axis=1)[:, n - k, None]
    return np.stack([np.r_[np.flatnonzero(row > t), np.flatnonzero(row == t)][:k] for row, t in zip(scores, least[:, 0], strict=True)])


def top_scores(
    vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256, vec_id: str = "vec_id", components: str = "embedding", slices: int = SLICES
) -> DataFrame:
    """The ``k`` best other vectors for each query: query_id, rank (from 1), vec_id, score.

    Components count as ``floor(scale * x)``. Equal scores rank by the smaller ``vec_id``. Rows without an id or
    with missing or non-finite components take no part, and only vectors of equal length are compared. Of queries
    that share an id one is used. Scaled scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors, vec_id, components)
    queries = materialize(usable(queries, vec_id, components).dropDuplicates(["vec_id"]))
    batches = -(-queries.count() // BATCH)
    found = []
    for number in range(batches):
        batch = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number).toArrow()
        asked = {m.shape[1]: (ids, m) for b in batch.combine_chunks().to_batches(max_chunksize=max(len(batch), 1)) for ids, m in matrices(b, scale)}
        asked = spark.sparkContext.broadcast(asked)

        def scored(batch: pa.RecordBatch, asked=asked) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
            """Query ids, vector ids and the score matrix of each slice."""
            for ids, v in matrices(batch, scale):
                own, q = asked.value.get(v.shape[1], (np.empty(0, np.int64), np.empty((0, v.shape[1]))))
                cuts = np.array_split(np.arange(v.shape[1]), min(slices, v.shape[1]))
                for i in range(0, len(own), TOGETHER):
                    parts = [products(q[i : i + TOGETHER, c], v[:, c]) for c in cuts]
                    yield own[i : i + TOGETHER], ids, parts

        def first_lists(batches: Iterator[pa.RecordBatch], scored=scored) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for own, ids, parts in scored(batch):
                    total, other = sum(parts), own[:, None] != ids
                    near = np.zeros(total.shape, bool)
                    for part in parts:
                        np.put_along_axis(near, best(np.where(other, part, np.iinfo(np.int64).min), k), True, axis=1)
                    row, column = np.nonzero(near & other)
                    yield pa.RecordBatch.from_pydict({"query_id": own[row], "score": total[row, column]})

        ranked = Window.partitionBy("query_id").orderBy(F.desc("score"))
        lists = vectors.mapInArrow(first_lists, "query_id long, score long").withColumn("rank", F.row_number().over(ranked))
        cutoffs = lists.where(F.col("rank") <= k).groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
        # With fewer than k scores in all there is no cutoff. One row per query of the batch comes back.
        cutoffs = {r["query_id"]: r["cutoff"] for r in cutoffs.where(F.col("n") == k).collect()}
        cutoffs = spark.sparkContext.broadcast(cutoffs)

        def sufficient(batches: Iterator[pa.RecordBatch], scored=scored, cutoffs=cutoffs) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for own, ids, parts in scored(batch):
                    none = np.iinfo(np.int64).min
                    cutoff = np.array([cutoffs.value.get(i, none) for i in own.tolist()])[:, None]
                    # Some slice has at least the mean of the slices, rounded down.
                    near = (reduce(np.maximum, parts) >= cutoff // len(parts)) & (own[:, None] != ids)
                    row, column = np.nonzero(near)
                    score = sum(part[row, column] for part in parts)
                    enough = score >= cutoff[row, 0]
                    row, column, score = row[enough], column[enough], score[enough]
                    # Ties may be many; only the first k of each query can be needed.
                    order = np.lexsort((ids[column], -score, row))
                    place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
                    order = order[place < k]
                    yield pa.RecordBatch.from_pydict({"query_id": own[row[order]], "vec_id": ids[column[order]], "score": score[order]})

        found.append(vectors.mapInArrow(sufficient, "query_id long, vec_id long, score long"))
        if batches > 1:
            found[-1] = materialize(found[-1])
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best_ = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return best_.select("query_id", "rank", "vec_id", "score")
