"""Exact search for the largest inner products, with vectors grouped by length.

Vectors are dealt out by length, so each task meets vectors of like length, the
longest first. For a bucket of them, the score a query has to beat, divided by
both lengths, is a threshold on the cosine. Above 1 the whole bucket is skipped.
A high threshold bounds the coordinates that a match can have where the query is
largest, and only vectors within these bounds are multiplied. Otherwise the
whole bucket is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of queries that are sent to the tasks at once; more go in further passes.
QUERY_BYTES = 16 << 20
#: Vectors in a task, about, and in a bucket.
TASK_VECTORS, BUCKET = 1 << 15, 512
#: Cosine threshold from which bounds on coordinates are tried, and coordinates that are bounded.
SELECTIVE, FOCUS = 0.5, 3


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is used only where it cannot round."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


class TopProducts:
    """The ``k`` best vectors for each query among those seen so far; of equal scores the smaller id wins."""

    def __init__(self, queries: np.ndarray, k: int) -> None:
        self.queries, self.k = queries, k
        self.lengths = np.sqrt((queries.astype(float) ** 2).sum(1))
        self.scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        unit = queries / np.maximum(self.lengths, 1)[:, None]
        self.focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        self.angles = np.arccos(np.clip(np.take_along_axis(unit, self.focus, 1), -1, 1))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a bucket of vectors of like length."""
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        reach = self.lengths * lengths.max()
        cosine = np.divide(self.scores[:, -1], reach, out=np.full(len(reach), -1.0), where=reach > 0) - 1e-9
        rows = np.flatnonzero(cosine < SELECTIVE)
        if len(rows):
            self._merge(rows, ids, _products(self.queries[rows], vectors))
        rows = np.flatnonzero((cosine >= SELECTIVE) & (cosine <= 1))
        if len(rows):
            unit = vectors / np.maximum(lengths, 1)[:, None]
            inside = np.ones((len(rows), len(ids)), bool)
            apart = np.arccos(cosine[rows])
            for angles, focus in zip(self.angles[rows].T, self.focus[rows].T):
                # as directions differ by no more than this angle, so do they when seen along one axis
                low, high = np.cos(np.minimum(angles + apart, np.pi)), np.cos(np.maximum(angles - apart, 0))
                seen = unit[:, focus].T
                inside &= (seen >= low[:, None] - 1e-9) & (seen <= high[:, None] + 1e-9)
            some = np.flatnonzero(inside.any(0))
            if len(some):
                self._merge(rows, ids[some], _products(self.queries[rows], vectors[some]))

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.scores[rows, -1:]
        for i in np.flatnonzero(good.any(1)).tolist():
            row, new = rows[i], np.flatnonzero(good[i])
            every, names = np.r_[self.scores[row], scores[i, new]], np.r_[self.found[row], ids[new]]
            order = np.lexsort((names, ~every))[: self.k]
            self.scores[row], self.found[row] = every[order], names[order]


_FOUND = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64()), ("own", pa.bool_())])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are continued with 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(queries: np.ndarray, ids: np.ndarray, first: int, k: int):
    """Best vectors for a block of queries, numbered from ``first``; each query's own row is one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = TopProducts(queries, k + 1)
        for batch in batches:
            names, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), queries.shape[1])
            for at in range(0, len(names), BUCKET):
                best.add(names[at : at + BUCKET], vectors[at : at + BUCKET])
        rows, ranks = np.nonzero(best.found != np.iinfo(np.int64).max)
        found, scores = best.found[rows, ranks], best.scores[rows, ranks]
        own = (found == ids[rows]) & (scores == (queries * queries).sum(1)[rows])
        yield pa.RecordBatch.from_arrays([pa.array(first + rows), pa.array(ids[rows]), pa.array(found), pa.array(scores), pa.array(own)], schema=_FOUND)

    return run


def scaled(vector: Column, factor: int = 1024) -> Column:
    """Components times ``factor``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, without the query's own row.

    Both frames have ``vec_id`` and ``vector``, a list of integers; rows where one
    is null take no part, and a shorter list counts as continued with zeros.
    Returns ``query_id, rank, vec_id, score``. Equal scores go by the smaller
    vec_id. Rows with a repeated vec_id each ask, and each is found, also by the
    others. A query is expected among the vectors; one row with its id and its
    product with itself is taken for its own.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")).where("vec_id is not null and vector is not null")

    vectors, queries = clean(vectors), clean(queries)
    count, size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    dealt = vectors.withColumn("length", length).repartitionByRange(count // TASK_VECTORS + 1, F.desc("length")).sortWithinPartitions(F.desc("length")).drop("length")
    found, first = None, 0
    for ids, block in _blocks(queries, max(size or 0, 1)):
        part = dealt.mapInArrow(_search(block, ids, first, k), "query long, query_id long, vec_id long, score long, own boolean")
        found, first = part if found is None else found.union(part), first + len(ids)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumns({"place": F.row_number().over(order), "owned": F.sum(F.col("own").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    # the first row that can be the query's own leaves, and those after it move up
    others = ranked.where(~F.col("own") | (F.col("owned") > 1)).withColumn("rank", F.col("place") - F.least("owned", F.lit(1)).cast("int"))
    return others.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(queries: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Queries as matrices of bounded size, at least one."""
    ids, rows = [], []

    def block() -> tuple[np.ndarray, np.ndarray]:
        matrix = np.zeros((len(rows), size), np.int64)
        for i, row in enumerate(rows):
            matrix[i, : min(len(row), size)] = row[:size]
        return np.array(ids, np.int64), matrix

    for vec_id, vector in queries.toLocalIterator():
        ids.append(vec_id)
        rows.append(vector)
        if 8 * size * len(rows) >= QUERY_BYTES:
            yield block()
            ids, rows = [], []
    yield block()
