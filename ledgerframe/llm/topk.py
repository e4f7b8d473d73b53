"""Exact search for the largest inner products.

Vectors are turned so that their first components carry most of their length (the
singular directions of the table), and taken longest first. A candidate's product with
a query is at most the part over the first components plus the product of the two
remainders' lengths (Cauchy-Schwarz); once that can't reach a query's k-th best score,
the candidate is passed over, and once full lengths can't, so is everything after it.
The longest vectors of all are scored first, so that every task starts with a bar to
pass. What is left is scored exactly, on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.storage import combined, materialise
from ledgerframe.llm.text import packed

#: Queries that one pass over the candidates serves; bounds what is broadcast.
QUERY_BLOCK = 1 << 14
#: Candidates scored together. Early blocks, of the longest vectors, raise the bar for the rest.
STEP = 512
#: Of the longest vectors, so many set the first bar.
LONGEST = 4096
#: Doubles hold all whole numbers below.
EXACT = 2.0**53
LEAST = -np.iinfo(np.int64).max


def scaled(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """Rows (id, vector, length): components times ``scale``, rounded down, as little-endian 64-bit
    integers. Vectors that are NULL, empty or hold a NULL, NaN or infinity are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out, lengths = [], [], []
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                row = vector.values.to_numpy(zero_copy_only=False).astype(float) if vector.is_valid else np.zeros(0)
                if len(row) and np.isfinite(row).all():
                    ids.append(key)
                    out.append(np.floor(scale * row).astype("<i8").tobytes())
                    lengths.append(float(np.linalg.norm(np.floor(scale * row))))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary()), pa.array(lengths, pa.float64())], ["id", "vector", "length"])

    return vectors.select(F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")).mapInArrow(run, "id long, vector binary, length double")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    data, offsets = packed(column)
    sizes = np.diff(offsets) // 8
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = data.view("<i8")
    return out


def _directions(ready: DataFrame, width: int) -> np.ndarray:
    """Singular directions of the whole table, strongest first, from summed products."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    total = combined(ready.select("vector").mapInArrow(run, "total binary"), np.dtype(float))
    return np.linalg.svd(total.reshape(width, width))[0]


class Search:
    """The k best of the vectors seen so far, for each query of a block.

    ``bar`` is a score that each query's k-th best is known to reach; ``scored`` counts the
    products that were worked out.
    """

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int, bar: np.ndarray | None = None):
        self.ids, self.queries, self.turn, self.k = ids, queries, turn, k
        self.head = max(1, queries.shape[1] // 4)
        self.turned = queries @ turn
        self.length = np.linalg.norm(queries.astype(float), axis=1)
        self.rest = np.linalg.norm(self.turned[:, self.head :], axis=1)
        self.scores = np.full((len(ids), k), LEAST)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.bar = np.full(len(ids), LEAST) if bar is None else bar
        self.scored = 0

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score candidates against all queries they may matter to."""
        length = np.linalg.norm(vectors.astype(float), axis=1)
        order = np.argsort(-length, kind="stable")
        for at in range(0, len(order), STEP):
            own = order[at : at + STEP]
            bar = np.maximum(self.bar, self.scores[:, -1]).astype(float)
            slack = 1e-6 * (1 + self.length * length[own[0]])
            near = np.flatnonzero(self.length * length[own[0]] + slack >= bar)
            if not len(near):
                return
            turned = vectors[own] @ self.turn
            rest = np.linalg.norm(turned[:, self.head :], axis=1)
            most = self.turned[near, : self.head] @ turned[:, : self.head].T + np.outer(self.rest[near], rest)
            may = (most + slack[near, None] >= bar[near, None]) & (self.ids[near, None] != ids[own])
            rows, cols = may.any(1), may.any(0)
            if rows.any():
                self._take(near[rows], ids[own[cols]], vectors[own[cols]], self.length[near].max() * length[own[0]])

    def _take(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, most: float) -> None:
        # Products below the limit are whole numbers in doubles too, which multiply faster.
        kind = float if most < EXACT else np.int64
        scores = (self.queries[rows].astype(kind) @ vectors.T.astype(kind)).astype(np.int64)
        self.scored += scores.size
        scores = np.where(self.ids[rows, None] == ids, LEAST, scores)
        scores, found = np.hstack([self.scores[rows], scores]), np.hstack([self.found[rows], np.where(scores == LEAST, np.iinfo(np.int64).max, ids)])
        best = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)


def top_products(vectors: DataFrame, query_ids: str, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``query_ids`` is a condition on ``id`` that picks the queries. Returns rows (query_id,
    rank, vec_id, score), rank from 1, ties to the smaller id; all candidates if there are
    fewer than ``k``. Products are of integers: components times ``scale``, rounded down.
    Vectors that are NULL, empty or hold NULL or non-finite components take no part;
    shorter vectors count as zero in what they lack. Other columns are ignored; of rows
    that repeat an id and vector, one counts.
    """
    schema = "query_id long, rank int, vec_id long, score long"
    spark = vectors.sparkSession
    ready = scaled(vectors, id_column, vector_column, scale).where("id is not null").distinct()
    # Longest first: a task that meets vectors too short for all queries scores none of the rest.
    ready = materialise(ready.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id"), "vectors")
    width = (ready.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 8
    if not width:
        return spark.createDataFrame([], schema)
    turn = _directions(ready, width)
    longest = ready.orderBy(F.desc("length"), "id").limit(LONGEST).toArrow()
    longest = longest.column("id").to_numpy(), _matrix(longest.column("vector"), width)
    queries, found = ready.where(query_ids), None
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        asked = rows.column("id").to_numpy(), _matrix(rows.column("vector"), width)
        first = Search(*asked, turn, k)
        first.offer(*longest)
        own = spark.sparkContext.broadcast((*asked, first.scores[:, -1]))

        def run(batches: Iterator[pa.RecordBatch], own=own) -> Iterator[pa.RecordBatch]:
            ids, queries, bar = own.value
            search = Search(ids, queries, turn, k, bar)
            for batch in batches:
                search.offer(batch.column(0).to_numpy(), _matrix(batch.column(1), width))
            full = search.scores > LEAST
            asked = np.broadcast_to(search.ids[:, None], full.shape)
            yield pa.RecordBatch.from_arrays([pa.array(asked[full]), pa.array(search.found[full]), pa.array(search.scores[full])], ["query_id", "vec_id", "score"])

        part = ready.mapInArrow(run, "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
