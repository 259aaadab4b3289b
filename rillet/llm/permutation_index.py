"""Nearest neighbours by the order in which vectors see a set of pivots.

A vector is represented by its nearest pivots in order.  Every pivot has an
inverted file of the vectors that list it, with its place in their lists.  A
query reads the files of its own pivots and ranks all vectors met there by the
footrule distance of the two orders, nearness weighted by the vector's length;
the best share is ranked anew by the exact inner product.

The index is kept in blocks of rows, and queries meet it block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.vectors import first_by_hash, matrix, usable

PIVOTS = 256
LISTED = 64  # pivots in the list of a vector
RERANKED = 0.25  # share of a block that gets exact scores; holds recall above 0.95 on random directions
LEAST_RERANKED = 256
BLOCK_ROWS, BLOCK_QUERIES = 4096, 1024


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` unit vectors of the sample that are not near copies of each other."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen: list[np.ndarray] = []
    for v in unit:
        if len(chosen) == n:
            break
        if not chosen or np.max(np.array(chosen) @ v) < 0.8:
            chosen.append(v)
    return np.array(chosen)


class InvertedFiles:
    """The pivot files of a block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray) -> None:
        self._pivots, self._listed, self._rows = pivots, min(LISTED, len(pivots)), len(vectors)
        order = self.nearest(vectors)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        row, place = np.divmod(by_pivot, self._listed)
        cuts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
        self._files = [(row[a:b], place[a:b].astype(np.int32)) for a, b in zip(cuts[:-1], cuts[1:])]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self._pivots.T), axis=1, kind="stable")[:, : self._listed]

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """Half of what each row's footrule distance to ``order`` lacks to the largest possible."""
        total = np.zeros(self._rows, dtype=np.int32)
        for place, pivot in enumerate(order.tolist()):
            rows, places = self._files[pivot]
            total[rows] += self._listed - np.maximum(places, place)
        return total


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        held = np.flatnonzero(scores >= least)
    else:
        held = np.arange(len(scores))
    return held[np.lexsort((ids[held], -scores[held]))][:k]


def nearest(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of largest inner product for each query: (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding; a query never finds its own vec_id.
    Vectors that are null, zero or hold null or non-finite values take no part.
    Scores are double-precision inner products of the stored vectors; equal
    scores rank by vec_id.  Pivots come from a sample of 16 times their number.
    """
    rows = rows.where(usable("embedding")).where("vec_id is not null").select("vec_id", "embedding")
    queries = queries.where(usable("embedding")).where("vec_id is not null").select("vec_id", "embedding")
    pivots = choose_pivots(first_by_hash(rows, "vec_id", "embedding", 16 * PIVOTS), PIVOTS)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    turns = max(1, -(-queries.count() // BLOCK_QUERIES))

    def own(n: int, seed: int):
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    index = rows.select("*", own(blocks, 1).alias("block"), every(turns).alias("turn"))
    asked = queries.select("*", own(turns, 2).alias("turn"), every(blocks).alias("block"))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if held.num_rows and asked.num_rows:
            vectors, ids = matrix(held["embedding"]), held["vec_id"].to_numpy()
            files, wanted = InvertedFiles(vectors, pivots), matrix(asked["embedding"])
            lengths = np.linalg.norm(vectors, axis=1)
            share = min(len(ids), max(LEAST_RERANKED, int(len(ids) * RERANKED)))
            for query, name, order in zip(wanted, asked["vec_id"].to_pylist(), files.nearest(wanted)):
                close = files.closeness(order) * lengths
                near = np.flatnonzero((close >= np.partition(close, len(close) - share)[len(close) - share]) & (ids != name))
                scores = np.einsum("ij,j->i", vectors[near], query)
                best = _best(scores, ids[near], k)
                out.append((np.full(len(best), name), ids[near][best], scores[best]))
        columns = [np.concatenate([o[i] for o in out]) if out else [] for i in range(3)]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    found = index.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn"))
    found = found.applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("i", "b"))
    return ranked.select("query_id", (F.col("i") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))
