"""Nearest neighbours by a forest of sorted hash strings.

Every vector gets, for each tree, a long string of bits: on which side of
random planes it lies.  A tree is the sorted array of these strings.  A query
descends every tree at once to the vectors that share the longest prefix with
it, then all trees ascend together, one bit at a time, and each step widens
the ranges of candidates, until there are enough of them.  Their inner
products are then computed exactly.

The vectors are dealt into blocks of bounded size, each with a forest of its
own, and every query visits every block; a last step merges the blocks'
nearest.  No block, tree or result is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a hash string.
BITS = 32


def _usable(vector: Column) -> Column:
    """Neither NULL nor empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    column = table[name].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)


def _hashes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One row of hash strings per tree, each a number whose first bit is the highest."""
    sides = (vectors @ planes.T > 0).reshape(len(vectors), -1, BITS)
    return (sides @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))).T


def _candidates(strings: np.ndarray, order: np.ndarray, own: np.ndarray, enough: int) -> np.ndarray:
    """Rows near a query with hash strings ``own``: all trees ascend together until ``enough`` rows are found."""
    steps = np.uint64(1) << np.arange(BITS + 1, dtype=np.uint64)
    low = own[:, None] // steps * steps
    # For each tree and number of bits given up: the range of its sorted strings that share the rest.
    starts = np.array([np.searchsorted(s, a) for s, a in zip(strings, low)])
    ends = np.array([np.searchsorted(s, a) for s, a in zip(strings, low + steps)])
    found = np.zeros(strings.shape[1], bool)
    for level in range(BITS + 1):
        # Trees may share rows; only when their sum suffices can the distinct rows.
        if (ends[:, level] - starts[:, level]).sum() >= enough:
            for tree, a, b in zip(order, starts[:, level], ends[:, level]):
                found[tree[a:b]] = True
            if np.count_nonzero(found) >= enough:
                break
    return np.flatnonzero(found)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 32, share: float = 0.7,
                       block_rows: int = 16_384, seed: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each row of ``vectors`` where ``is_query`` holds.

    ``vectors`` has vec_id and embedding.  Nearness is the inner product in
    double precision; ties go to the smaller vec_id, and a query never finds
    its own id.  ``share`` is the part of each block that a query's candidates
    must reach: vectors without any structure need 0.7 for a recall of 0.95,
    clustered ones far less.

    Vectors that are NULL, empty, zero or hold a component that is NULL or not
    finite take no part; nor do rows without vec_id.  Vectors are compared
    with those of the same length only.  Rows that repeat a vec_id are
    candidates and queries of their own, each ranked once.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("v")))
    n, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // block_rows) or 1, -(-(asking or 0) // block_rows) or 1
    length, spread = F.size("v").alias("n"), F.xxhash64("vec_id")
    every = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    rows = usable.select(length, F.pmod(spread, F.lit(blocks)).cast("int").alias("block"),
                         every(query_blocks).alias("query_block"), "vec_id", "v")
    queries = usable.where("asks").select(length, every(blocks).alias("block"), F.pmod(
        spread, F.lit(query_blocks)).cast("int").alias("query_block"), "vec_id", "v")

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        ids, own_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids) and len(own_ids):
            near, own = _matrix(block, "v"), _matrix(asked, "v")
            planes = np.random.default_rng(seed).standard_normal((trees * BITS, near.shape[1]))
            hashes = _hashes(near, planes)
            order = np.argsort(hashes, axis=1, kind="stable")
            strings = np.take_along_axis(hashes, order, axis=1)
            enough = min(len(ids), max(4 * k, int(share * len(ids))))
            for query_id, q, h in zip(own_ids, own, _hashes(own, planes).T):
                rows = _candidates(strings, order, h, enough)
                rows = rows[ids[rows] != query_id]
                rough = near[rows] @ q
                if len(rows) > k:
                    least = np.partition(rough, len(rows) - k)[len(rows) - k]
                    rows = rows[rough >= least - 1e-9 * max(1.0, abs(least))]
                # Summed in one order for every row, so that equal vectors score the same.
                score = (near[rows] * q).sum(axis=1)
                best = np.lexsort((ids[rows], -score))[:k]
                found.append((np.full(len(best), query_id), ids[rows][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], t) for t in ("int64", "int64", "float64")]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    key = ["n", "block", "query_block"]
    found = rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
