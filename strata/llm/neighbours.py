"""Nearest neighbours by inner product, through tiles of 8-bit products.

Queries and candidates are cut into blocks, and each two blocks form a tile.  A
tile multiplies vectors rounded to 8-bit integers.  The rounding error has a known
bound, so only candidates that can still be among the nearest are computed in full.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import checkpointed
from strata.llm.vectors import matrix, usable_vectors

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
# Rows of a tile's product held at once, and pairs whose vectors are.
STRIP = 256
PAIRS = 65_536


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale per row, and the lengths of the rows and of what rounding lost."""
    scale = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / scale[:, None]).astype(np.int8)
    lost = x - whole * scale[:, None]
    return whole, scale, np.linalg.norm(x, axis=1), np.linalg.norm(lost, axis=1)


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and inner product of each query's ``k`` nearest in the tile."""
    q, q_scale, q_size, q_lost = quantised(queries)
    c, c_scale, c_size, c_lost = quantised(vectors)
    # Sums of products of 8-bit integers are exact in single precision up to 1040 dimensions.
    exact = np.float32 if queries.shape[1] <= 1040 else np.float64
    c = c.astype(exact).T
    found = []
    for start in range(0, len(queries), STRIP):
        s = slice(start, start + STRIP)
        near = (q[s].astype(exact) @ c) * q_scale[s, None] * c_scale
        # x.y - x'.y' = x.(y - y') + (x - x').y', and y' is at most as long as y and its loss.
        error = q_size[s, None] * c_lost + q_lost[s, None] * (c_size + c_lost)
        error += 1e-9 * q_size[s, None] * c_size
        own = query_ids[s, None] == ids
        least = np.where(own, -np.inf, near - error)
        if len(ids) > k:
            limit = np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            limit = np.full(len(near), -np.inf)
        i, j = np.nonzero((near + error >= limit[:, None]) & ~own)
        scores = np.empty(len(i))
        for p in range(0, len(i), PAIRS):
            part = slice(p, p + PAIRS)
            scores[part] = (queries[s][i[part]] * vectors[j[part]]).sum(axis=1)
        # Copies of one vector all tie, so without this cut they would all leave the tile.
        order = np.lexsort((ids[j], -scores, i))
        i, j, scores = i[order], j[order], scores[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((query_ids[s][i[best]], ids[j[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, nearest first.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double precision.
    Ties go to the smaller id.  A query never finds its own id, and finds all others if
    there are fewer than ``k``.  The result is exact.  Vectors are compared
    with those of their length.  Null, empty and zero ones and those that hold null or
    non-finite components take no part.  Ids must be
    unique.  Without queries or candidates the result is empty.
    """

    def blocked(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = checkpointed(usable_vectors(rows, id_col, vector_col))
        blocks = max(1, -(-rows.count() // size))
        block = F.pmod(F.xxhash64("id"), F.lit(blocks))
        return rows.withColumns({"block": block, "length": F.size("vector")}), blocks

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        a, b = left.combine_chunks(), right.combine_chunks()
        rows = nearest_in_tile(
            a["id"].to_numpy(),
            matrix(a["vector"].combine_chunks()),
            b["id"].to_numpy(),
            matrix(b["vector"].combine_chunks()),
            k,
        )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), rows)))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
        for batch in batches:
            for query, vec, score in zip(*(c.to_pylist() for c in batch.columns)):
                heap = heaps[query]
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec))
                elif (score, -vec) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec))
        rows = [
            (query, rank, -vec, score)
            for query, heap in heaps.items()
            for rank, (score, vec) in enumerate(sorted(heap, reverse=True), 1)
        ]
        columns = list(zip(*rows)) or [[]] * 4
        types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "rank", "vec_id", "score"])

    asked, query_blocks = blocked(queries, QUERY_BLOCK)
    stored, stored_blocks = blocked(candidates, CANDIDATE_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.select("id", "vector", "length", F.col("block").alias("row"), every(stored_blocks).alias("col"))
    right = stored.select("id", "vector", "length", every(query_blocks).alias("row"), F.col("block").alias("col"))
    pairs = (
        left.groupBy("length", "row", "col")
        .cogroup(right.groupBy("length", "row", "col"))
        .applyInArrow(compared, "query_id long, vec_id long, score double")
    )
    return pairs.repartition("query_id").mapInArrow(merged, "query_id long, rank int, vec_id long, score double")
