"""Near-duplicate vectors by lattice hashing.

Random projections take each unit vector to points in eight dimensions, and each point
to the nearest point of the E8 lattice.  A table's key is the lattice points of
``blocks`` such projections.  Vectors also enter the cells next to their own, so
that a pair on either side of a border still meets.  Pairs in a cell are verified
by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import checkpointed, connected_components, spanning_links, tile_arrays, tiles
from strata.llm.hot_keys import join_counted
from strata.llm.vectors import by_length, lists, matrix, unit_rows, usable_vectors
from strata.operators.joins import broadcast_if_small


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row of ``x``, and the nearest of the other coset.

    E8 is the integer points with an even sum together with the same points moved by
    one half.  Both results are doubled, which makes them integers.
    """
    found, gaps = [], []
    for shift in (0.0, 0.5):
        y = x - shift
        near = np.rint(y)
        odd = near.sum(axis=1) % 2 != 0
        off = y - near
        worst = np.abs(off).argmax(axis=1)[odd]
        near[odd, worst] += np.where(off[odd, worst] < 0, -1.0, 1.0)
        found.append((2 * (near + shift)).astype(np.int64))
        gaps.append(((y - near) ** 2).sum(axis=1))
    first = (gaps[0] <= gaps[1])[:, None]
    return np.where(first, found[0], found[1]), np.where(first, found[1], found[0])


def cell_keys(unit: np.ndarray, tables: int, blocks: int, width: float, seed: int) -> np.ndarray:
    """Keys of each unit vector: per table its own cell and those one step away in a block.

    Each table starts its keys elsewhere, so a key stands for a cell of one table.
    """
    rng = np.random.default_rng(seed)
    mix = rng.integers(1, 2**62, size=(tables, blocks, 8), dtype=np.int64) | 1
    start = rng.integers(0, 2**62, size=tables, dtype=np.int64)
    scale = np.sqrt(unit.shape[1] / 8) / width
    out = []
    for t in range(tables):
        own, near = [], []
        for b in range(blocks):
            axes = np.linalg.qr(rng.normal(size=(max(unit.shape[1], 8), 8)))[0][: unit.shape[1]]
            a, c = nearest_e8(unit @ axes * scale)
            own.append((a * mix[t, b]).sum(axis=1))
            near.append((c * mix[t, b]).sum(axis=1))
        home = np.sum(own, axis=0) + start[t]
        out.append([home, *(home - own[b] + near[b] for b in range(blocks))])
    return np.array(out).transpose(2, 0, 1)


def _linked_pairs(same: bool, tile: dict[str, np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    unit = unit_rows(tile["vector"])
    near = unit @ unit.T >= threshold
    if not same:
        near &= tile["first"][:, None] & ~tile["first"][None, :]
    i, j = np.nonzero(near)
    return (i, j) if not same else (i[i < j], j[i < j])


def lattice_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    tables: int = 16,
    blocks: int = 2,
    width: float = 0.8,
    seed: int = 7,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of one length link when their cosine is at least ``threshold``.  Exact copies are
    taken together first.  Cells find which vectors belong together; then every pair
    within such a component is compared once, in tiles, for the exact number of links.  ``component_id`` is the smallest
    id reachable over links and ``kept`` marks the vector that bears it.

    Ids must be integers and unique.  Vectors that are null, empty or zero, hold null or
    non-finite components link with nothing.  An empty
    table gives an empty result.
    Smaller ``width`` or more ``blocks`` make smaller cells, which suit larger tables
    but need more ``tables`` for the same recall.  By default, a pair just above a
    ``threshold`` of 0.95 misses all cells less than once in ten thousand.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_length(whole)):
            unit = unit_rows(matrix(batch.column("vector")))
            keys = cell_keys(unit, tables, blocks, width, seed).reshape(len(unit), -1)
            lengths = pa.array(np.full(len(unit), unit.shape[1], np.int32))
            yield pa.record_batch([batch.column("id"), lengths, lists(keys)], ["id", "length", "cells"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for same, tile in tile_arrays(batch):
                i, j = _linked_pairs(same, tile, threshold)
                if len(i):
                    found.append(spanning_links(tile["id"], i, j))
            a, b = np.concatenate(found, axis=1)
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for same, tile in tile_arrays(batch):
                i, j = _linked_pairs(same, tile, threshold)
                n = np.zeros(len(tile["id"]), np.int64)
                np.add.at(n, i, tile["copies"][j])
                np.add.at(n, j, tile["copies"][i])
                found.append((tile["id"], n))
            ids, n = np.concatenate(found, axis=1)
            yield pa.record_batch({"id": pa.array(ids), "n": pa.array(n)})

    usable = usable_vectors(vectors, id_col, vector_col)
    distinct = checkpointed(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    hashes = distinct.select("id", "vector").mapInArrow(hashed, "id long, length int, cells array<long>")
    # Most cells hold one vector, so ids alone find the others, and only their vectors are sent to cells.
    cell = ["length", "cell"]
    cells = checkpointed(hashes).select("id", "length", F.explode("cells").alias("cell"))
    shared = checkpointed(cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*cell))
    met = cells.join(broadcast_if_small(shared), cell, "left_semi").join(distinct.select("id", "vector"), "id")
    links = tiles(met, cell, "id").mapInArrow(joined, "a long, b long")
    components = checkpointed(connected_components(links))
    members = components.join(distinct, "id")
    counts = tiles(members, ["component_id"], "id").mapInArrow(counted, "id long, n long")
    totals = counts.groupBy("id").agg(F.sum("n").alias("n"))
    classes = (
        distinct.join(components, "id", "left")
        .join(totals, "id", "left")
        .select(
            "vector",
            "copies",
            F.coalesce("component_id", "id").alias("component_id"),
            (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        )
    )
    found = join_counted(usable, classes, "vector", "copies").select("id", "component_id", "n_links")
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"))
        .join(found, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )
