"""Helpers for groups of any size: checkpoints, tiles and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.session import ensure_checkpoint_dir, scratch_dir

TILE_ROWS = 2048
# Links that a task works on at least, if every core has some.
TASK_LINKS = 100_000


def _shared_folder(df: DataFrame) -> None:
    """Sessions without ``spark.checkpoint.dir`` use a folder in their warehouse."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    _shared_folder(df)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it again."""
    _shared_folder(df)
    path = scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def tiles(rows: DataFrame, keys: list[str], item_id: str, size: int = TILE_ROWS) -> DataFrame:
    """Pack the rows that share ``keys`` into tiles, so that every two of them meet.

    A group of more than about ``size`` rows is dealt into parts before it is shuffled, and each two parts
    form a tile of their own: no task ever holds a whole large group.  The result
    has one row per tile with ``same`` (the tile holds one part) and ``items``, a list
    of structs of the other columns plus ``first`` (the row is of the lower part).
    In a tile of two parts only pairs across them are new.  Groups of one row vanish.
    """
    payload = [c for c in rows.columns if c not in keys]
    # Only the large groups need a size, so the others' rows are shuffled once, into their tiles.
    large = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > size)
    dealt = (
        rows.join(broadcast_if_small(checkpointed(large)), keys, "left")
        .withColumn("_parts", F.coalesce(F.ceil(F.col("_n") / size), F.lit(1).cast("long")))
        .withColumn("_part", F.pmod(F.xxhash64(item_id), F.col("_parts")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
        .withColumn("_low", F.least("_part", "_other"))
        .withColumn("_high", F.greatest("_part", "_other"))
    )
    item = F.struct(*payload, (F.col("_part") == F.col("_low")).alias("first"))
    return (
        dealt.groupBy(*keys, "_low", "_high")
        .agg(F.collect_list(item).alias("items"))
        .where(F.size("items") > 1)
        .select((F.col("_low") == F.col("_high")).alias("same"), "items")
    )


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For items 0 to n-1 and links i-j: the smallest item that each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for at in (i, j, root[i], root[j]):
            np.minimum.at(new, at, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _joined(links: DataFrame, lowest: DataFrame, n: int) -> DataFrame:
    """``links`` with the row of ``lowest`` for their ``u``; ids with more than a thousandth of the ``n`` links are broadcast."""
    hot = F.col("links") * 1000 > n
    few = F.broadcast(lowest.where(hot))
    return links.join(few, "u").unionByName(links.join(lowest.where(~hot), "u"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (smallest id reachable) for every id on a link.

    ``links`` has columns ``a`` and ``b``.  Each round points every id's larger
    neighbours, then its smaller ones, at its smallest neighbour, until the links form
    stars; the number of rounds grows with the logarithm of the longest chain.  The number of
    tasks goes by the number of links, since few links would cost more as tasks than as rows.
    """
    edges = checkpointed(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before, n = None, edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        tasks = max(cores, -(-n // TASK_LINKS))
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("links"))
        lowest = lowest.select("u", F.least("u", "m").alias("m"), "links")
        larger = _joined(both.where("v > u"), lowest, n).select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.coalesce(tasks).distinct().coalesce(tasks)
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("links"))
        smaller = _joined(larger, lowest, n).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = smaller.unionByName(lowest.select("u", F.col("m").alias("v")))
        edges = checkpointed(stars.coalesce(tasks).distinct().coalesce(tasks))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before, n = now, now[0]
    ids = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    ends = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return ids.unionByName(ends.coalesce(tasks))


def tile_arrays(batch) -> Iterator[tuple[bool, dict[str, np.ndarray]]]:
    """The tiles of an Arrow batch of :func:`tiles`: ``same`` and an array per field.

    A list field, such as a vector, becomes a matrix with one row per item; its lists are of
    one length within a tile.
    """
    items = batch.column("items")
    fields = {}
    for k, field in enumerate(items.type.value_type):
        column = items.values.field(k)
        if pa.types.is_list(field.type):
            fields[field.name] = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        else:
            fields[field.name] = column.to_numpy(zero_copy_only=False)
    ends = items.offsets.to_numpy()
    for k, same in enumerate(batch.column("same").to_pylist()):
        start, end = ends[k], ends[k + 1]
        tile = {}
        for name, values in fields.items():
            if isinstance(values, tuple):
                flat, at = values
                tile[name] = flat[at[start] : at[end]].reshape(end - start, -1)
            else:
                tile[name] = values[start:end]
        yield same, tile


def spanning_links(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per item that joins all that the links ``i``-``j`` join."""
    root = roots(len(ids), i, j)
    moved = np.nonzero(root != np.arange(len(ids)))[0]
    return ids[moved], ids[root[moved]]
