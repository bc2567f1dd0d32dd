"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.groups import checkpointed


def contiguous_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_bytes: int = 16,
) -> DataFrame:
    """Cut the documents, in the order of their ids, into shards of nearly equal bytes.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus ``row_bytes``), ``text_crc32``,
    ``shard`` and ``slot``, the document's place in its shard from 0.

    Documents are sorted into range partitions.  Each partition's total gives the bytes before
    the next one, and running sums within partitions give the bytes before each
    document.  A document belongs to the shard in which its middle byte falls, so that a
    shard misses its target by less than the documents at its two ends.

    A null text counts as empty.  Null ids come first; rows with equal ids are ordered
    by size and checksum.  Shards may stay empty if documents are larger than the target.
    """
    text = F.coalesce(text_col, F.lit(""))
    order = ["id", "size", "text_crc32"]
    sized = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    dealt = checkpointed(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    # One row per partition.
    parts = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = parts.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), none).alias("start_bytes"),
        F.coalesce(F.sum("rows").over(before), none).alias("start_rows"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        dealt.withColumn("upto", F.sum("size").over(within))
        .withColumn("nth", F.count(F.lit(1)).over(within))
        .join(F.broadcast(starts), "part")
        .withColumn("middle", F.col("start_bytes") + F.col("upto") - F.col("size") / 2)
        .withColumn("shard", F.least(F.floor(F.col("middle") * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("start_rows") + F.col("nth") - 1)
    )
    # One row per shard.
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
