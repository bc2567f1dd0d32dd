"""Joins by keys of which some may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import checkpointed

# A key with more than one in so many rows is looked up in every task.  There can't be more such keys than this.
HOT_SHARE = 1000


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` left-joined with ``table``, which has one row per ``key`` and the number of ``rows`` with it in ``count``.

    The few keys with very many rows are broadcast, so those rows stay where they are.  The others are
    shuffled by key, and none of them fills a task.  Rows without a key stay where they are too.
    """
    rows, table = checkpointed(rows), checkpointed(table)
    keyed = rows.where(F.col(key).isNotNull())
    hot = F.broadcast(table.where(F.col(count) * HOT_SHARE > rows.count()))
    others = keyed.join(hot.select(key), key, "left_anti").join(table, key, "left")
    unkeyed = rows.where(F.col(key).isNull())
    return keyed.join(hot, key).unionByName(others).unionByName(unkeyed, allowMissingColumns=True)
