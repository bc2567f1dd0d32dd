"""Join helpers: broadcast a side only once its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side shipped to every executor.  Key sets and dimension rows
# of this many rows stay in the low tens of megabytes per executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound: DataFrame | int | None = None
) -> DataFrame:
    """Hint ``df`` for broadcast when it provably has at most ``max_rows`` rows.

    ``bound`` is an upper bound on ``df``'s rows: a number, or a source table
    that ``df`` is derived from without multiplying rows (a filter, projection,
    aggregate or de-duplication of it), whose count Parquet answers from file
    footers.  Without a bound, ``df`` itself is counted (capped at
    ``max_rows + 1``).  A larger side is returned unhinted so the planner keeps
    a shuffle join, which adaptive execution can still split when keys are
    skewed.
    """
    if isinstance(bound, int):
        n = bound
    elif bound is not None:
        n = bound.count()
    else:
        n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def key_set(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``column``, pre-aggregated before any shuffle."""
    name = alias or column
    return df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()


def flag_missing(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    flag: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add boolean ``flag``: True when ``column`` is NULL or has no parent row.

    The parent's distinct keys are joined with a left outer join, so each child
    row is kept exactly once and is marked in a single pass over the child.
    """
    keys = key_set(parent, parent_column, "_pk").withColumn("_found", F.lit(True))
    # A parent of many rows may still hold few keys, which are then counted themselves.
    rows = parent.count()
    keys = broadcast_if_small(keys, max_broadcast_rows, bound=rows if rows <= max_broadcast_rows else None)
    joined = df.join(keys, df[column] == keys["_pk"], "left")
    return joined.withColumn(flag, F.col("_found").isNull()).drop("_pk", "_found")
