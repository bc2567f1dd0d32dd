"""Current-row selection: one row per key from the latest delivery holding it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import name_date
from strata.operators.joins import broadcast_if_small


# Rows of one part that a task sorts: lap rows of this number stay in memory.
PART_ROWS = 1_000_000


def dealt_out(df: DataFrame, columns: Sequence[str], total: int = 0) -> DataFrame:
    """``df`` dealt out by ``columns``, so that rows which share them lie together.

    The number of parts is the session's, or larger if ``total`` rows need more parts to keep each
    near ``PART_ROWS``.  Equal totals give tables parts that match.
    """
    parts = -(-total // PART_ROWS)
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(parts, *columns)
    return df.repartition(*columns)


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    tie_break: bool | Sequence[str] = True,
    earliest: bool = False,
    together: Sequence[str] = (),
    total: int = 0,
) -> DataFrame:
    """Per key, the row with the greatest ``order`` values, then greatest columns.

    Ties on ``order`` go to the row that is greatest column by column in table
    order (texts by code point, NULL lowest), so the result is deterministic and
    exact repeats collapse.  Rows with a NULL key part are dropped.

    ``tie_break=False`` skips the column-by-column rule when the caller knows
    that rows tied on ``order`` are identical (any one of them will do); names of
    columns compare only those.
    ``earliest=True`` takes the least ``order`` values instead; ties are settled alike.

    Implemented as ``row_number() = 1`` over the key: Spark turns the filter
    into a per-key group limit that also runs map-side before the shuffle, so
    a key spread over many files, or a hot key, reaches the exchange as one row
    per task.  That limit sorts whatever a task reads.  Where few rows share a key,
    ``together`` names the part of the key by which they are dealt out first, so nothing is
    sorted before the shuffle and later windows over that part need no other.  ``total``, the
    number of rows, then sets how many parts there are, as in :func:`dealt_out`.
    """
    cols = df.columns
    names = [f"_o{i}" for i in range(len(order))]
    ranked = df.where(~any_null(keys)).select(*cols, *[o.alias(n) for o, n in zip(order, names)])
    if together:
        ranked = dealt_out(ranked, together, total)
    tied = cols if tie_break is True else tie_break or []
    ties = [F.col(c).desc_nulls_last() for c in tied]
    first = [F.col(n).asc_nulls_last() if earliest else F.col(n).desc_nulls_last() for n in names]
    w = Window.partitionBy(*keys).orderBy(*first, *ties)
    return ranked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def has_checkpoint_dir(spark) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(
        spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    )


def per_file(df: DataFrame, column: str, order: Sequence[Column] = (), **attributes: Column) -> DataFrame:
    """Add columns that depend on the file name ``column`` alone, computed once per file.

    The distinct file names (one row per landing file) are checkpointed to the
    shared checkpoint folder with their attributes and broadcast-joined back:
    the name is parsed once per file instead of once per row, the broadcast
    size is known, and filters on the attributes are not pushed back into the
    row scan.  Without a checkpoint folder the per-file table is recomputed
    where it is used, with the same result.

    With ``order``, ``_nth`` numbers the files in that order, with gaps.
    """
    files = df.select(column).distinct().select(
        column, *[expr.alias(name) for name, expr in attributes.items()]
    )
    if order:
        files = files.orderBy(*order).withColumn("_nth", F.monotonically_increasing_id())
    if has_checkpoint_dir(df.sparkSession):
        files = files.checkpoint(eager=True)
    files = broadcast_if_small(files)
    return df.join(files, df[column].eqNullSafe(files[column])).drop(files[column])


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    file_column: str | None = "src_file",
    earliest: bool = False,
    together: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Current rows: per key, the row of the file with the latest name date, or with the earliest.

    Files are ordered by the date in their name, then by name; without a file
    column only the column-by-column tie rule applies.  The files' numbers in that order
    are compared, so their names travel only where they are asked for.

    ``columns`` names those to return, by default all.  Columns behind the last of them in table order can't change
    what it returns, since ties are settled column by column, so they are neither shuffled nor sorted.
    """
    total = df.count() if together else 0
    cols = list(columns or df.columns)
    tied = df.columns[: max(map(df.columns.index, cols)) + 1]
    if file_column is None:
        return latest_by(df, keys, [], tied, earliest, together, total).select(*cols)
    by = [F.col("_file_date"), F.col(file_column)]
    by = [c.asc_nulls_last() if earliest else c.asc_nulls_first() for c in by]
    dated = per_file(df, file_column, by, _file_date=name_date(F.col(file_column)))
    # Rows of one file hold the same name, which settles no tie.
    ties = [c for c in tied if c != file_column]
    return latest_by(dated, keys, [F.col("_nth")], ties, earliest, together, total).select(*cols)
