"""Table writers: partition replacement, appends, full rewrites, checked and sized writes.

Tables are Parquet folders.  A bronze table is partitioned by ``date_part``;
replacing one date uses dynamic partition overwrite, so every other date is
left as it is and a reload of the same drop is idempotent.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import file_count_for_rows


class SchemaMismatch(ValueError):
    """A batch's columns or types differ from its table contract."""


def schema_differences(actual: T.StructType, contract: T.StructType) -> list[str]:
    """Every difference between ordered (name, type) pairs; nullability is ignored.

    Names compare case-sensitively.  An empty list means the batch conforms.
    """
    diffs = []
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    c = [(f.name, f.dataType.simpleString()) for f in contract.fields]
    for i in range(max(len(a), len(c))):
        got = a[i] if i < len(a) else None
        want = c[i] if i < len(c) else None
        if got == want:
            continue
        if got is None:
            diffs.append(f"column {i + 1}: missing {want[0]} {want[1]}")
        elif want is None:
            diffs.append(f"column {i + 1}: unexpected {got[0]} {got[1]}")
        elif got[0] != want[0]:
            diffs.append(f"column {i + 1}: name {got[0]!r}, expected {want[0]!r}")
        else:
            diffs.append(f"column {i + 1} ({got[0]}): type {got[1]}, expected {want[1]}")
    return diffs


def check_schema(df: DataFrame, contract: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` listing every difference from ``contract``."""
    diffs = schema_differences(df.schema, contract)
    if diffs:
        raise SchemaMismatch("batch refused:\n" + "\n".join(diffs))


def replace_partition(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("date_part",),
    files: int | None = None,
) -> None:
    """Replace exactly the partitions present in ``df``; all others stay.

    With ``files``, each replaced partition is written as that many files, by as many tasks.
    """
    out = df.repartition(files) if files else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def empty_partition(
    spark: SparkSession, path: str, schema: T.StructType, column: str, value: _dt.date | str
) -> None:
    """Replace one partition by an empty one (the reload of an empty drop).

    Dynamic partition overwrite leaves a partition alone when the batch has no
    row for it, so the partition folder is overwritten by a zero-row write of
    the table's other columns; every other partition stays.
    """
    rest = T.StructType([f for f in schema.fields if f.name != column])
    spark.createDataFrame([], rest).coalesce(1).write.mode("overwrite").parquet(
        f"{path.rstrip('/')}/{column}={value}"
    )


def append_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = ("date_part",)) -> None:
    """Append rows without deduplicating."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_table(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace a whole table; ``files`` fixes the output file count (dimensions: 1)."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)


def write_checked(
    df: DataFrame,
    path: str,
    contract: T.StructType,
    partition_by: Sequence[str] = ("date_part",),
    files: int | None = None,
) -> None:
    """Replace the batch's partitions after checking its data columns against ``contract``.

    ``contract`` lists the data columns; the trailing lineage columns are not
    part of it.  Nothing is written when the check fails.
    """
    data = df.select(*[c for c in df.columns if c not in ("input_file_name", "date_part", "load_timestamp")])
    check_schema(data, contract)
    replace_partition(df, path, partition_by, files)


def write_sized(df: DataFrame, path: str, partition_by: Sequence[str] = ("date_part",)) -> int:
    """Write with a file count set by the row count; returns the file count used.

    1 file for up to 100,000 rows, 3 up to 1,000,000, 5 up to 10,000,000, and
    one per 2,000,000 rows beyond.
    """
    n = file_count_for_rows(df.count())
    replace_partition(df, path, partition_by, files=n)
    return n


def export_csv(df: DataFrame, path: str, max_rows: int | None = None) -> None:
    """Write a bounded, ordered result as one CSV file with a header, in result order.

    ``df`` must already be bounded (a top-k report); ``max_rows`` guards that.
    """
    if max_rows is not None:
        df = df.limit(max_rows)
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table folder, with columns in contract order when ``schema`` is given."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df
