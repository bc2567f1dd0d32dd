"""Readers of stored tables: whole tables and their newest date partition."""

from __future__ import annotations

import urllib.parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A whole table, by catalog name or by folder."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def newest_partition_value(df: DataFrame, column: str = "date_part"):
    """Greatest value of the partition ``column``, read from the file index.

    Partitioned Parquet files sit under ``column=value`` folders, so the value
    comes from the file listing Spark already holds, without reading data.
    Falls back to an aggregate when the files carry no such folder.
    """
    marker = f"/{column}="
    values = set()
    for path in df.inputFiles():
        if marker not in path:
            values = None
            break
        values.add(urllib.parse.unquote(path.split(marker, 1)[1].split("/", 1)[0]))
    if values:
        typed = df.sparkSession.createDataFrame([(v,) for v in values], "v string").select(
            F.max(F.col("v").try_cast(df.schema[column].dataType)).alias("d")
        )
        return typed.first()["d"]
    return df.agg(F.max(column).alias("d")).first()["d"]


def scan_latest_partition(df: DataFrame, column: str = "date_part") -> DataFrame:
    """Rows of the newest value of the partition ``column`` only.

    The newest value is read from the partition folders and applied as a
    literal filter, so the data scan prunes every other partition.
    """
    newest = newest_partition_value(df, column)
    if newest is None:
        return df.limit(0)
    return df.where(F.col(column) == F.lit(newest))
