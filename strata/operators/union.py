"""Stacking frames by column name."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def union_by_name(spark: SparkSession, frames: Iterable[DataFrame], schema: T.StructType) -> DataFrame:
    """Stack ``frames`` by column name in ``schema`` order, keeping duplicates.

    No frames gives an empty frame of ``schema``; every frame is projected to
    the schema's columns and types first, so a sheet or file with its columns
    in another order still lines up.
    """
    cols = [f"`{f.name}`" for f in schema.fields]
    typed = [
        df.selectExpr(*[f"CAST({c} AS {f.dataType.simpleString()}) AS {c}" for c, f in zip(cols, schema.fields)])
        for df in frames
    ]
    if not typed:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, typed)
