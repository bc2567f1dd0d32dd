"""Reading vector columns into matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared with others of their length.

    Vectors that are null, empty or zero or that hold null or non-finite components are left out.
    Single precision is kept as it is, which halves what is shuffled; :func:`matrix` gives doubles.
    """
    single = df.select(vector_col).schema[0].dataType == T.ArrayType(T.FloatType())
    kind = "array<float>" if single else "array<double>"
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def by_length(batch: pa.RecordBatch, column: str = "vector") -> Iterator[pa.RecordBatch]:
    """The rows of a batch in one part for each length of their vectors."""
    lengths = pc.list_value_length(batch.column(column))
    for n in pc.unique(lengths):
        yield batch.filter(pc.equal(lengths, n))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A list column without nulls, whose lists are of one length, as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), -1)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """The rows of a matrix at length one, in double precision; very large and small ones don't overflow."""
    x = x / np.abs(x).max(axis=1, keepdims=True).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
