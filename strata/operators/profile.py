"""Column profiles: null, distinct and token counts for every column of a table.

Profiles are returned in long form, one row per column.  Distinct counts are
exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import NULL_TOKEN

DIGEST_CHARS = 64


def _long_form(wide: DataFrame, table_name: str, columns: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    parts = [
        wide.select(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            *[F.col(f"_{m}_{i}").alias(m) for m in metrics],
        )
        for i, c in enumerate(columns)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text(df: DataFrame, c: str) -> Column:
    """Value of ``c`` as text such that two values are equal exactly when their texts are.

    Doubles are normalised first (``-0.0`` becomes ``0.0``), as Spark's own
    grouping does; every NaN already prints alike.  A long text is replaced by its
    SHA-256 digest, so that documents aren't shuffled to be counted.
    """
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    text = col.cast("string")
    if isinstance(df.schema[c].dataType, T.StringType):
        # Digests are as long as the limit, so none can equal a text that is kept.
        return F.when(F.length(text) < DIGEST_CHARS, text).otherwise(F.sha2(text, 256))
    return text


def column_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``rows``, ``nulls``, exact ``distinct_values`` and ``is_candidate``.

    A column is a key candidate when it has no NULL and every row holds a
    different value.  Texts compare exactly (case and white space count).

    Each row is unpivoted into (column, value) pairs, the distinct pairs are
    found by an aggregate that combines map-side (a frequent value never
    reaches one task in bulk), and a second small aggregate counts them per
    column: two shuffles per table whatever its width.
    """
    cols = list(columns or df.columns)
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), _as_text(df, c).alias("v")) for i, c in enumerate(cols)])
        ).alias("p")
    ).select("p.i", "p.v")
    distinct = (
        pairs.where(F.col("v").isNotNull())
        .groupBy("i", "v")
        .agg(F.lit(1).alias("_one"))
        .groupBy("i")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    per_column = totals.select(
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("c"),
    ).select("rows", "c.*")
    out = per_column.join(distinct, "i", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "rows",
        "nulls",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )
    return out.withColumn(
        "is_candidate", (F.col("nulls") == 0) & (F.col("distinct_values") == F.col("rows"))
    )


def token_profile(
    df: DataFrame,
    table_name: str,
    token: str = NULL_TOKEN,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Per string column: ``rows``, ``token_cells`` (whole-cell ``token``) and ``null_cells``."""
    cols = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c) == F.lit(token)).alias(f"_token_cells_{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_cells_{i}"))
    wide = df.agg(*aggs)
    return _long_form(wide, table_name, cols, ["token_cells", "null_cells"])
