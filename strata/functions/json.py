"""Flattening of JSON API replies held as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_json(
    df: DataFrame,
    column: str,
    element_schema: T.StructType,
    array_field: str = "response",
    lift: dict[str, list[str]] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per element of the ``array_field`` array inside JSON text ``column``.

    The element's top-level fields become columns in schema order; a struct
    field named in ``lift`` is replaced, in place, by the listed sub-fields.
    A missing field or a NULL object gives NULL; an empty array gives no row.
    ``keep`` names columns of ``df`` carried in front of the element's fields.
    Parsing is the JVM's ``from_json``, so it runs on executors per row.
    """
    lift = lift or {}
    keep = keep or []
    envelope = T.StructType([T.StructField(array_field, T.ArrayType(element_schema))])
    parsed = df.select(*keep, F.from_json(F.col(column), envelope).alias("_doc"))
    exploded = parsed.select(*keep, F.explode(F.col(f"_doc.{array_field}")).alias("_el"))
    out: list[Column] = [F.col(k) for k in keep]
    for field in element_schema.fields:
        if field.name in lift:
            out.extend(F.col(f"_el.{field.name}.{sub}").alias(sub) for sub in lift[field.name])
        else:
            out.append(F.col(f"_el.{field.name}").alias(field.name))
    return exploded.select(*out)
