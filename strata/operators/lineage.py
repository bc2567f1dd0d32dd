"""Lineage (audit) columns: where a row came from and when it was loaded.

Bronze and silver tables end in ``input_file_name string, date_part date,
load_timestamp timestamp``.  The three helpers differ only in where the file
label and the date come from.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import file_name, name_date
from strata.plans.contracts import LINEAGE


def run_timestamp() -> _dt.datetime:
    """One load time per run, taken once on the driver and shared by every write."""
    return _dt.datetime.now(_dt.timezone.utc)


def _ts(load_ts: _dt.datetime | Column | None) -> Column:
    if load_ts is None:
        return F.current_timestamp()
    if isinstance(load_ts, Column):
        return load_ts
    return F.lit(load_ts).cast("timestamp")


def with_lineage(
    df: DataFrame, label: Column, date: Column, load_ts: _dt.datetime | Column | None = None
) -> DataFrame:
    """Append the three lineage columns, replacing any already present."""
    base = df.drop(*[c for c in LINEAGE if c in df.columns])
    return base.select(
        "*",
        label.cast("string").alias("input_file_name"),
        date.cast("date").alias("date_part"),
        _ts(load_ts).alias("load_timestamp"),
    )


def audit_from_path(df: DataFrame, load_ts: _dt.datetime | Column | None = None) -> DataFrame:
    """Lineage from each row's source file: its name, and the date in that name."""
    return with_lineage(df, file_name(), name_date(file_name()), load_ts)


def audit_with_date(
    df: DataFrame, date: _dt.date | str | Column, load_ts: _dt.datetime | Column | None = None
) -> DataFrame:
    """Lineage with the file name from the path and a date given by the caller."""
    d = date if isinstance(date, Column) else F.lit(str(date)).cast("date")
    return with_lineage(df, file_name(), d, load_ts)


def audit_with_source(
    df: DataFrame,
    date: _dt.date | str | None,
    label: str,
    load_ts: _dt.datetime | Column | None = None,
) -> DataFrame:
    """Lineage with both the date and the label (file, table or URL) given.

    A missing date gives NULL.
    """
    d = F.lit(None).cast("date") if date is None else F.lit(str(date)).cast("date")
    return with_lineage(df, F.lit(label), d, load_ts)


def lineage_from_column(
    df: DataFrame,
    column: str = "src_file",
    label: Column | None = None,
    load_ts: _dt.datetime | Column | None = None,
) -> DataFrame:
    """Lineage for rows that already carry their landing file's name in ``column``.

    The date comes from the name (``YYYY_MM_DD`` or a ``key=YYYY-MM-DD``
    folder); the label defaults to the name itself.  ``column`` is dropped.
    """
    src = F.col(column)
    return with_lineage(df, label if label is not None else src, name_date(src), load_ts).drop(column)
