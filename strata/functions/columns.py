"""Column expressions shared by the pipelines.

Everything here builds a native Spark ``Column``: no Python runs per row, so the
expressions stay inside whole-stage code generation and push down where they can.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The two characters a backslash and a capital N: the sources' null token in text.
NULL_TOKEN = "\\N"

# A year_month_day in a file name, and the date of a key=year-month-day folder.
_NAME_DATE_RE = r"(?<!\d)\d{4}_\d{1,2}_\d{1,2}(?!\d)"
_FOLDER_DATE_RE = r"=(\d{4}-\d{1,2}-\d{1,2})(?:/|$)"

# A lap or session time written M:SS.mmm, with one or more minute digits.
_LAP_TIME_RE = r"^(\d+):(\d{2})\.(\d{3})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name() -> Column:
    """The name (last path segment) of the file each row was read from.

    Uses the ``_metadata`` column of file sources, which is correct at any
    folder depth and costs nothing beyond the scan.
    """
    return F.col("_metadata.file_name")


def file_path() -> Column:
    """The full path of the file each row was read from."""
    return F.col("_metadata.file_path")


def name_date(c: str | Column) -> Column:
    """Date read from the first ``year_month_day`` of a name.

    Month and day may have one or two digits.  NULL when the name has no such part or it
    is not a valid calendar date (never an error, even in ANSI mode).  Hyphens count only in
    a folder such as ``date_part=2026-03-22``.
    """
    folder = F.translate(F.regexp_extract(_col(c), _FOLDER_DATE_RE, 1), "-", "_")
    text = F.when(folder != "", folder).otherwise(F.regexp_extract(_col(c), _NAME_DATE_RE, 0))
    return F.when(text != "", F.try_to_date(text, "yyyy_M_d"))


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first`` + one space + ``last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def nullify(c: str | Column, token: str = NULL_TOKEN) -> Column:
    """NULL where the whole cell equals ``token`` (case-sensitive, no trimming)."""
    return F.nullif(_col(c), F.lit(token))


def nullify_and_cast(c: str | Column, data_type: T.DataType | str, token: str = NULL_TOKEN) -> Column:
    """Make the token NULL, then cast; text that does not convert becomes NULL."""
    return nullify(c, token).try_cast(data_type)


def nullify_token(df: DataFrame, token: str = NULL_TOKEN, columns: list[str] | None = None) -> DataFrame:
    """Replace whole-cell ``token`` values by NULL in the string columns of ``df``.

    Only string columns can hold the token, so other types pass through untouched
    (comparing an integer with ``\\N`` would fail under ANSI mode).
    """
    targets = set(columns) if columns is not None else None
    return df.select(
        *[
            nullify(f.name, token).alias(f.name)
            if isinstance(f.dataType, T.StringType) and (targets is None or f.name in targets)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def month_range(c: str | Column, year: int, month: int) -> Column:
    """``c`` falls in the calendar month, as a plain range Parquet can push down."""
    first = _dt.date(year, month, 1)
    nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
    col = _col(c)
    return (col >= F.lit(first)) & (col < F.lit(nxt))


def lap_time_ms(c: str | Column, trim: bool = False) -> Column:
    """Milliseconds of a ``M:SS.mmm`` time text; NULL for any other text."""
    text = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "") if trim else _col(c)
    mins = F.regexp_extract(text, _LAP_TIME_RE, 1).try_cast("bigint")
    secs = F.regexp_extract(text, _LAP_TIME_RE, 2).try_cast("bigint")
    millis = F.regexp_extract(text, _LAP_TIME_RE, 3).try_cast("bigint")
    return F.when(text.rlike(_LAP_TIME_RE), mins * 60000 + secs * 1000 + millis)


def has_edge_space(c: str | Column) -> Column:
    """True when a text starts or ends with white space (Unicode white space counts)."""
    return _col(c).rlike(r"(?U)^\s|\s$")


def is_web_url(c: str | Column) -> Column:
    """True when ``c`` is an absolute http or https URL with a host."""
    col = _col(c)
    scheme = F.lower(F.try_parse_url(col, F.lit("PROTOCOL")))
    host = F.try_parse_url(col, F.lit("HOST"))
    return F.coalesce(scheme.isin("http", "https") & (F.length(host) > 0), F.lit(False))


def files_for_rows(rows: Column) -> Column:
    """Output file count for a partition of ``rows`` rows.

    1 file up to 100,000 rows, 3 up to 1,000,000, 5 up to 10,000,000, and one
    file per 2,000,000 rows beyond that.
    """
    return (
        F.when(rows <= 100_000, 1)
        .when(rows <= 1_000_000, 3)
        .when(rows <= 10_000_000, 5)
        .otherwise(F.ceil(rows / F.lit(2_000_000)).cast("int"))
        .cast("int")
    )


def file_count_for_rows(rows: int) -> int:
    """Python twin of :func:`files_for_rows` for a count already on the driver."""
    if rows <= 100_000:
        return 1
    if rows <= 1_000_000:
        return 3
    if rows <= 10_000_000:
        return 5
    return -(-rows // 2_000_000)


def key_text(columns: list[str]) -> Column:
    """Key values as text joined by ``,``, with NULL written as ``NULL``."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
