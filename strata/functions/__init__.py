"""Column expressions: file-name dates, null tokens, lap-time text, URLs, JSON."""

from strata.functions.columns import (
    NULL_TOKEN,
    file_count_for_rows,
    file_name,
    file_path,
    files_for_rows,
    full_name,
    has_edge_space,
    is_web_url,
    key_text,
    lap_time_ms,
    month_range,
    name_date,
    nullify,
    nullify_and_cast,
    nullify_token,
    utc_date,
)
from strata.functions.json import flatten_json

__all__ = [
    "NULL_TOKEN",
    "file_count_for_rows",
    "file_name",
    "file_path",
    "files_for_rows",
    "flatten_json",
    "full_name",
    "has_edge_space",
    "is_web_url",
    "key_text",
    "lap_time_ms",
    "month_range",
    "name_date",
    "nullify",
    "nullify_and_cast",
    "nullify_token",
    "utc_date",
]
