"""Pre-load check of every landing file against its table contract.

For each file the report lists every difference between the columns and types
its format's reader sees and the contract: a header name out of place, a
missing or extra column, or values that do not parse as the contract type
(with how many).  All files of a format are checked by one distributed job;
no file content passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import file_name
from strata.plans.contracts import CONTRACTS
from strata.sinks.tables import schema_differences
from strata.sources.files import list_landing_files
from strata.sources.workbook import scan_workbooks

REPORT_SCHEMA = (
    "table_name string, file_name string, column_position int, found string, expected string, issue string,"
    " bad_values bigint"
)


def _name_issues(table: str, headers: DataFrame) -> DataFrame:
    """Per (file, position): header name versus contract name. ``headers``: file_name, names array."""
    expected = F.array(*[F.lit(c) for c in CONTRACTS[table].columns])
    width = F.greatest(F.size("names"), F.size(expected))
    pos = headers.select(
        "file_name", "names", F.explode(F.sequence(F.lit(1), width)).alias("column_position")
    )
    found = F.element_at(F.col("names"), F.col("column_position"))
    want = F.element_at(expected, F.col("column_position"))
    issue = (
        F.when(found.isNull(), F.lit("missing column"))
        .when(want.isNull(), F.lit("extra column"))
        .when(found != want, F.lit("name differs"))
    )
    return pos.select(
        F.lit(table).alias("table_name"),
        "file_name",
        F.col("column_position").cast("int").alias("column_position"),
        found.alias("found"),
        want.alias("expected"),
        issue.alias("issue"),
        F.lit(None).cast("bigint").alias("bad_values"),
    ).where(F.col("issue").isNotNull())


def _type_issues(table: str, cells: DataFrame) -> DataFrame:
    """Per (file, column): values that do not parse as the contract type. ``cells``: file_name, c0..cn text."""
    fields = CONTRACTS[table].schema.fields
    aggs = []
    for i, f in enumerate(fields):
        text = F.col(f"c{i}")
        if isinstance(f.dataType, T.StringType):
            bad = F.lit(False)
        else:
            bad = text.isNotNull() & (F.length(text) > 0) & text.try_cast(f.dataType).isNull()
        aggs.append(F.count_if(bad).alias(f"bad{i}"))
    counts = cells.groupBy("file_name").agg(*aggs)
    parts = [
        counts.select(
            F.lit(table).alias("table_name"),
            "file_name",
            F.lit(i + 1).alias("column_position"),
            F.lit(None).cast("string").alias("found"),
            F.lit(f"{f.name} {f.dataType.simpleString()}").alias("expected"),
            F.lit("values do not parse as the contract type").alias("issue"),
            F.col(f"bad{i}").alias("bad_values"),
        ).where(F.col(f"bad{i}") > 0)
        for i, f in enumerate(fields)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _text_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])


def _csv_report(spark: SparkSession, table: str, path: str, header: bool) -> DataFrame:
    width = len(CONTRACTS[table].columns)
    cells = (
        spark.read.schema(_text_schema(width))
        .option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .select(file_name().alias("file_name"), *[f"c{i}" for i in range(width)])
    )
    report = _type_issues(table, cells)
    if header:
        # The header is each file's first line: the smallest row id of the file's
        # first split (row ids increase in read order within a task).
        lines = spark.read.text(path).select(
            "value",
            file_name().alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
        )
        headers = lines.where(F.col("block") == 0).groupBy("file_name").agg(
            F.split(F.min_by("value", "row_id"), ",").alias("names")
        )
        report = _name_issues(table, headers).unionByName(report)
    return report


def _parquet_report(spark: SparkSession, table: str, path: str) -> DataFrame:
    files = list_landing_files(spark, path, glob="*.parquet").select("path", "file_name").collect()
    rows = []
    for f in files:
        for diff in schema_differences(spark.read.parquet(f["path"]).schema, CONTRACTS[table].schema):
            rows.append((table, f["file_name"], int(diff.split(":")[0].split()[1]), None, None, diff, None))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _workbook_report(spark: SparkSession, table: str, path: str) -> DataFrame:
    width = len(CONTRACTS[table].columns)
    files = list_landing_files(spark, path, glob="*.xlsx", recursive=True).select("path").collect()
    if not files:
        return spark.createDataFrame([], REPORT_SCHEMA)
    text = T.StructType([T.StructField(c, T.StringType()) for c in CONTRACTS[table].columns])
    cells = scan_workbooks(spark, [f["path"] for f in files], text)
    label = F.concat_ws("/", F.col("_file_name"), F.col("_sheet")).alias("file_name")
    renamed = cells.select(label, *[F.col(c).alias(f"c{i}") for i, c in enumerate(CONTRACTS[table].columns)])
    headers = cells.select(label, F.split("_header", "\x1f").alias("names")).distinct()
    return _name_issues(table, headers).unionByName(_type_issues(table, renamed))


FORMATS = {
    "circuits": "csv",
    "drivers": "csv",
    "race": "csv",
    "pitstop": "csv",
    "laptimes": "text",
    "results": "parquet",
    "constructor": "workbook",
}


def landing_schema_report(spark: SparkSession, landing_root: str, tables: list[str] | None = None) -> DataFrame:
    """Every difference between each landing file and its table contract."""
    parts = []
    for table in tables or list(FORMATS):
        path = f"{landing_root.rstrip('/')}/{table}"
        fmt = FORMATS[table]
        if fmt == "csv":
            parts.append(_csv_report(spark, table, path, header=True))
        elif fmt == "text":
            parts.append(_csv_report(spark, table, path, header=False))
        elif fmt == "parquet":
            parts.append(_parquet_report(spark, table, path))
        else:
            parts.append(_workbook_report(spark, table, path))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
