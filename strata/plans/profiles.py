"""Profiles of the landed sources: deliveries, columns, tokens and merge keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import NULL_TOKEN, files_for_rows, name_date, utc_date
from strata.operators.merge import infer_merge_keys
from strata.operators.profile import column_profile, token_profile
from strata.plans.contracts import CONTRACTS, FILE_TABLES, LINEAGE, PREFIX_KEYS
from strata.plans.landed import read_landed, teams_flat

SOURCE_TABLES = [
    "circuits", "drivers", "race", "constructor", "results", "qualifying", "laptimes", "pitstop", "team_responses",
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_rows(spark: SparkSession, root: str, tables: list[str] = FILE_TABLES) -> DataFrame:
    """Row count and name date of every landing file: ``(table_name, src_file, drop_date, rows)``."""
    parts = []
    for t in tables:
        files = read_landed(spark, root, t).groupBy("src_file").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            files.select(F.lit(t).alias("table_name"), "src_file", name_date("src_file").alias("drop_date"), "rows")
        )
    return _union(parts)


def landing_drop_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file with its name date, row count and whether it is of the newest date."""
    files = drop_rows(spark, root)
    newest = files.groupBy("table_name").agg(F.max("drop_date").alias("_newest"))
    return files.join(newest, "table_name").select(
        "table_name",
        "src_file",
        "drop_date",
        "rows",
        F.when(F.col("drop_date").isNotNull(), F.col("drop_date") == F.col("_newest")).alias("is_newest"),
    )


def load_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per table and drop date: rows and the number of files the row-count rule assigns."""
    files = drop_rows(spark, root).where(F.col("drop_date").isNotNull())
    per_date = files.groupBy("table_name", F.col("drop_date").alias("date_part")).agg(
        F.sum("rows").alias("rows")
    )
    return per_date.withColumn("files", files_for_rows(F.col("rows")))


def key_discovery_by_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Null and distinct counts of every column of every source, with key candidates."""
    return _union([column_profile(read_landed(spark, root, t), t) for t in SOURCE_TABLES])


def null_token_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null-token and NULL cells per text column of the eight landed tables."""
    return _union(
        [token_profile(read_landed(spark, root, t), t, exclude=("src_file",)) for t in SOURCE_TABLES[:-1]]
    )


def distinct_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct driver birth dates (NULL once if present)."""
    return read_landed(spark, root, "drivers").select("dob").distinct()


def bronze_columns(spark: SparkSession, root: str, table: str) -> list[str]:
    """Bronze column names of ``table``: its delivered source columns plus lineage."""
    if table == "teams":
        source = teams_flat(read_landed(spark, root, "team_responses")).drop("fetched_at", "url")
    else:
        source = read_landed(spark, root, table).drop("src_file", "sheet")
    return [*source.columns, *LINEAGE]


def merge_key_inference(spark: SparkSession, root: str) -> DataFrame:
    """Merge key each bronze table gets from the column-name rule, or the error."""
    rows = []
    for table in CONTRACTS:
        keys = infer_merge_keys(bronze_columns(spark, root, table), PREFIX_KEYS)
        rows.append((table, keys, None if keys else "no merge keys"))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("merge_keys", T.ArrayType(T.StringType())),
            T.StructField("error", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def team_responses_flat(spark: SparkSession, root: str) -> DataFrame:
    """Every stored teams reply flattened to one row per team element."""
    return teams_flat(read_landed(spark, root, "team_responses"))


def pitstop_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Pit-stop files that landed after a file with a later name date.

    Files are reduced to one row each (landing time and name date).  The
    running maximum of name dates over earlier landings is taken in two
    levels: per landing day over earlier days (one row per day), then within
    each day over earlier landing times, so no window holds all files.
    """
    stops = read_landed(spark, root, "pitstop")
    files = stops.groupBy("src_file").agg(F.min("landed_at").alias("landed_at")).select(
        "src_file", name_date("src_file").alias("drop_date"), "landed_at"
    ).where(F.col("landed_at").isNotNull() & F.col("drop_date").isNotNull())
    per_time = files.groupBy("landed_at").agg(F.max("drop_date").alias("_newest")).withColumn(
        "_day", utc_date("landed_at")
    )
    per_day = per_time.groupBy("_day").agg(F.max("_newest").alias("_day_newest"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_before_day", F.max("_day_newest").over(earlier_days)).drop("_day_newest")
    earlier_today = Window.partitionBy("_day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.withColumn("_before_time", F.max("_newest").over(earlier_today))
    newer = per_time.join(per_day, "_day").select(
        "landed_at", F.greatest("_before_day", "_before_time").alias("newer_date")
    )
    return (
        files.join(newer, "landed_at")
        .where(F.col("newer_date") > F.col("drop_date"))
        .select("src_file", "drop_date", "landed_at", "newer_date")
    )


NAMED_COLUMNS = {"race": ["name"], "circuits": ["name", "location", "country"], "constructor": ["name", "nationality"]}


def standard_names(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a name, how many cells hold it, and the one form that reports should use.

    Spellings that differ in case or white space only are one name.  Its standard form is the tidied spelling that most
    cells have, and of equally frequent ones the greatest, which prefers mixed case to capitals.
    """
    cells = None
    for table, columns in NAMED_COLUMNS.items():
        texts = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns)))
        part = read_landed(spark, root, table).select(F.lit(table).alias("table_name"), texts)
        cells = part if cells is None else cells.unionByName(part)
    column = ["table_name", "column_name"]
    tidy = F.btrim(F.regexp_replace("spelling", r"(?U)\s+", " "))
    spellings = (
        cells.where("spelling IS NOT NULL")
        .groupBy(*column, "spelling")
        .agg(F.count(F.lit(1)).alias("cells"))
        .withColumn("tidy", F.when((F.col("spelling") != NULL_TOKEN) & (tidy != ""), tidy))
        .withColumn("same", F.lower("tidy"))
    )
    forms = spellings.where("tidy IS NOT NULL").groupBy(*column, "same", "tidy").agg(F.sum("cells").alias("n"))
    standard = forms.groupBy(*column, "same").agg(F.max(F.struct("n", "tidy"))["tidy"].alias("standard_name"))
    return spellings.join(standard, [*column, "same"], "left").select(*column, "spelling", "cells", "standard_name")
