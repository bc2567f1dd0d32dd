"""Access to landed source tables and their bronze form.

A landed table is one Parquet dataset per source holding every delivered row
together with ``src_file``, the name of the landing file it came in.  Its
bronze form is the same rows with lineage columns derived from that name, which
is exactly what the file loaders of :mod:`strata.plans.bronze` write.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import name_date, utc_date
from strata.functions.json import flatten_json
from strata.operators.current import per_file
from strata.operators.lineage import with_lineage
from strata.plans.contracts import CONTRACTS, TEAM_ELEMENT, TEAMS


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``root`` (one Parquet dataset per table)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def base_name(c: Column) -> Column:
    """Last ``/``-separated part of a path or name."""
    return F.regexp_extract(c, r"([^/]+)$", 1)


def bronze_from_landed(
    raw: DataFrame,
    table: str,
    load_ts: _dt.datetime | Column | None = None,
    load_date: _dt.date | str | None = None,
) -> DataFrame:
    """Bronze rows of ``table`` from its landed rows: contract columns plus lineage.

    Files take their date from their name; a workbook (``key=YYYY-MM-DD/x.xlsx``)
    is labelled by its own file name and dated by its folder; the qualifying
    snapshot is labelled ``qualifying`` and dated ``load_date``.
    """
    contract = CONTRACTS[table]
    if table == "teams":
        return teams_bronze(raw, load_ts)
    data = [F.col(c) for c in contract.columns]
    if table == "qualifying":
        d = F.lit(None).cast("date") if load_date is None else F.lit(str(load_date)).cast("date")
        return with_lineage(raw.select(*data), F.lit("qualifying"), d, load_ts)
    return with_lineage(
        with_file_lineage(raw.select(*data, "src_file"), folder_label=table == "constructor"),
        F.col("_label"),
        F.col("_date"),
        load_ts,
    ).drop("src_file", "_label", "_date")


def with_file_lineage(raw: DataFrame, column: str = "src_file", folder_label: bool = False) -> DataFrame:
    """Add ``_label`` and ``_date`` for each row's landing file, computed once per file."""
    src = F.col(column)
    label = base_name(src) if folder_label else src
    return per_file(raw, column, _label=label, _date=name_date(src))


def teams_flat(responses: DataFrame) -> DataFrame:
    """Every stored teams reply flattened to one row per team element."""
    return flatten_json(
        responses,
        "body",
        TEAM_ELEMENT,
        lift={"highest_race_finish": ["position", "number"]},
        keep=["fetched_at", "url", *(["_reply"] if "_reply" in responses.columns else [])],
    )


def teams_bronze(responses: DataFrame, load_ts: _dt.datetime | Column | None = None) -> DataFrame:
    """Bronze teams rows: flattened elements, labelled by URL, dated by fetch day (UTC).

    Each distinct stored reply is one delivery; its fetch time orders the
    deliveries and is kept in ``_fetched_at`` for that purpose.  ``_reply``, a hash of the
    body, tells replies of one time and URL apart.
    """
    flat = teams_flat(responses.distinct().withColumn("_reply", F.sha2("body", 256)))
    out = with_lineage(
        flat.select(*TEAMS.columns, "url", "fetched_at", "_reply"),
        F.col("url"),
        utc_date("fetched_at"),
        load_ts,
    )
    return out.withColumnRenamed("fetched_at", "_fetched_at").drop("url")
