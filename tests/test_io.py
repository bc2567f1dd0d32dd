"""Sources, sinks and the stream, on small files written by the tests."""

from __future__ import annotations

import datetime as dt
import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.lineage import with_lineage
from strata.plans.contracts import CONTRACTS
from strata.sinks.tables import empty_partition, export_csv, replace_partition, write_sized


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_replace_partition_keeps_other_dates(spark, workdir):
    table = f"{workdir}/t"
    a, b = dt.date(2026, 1, 1), dt.date(2026, 1, 8)
    schema = "k int, date_part date"
    replace_partition(spark.createDataFrame([(1, a), (2, a)], schema), table)
    replace_partition(spark.createDataFrame([(3, b)], schema), table)
    replace_partition(spark.createDataFrame([(4, b), (5, b)], schema), table)
    got = sorted((r["k"], r["date_part"]) for r in spark.read.parquet(table).collect())
    assert got == [(1, a), (2, a), (4, b), (5, b)]
    empty_partition(spark, table, spark.read.parquet(table).schema, "date_part", b)
    assert sorted(r["k"] for r in spark.read.parquet(table).collect()) == [1, 2]


def _xlsx(path: str, sheets: dict[str, list[list]]) -> None:
    """A workbook using a shared-string table (as spreadsheet programs write it)."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    strings: list[str] = []
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        book, rels = [], []
        for i, (name, rows) in enumerate(sheets.items(), start=1):
            book.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Type="{rel}/worksheet" Target="worksheets/sheet{i}.xml"/>')
            body = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, int):
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                    else:
                        strings.append(v)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                body.append(f'<row r="{r}">{"".join(cells)}</row>')
            zf.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{ns}"><sheetData>{"".join(body)}</sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{sst}</sst>')
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>{"".join(book)}</sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(rels) + "</Relationships>",
        )


def test_write_sized_chooses_file_count(spark, workdir):
    df = spark.range(10).select(F.col("id"), F.lit(dt.date(2026, 1, 1)).alias("date_part"))
    assert write_sized(df, f"{workdir}/sized") == 1
    files = [f for f in os.listdir(f"{workdir}/sized/date_part=2026-01-01") if f.endswith(".parquet")]
    assert len(files) == 1


def test_export_csv_keeps_report_order(spark, workdir):
    df = spark.createDataFrame([("c", 1.0), ("a", 3.0), ("b", 2.0)], "full_name string, total_points double")
    export_csv(df.orderBy(F.col("total_points").desc()), f"{workdir}/report", max_rows=10)
    part = next(f for f in os.listdir(f"{workdir}/report") if f.endswith(".csv"))
    with open(f"{workdir}/report/{part}", encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["full_name,total_points", "a,3.0", "b,2.0", "c,1.0"]


def test_lineage_columns_come_last(spark):
    df = spark.createDataFrame([(1,)], "k int")
    out = with_lineage(df, F.lit("f.csv"), F.lit(dt.date(2026, 1, 4)))
    assert out.columns == ["k", "input_file_name", "date_part", "load_timestamp"]
    assert out.schema["date_part"].dataType == T.DateType()


def test_audit_columns_from_path_date_and_source(spark, workdir):
    from strata.operators.lineage import audit_from_path, audit_with_date, audit_with_source

    _write(f"{workdir}/land/race_2026_03_22.csv", "raceId\n5\n")
    df = spark.read.option("header", True).csv(f"{workdir}/land")
    row = audit_from_path(df).first()
    assert (row["input_file_name"], row["date_part"]) == ("race_2026_03_22.csv", dt.date(2026, 3, 22))
    assert audit_with_date(df, "2026-04-01").first()["date_part"] == dt.date(2026, 4, 1)
    src = audit_with_source(df, None, "qualifying").first()
    assert (src["input_file_name"], src["date_part"]) == ("qualifying", None)


def test_write_checked_refuses_and_writes_nothing(spark, workdir):
    import pytest

    from strata.sinks.tables import SchemaMismatch, append_partitioned, write_checked

    contract = spark.createDataFrame([], "k bigint").schema
    bad = spark.createDataFrame([(1, dt.date(2026, 1, 1))], "k int, date_part date")
    with pytest.raises(SchemaMismatch):
        write_checked(bad, f"{workdir}/checked", contract)
    assert not os.path.exists(f"{workdir}/checked")
    good = spark.createDataFrame([(1, dt.date(2026, 1, 1))], "k bigint, date_part date")
    write_checked(good, f"{workdir}/checked", contract)
    append_partitioned(good, f"{workdir}/checked")
    from strata.sources.tables import scan_table

    assert scan_table(spark, f"{workdir}/checked").count() == 2


def test_landing_schema_report_lists_differences(spark, workdir):
    from strata.plans.landing_check import landing_schema_report

    land = f"{workdir}/landing"
    cols = CONTRACTS["race"].columns
    good = ",".join(cols) + "\n1,2020,1,3,Race,2020-05-01,\\N,https://r.example/1\n"
    swapped = ",".join([cols[1], cols[0], *cols[2:]]) + "\n2020,2,1,3,Race,2020-05-08,\\N,u\n"
    bad_value = ",".join(cols) + "\n3,twenty,1,3,Race,2020-05-15,\\N,u\n"
    _write(f"{land}/race/race_2020_05_01.csv", good)
    _write(f"{land}/race/race_2020_05_08.csv", swapped)
    _write(f"{land}/race/race_2020_05_15.csv", bad_value)
    rows = landing_schema_report(spark, land, ["race"]).collect()
    got = sorted((r["file_name"], r["column_position"], r["issue"], r["bad_values"]) for r in rows)
    assert got == [
        ("race_2020_05_08.csv", 1, "name differs", None),
        ("race_2020_05_08.csv", 2, "name differs", None),
        ("race_2020_05_15.csv", 2, "values do not parse as the contract type", 1),
    ]
