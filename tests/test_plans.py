"""Physical-plan properties: pruning, pushdown, bounded broadcasts, map-side reduction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import month_range
from strata.operators.current import latest_rows
from strata.operators.joins import broadcast_if_small
from strata.sinks.tables import replace_partition
from strata.sources.tables import scan_latest_partition


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_partition_prunes_other_dates(spark, workdir):
    table = f"{workdir}/t"
    for d in (dt.date(2026, 1, 1), dt.date(2026, 1, 8)):
        replace_partition(spark.createDataFrame([(1, d)], "k int, date_part date"), table)
    df = scan_latest_partition(spark.read.parquet(table))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_part" in text and "2026-01-08" in text
    assert [r["date_part"] for r in df.collect()] == [dt.date(2026, 1, 8)]


def test_month_filter_reaches_the_scan(spark, workdir):
    path = f"{workdir}/fact"
    spark.createDataFrame([(dt.date(1997, 8, 3), 1.0)], "date date, p double").write.parquet(path)
    df = spark.read.parquet(path).where(month_range("date", 1997, 8))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,1997-08-01), LessThan(date,1997-09-01)]" in text


def test_bounded_side_is_broadcast_and_unbounded_is_not(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan(big.join(broadcast_if_small(small, max_rows=100), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = big.join(broadcast_if_small(small, max_rows=100, bound=10_000), "k")
        assert "BroadcastHashJoin" not in plan(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_current_rows_limit_per_key_before_the_shuffle(spark, data_dir, workdir):
    # Many input files, as on a cluster: no pre-partitioning, the limit runs map-side.
    path = f"{workdir}/results"
    spark.read.parquet(f"{data_dir}/sf0.001/results.parquet").repartition(16).write.parquet(path)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(latest_rows(spark.read.parquet(path), ["resultId"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    below_exchange = text.split("Exchange hashpartitioning(resultId")[1]
    assert "WindowGroupLimit" in below_exchange and "Partial" in below_exchange


def test_name_date_never_fails_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([("x_2024_02_30.csv",), ("",)], "s string")
    from strata.functions import name_date

    assert [r[0] for r in df.select(name_date("s")).collect()] == [None, None]
    assert F is not None
