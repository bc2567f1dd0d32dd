"""Rows that once got lost or changed on their way through the layers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.functions.columns import lap_time_ms, name_date
from strata.plans import analytics
from strata.sinks.tables import write_sized


def test_standings_keep_every_driver(spark, workdir):
    points = [3.14, 1.33, 0.1, 7.77, 2.22]
    races = [(r, 2020, r, 1, f"R{r}", dt.date(2020, 1, r), "\\N", "u", "race_a_2026_01_04.csv") for r in range(1, 6)]
    spark.createDataFrame(
        races, "raceId long, year int, round int, circuitId long, name string, date date, time string, url string, src_file string"
    ).write.parquet(f"{workdir}/race.parquet")
    results = [
        (d * 10 + r, r, d, 1, points[(r + d) % 5], 2, "results_a_2026_01_04.parquet") for d in range(40) for r in range(1, 6)
    ]
    spark.createDataFrame(
        results, "resultId long, raceId long, driverId long, constructorId long, points double, position int, src_file string"
    ).write.parquet(f"{workdir}/results.parquet")
    rows = analytics.driver_season_standings(spark, workdir).collect()
    assert len(rows) == 40 and {r["rank"] for r in rows} == {1}


def test_sized_write_splits_one_date(spark, workdir):
    df = spark.range(150_000).withColumn("date_part", F.lit("2026-01-04").cast("date"))
    assert write_sized(df, f"{workdir}/t") == 3
    assert sum(f.endswith(".parquet") for f in os.listdir(f"{workdir}/t/date_part=2026-01-04")) == 3


def test_texts_are_read_as_written(spark):
    names = ["lap-1_2026_03_22.txt", "c_2026-03-22.csv", "date_part=2026-03-22/c.xlsx"]
    day = dt.date(2026, 3, 22)
    assert [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(name_date("n")).collect()] == [day, None, day]
    assert spark.createDataFrame([("\t1:02.003 ",)], "t string").select(lap_time_ms("t", trim=True)).first()[0] == 62003
