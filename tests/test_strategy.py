"""Driver versions, season scales, the reporting view and the catalogue, on rows written by hand."""

from __future__ import annotations

import datetime as dt

from strata.plans.checks import official_scoring_check

DRIVER = "driverId long, driverRef string, number string, code string, forename string, surname string, dob date, nationality string, url string"


def test_scoring_follows_the_season(spark, workdir):
    file = "x_a_2026_01_04.csv"
    tables = {
        "scoring": ([(1950, [8.0, 6.0], 0.0), (2019, [25.0, 18.0], 1.0)], "season long, points_by_position array<double>, fastest_lap_points double"),
        "race": ([(1, 1950, file), (2, 2019, file)], "raceId long, year int, src_file string"),
        "results": (
            [
                (1, 1, 1, 1, 1, 1, 8.0, file),
                (2, 1, 2, 2, 1, 2, 18.0, file),
                (3, 2, 1, 1, 1, 1, 26.0, file),
                (4, 2, 2, 2, 2, 2, 18.0, file),
                (5, 2, 3, None, 3, 3, 0.0, file),
                (6, 2, 4, 2, 1, 2, 9.0, file),
            ],
            "resultId long, raceId long, driverId long, position int, statusId int, rank int, points double, src_file string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/{name}.parquet")
    found = {r["resultId"]: r["expected_points"] for r in official_scoring_check(spark, workdir).collect()}
    assert found == {2: 6.0, 4: 0.0}
