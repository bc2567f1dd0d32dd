"""Jobs over a few hand-written rows, all made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from strata.plans import analytics, checks, profiles, silver
from strata.plans.contracts import CONTRACTS
from strata.plans.landing_check import landing_schema_report

EARLY, LATE = "2026_01_04", "2026_01_11"
RACE = {"year": 2020, "round": 1, "name": "Opener", "time": "14:00:00", "url": "u"}
RESULT = {"constructorId": 1, "grid": 1, "laps": 1, "statusId": 1}
TABLES = {
    "circuits": [
        {"circuitId": 1, "name": "Ring", "location": "Town", "country": "Land", "lat": 1.0, "lng": 2.0, "src_file": f"circuits_{EARLY}.csv"}
    ],
    "drivers": [
        {"driverId": 1, "forename": "Ann", "surname": "Ace", "src_file": f"drivers_a_{EARLY}.csv"},
        {"driverId": 2, "forename": "Bo", "surname": "Brisk", "src_file": f"drivers_a_{EARLY}.csv"},
    ],
    "race": [
        RACE | {"raceId": 1, "circuitId": 1, "date": dt.date(2020, 5, 3), "src_file": f"race_a_{EARLY}.csv"},
        RACE | {"raceId": 2, "circuitId": 1, "date": dt.date(2020, 5, 10), "src_file": f"race_a_{EARLY}.csv"},
        RACE | {"raceId": 1, "circuitId": 2, "date": dt.date(2020, 5, 3), "src_file": f"race_a_{LATE}.csv"},
    ],
    "constructor": [
        {"constructorId": 1, "name": "Old", "src_file": "date_part=2026-01-04/constructor.xlsx", "sheet": "Sheet1"},
        {"constructorId": 1, "name": "Old", "src_file": "date_part=2026-01-04/constructor.xlsx", "sheet": "Sheet2"},
        {"constructorId": 1, "name": "New", "src_file": "date_part=2026-01-11/constructor.xlsx", "sheet": "Sheet1"},
    ],
    "results": [
        RESULT | {"resultId": 1, "raceId": 1, "driverId": 1, "position": 1, "positionOrder": 1, "points": 25.0, "src_file": f"results_a_{EARLY}.parquet"},
        RESULT | {"resultId": 2, "raceId": 1, "driverId": 2, "position": 2, "positionOrder": 2, "points": 17.0, "src_file": f"results_a_{EARLY}.parquet"},
        # Disqualified, yet with the winner's points.
        RESULT | {"resultId": 3, "raceId": 2, "driverId": 1, "position": 1, "positionOrder": 1, "points": 25.0, "statusId": 2, "src_file": f"results_a_{LATE}.parquet"},
        # Half points.
        RESULT | {"resultId": 4, "raceId": 2, "driverId": 2, "position": 2, "positionOrder": 2, "points": 9.0, "src_file": f"results_a_{LATE}.parquet"},
    ],
    "qualifying": [{"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "position": 1, "q1": "1:02.003"}],
    "laptimes": [{"raceId": 1, "driverId": 1, "lap": 1, "position": 1, "time": "1:02.003", "milliseconds": 62003, "src_file": f"laptimes_a_{EARLY}.txt"}],
    "pitstop": [{"raceId": 1, "driverId": 1, "stop": 1, "lap": 1, "duration": "20.1", "milliseconds": 20100, "src_file": f"pitstop_a_{EARLY}.csv"}],
}


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("season"))
    for table, rows in TABLES.items():
        added = [T.StructField(c, T.StringType()) for c in ("src_file", "sheet") if c in rows[0]]
        schema = T.StructType([*CONTRACTS[table].schema.fields, *added])
        data = [tuple(row.get(name) for name in schema.names) for row in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    replies = [(dt.datetime(2026, 1, 4), "u", '{"response": [{"id": 1, "name": "Team"}]}'), (dt.datetime(2026, 1, 5), "u", '{"response": []}')]
    spark.createDataFrame(replies, "fetched_at timestamp, url string, body string").write.parquet(f"{root}/team_responses.parquet")
    scale = [(2020, [25.0, 18.0], 1.0)]
    spark.createDataFrame(scale, "season long, points_by_position array<double>, fastest_lap_points double").write.parquet(f"{root}/scoring.parquet")
    return root


def test_official_scoring(spark, season):
    rows = checks.official_scoring_check(spark, season).collect()
    assert {r["resultId"]: r["expected_points"] for r in rows} == {2: 18.0, 3: 0.0}


def test_inferred_keys(spark, season):
    keys = {r["table_name"]: r["merge_keys"] for r in profiles.merge_key_inference(spark, season).collect()}
    assert keys["race"] == ["raceId", "circuitId"] and keys["laptimes"] == ["raceId", "driverId"]
    races = silver.race_upsert_inferred_keys(spark, season).collect()
    assert sorted((r["raceId"], r["circuitId"]) for r in races) == [(1, 1), (1, 2), (2, 1)]


def test_a_table_without_merge_keys_is_refused(spark, season):
    with pytest.raises(silver.NoMergeKeys, match="teams: no merge keys"):
        silver.upsert_inferred_keys(spark, season, "teams")


def test_single_promotions(spark, season):
    assert [r["name"] for r in silver.silver_constructor_promote(spark, season).collect()] == ["New"]
    snapshot = silver.silver_qualifying_promote(spark, season, load_date="2026-07-01").collect()
    assert [(r["qualifyId"], r["date_part"]) for r in snapshot] == [(1, dt.date(2026, 7, 1))]
    assert {r["resultId"] for r in silver.silver_backfill_dates(spark, season, ["2026-01-11"]).collect()} == {3, 4}


def test_all_promotions(spark, season):
    rows = silver.silver_cleanse_all(spark, season).collect()
    found = {r["table_name"]: (r["drops_passed"], r["drops_failed"], r["silver_rows"]) for r in rows}
    assert found == {
        "circuits": (1, 0, 1),
        "drivers": (1, 0, 2),
        "race": (2, 0, 2),
        "constructor": (2, 0, 1),
        "results": (2, 0, 4),
        "qualifying": (1, 0, 1),
        "laptimes": (1, 0, 1),
        "pitstop": (1, 0, 1),
        "teams": (2, 0, 1),
    }


def test_driver_and_car_effects(spark, season):
    rows = analytics.driver_car_effects(spark, season).collect()
    assert [(r["kind"], r["driverId"], r["constructorId"], r["year"], r["results"]) for r in sorted(rows, key=lambda r: (r["kind"], r["driverId"] or 0))] == [
        ("car", None, 1, 2020, 4),
        ("driver", 1, None, None, 2),
        ("driver", 2, None, None, 2),
    ]
    # Places 1, 1 and 2, 2 around a mean of 1.5, held back by one squared effect each.
    effects = {r["driverId"]: r["effect"] for r in rows}
    assert effects == pytest.approx({None: 0.0, 1: -1 / 3, 2: 1 / 3})


def test_landing_report(spark, workdir):
    os.mkdir(f"{workdir}/race")
    header = ",".join(CONTRACTS["race"].columns).replace("name", "Name")
    with open(f"{workdir}/race/race_a_{EARLY}.csv", "w") as file:
        file.write(f"{header}\n1,2020,x,1,Opener,2020-05-03,14:00:00,u\n")
    issues = {(r["file_name"], r["column_position"], r["issue"]) for r in landing_schema_report(spark, workdir, ["race"]).collect()}
    assert issues == {
        (f"race_a_{EARLY}.csv", 5, "name differs"),
        (f"race_a_{EARLY}.csv", 3, "values do not parse as the contract type"),
    }
