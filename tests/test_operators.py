"""Edge cases of the operators on small frames built here."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    file_count_for_rows,
    flatten_json,
    full_name,
    lap_time_ms,
    name_date,
    nullify_and_cast,
    nullify_token,
)
from strata.operators.current import latest_rows
from strata.operators.joins import flag_missing
from strata.operators.merge import DropRejected, infer_merge_keys, promote_drops, upsert
from strata.operators.quality import (
    RowRule,
    SequenceRule,
    UniqueRule,
    columns_disagree,
    coordinates_invalid,
    duplicate_keys,
    grid_invalid,
    lap_duration_invalid,
    null_cells,
    points_invalid,
    position_invalid,
    rule_counts,
    sequence_violation_rows,
)
from strata.plans.contracts import CONTRACTS, LINEAGE, PREFIX_KEYS, TEAM_ELEMENT
from strata.sinks.tables import SchemaMismatch, check_schema


def count_where(spark, rows, schema, predicate):
    return spark.createDataFrame(rows, schema).where(predicate).count()


def test_coordinates(spark):
    rows = [(90.0, 180.0), (90.1, 0.0), (91.0, 181.0), (None, 0.0), (None, 181.0)]
    assert count_where(spark, rows, "lat double, lng double", coordinates_invalid()) == 3


@pytest.mark.parametrize(
    "values, predicate, expected",
    [
        ([0, 1, 300000, 300001, None], lambda: lap_duration_invalid("v"), 2),
        ([0, 1, 20, 21, None], lambda: position_invalid("v"), 2),
        ([-1, 0, None], lambda: grid_invalid("v"), 1),
    ],
)
def test_integer_ranges(spark, values, predicate, expected):
    assert count_where(spark, [(v,) for v in values], "v int", predicate()) == expected


def test_points(spark):
    rows = [(-0.5,), (0.0,), (26.0,), (26.5,), (None,)]
    assert count_where(spark, rows, "v double", points_invalid("v")) == 2


def test_columns_disagree(spark):
    rows = [(1, 1), (1, 2), (None, 3)]
    assert count_where(spark, rows, "a int, b int", columns_disagree("a", "b")) == 1


def test_required_nulls_count_only_real_nulls(spark):
    df = spark.createDataFrame([("x",), ("",), ("\\N",), (None,)], "c string")
    assert df.agg(F.sum(null_cells(["c"]))).first()[0] == 1


def test_duplicate_keys_group_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k int")
    assert sorted(r["k"] is None for r in duplicate_keys(df, ["k"]).collect()) == [False, True]


def test_orphans(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    flagged = flag_missing(child, "k", parent, "k", "missing")
    assert sorted((r["k"] for r in flagged.where("missing").collect()), key=str) == [2, None]


def test_sequence_rule(spark):
    laps = {1: [1, 2, 3], 2: [1, 2, 4, 5], 3: [1, 2, 2, 4], 4: [2, 3], 5: [None, 1, 2]}
    rows = [(k, lap) for k, ls in laps.items() for lap in ls]
    df = spark.createDataFrame(rows, "k int, lap int")
    got = {r["k"]: r["n"] for r in sequence_violation_rows(df, ["k"], "lap").groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert {k: got.get(k, 0) for k in laps} == {1: 0, 2: 2, 3: 1, 4: 2, 5: 2}
    counts = rule_counts(df, ["k"], [SequenceRule("sequence", (), "lap")]).where("rule = 'sequence'")
    assert {r["k"]: r["violations"] for r in counts.collect()} == {1: 0, 2: 2, 3: 1, 4: 2, 5: 2}


def test_rule_counts_fuse_and_include_zero(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, -1), ("b", 2, 3)], "g string, k int, v int")
    rules = [RowRule("negative", F.col("v") < 0), UniqueRule("unique", ("k",))]
    got = {(r["g"], r["rule"]): r["violations"] for r in rule_counts(df, ["g"], rules).collect()}
    assert got == {("a", "rows"): 2, ("a", "negative"): 1, ("a", "unique"): 1,
                   ("b", "rows"): 1, ("b", "negative"): 0, ("b", "unique"): 0}


def test_nullify_and_cast(spark):
    df = spark.createDataFrame([("\\N",), ("7",), ("x",)], "n string")
    assert [r[0] for r in df.select(nullify_and_cast("n", "int")).collect()] == [None, 7, None]


def test_nullify_token_touches_only_exact_text_cells(spark):
    df = spark.createDataFrame([("\\N", " \\N", "\\n", 5)], "a string, b string, c string, d int")
    assert tuple(nullify_token(df).first()) == (None, " \\N", "\\n", 5)


def test_full_name_null_when_part_missing(spark):
    df = spark.createDataFrame([("A", None), ("A", "B")], "f string, s string")
    assert [r[0] for r in df.select(full_name("f", "s")).collect()] == [None, "A B"]


def test_name_date(spark):
    names = ["a_2024_03_20.csv", "a_2024_3_2.csv", "a.csv", "a_2024_13_40.csv", "date_part=2026-03-22/x.xlsx"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    assert [r[0] for r in df.select(name_date("s")).collect()] == [
        dt.date(2024, 3, 20), dt.date(2024, 3, 2), None, None, dt.date(2026, 3, 22)
    ]


def test_lap_time_ms(spark):
    df = spark.createDataFrame([("1:23.456",), (" 1:23.456 ",), ("\\N",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(lap_time_ms("t", trim=True)).collect()] == [83456, 83456, None, None, None]


def test_flatten_json_null_object_and_missing_field(spark):
    # Made-up API reply for the test.
    body = '{"response": [{"id": 1, "name": "A", "highest_race_finish": null}, {"id": 2, "highest_race_finish": {"position": 3, "number": 7}}]}'
    df = spark.createDataFrame([(body,)], "body string")
    out = flatten_json(df, "body", TEAM_ELEMENT, lift={"highest_race_finish": ["position", "number"]})
    rows = {r["id"]: r for r in out.collect()}
    assert (rows[1]["position"], rows[1]["number"]) == (None, None)
    assert (rows[2]["position"], rows[2]["number"], rows[2]["name"]) == (3, 7, None)
    assert out.columns == CONTRACTS["teams"].columns


def test_upsert(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], "k int, v string")
    got = sorted((tuple(r) for r in upsert(target, source, ["k"]).collect()), key=str)
    assert got == sorted([(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m")], key=str)


def test_upsert_rejects_two_rows_for_one_key(spark):
    target = spark.createDataFrame([(2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(DropRejected):
        upsert(target, source, ["k"])


def test_promote_drops_applies_passing_deliveries_oldest_first(spark):
    d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 1, 8), dt.date(2026, 1, 15)
    rows = [
        (1, "old", d1, "f1"), (2, "keep", d1, "f1"), (None, "n1", d1, "f1"),
        (1, "new", d2, "f2"), (1, "new", d2, "f2"),          # exact repeat counts once
        (2, "bad", d3, "f3"), (2, "worse", d3, "f3"),         # conflict: delivery refused
    ]
    df = spark.createDataFrame(rows, "k int, v string, date_part date, input_file_name string")
    p = promote_drops(df, ["k"], data_columns=["k", "v"])
    got = sorted(((r["k"], r["v"], r["input_file_name"]) for r in p.table.collect()), key=str)
    assert got == sorted([(1, "new", "f2"), (2, "keep", "f1"), (None, "n1", "f1")], key=str)
    verdict = {r["input_file_name"]: r["passed"] for r in p.drops.collect()}
    assert verdict == {"f1": True, "f2": True, "f3": False}


def test_promote_same_clean_snapshot_twice_keeps_one_row_per_key(spark):
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 8)
    rows = [(k, f"v{k}", d, f"c_{d:%Y_%m_%d}.csv") for d in (d1, d2) for k in (1, 2, 3)]
    df = spark.createDataFrame(rows, "k int, v string, date_part date, input_file_name string")
    table = promote_drops(df, ["k"], [UniqueRule("unique_key", ("k",))], data_columns=["k", "v"]).table
    assert table.count() == 3 and {r["date_part"] for r in table.collect()} == {d2}


def test_promote_onto_current_is_idempotent(spark):
    d1 = dt.date(2026, 1, 1)
    batch = spark.createDataFrame([(1, "a", d1, "f"), (None, "n", d1, "f")],
                                  "k int, v string, date_part date, input_file_name string")
    first = promote_drops(batch, ["k"]).table
    again = promote_drops(batch, ["k"], current=first).table
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)


def test_rows_dealt_out_by_part_of_their_key_are_promoted_alike(spark):
    # Laps made up for the test: files a and b are sound, with missing keys and times; the others break one rule each.
    laps = [("a", 1, 1, 1, 90), ("a", 1, 1, 2, None), ("a", 1, 2, 1, 90), ("a", None, 1, 1, 90), ("a", 2, None, 1, 90)]
    laps += [("b", 1, 1, 1, 80), ("b", 1, 3, None, 80), ("b", 1, 3, 2, 80), ("b", None, 1, 1, 70)]
    laps += [("c", 1, 1, 1, 80), ("c", 1, 1, 2, 0)]
    laps += [("d", 2, 1, 1, 80)] * 3 + [("d", 2, 2, None, 80)] * 2
    laps += [("e", 3, 1, 1, 80), ("e", 3, 1, 3, 80)]
    laps += [(None, 4, 1, 1, 80), (None, 4, 1, None, 0), (None, 4, 1, None, 80)]
    df = spark.createDataFrame(laps, "file string, race int, driver int, lap int, ms int")
    rules = [
        SequenceRule("sequence", ("race", "driver"), "lap"),
        UniqueRule("duplicates", ("race", "driver", "lap")),
        RowRule("duration", F.col("ms") <= 0),
    ]
    keys = ["race", "driver", "lap"]
    for rows in (df, df.limit(0)):
        one, other = (promote_drops(rows, keys, rules, ["file"], together=t) for t in ((), ("race", "driver")))
        for name in ("table", "report", "drops"):
            found = getattr(other, name)
            expected = getattr(one, name).select(found.columns)
            assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect())), name
    assert {r["file"] for r in promote_drops(df, keys, rules, ["file"], together=("race", "driver")).table.collect()} == {"a", "b"}


def test_latest_rows_prefers_newest_file_then_greatest_row(spark):
    rows = [(1, "x", "t_2026_01_04.csv"), (1, "y", "t_2026_02_01.csv"), (2, "a", "t_2026_01_04.csv"),
            (2, "b", "t_2026_01_04.csv"), (None, "z", "t_2026_03_01.csv")]
    df = spark.createDataFrame(rows, "k int, v string, src_file string")
    got = sorted((r["k"], r["v"]) for r in latest_rows(df, ["k"]).collect())
    assert got == [(1, "y"), (2, "b")]


def test_latest_rows_are_alike_with_some_columns(spark):
    old, new = "t_2026_01_04.csv", "t_2026_02_01.csv"
    rows = [(1, 5, "a", 1, old), (1, 2, "z", 1, new), (1, 2, None, 9, new), (1, None, "z", 9, new)]
    rows += [(2, None, "a", 1, old), (2, None, "b", None, old), (2, None, "b", None, old), (None, 7, "c", 1, new)]
    df = spark.createDataFrame(rows, "k int, a int, b string, c int, src_file string")
    for file_column in ("src_file", None):
        for columns in (["k", "a"], ["b", "k"], ["a", "c"], ["src_file", "a"]):
            found = latest_rows(df, ["k"], file_column, columns=columns)
            expected = latest_rows(df, ["k"], file_column).select(columns)
            assert found.columns == columns
            assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect())), (file_column, columns)


def test_infer_merge_keys_for_the_nine_tables():
    cols = {name: [*c.columns, *LINEAGE] for name, c in CONTRACTS.items()}
    assert infer_merge_keys(cols["race"], PREFIX_KEYS) == ["raceId", "circuitId"]
    assert infer_merge_keys(cols["laptimes"], PREFIX_KEYS) == ["raceId", "driverId"]
    assert infer_merge_keys(cols["results"], PREFIX_KEYS) == [
        "resultId", "raceId", "driverId", "constructorId", "statusId"
    ]
    assert infer_merge_keys(cols["drivers"], PREFIX_KEYS) == ["driverId"]
    assert infer_merge_keys(cols["teams"], PREFIX_KEYS) is None
    assert infer_merge_keys(["lap_count", "x"], PREFIX_KEYS) == ["raceId", "driverId", "lap"]


@pytest.mark.parametrize(
    "ddl",
    [
        "b string, a bigint",          # swapped columns
        "A bigint, b string",          # changed case
        "a int, b string",             # narrower type
        "a bigint, b string, c int",   # extra column
    ],
)
def test_schema_check_refuses(spark, ddl):
    contract = spark.createDataFrame([], "a bigint, b string").schema
    with pytest.raises(SchemaMismatch):
        check_schema(spark.createDataFrame([], ddl), contract)


def test_file_counts():
    assert [file_count_for_rows(n) for n in (100_000, 100_001, 1_000_001, 10_000_001)] == [1, 3, 5, 6]


def test_union_by_name_aligns_columns_and_handles_no_frames(spark):
    from strata.operators.union import union_by_name

    schema = spark.createDataFrame([], "a bigint, b string").schema
    one = spark.createDataFrame([("x", 1)], "b string, a int")
    two = spark.createDataFrame([(2, "y")], "a bigint, b string")
    got = union_by_name(spark, [one, two], schema)
    assert got.schema == schema and sorted(map(tuple, got.collect())) == [(1, "x"), (2, "y")]
    assert union_by_name(spark, [], schema).count() == 0
