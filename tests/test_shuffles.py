"""How often and in what form the rows of large tables are shuffled."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from strata.operators import current, merge, quality
from strata.plans import analytics, checks, forecast, silver, strategy
from strata.plans.landed import read_landed

SHUFFLE = "Exchange hashpartitioning"
DEALT_BY_DRIVER = re.compile(SHUFFLE + r"\(raceId#\w+, driverId#\w+, \d+\), REPARTITION_BY_COL")


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def columns_read(df: DataFrame) -> list[str]:
    """The columns of each table that the plan reads."""
    return re.findall(r"FileScan parquet \[([^\]]*)\]", plan(df))


def test_podium_forecast_is_made_of_plain_columns(spark, data_dir):
    # Functions of the model may hold what a session can't send to its tasks, once it has used a catalogue.
    assert "UDF" not in plan(forecast.podium_forecast(spark, f"{data_dir}/sf0.001"))


def test_race_pace_shuffles_laps_once(spark, data_dir):
    assert plan(analytics.driver_race_pace(spark, f"{data_dir}/sf0.001")).count(SHUFFLE) == 1


def test_gap_chart_shuffles_laps_once(spark, data_dir):
    assert plan(strategy.race_gap_chart(spark, f"{data_dir}/sf0.001")).count(SHUFFLE) == 1


def shuffles_of_laps_with_others(df: DataFrame) -> int:
    """The shuffles that follow once laps and other rows lie together."""
    after, union, _ = plan(df).partition("Union")
    assert union
    return after.count(SHUFFLE)


def test_stints_leave_laps_where_they_lie(spark, data_dir):
    assert shuffles_of_laps_with_others(strategy.race_stint_pace(spark, f"{data_dir}/sf0.001")) == 0


def test_overtakes_leave_laps_where_they_lie(spark, data_dir):
    assert shuffles_of_laps_with_others(strategy.race_overtakes(spark, f"{data_dir}/sf0.001")) == 0


def test_overtakes_shuffle_places_without_times(spark, data_dir):
    read = columns_read(strategy.race_overtakes(spark, f"{data_dir}/sf0.001"))
    assert any("position" in columns for columns in read)
    assert not any("time" in columns or "milliseconds" in columns for columns in read)


def test_undercuts_shuffle_attempts_only(spark, data_dir):
    assert shuffles_of_laps_with_others(strategy.pit_undercut_outcomes(spark, f"{data_dir}/sf0.001")) == 1


def test_silver_laps_are_dealt_out_before_they_are_sorted(spark, data_dir):
    table = plan(silver.silver_table(spark, f"{data_dir}/sf0.001", "laptimes").table)
    assert DEALT_BY_DRIVER.search(table)


def test_only_disputed_laps_and_broken_sequences_are_dealt_out(spark, monkeypatch):
    dealt = []
    for module in (current, quality):
        monkeypatch.setattr(module, "dealt_out", lambda df, *_: dealt.append(df.count()) or df)
    # Deliveries made up for the test: race 2 comes twice, race 3 has many laps and race 4 lacks one.
    laps = [("a", 1, n) for n in (1, 2, 3)] + [("a", 2, 1), ("a", 2, 2), ("b", 2, 1)]
    laps += [("b", 3, n) for n in range(1, 131)] + [("c", 4, 1), ("c", 4, 3), ("c", 1, 1)]
    columns = "input_file_name string, raceId bigint, lap int"
    bronze = spark.createDataFrame(laps, columns).selectExpr(
        "raceId", "1L AS driverId", "lap", "1 AS position", "'' AS time", "90000 AS milliseconds",
        "input_file_name", "DATE'2026-01-04' AS date_part", "current_timestamp() AS load_timestamp",
    )
    promotion = silver.promote("laptimes", bronze)
    assert sorted((r["input_file_name"], r["raceId"], r["lap"]) for r in promotion.table.collect()) == sorted(
        lap for lap in laps if lap[0] != "c" and lap != ("a", 2, 1)
    )
    found = {(r["input_file_name"], r["rule"]): r["violations"] for r in promotion.report.collect()}
    rules = ("sequence", "duplicates", "duration", "position")
    assert found == {(name, rule): int((name, rule) == ("c", "sequence")) for name in "abc" for rule in rules}
    assert dealt == [130 + 2, 3]


def test_one_pass_finds_deliveries_of_laps_and_what_single_laps_break(spark, data_dir, monkeypatch):
    read, write = {}, merge.stored
    monkeypatch.setattr(merge, "stored", lambda df, name: read.update({name: columns_read(df)}) or write(df, name))
    silver.silver_table(spark, f"{data_dir}/sf0.001", "laptimes")
    assert [name for name, tables in read.items() if any("milliseconds" in columns for columns in tables)] == ["parts"]
    assert len(read["parts"]) == 1
    assert not any("raceId" in columns or "src_file" in columns for columns in read["numbers"])


def test_rule_summary_counts_only_laps_of_races_out_of_order_one_by_one(spark, data_dir, monkeypatch):
    root, dealt = f"{data_dir}/sf0.001", []
    assert not re.search(SHUFFLE + r"\([^)]*\blap#", plan(checks.quality_rule_summary(spark, root)))
    monkeypatch.setattr(quality, "dealt_out", lambda df, *_: dealt.append(df.count()) or df)
    checks.quality_rule_summary(spark, root)
    assert len(dealt) == 1 and dealt[0] < read_landed(spark, root, "laptimes").count()


def test_parts_of_laps_grow_in_number_not_in_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(current, "PART_ROWS", 100)
    root = f"{data_dir}/sf0.001"
    dealt = f", {-(-read_landed(spark, root, 'laptimes').count() // 100)}), REPARTITION_BY_NUM"
    assert dealt in plan(strategy.race_gap_chart(spark, root))
    assert dealt in plan(silver.silver_table(spark, root, "laptimes").table)
    assert shuffles_of_laps_with_others(strategy.race_overtakes(spark, root)) == 0


def test_keys_that_many_laps_share_are_combined_before_the_shuffle(spark, data_dir, monkeypatch):
    dealt = []
    monkeypatch.setattr(merge, "dealt_out", lambda df, *_: dealt.append(df) or df)
    keys, promotion = silver.inferred_promotion(spark, f"{data_dir}/sf0.001", "laptimes")
    assert keys == ["raceId", "driverId"] and not dealt
    assert promotion.drops.where("violations > 0").count()


def test_differences_within_a_key(spark):
    rows = [(1, "a", None), (1, None, "a"), (2, "b", None), (2, "b", None), (3, "ab", "c"), (3, "a", "bc"), (4, "d", "d")]
    found = merge.key_differences(spark.createDataFrame(rows, "k int, x string, y string"), ["k"], ["k", "x", "y"])
    assert sorted(map(tuple, found.collect())) == [(1, True), (2, False), (3, True), (4, False)]
