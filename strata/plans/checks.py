"""Data checks of the racing sources, as row lists and per-delivery summaries.

The silver promotions refuse whole deliveries; these queries show *which*
rows break which rule, so a data owner can fix a drop.  Row checks are plain
filters (pushed to the Parquet scan where Spark can); key and sequence checks
run on pre-aggregated key counts; foreign-key checks join the child once
against broadcast-sized parent key sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import has_edge_space, is_web_url, key_text
from strata.operators.joins import broadcast_if_small, flag_missing, key_set
from strata.operators.merge import counts_of_parts, stored
from strata.operators.quality import (
    coordinates_invalid,
    duplicate_keys as _duplicate_keys,
    grid_invalid,
    lap_duration_invalid,
    points_invalid,
    position_invalid,
    columns_disagree,
    parts_in_order,
    rule_counts,
    sequence_violation_rows,
)
from strata.plans.analytics import current
from strata.plans.contracts import CONTRACTS
from strata.plans.landed import read_landed
from strata.plans.silver import TOGETHER, circuit_rules, laptime_rules, result_rules

# ----------------------------------------------------------------------------
# Circuits
# ----------------------------------------------------------------------------


def circuit_coordinate_violations(spark: SparkSession, root: str) -> DataFrame:
    """Circuit rows with latitude outside +-90 or longitude outside +-180."""
    c = read_landed(spark, root, "circuits")
    return c.where(coordinates_invalid("lat", "lng")).select("circuitId", "lat", "lng", "src_file")


def circuit_required_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL cells per required circuits column, per delivery (zeros included)."""
    c = read_landed(spark, root, "circuits")
    return c.groupBy("src_file").agg(
        *[F.count_if(F.col(k).isNull()).alias(f"{k}_nulls") for k in ("circuitId", "name", "location", "country")]
    )


def circuit_text_issues(spark: SparkSession, root: str) -> DataFrame:
    """Circuit rows with untidy names or places, or a missing or unusable web link."""
    c = read_landed(spark, root, "circuits")
    issues = F.array(
        F.when(has_edge_space("name"), F.lit("name_space")),
        F.when(has_edge_space("location"), F.lit("location_space")),
        F.when(has_edge_space("country"), F.lit("country_space")),
        F.when(F.col("url").isNull(), F.lit("url_missing")),
        F.when(F.col("url").isNotNull() & ~is_web_url("url"), F.lit("url_invalid")),
    )
    return (
        c.select("circuitId", "src_file", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
    )


# ----------------------------------------------------------------------------
# Laps
# ----------------------------------------------------------------------------


def lap_duration_violations(spark: SparkSession, root: str, max_ms: int = 300_000) -> DataFrame:
    """Lap rows timed at zero, negative or more than ``max_ms`` milliseconds."""
    laps = read_landed(spark, root, "laptimes")
    return laps.where(lap_duration_invalid("milliseconds", max_ms)).select(
        "raceId", "driverId", "lap", "milliseconds", "src_file"
    )


def lap_position_violations(spark: SparkSession, root: str, cars: int = 20) -> DataFrame:
    """Lap rows whose running position is outside 1..``cars``."""
    laps = read_landed(spark, root, "laptimes")
    return laps.where(position_invalid("position", cars)).select(
        "raceId", "driverId", "lap", "position", "src_file"
    )


def lap_sequence_violations(spark: SparkSession, root: str) -> DataFrame:
    """Lap rows whose lap number breaks the 1, 2, 3, ... run of their race and driver."""
    laps = read_landed(spark, root, "laptimes")
    rows = sequence_violation_rows(laps, ["src_file", "raceId", "driverId"], "lap")
    return rows.select("raceId", "driverId", "lap", "expected_lap", "src_file")


def lap_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """(race, driver) pairs of lap rows missing from the race or drivers table."""
    laps = read_landed(spark, root, "laptimes")
    pairs = laps.groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("lap_rows"))
    pairs = flag_missing(pairs, "raceId", read_landed(spark, root, "race"), "raceId", "_no_race")
    pairs = flag_missing(pairs, "driverId", read_landed(spark, root, "drivers"), "driverId", "_no_driver")
    missing = F.array(
        F.when(F.col("_no_race"), F.lit("race")), F.when(F.col("_no_driver"), F.lit("drivers"))
    )
    return (
        pairs.select("raceId", "driverId", F.explode(missing).alias("missing"), "lap_rows")
        .where(F.col("missing").isNotNull())
    )


def lap_count_vs_results(spark: SparkSession, root: str) -> DataFrame:
    """Current results whose lap count differs from the laps recorded for the race and driver."""
    results = current(spark, root, "results").where(
        F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("laps").isNotNull()
    )
    # Current lap rows are unique per (race, driver, lap) and carry no NULL lap,
    # so a row count per pair is the number of distinct laps.
    laps = current(spark, root, "laptimes").groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("lap_rows")
    )
    joined = results.select("resultId", "raceId", "driverId", "laps").join(
        laps, ["raceId", "driverId"], "left"
    )
    return (
        joined.withColumn("lap_rows", F.coalesce(F.col("lap_rows"), F.lit(0)).cast("bigint"))
        .where(F.col("laps") != F.col("lap_rows"))
        .select("resultId", "raceId", "driverId", "laps", "lap_rows")
    )


# ----------------------------------------------------------------------------
# Races
# ----------------------------------------------------------------------------


def race_chronology_violations(spark: SparkSession, root: str) -> DataFrame:
    """Races of a season that carry a lower round than an earlier-dated race.

    Rounds are first reduced to the greatest per (year, date); the running
    maximum over earlier dates then runs over at most 366 rows per season.
    """
    races = current(spark, root, "race").where(
        F.col("year").isNotNull() & F.col("date").isNotNull() & F.col("round").isNotNull()
    )
    per_day = races.groupBy("year", "date").agg(F.max("round").alias("_day_max"))
    earlier = Window.partitionBy("year").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("max_earlier_round", F.max("_day_max").over(earlier)).drop("_day_max")
    joined = races.join(per_day, ["year", "date"])
    return joined.where(F.col("max_earlier_round") > F.col("round")).select(
        "raceId", "year", "date", "round", "max_earlier_round"
    )


def race_circuit_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Current races whose circuit is NULL or missing from the circuits table."""
    races = current(spark, root, "race")
    parents = read_landed(spark, root, "circuits")
    circuits = broadcast_if_small(key_set(parents, "circuitId"), bound=parents)
    return races.join(circuits, "circuitId", "left_anti").select("raceId", "circuitId")


# ----------------------------------------------------------------------------
# Results
# ----------------------------------------------------------------------------


def result_points_violations(spark: SparkSession, root: str, max_points: float = 26) -> DataFrame:
    """Result rows with negative points or more than one race can award."""
    r = read_landed(spark, root, "results")
    return r.where(points_invalid("points", max_points)).select(
        "resultId", "raceId", "driverId", "points", "src_file"
    )


def result_position_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Result rows whose position and classification order are both set and differ."""
    r = read_landed(spark, root, "results")
    return r.where(columns_disagree("position", "positionOrder")).select(
        "resultId", "raceId", "driverId", "position", "positionOrder", "src_file"
    )


def result_grid_violations(spark: SparkSession, root: str) -> DataFrame:
    """Result rows with a negative grid slot."""
    r = read_landed(spark, root, "results")
    return r.where(grid_invalid("grid")).select("resultId", "raceId", "driverId", "grid", "src_file")


def result_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """One row per result row and missing parent (race, drivers or constructor)."""
    r = read_landed(spark, root, "results")
    for col, parent, flag in (
        ("raceId", "race", "_m_race"),
        ("driverId", "drivers", "_m_drivers"),
        ("constructorId", "constructor", "_m_constructor"),
    ):
        r = flag_missing(r, col, read_landed(spark, root, parent), col, flag)
    missing = F.array(
        *[F.when(F.col(f"_m_{p}"), F.lit(p)) for p in ("race", "drivers", "constructor")]
    )
    return (
        r.select("resultId", "raceId", "driverId", "constructorId", "src_file", F.explode(missing).alias("parent"))
        .where(F.col("parent").isNotNull())
    )


def official_scoring_check(spark: SparkSession, root: str) -> DataFrame:
    """Current results whose points disagree with the official scale of their season.

    The table ``scoring`` holds each season's points by position and for the fastest lap
    (``rank`` 1), which only a driver in the points gets.  Disqualified and unclassified drivers
    get none.  Races scored at half points are accepted too.  Only disagreeing rows are
    returned, with the points the scale expects; races of seasons without a scale are left out.
    """
    races = current(spark, root, "race").select("raceId", F.col("year").alias("season"))
    races = races.join(broadcast_if_small(read_landed(spark, root, "scoring")), "season")
    rows = current(spark, root, "results").join(broadcast_if_small(races, bound=read_landed(spark, root, "race")), "raceId")
    place = F.when(F.col("statusId").eqNullSafe(2) | (F.col("position") < 1), None).otherwise(F.col("position"))
    base = F.coalesce(F.get("points_by_position", place - 1), F.lit(0.0))
    bonus = F.when((base > 0) & (F.col("rank") == 1), F.col("fastest_lap_points")).otherwise(0.0)
    checked = rows.select(
        "resultId", "raceId", "driverId", F.col("season").alias("year"), "position", "statusId", "points",
        (base + bonus).alias("expected_points"),
    )
    agrees = (F.col("points") == F.col("expected_points")) | (
        F.col("points") == F.col("expected_points") / 2
    )
    return checked.where(F.col("points").isNull() | ~agrees)


# ----------------------------------------------------------------------------
# All tables
# ----------------------------------------------------------------------------


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Intended keys held by two or more rows within one delivery, for every table."""
    parts = []
    for table in ("circuits", "drivers", "race", "constructor", "results", "qualifying", "laptimes", "pitstop"):
        df = read_landed(spark, root, table)
        keys = list(CONTRACTS[table].key)
        if "src_file" not in df.columns:
            df = df.withColumn("src_file", F.lit(None).cast("string"))
        dup = _duplicate_keys(df, keys, ["src_file"])
        parts.append(
            dup.select(
                F.lit(table).alias("table_name"), "src_file", key_text(keys).alias("key_text"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_rule_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violation count of each of the thirteen rules for every delivery (zeros included).

    Only laps of races that are not numbered in order are counted one by one.
    """
    circuits = read_landed(spark, root, "circuits")
    laps = read_landed(spark, root, "laptimes")
    results = read_landed(spark, root, "results")
    parents = {name: read_landed(spark, root, name) for name in ("race", "drivers", "constructor")}
    together = TOGETHER["laptimes"]
    races = stored(parts_in_order(laps, ["src_file"], together, "lap", laptime_rules()), "parts")
    lap_counts = counts_of_parts(laps, ["src_file"], laptime_rules(), together, races)
    parts = [
        rule_counts(circuits, ["src_file"], circuit_rules()).withColumn("table_name", F.lit("circuits")),
        lap_counts.withColumn("table_name", F.lit("laptimes")),
        rule_counts(results, ["src_file"], result_rules(**parents)).withColumn("table_name", F.lit("results")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("rule") != "rows").select(
        "table_name", "src_file", "rule", "violations", (F.col("violations") == 0).alias("passed")
    )

