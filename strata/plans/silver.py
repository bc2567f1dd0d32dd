"""Silver layer: checked promotion of bronze deliveries into current-state tables.

Circuits, laptimes and results deliveries must pass the data rules of their
table; the other tables are promoted without rules.  Every table also refuses a
delivery holding two different rows for one key.  Deliveries apply oldest first
(date, then file name); :func:`strata.operators.merge.promote_drops` evaluates
that fold in one pass.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import run_timestamp
from strata.operators.merge import Promotion, infer_merge_keys, promote_drops
from strata.operators.quality import (
    ParentRule,
    Rule,
    RowRule,
    SequenceRule,
    UniqueRule,
    columns_disagree,
    coordinates_invalid,
    grid_invalid,
    lap_duration_invalid,
    null_cells,
    points_invalid,
    position_invalid,
)
from strata.plans.contracts import CONTRACTS, PREFIX_KEYS, SILVER_ORDER
from strata.plans.landed import bronze_from_landed, read_landed
from strata.session import table_root
from strata.sinks.tables import overwrite_table

CIRCUIT_REQUIRED = ["circuitId", "name", "location", "country"]
DROP_COLUMNS = ("date_part", "input_file_name")
TEAMS_DROP_COLUMNS = ("_fetched_at", "input_file_name", "_reply")
# Columns to deal rows out by where few rows share them: a driver has few laps in a race, however many there are in all.
TOGETHER = {"laptimes": ("raceId", "driverId")}


def circuit_rules() -> list[Rule]:
    """Required columns, coordinates and a unique circuitId, in that order."""
    return [
        RowRule("required_nulls", null_cells(CIRCUIT_REQUIRED)),
        RowRule("coordinates", coordinates_invalid("lat", "lng")),
        UniqueRule("unique_key", ("circuitId",)),
    ]


def laptime_rules(max_ms: int = 300_000, cars: int = 20) -> list[Rule]:
    """Lap sequence, duplicate laps, lap duration and running position, in that order."""
    return [
        SequenceRule("sequence", ("raceId", "driverId"), "lap"),
        UniqueRule("duplicates", ("raceId", "driverId", "lap")),
        RowRule("duration", lap_duration_invalid("milliseconds", max_ms)),
        RowRule("position", position_invalid("position", cars)),
    ]


def result_rules(race: DataFrame, drivers: DataFrame, constructor: DataFrame) -> list[Rule]:
    """Three foreign keys, points, position agreement and grid, in that order.

    Parents are whole tables (every delivery), as a result may refer to a race
    delivered in any drop.
    """
    return [
        ParentRule("fk_race", "raceId", race, "raceId"),
        ParentRule("fk_drivers", "driverId", drivers, "driverId"),
        ParentRule("fk_constructor", "constructorId", constructor, "constructorId"),
        RowRule("points", points_invalid("points", 26)),
        RowRule("position_agreement", columns_disagree("position", "positionOrder")),
        RowRule("grid", grid_invalid("grid")),
    ]


def rules_for(table: str, parents: dict[str, DataFrame] | None = None) -> list[Rule]:
    if table == "circuits":
        return circuit_rules()
    if table == "laptimes":
        return laptime_rules()
    if table == "results":
        p = parents or {}
        return result_rules(p["race"], p["drivers"], p["constructor"])
    return []


def promote(
    table: str,
    bronze: DataFrame,
    parents: dict[str, DataFrame] | None = None,
    current: DataFrame | None = None,
    keys: Iterable[str] | None = None,
    checked: bool = True,
) -> Promotion:
    """Promote every delivery of ``bronze`` into silver ``table`` (onto ``current``)."""
    contract = CONTRACTS[table]
    drop_cols = TEAMS_DROP_COLUMNS if table == "teams" else DROP_COLUMNS
    rules = rules_for(table, parents) if checked else []
    promotion = promote_drops(
        bronze,
        list(keys or contract.key),
        rules,
        drop_columns=drop_cols,
        data_columns=contract.columns,
        current=current,
        together=TOGETHER.get(table, ()),
    )
    if table == "teams":
        promotion.table = promotion.table.drop("_fetched_at", "_reply")
    return promotion


def _landed_bronze(spark: SparkSession, root: str, table: str, load_date=None) -> DataFrame:
    source = "team_responses" if table == "teams" else table
    return bronze_from_landed(read_landed(spark, root, source), table, run_timestamp(), load_date)


def parent_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_landed(spark, root, name) for name in ("race", "drivers", "constructor")}


def silver_table(spark: SparkSession, root: str, table: str, load_date=None) -> Promotion:
    """Silver ``table`` built from every landed delivery, starting from empty."""
    bronze = _landed_bronze(spark, root, table, load_date)
    parents = parent_tables(spark, root) if table == "results" else None
    return promote(table, bronze, parents)


def written(spark: SparkSession, promotion: Promotion, table: str, warehouse: str | None = None) -> DataFrame:
    """Write silver ``table`` and its rule report, and return the table as written.

    The tables go to ``warehouse``, or else to a new folder under the session's checkpoint
    folder: ``silver/<table>`` and ``silver_reports/<table>``, which holds the violations
    of every rule that a delivery broke.
    """
    base = table_root(spark, warehouse)
    overwrite_table(promotion.report.where("violations > 0"), f"{base}/silver_reports/{table}")
    overwrite_table(promotion.table, f"{base}/silver/{table}")
    return spark.read.parquet(f"{base}/silver/{table}")


def silver_circuits_checked(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver circuits: deliveries passing required-column, coordinate and key checks."""
    return written(spark, silver_table(spark, root, "circuits"), "circuits", warehouse)


def silver_laptimes_checked(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver laptimes: deliveries passing sequence, duplicate, duration and position checks."""
    return written(spark, silver_table(spark, root, "laptimes"), "laptimes", warehouse)


def silver_results_checked(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver results: deliveries passing foreign-key, points, agreement and grid checks."""
    return written(spark, silver_table(spark, root, "results"), "results", warehouse)


def silver_drivers_promote(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver drivers: every delivery upserted on driverId, oldest first."""
    return written(spark, silver_table(spark, root, "drivers"), "drivers", warehouse)


def silver_race_promote(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver race: every delivery upserted on raceId, oldest first."""
    return written(spark, silver_table(spark, root, "race"), "race", warehouse)


def silver_constructor_promote(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver constructor: every workbook delivery upserted on constructorId."""
    return written(spark, silver_table(spark, root, "constructor"), "constructor", warehouse)


def silver_pitstop_promote(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver pitstop: every file upserted on (raceId, driverId, stop) in name-date order."""
    return written(spark, silver_table(spark, root, "pitstop"), "pitstop", warehouse)


def silver_qualifying_promote(
    spark: SparkSession, root: str, load_date: _dt.date | str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Silver qualifying: the database snapshot upserted on qualifyId."""
    return written(spark, silver_table(spark, root, "qualifying", load_date or _dt.date.today()), "qualifying", warehouse)


def silver_teams_promote(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver teams: each stored API reply upserted on team id in fetch order."""
    return written(spark, silver_table(spark, root, "teams"), "teams", warehouse)


class NoMergeKeys(ValueError):
    """No column name of a table suggests a key to merge its deliveries on."""


def inferred_promotion(spark: SparkSession, root: str, table: str) -> tuple[list[str], Promotion]:
    """The key that the column names of ``table`` suggest, and its deliveries promoted on it without data rules.

    Raises :class:`NoMergeKeys` for a table whose names suggest none.
    """
    keys = infer_merge_keys(CONTRACTS[table].columns, PREFIX_KEYS)
    if not keys:
        raise NoMergeKeys(f"{table}: no merge keys")
    return keys, promote(table, _landed_bronze(spark, root, table, _dt.date.today()), keys=keys, checked=False)


def upsert_inferred_keys(spark: SparkSession, root: str, table: str, warehouse: str | None = None) -> DataFrame:
    """Silver ``table`` promoted on the key that its column names suggest, as :func:`inferred_promotion` finds it."""
    return written(spark, inferred_promotion(spark, root, table)[1], table, warehouse)


def race_upsert_inferred_keys(spark: SparkSession, root: str) -> DataFrame:
    """Silver race promoted on the name-inferred key (raceId, circuitId).

    The inferred key is wider than the real one, so a race whose circuit was
    corrected keeps both versions; this shows the cost of key inference.
    """
    return upsert_inferred_keys(spark, root, "race")


def silver_backfill_dates(
    spark: SparkSession, root: str, dates: Iterable[_dt.date | str] | None = None
) -> DataFrame:
    """Silver results from only the deliveries dated in ``dates``, oldest first.

    Parents stay the whole race, drivers and constructor tables.  Without
    ``dates`` every delivery date is applied.
    """
    bronze = _landed_bronze(spark, root, "results")
    if dates is not None:
        wanted = [F.lit(str(d)).cast("date") for d in dates]
        bronze = bronze.where(F.col("date_part").isin(*wanted))
    return written(spark, promote("results", bronze, parent_tables(spark, root)), "results")


def _tally(spark: SparkSession, root: str, table: str, promotion: Promotion, silver: DataFrame) -> DataFrame:
    """One row: deliveries of ``table`` passed and failed, and the rows of its silver table."""
    tallies = promotion.drops.agg(F.count_if("passed").alias("passed"), F.count_if(~F.col("passed")).alias("drops_failed"))
    passed = F.col("passed")
    if table == "teams":  # a reply without teams passes too, but has no rows to be counted by
        passed = F.lit(read_landed(spark, root, "team_responses").distinct().count()) - F.col("drops_failed")
    return tallies.select(
        F.lit(table).alias("table_name"),
        passed.alias("drops_passed"),
        "drops_failed",
        F.lit(silver.count()).alias("silver_rows"),
    )


def silver_cleanse_all(spark: SparkSession, root: str, load_date=None, warehouse: str | None = None) -> DataFrame:
    """Promote all nine tables and report per table the deliveries passed and
    failed and the silver row count."""
    base = table_root(spark, warehouse)
    parts = []
    for table in SILVER_ORDER:
        promotion = silver_table(spark, root, table, load_date or _dt.date.today())
        parts.append(_tally(spark, root, table, promotion, written(spark, promotion, table, base)))
    return reduce(DataFrame.unionByName, parts)


def silver_cleanse_inferred_keys(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Promote every table, without data rules, on the key that its column names suggest.

    A table whose names suggest none is refused and the others still run.  The report shows
    what key inference does to each table.
    """
    base = table_root(spark, warehouse)
    parts = []
    for table in SILVER_ORDER:
        try:
            keys, promotion = inferred_promotion(spark, root, table)
        except NoMergeKeys:
            keys, error = None, "no merge keys"
            row = spark.range(1).selectExpr(f"'{table}' AS table_name", "0L AS drops_passed", "0L AS drops_failed", "0L AS silver_rows")
        else:
            error = None
            row = _tally(spark, root, table, promotion, written(spark, promotion, table, base))
        named = F.array(*map(F.lit, keys)) if keys else F.lit(None)
        parts.append(
            row.select(
                "table_name",
                named.cast("array<string>").alias("merge_keys"),
                "drops_passed",
                "drops_failed",
                "silver_rows",
                F.lit(error).cast("string").alias("error"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
