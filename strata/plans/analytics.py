"""Season and race analytics over current rows of the landed tables.

"Current rows" of a table are, per key, the row of the latest delivery holding
it (:func:`strata.operators.current.latest_rows`).  Every query here is a
handful of aggregates and joins; windows only ever run over pre-aggregated
rows (one per driver and day, or per distinct date), so a driver or season
holding a large share of the data cannot overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import lap_time_ms
from strata.operators.current import latest_rows
from strata.operators.effects import two_way_effects
from strata.operators.joins import broadcast_if_small
from strata.plans.contracts import CONTRACTS
from strata.plans.landed import read_landed


def current(spark: SparkSession, root: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current rows of a landed table under its intended key, with all columns or those in ``columns``."""
    df = read_landed(spark, root, table)
    key = list(CONTRACTS[table].key)
    if table == "qualifying":
        return latest_rows(df, key, file_column=None, columns=columns)
    # Races have few laps each, and what follows mostly looks at one race at a time.
    return latest_rows(df, key, together=["raceId"] if table == "laptimes" else (), columns=columns)


def latest_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Current results: one row per resultId from the latest delivery holding it."""
    return current(spark, root, "results")


def _results_with_races(spark: SparkSession, root: str) -> DataFrame:
    races = current(spark, root, "race").where(F.col("year").isNotNull())
    races = races.select("raceId", "year", "date", "round")
    races = broadcast_if_small(races, bound=read_landed(spark, root, "race"))
    return current(spark, root, "results").join(races, "raceId")


def _rank_by_points(df: DataFrame, season: str = "year") -> DataFrame:
    """``rank`` = 1 + the number of entries of the season with more points (a decimal).

    Ties share a rank.  Entries are first counted per distinct points total,
    and the running count runs over those distinct totals only (a small set
    per season), so a season with very many entrants never sorts in one task;
    the rank is joined back on (season, points).
    """
    per_total = df.groupBy(season, "points").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(season).orderBy(F.col("points").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = per_total.select(
        season, "points", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return df.join(ranks, [season, "points"])


def _exact_points() -> Column:
    """Total points as a decimal: sums of doubles depend on their order, and so would ties."""
    return F.sum(F.coalesce(F.col("points"), F.lit(0.0)).cast("decimal(20,6)"))


def _driver_standings(rows: DataFrame) -> DataFrame:
    """``year``, ``driverId``, exact ``points``, ``wins``, ``races`` and ``rank`` over results with their year."""
    per_driver = rows.where(F.col("driverId").isNotNull()).groupBy("year", "driverId").agg(
        _exact_points().alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_distinct("raceId").alias("races"),
    )
    return _rank_by_points(per_driver)


def driver_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Drivers ranked per season by points, with wins and races started."""
    standings = _driver_standings(_results_with_races(spark, root))
    return standings.select("year", "driverId", F.col("points").cast("double"), "wins", "races", "rank")


def standings_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Drivers whose season points or rank changed through corrections of results delivered later.

    ``first_points`` and ``first_rank`` rest on each result as first delivered.  A driver without
    corrections of their own appears too if those of others moved the rank.
    """
    races = current(spark, root, "race").where("year IS NOT NULL").select("raceId", "year")
    races = broadcast_if_small(races, bound=read_landed(spark, root, "race"))
    delivered = latest_rows(read_landed(spark, root, "results"), CONTRACTS["results"].key, earliest=True)
    first = _driver_standings(delivered.join(races, "raceId")).select(
        "year", "driverId", F.col("points").alias("first_points"), F.col("rank").alias("first_rank")
    )
    today = _driver_standings(_results_with_races(spark, root)).select("year", "driverId", "points", "rank")
    led = lambda rank: F.coalesce(F.col(rank) == 1, F.lit(False))
    changed = ~F.col("first_points").eqNullSafe(F.col("points")) | ~F.col("first_rank").eqNullSafe(F.col("rank"))
    return (
        first.join(today, ["year", "driverId"], "full")
        .where(changed)
        .select(
            "year",
            "driverId",
            F.col("first_points").cast("double"),
            "first_rank",
            F.col("points").cast("double"),
            "rank",
            (led("first_rank") != led("rank")).alias("title_change"),
        )
    )


def constructor_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Constructors ranked per season by the points of all their cars, with wins."""
    rows = _results_with_races(spark, root).where(F.col("constructorId").isNotNull())
    per_team = rows.groupBy("year", "constructorId").agg(
        _exact_points().alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return _rank_by_points(per_team).select("year", "constructorId", F.col("points").cast("double"), "wins", "rank")


def championship_progression(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's running season points total, race by race.

    Two-level prefix sum: points are first totalled per driver and race day,
    the days are prefix-summed per driver and season (at most 366 rows per
    window partition), and the races of one day are prefix-summed on top.  A
    driver who starts every race of a huge season is thus split by day.
    """
    rows = _results_with_races(spark, root).where(F.col("driverId").isNotNull())
    per_race = rows.groupBy("driverId", "raceId", "year", "date", "round").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("race_points")
    )
    per_day = per_race.groupBy("driverId", "year", "date").agg(F.sum("race_points").alias("_day"))
    season = Window.partitionBy("driverId", "year").orderBy(F.col("date").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = per_day.withColumn("_before", F.coalesce(F.sum("_day").over(season), F.lit(0.0))).drop("_day")
    day = Window.partitionBy("driverId", "year", "date").orderBy("raceId").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_day = (
        (per_race["driverId"] == per_day["driverId"])
        & (per_race["year"] == per_day["year"])
        & per_race["date"].eqNullSafe(per_day["date"])
    )
    joined = per_race.join(per_day, same_day, "inner").select(per_race["*"], per_day["_before"])
    out = joined.withColumn("cumulative_points", F.col("_before") + F.sum("race_points").over(day))
    return out.select("driverId", "raceId", "year", "date", "round", "race_points", "cumulative_points")


def driver_race_pace(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: laps timed, best lap and mean lap time (ms)."""
    laps = current(spark, root, "laptimes")
    return laps.groupBy("raceId", "driverId").agg(
        F.count("milliseconds").alias("laps_timed"),
        F.min("milliseconds").alias("best_lap_ms"),
        F.avg("milliseconds").alias("mean_lap_ms"),
    )


def lap_time_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 1_000) -> DataFrame:
    """Per driver: exact lap count and approximate median and 90th-percentile lap time.

    ``percentile_approx`` keeps a mergeable sketch per driver, so a driver
    holding a large share of the laps is summarised map-side.  Its rank error
    is at most ``n / accuracy`` (1/1,000 of a driver's laps by default, a tenth
    of the 1% allowed), and every returned value is one of that driver's lap
    times.
    """
    laps = current(spark, root, "laptimes").where(
        F.col("milliseconds").isNotNull() & F.col("driverId").isNotNull()
    )
    q = laps.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "driverId", "laps", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms")
    )


def pitstop_race_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: stops, total and fastest stop time, last lap with a stop."""
    stops = current(spark, root, "pitstop")
    return stops.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.max("lap").alias("last_lap"),
    )


def qualifying_race_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per race: pole sitter, fastest session time over q1-q3 and who set it."""
    q = current(spark, root, "qualifying")
    best_of_row = F.least(*[lap_time_ms(c, trim=True) for c in ("q1", "q2", "q3")]).cast("int")
    rows = q.select("raceId", "driverId", "position", best_of_row.alias("_best"))
    return rows.groupBy("raceId").agg(
        F.min(F.when(F.col("position") == 1, F.col("driverId"))).alias("pole_driverId"),
        F.min("_best").alias("best_ms"),
        F.min_by(F.col("driverId"), F.struct(F.col("_best").isNull(), F.col("_best"), F.col("driverId").isNull(), F.col("driverId")))
        .alias("_best_driver"),
        F.count(F.lit(1)).alias("entrants"),
    ).select(
        "raceId",
        "pole_driverId",
        "best_ms",
        F.when(F.col("best_ms").isNotNull(), F.col("_best_driver")).alias("best_driverId"),
        "entrants",
    )


def lap_time_text_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Lap rows whose ``M:SS.mmm`` time text disagrees with their milliseconds."""
    laps = read_landed(spark, root, "laptimes")
    parsed = laps.withColumn("parsed_ms", lap_time_ms("time"))
    return parsed.where(
        F.col("parsed_ms").isNotNull()
        & F.col("milliseconds").isNotNull()
        & (F.col("parsed_ms") != F.col("milliseconds"))
    ).select("raceId", "driverId", "lap", "time", "milliseconds", "parsed_ms", "src_file")


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per driver over current results of dated seasons: seasons, races, wins,
    podiums, points (NULL as 0), first and last season and best finishing position."""
    rows = _results_with_races(spark, root).where(F.col("driverId").isNotNull())
    return rows.groupBy("driverId").agg(
        F.count_distinct("year").alias("seasons"),
        F.count_distinct("raceId").alias("races"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("position").alias("best_position"),
    )


def grid_to_finish_gains(spark: SparkSession, root: str) -> DataFrame:
    """Places gained from the grid slot to the classification, per driver and season.

    Only starts from a real grid slot (grid >= 1) with a classification order
    count; a pit-lane start (grid 0) has no reference slot.  ``mean_gain`` and
    ``best_gain`` are grid minus positionOrder (positive means places won).
    """
    rows = _results_with_races(spark, root).where(
        F.col("driverId").isNotNull() & (F.col("grid") >= 1) & F.col("positionOrder").isNotNull()
    )
    gain = F.col("grid") - F.col("positionOrder")
    return rows.groupBy("year", "driverId").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg(gain).alias("mean_gain"),
        F.max(gain).alias("best_gain"),
    )


def fastest_lap_by_race(spark: SparkSession, root: str) -> DataFrame:
    """Per race, the fastest timed lap over current lap rows, who set it and on which lap.

    Ties go to the smallest driverId, then the earliest lap.
    """
    laps = current(spark, root, "laptimes").where(F.col("milliseconds").isNotNull())
    best = F.struct(F.col("milliseconds"), F.col("driverId"), F.col("lap"))
    return laps.groupBy("raceId").agg(F.min(best).alias("_b")).select(
        "raceId",
        F.col("_b.milliseconds").alias("fastest_ms"),
        F.col("_b.driverId").alias("driverId"),
        F.col("_b.lap").alias("lap"),
    )


def driver_car_effects(spark: SparkSession, root: str) -> DataFrame:
    """Finishing places that each driver, and each constructor's car of a season, gains or costs.

    A negative effect means better places.  Drivers change cars and cars change drivers, which
    is what tells the two apart.
    """
    rows = _results_with_races(spark, root).dropna(subset=["positionOrder", "driverId", "constructorId"])
    drivers, cars = two_way_effects(rows, "positionOrder", ["driverId"], ["constructorId", "year"], tolerance=1e-6)
    columns = {"driverId": "bigint", "constructorId": "bigint", "year": "int"}

    def listed(df: DataFrame, kind: str) -> DataFrame:
        keys = [F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()]
        return df.select(F.lit(kind).alias("kind"), *keys, F.col("n").alias("results"), "effect")

    return listed(drivers, "driver").unionByName(listed(cars, "car"))
