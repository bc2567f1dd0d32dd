"""Race strategy: how races unfolded lap by lap, and drivers against their team-mates.

Windows run over the laps of one driver in one race or over the drivers on one lap, which
the sport keeps small however many races there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.current import dealt_out
from strata.operators.joins import broadcast_if_small
from strata.plans.analytics import championship_progression, current
from strata.plans.landed import read_landed


def race_gap_chart(spark: SparkSession, root: str) -> DataFrame:
    """Per lap row the driver's elapsed time, place by that time and gap to the leader.

    Elapsed time needs a time for every lap so far, so it ends at a driver's first gap.
    """
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    counted = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    whole = (F.col("lap") >= 1) & (F.count(counted).over(so_far) == F.col("lap"))
    laps = current(spark, root, "laptimes").select(
        "raceId", "driverId", "lap", F.when(whole, F.sum(counted).over(so_far)).alias("elapsed_ms")
    )
    field = Window.partitionBy("raceId", "lap").orderBy(F.col("elapsed_ms").asc_nulls_last())
    timed = F.col("elapsed_ms").isNotNull()
    return laps.select(
        "*",
        F.when(timed, F.rank().over(field)).alias("timed_position"),
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(field)).alias("gap_ms"),
    )


def race_stint_pace(spark: SparkSession, root: str, max_ms: int = 300_000) -> DataFrame:
    """Per stint between pit stops: its laps, their mean time and its drift per lap.

    The lap of a stop is the last of its stint and doesn't count towards the pace, nor do laps
    without a time or over ``max_ms``.
    """
    by_lap = Window.partitionBy("raceId", "driverId").orderBy("lap")
    pace = F.when((F.col("stops_here") == 0) & F.col("milliseconds").between(1, max_ms), F.col("milliseconds"))
    return (
        _laps_and_stops(spark, root, "milliseconds")
        .withColumn("stops_before", F.sum("stop").over(by_lap.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("stops_here", F.sum("stop").over(by_lap.rangeBetween(0, 0)))
        .where("stop = 0")
        .withColumn("pace", pace)
        .groupBy("raceId", "driverId", (F.coalesce("stops_before", F.lit(0)) + 1).cast("int").alias("stint"))
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count("pace").alias("pace_laps"),
            F.avg("pace").alias("mean_ms"),
            F.when(F.count("pace") > 1, F.regr_slope("pace", "lap")).alias("drift_ms"),
        )
    )


def teammate_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of drivers of one constructor in a season, and how often each was ahead."""
    years = current(spark, root, "race").where("year IS NOT NULL").select("raceId", "year")
    years = broadcast_if_small(years, bound=read_landed(spark, root, "race"))
    entries = (
        current(spark, root, "results")
        .where("driverId IS NOT NULL AND constructorId IS NOT NULL")
        .join(years, "raceId")
        .groupBy("year", "raceId", "constructorId", "driverId")
        .agg(F.min("positionOrder").alias("finish"))
    )
    quali = current(spark, root, "qualifying").groupBy("raceId", "driverId").agg(F.min("position").alias("quali"))
    entries = entries.join(quali, ["raceId", "driverId"], "left")
    a, b = (
        entries.select("year", "raceId", "constructorId", *(F.col(c).alias(f"{c}_{x}") for c in ("driverId", "finish", "quali")))
        for x in "ab"
    )
    ahead = lambda what, x, y: F.count_if(F.col(f"{what}_{x}") < F.col(f"{what}_{y}")).alias(f"{what}_{x}")
    return (
        a.join(b, ["year", "raceId", "constructorId"])
        .where("driverId_a < driverId_b")
        .groupBy("year", "constructorId", F.col("driverId_a").alias("driver_a"), F.col("driverId_b").alias("driver_b"))
        .agg(
            F.count(F.lit(1)).alias("races"),
            ahead("finish", "a", "b"),
            ahead("finish", "b", "a"),
            ahead("quali", "a", "b"),
            ahead("quali", "b", "a"),
        )
    )


def _stops(spark: SparkSession, root: str) -> DataFrame:
    """The laps on which each driver stopped, once each."""
    return current(spark, root, "pitstop", ["raceId", "driverId", "lap"]).where("lap IS NOT NULL").distinct()


def _beside(spark: SparkSession, root: str, laps: DataFrame, rows: DataFrame) -> DataFrame:
    """Current ``laps`` followed by ``rows``, dealt out by race as the laps are, so that windows see both as they lie."""
    return laps.unionByName(dealt_out(rows, ["raceId"], read_landed(spark, root, "laptimes").count()), allowMissingColumns=True)


def _laps_and_stops(spark: SparkSession, root: str, column: str) -> DataFrame:
    """Current laps with ``column`` (``stop`` is 0) and, as rows of their own, the laps of stops (``stop`` is 1)."""
    laps = current(spark, root, "laptimes", ["raceId", "driverId", "lap", column]).withColumn("stop", F.lit(0))
    return _beside(spark, root, laps, _stops(spark, root).withColumn("stop", F.lit(1)))


def race_overtakes(spark: SparkSession, root: str) -> DataFrame:
    """How often each driver overtook another on track in each race, and was overtaken.

    Two drivers swap places between two laps on neither of which one of them stopped.  The drivers on a
    lap are compared within one row, so no row per pair is ever made.
    """
    by_lap = Window.partitionBy("raceId", "driverId").orderBy("lap")
    laps = (
        _laps_and_stops(spark, root, "position")
        .withColumn("before", F.max("position").over(by_lap.rangeBetween(-1, -1)))
        # A stop rules out the step to its lap and the one from it.
        .withColumn("slowed", F.sum("stop").over(by_lap.rangeBetween(-1, 0)))
        .where("stop = 0")
    )
    fair = (F.col("slowed") == 0) & F.col("before").isNotNull() & F.col("position").isNotNull()
    entry = F.struct("driverId", F.when(fair, F.col("before")).alias("before"), F.when(fair, F.col("position")).alias("now"))
    swaps = lambda a, sign: F.size(
        F.filter("field", lambda b: ((a["before"] - b["before"]) * sign > 0) & ((a["now"] - b["now"]) * sign < 0))
    ).cast("long")
    counts = F.transform(
        "field", lambda a: F.struct(a["driverId"].alias("driverId"), swaps(a, 1).alias("overtakes"), swaps(a, -1).alias("overtaken"))
    )
    return (
        laps.groupBy("raceId", "lap")
        .agg(F.collect_list(entry).alias("field"))
        .select("raceId", F.inline(counts))
        .groupBy("raceId", "driverId")
        .agg(F.sum("overtakes").alias("overtakes"), F.sum("overtaken").alias("overtaken"))
    )


def pit_undercut_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Stops made before the rival directly ahead stopped, and whether they won the place.

    The order is read on the lap after the rival's own stop.  An attempt ends there, so a driver who stops again
    before that has made none.
    """
    laps = current(spark, root, "laptimes").where("position IS NOT NULL").select("raceId", "driverId", "lap", "position")
    stops = _stops(spark, root)
    of_race = stops.groupBy("raceId", "driverId").agg(F.collect_list("lap").alias("stops"))
    rival_stops = of_race.select("raceId", F.col("driverId").alias("rivalId"), F.col("stops").alias("rival_stops"))
    # A stop looks for who was one place ahead on the lap before.
    lap_before = Window.partitionBy("raceId", "driverId").orderBy("lap").rangeBetween(-1, -1)
    stopped = F.col("stop").isNotNull()
    seen = _beside(spark, root, laps, stops.withColumn("stop", F.lit(True))).withColumn("held", F.max("position").over(lap_before))
    seen = seen.where(~stopped | F.col("held").isNotNull()).select(
        *("raceId", "driverId", "lap", "stop"),
        F.when(stopped, F.col("lap") - 1).otherwise(F.col("lap")).alias("at"),
        F.when(stopped, F.col("held") - 1).otherwise(F.col("position")).alias("place"),
    )
    there = F.collect_list(F.when(~stopped, F.col("driverId"))).over(Window.partitionBy("raceId", "at", "place"))
    tries = (
        seen.withColumn("rivals", there)
        .where(stopped)
        .select("raceId", "driverId", F.col("lap").alias("stop_lap"), F.explode("rivals").alias("rivalId"))
        .join(of_race, ["raceId", "driverId"])
        .join(rival_stops, ["raceId", "rivalId"])
        .withColumn("rival_stop_lap", F.array_min(F.filter("rival_stops", lambda lap: lap >= F.col("stop_lap"))))
        .where("rival_stop_lap > stop_lap")
        .where(~F.exists("stops", lambda lap: (lap > F.col("stop_lap")) & (lap <= F.col("rival_stop_lap") + 1)))
    )
    # Both drivers of an attempt look up their place on the lap after the rival's stop.
    attempt = F.struct("raceId", "driverId", "stop_lap", "rivalId", "rival_stop_lap")
    drivers = F.explode(F.array("driverId", "rivalId"))
    looking = tries.select(
        "raceId", (F.col("rival_stop_lap") + 1).alias("lap"), attempt.alias("attempt"), drivers.alias("driverId")
    )
    place = lambda driver: F.max(F.when(F.col("driverId") == F.col(f"attempt.{driver}"), F.col("place")))
    return (
        _beside(spark, root, laps, looking)
        .withColumn("place", F.max("position").over(Window.partitionBy("raceId", "driverId", "lap")))
        .where("attempt IS NOT NULL")
        .groupBy("attempt")
        .agg(place("driverId").alias("own"), place("rivalId").alias("other"))
        .select("attempt.*", F.when(F.col("own") != F.col("other"), F.col("own") < F.col("other")).alias("succeeded"))
    )


def _leads(spans: DataFrame, races: DataFrame) -> DataFrame:
    """``races`` with the ``best`` total after each, the ``driverId`` that has it and the ``second`` best.

    ``spans`` holds each driver's ``total`` from race ``first`` to ``last`` of the ``year``.  A span is cut into
    aligned blocks of one, two, four and more races.  A block keeps its two best totals, and each race looks at
    the one block of each size that it lies in.  So the drivers are never listed for every race.
    """
    longest = races.agg(F.max("nth")).first()[0] or 1
    sizes = [1 << k for k in range(int(longest).bit_length())]

    def cut(size: int) -> list[Column]:
        low, high = F.ceil(F.col("first") / size), F.floor((F.col("last") + 1) / size)
        block = lambda number: F.struct(F.lit(size).alias("size"), number.cast("long").alias("block"))
        return [F.when((low < high) & (low % 2 == 1), block(low)), F.when((low < high) & (high % 2 == 1), block(high - 1))]

    blocks = F.array_compact(F.array(*(b for size in sizes for b in cut(size))))
    best = Window.partitionBy("year", "size", "block").orderBy(F.desc("total"), "driverId")
    kept = (
        spans.where("first <= last")
        .select("year", "driverId", "total", F.explode(blocks).alias("b"))
        .select("year", "driverId", "total", "b.size", "b.block")
        .withColumn("place", F.row_number().over(best))
        .where("place <= 2")
        .drop("place")
    )
    around = F.array(*(F.struct(F.lit(s).alias("size"), F.floor(F.col("nth") / s).cast("long").alias("block")) for s in sizes))
    totals = F.reverse(F.array_sort(F.collect_list(F.struct("total", "driverId"))))
    return (
        races.select("*", F.explode(around).alias("b"))
        .select(*races.columns, "b.size", "b.block")
        .join(kept, ["year", "size", "block"])
        .groupBy(*races.columns)
        .agg(totals.alias("t"))
        .select(*races.columns, F.get("t", F.lit(0))["driverId"].alias("driverId"), F.get("t", F.lit(0))["total"].alias("best"), F.get("t", F.lit(1))["total"].alias("second"))
    )


def title_decided_race(spark: SparkSession, root: str) -> DataFrame:
    """The race of each season after which nobody could catch the leader any more.

    A race is worth the most points that one driver can win in it.  Seasons that were open to the end have no such
    race, and seasons without a points system are left out.
    """
    exact = "decimal(20,6)"
    scores = championship_progression(spark, root).where("date IS NOT NULL")
    scores = scores.select("year", "driverId", "raceId", "date", F.col("race_points").cast(exact).alias("points"))
    in_season = Window.partitionBy("year").orderBy("date", "raceId")
    races = scores.select("year", "date", "raceId").distinct().withColumn("nth", F.row_number().over(in_season))
    races = races.select("year", "raceId", "nth")
    seasons = races.groupBy("year").agg(F.max("nth").cast("long").alias("races"))
    career = Window.partitionBy("year", "driverId").orderBy("nth")
    entered = scores.join(races, ["year", "raceId"]).join(broadcast_if_small(seasons), "year")
    spans = entered.select(
        "year",
        "driverId",
        F.sum("points").over(career).cast(exact).alias("total"),
        F.col("nth").alias("first"),
        (F.coalesce(F.lead("nth").over(career), F.col("races") + 1) - 1).alias("last"),
    )
    before = entered.groupBy("year", "driverId").agg((F.min("nth") - 1).alias("last"))
    before = before.select("year", "driverId", F.lit(0).cast(exact).alias("total"), F.lit(1).alias("first"), "last")
    worth = read_landed(spark, root, "scoring").select(
        F.col("season").cast("int").alias("year"),
        (F.array_max("points_by_position") + F.coalesce("fastest_lap_points", F.lit(0.0))).cast(exact).alias("worth"),
    )
    seasons = seasons.join(broadcast_if_small(worth.where("worth IS NOT NULL")), "year")
    lead = F.col("best") - F.col("second")
    decided = (
        _leads(spans.unionByName(before), races)
        .join(broadcast_if_small(seasons), "year")
        .withColumn("races_left", F.col("races") - F.col("nth"))
        .where(F.col("second").isNull() | (lead > F.col("worth") * F.col("races_left")))
        .groupBy("year")
        .agg(F.min_by(F.struct("raceId", "driverId", "races_left", lead.cast("double").alias("lead")), "nth").alias("d"))
    )
    return seasons.join(decided, "year", "left").select("year", "races", "d.raceId", "d.driverId", "d.races_left", "d.lead")
