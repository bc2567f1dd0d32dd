"""Forecasts of coming races from earlier ones."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.operators.merge import stored
from strata.plans.analytics import current
from strata.plans.landed import read_landed

PODIUM = 3
# A record of fewer races than this says less than the average of all.
PRIOR_RACES = 10
SIGNALS = ["driver", "car", "field", "front", "unplaced"]


def _log_odds(share: Column) -> Column:
    share = F.least(F.greatest(share, F.lit(0.001)), F.lit(0.999))
    return F.log(share / (1 - share))


def _with_record(entries: DataFrame, key: str, name: str, average: float) -> DataFrame:
    """``entries`` with the log odds of a podium that the earlier seasons of ``key`` suggest, as ``name``.

    Only results marked as ``known`` count.  They are summed per season first, so one with
    very many races is no more work than others.
    """
    seasons = entries.where(F.col(key).isNotNull()).groupBy(key, "season").agg(
        F.count_if("known").alias("races"), F.count_if(F.col("known") & F.col("podium")).alias("podiums")
    )
    earlier = Window.partitionBy(key).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    share = (so_far("podiums") + PRIOR_RACES * average) / (so_far("races") + PRIOR_RACES)
    record = seasons.select(key, "season", _log_odds(share).alias(name))
    neutral = _log_odds(F.lit(average))
    return entries.join(broadcast_if_small(record), [key, "season"], "left").withColumn(name, F.coalesce(name, neutral))


def podium_forecast(spark: SparkSession, root: str, first_date: _dt.date | str = "2017-01-01") -> DataFrame:
    """The chance of a podium finish for every result of a race on or after ``first_date``.

    A logistic regression learns from all results before that date how much the records of driver and car, the size of
    the field and the place on the grid tell.  Nothing that is only known after a forecast race is used.
    """
    races = current(spark, root, "race").where("date IS NOT NULL").select("raceId", "date")
    races = broadcast_if_small(races, bound=read_landed(spark, root, "race"))
    known = F.col("date") < F.lit(str(first_date)).cast("date")
    entries = current(spark, root, "results").where("driverId IS NOT NULL").join(races, "raceId").select(
        *("resultId", "raceId", "driverId", "constructorId", "grid"),
        known.alias("known"),
        # All races to forecast form one season, which follows those that are known.
        F.when(known, F.year("date")).otherwise(9999).alias("season"),
        (known & F.coalesce(F.col("position").between(1, PODIUM), F.lit(False))).alias("podium"),
    )
    entries = stored(entries, "entries")
    past = entries.where("known").agg(F.count(F.lit(1)).alias("n"), F.count_if("podium").alias("podiums")).first()
    sizes = entries.groupBy("raceId").agg(F.count(F.lit(1)).alias("size"))
    entries = entries.join(sizes, "raceId")
    even = F.least(F.lit(1.0), PODIUM / F.col("size"))
    if not 0 < past["podiums"] < past["n"]:
        return entries.where("NOT known").select("resultId", "raceId", "driverId", even.alias("probability"))
    average = past["podiums"] / past["n"]
    entries = _with_record(_with_record(entries, "driverId", "driver", average), "constructorId", "car", average)
    placed = F.coalesce(F.col("grid") >= 1, F.lit(False))
    described = entries.select(
        *("resultId", "raceId", "driverId", "known", "driver", "car"),
        F.col("podium").cast("double").alias("label"),
        _log_odds(even).alias("field"),
        F.when(placed, F.least(F.col("grid") / F.col("size"), F.lit(1.0))).otherwise(0.5).alias("front"),
        (~placed).cast("double").alias("unplaced"),
    )
    rows = VectorAssembler(inputCols=SIGNALS, outputCol="features").transform(described)
    model = LogisticRegression(regParam=1e-4, tol=1e-10, maxIter=200).fit(rows.where("known").select("features", "label"))
    # Plain columns: the model's own transform carries session state that can't always be sent to tasks.
    score = F.lit(float(model.intercept))
    for name, weight in zip(SIGNALS, model.coefficients):
        score = score + F.lit(float(weight)) * F.col(name)
    chance = 1 / (1 + F.exp(-score))
    return described.where("NOT known").select("resultId", "raceId", "driverId", chance.alias("probability"))
