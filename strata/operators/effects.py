"""Two-way effects: how much of a value each of two crossed factors accounts for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


# The relative error below which sums of doubles don't get.
ROUNDING = 1e-13


def _rest(cells: DataFrame, first: Sequence[str], second: Sequence[str]) -> DataFrame:
    """Per ``second`` factor what is left of ``v`` once every ``first`` factor has taken its share."""
    shares = cells.groupBy(*first).agg((F.sum("v") / (F.sum("n") + 1)).alias("share"))
    left = F.sum(F.col("v") - F.col("n") * F.col("share"))
    return cells.join(shares, list(first)).groupBy(*second).agg(left.alias("rest"), F.sum("n").alias("n"))


def two_way_effects(
    rows: DataFrame,
    value: str,
    first: Sequence[str],
    second: Sequence[str],
    tolerance: float = 1e-8,
    max_steps: int = 500,
) -> tuple[DataFrame, DataFrame]:
    """Effects of the factors ``first`` and ``second`` on ``value``: keys, ``n`` rows and ``effect`` of each.

    A value is modelled as a mean plus one effect of each factor.  The effects minimise the squared
    errors plus the squared effects, so a factor seen on few rows stays near zero.  Both
    factors' keys and ``value`` must not be NULL.  An empty input gives two empty results.

    The rows are first summed per pair of keys.  Given the second factor's effects, the first
    factor's follow directly, which leaves a linear system in the second ones.  Conjugate gradients
    solve it until no effect is off by more than about ``tolerance``: each step is one pass over the pairs, and only sums reach the driver.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    first, second = list(first), list(second)
    sums = rows.groupBy(*first, *second).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("double")).alias("total"))
    sums = sums.checkpoint()
    whole = sums.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    count = whole["n"] or 1
    cells = sums.select(*first, *second, "n", (F.col("total") - F.col("n") * ((whole["total"] or 0.0) / count)).alias("off"))

    # Per key of the second factor: its effect, the error of its equation and the next direction.
    # The mean has one equation too, whose numbers are kept here.
    weight = F.col("n") + 1
    state = _rest(cells.withColumn("v", F.col("off")), first, second).select(
        *second, "n", F.lit(0.0).alias("effect"), F.col("rest").alias("error"), (F.col("rest") / weight).alias("way")
    )
    state = state.checkpoint()
    start = state.agg(F.sum("error"), F.sum(F.col("error") ** 2 / weight), F.max(weight)).first()
    mean, mean_error = 0.0, start[0] or 0.0
    mean_way = mean_error / count
    size = (start[1] or 0.0) + mean_error**2 / count
    # An equation's error is weighed down by its rows, so many rows ask for a smaller one.  Doubles settle no further.
    enough = max(tolerance**2 / (start[2] or 1), ROUNDING**2 * size)
    for _ in range(max_steps):
        if size <= enough:
            break
        moved = cells.join(state.select(*second, "way"), second).withColumn("v", F.col("n") * (F.col("way") + mean_way))
        change = _rest(moved, first, second).select(*second, "rest")
        state = state.join(change, second).withColumn("change", F.col("rest") + F.col("way")).drop("rest").checkpoint()
        products = {"way": F.col("way") * F.col("change"), "error": F.col("error") * F.col("change") / weight}
        products |= {"change": F.col("change") ** 2 / weight, "mean": F.col("change") - F.col("way")}
        products |= {"size": F.col("error") ** 2 / weight}
        got = state.agg(*(F.sum(product).alias(name) for name, product in products.items())).first()
        step = size / (got["way"] + mean_way * got["mean"])
        mean += step * mean_way
        mean_error -= step * got["mean"]
        left = max(got["size"] - 2 * step * got["error"] + step**2 * got["change"], 0.0) + mean_error**2 / count
        keep, size = left / size, left
        mean_way = mean_error / count + keep * mean_way
        error = F.col("error") - step * F.col("change")
        state = state.select(
            *second,
            "n",
            (F.col("effect") + step * F.col("way")).alias("effect"),
            error.alias("error"),
            (error / weight + keep * F.col("way")).alias("way"),
        )
    else:
        raise ArithmeticError(f"the effects did not settle within {max_steps} steps")
    seconds = state.select(*second, "n", "effect").checkpoint()
    unexplained = F.col("off") - F.col("n") * (F.col("effect") + mean)
    firsts = cells.join(seconds.drop("n"), second).groupBy(*first).agg(
        F.sum("n").alias("n"), (F.sum(unexplained) / (F.sum("n") + 1)).alias("effect")
    )
    return firsts, seconds
