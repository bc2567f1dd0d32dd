"""Two-way effects against a dense solution."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from strata.operators.effects import two_way_effects


def test_effects_equal_the_dense_solution(spark):
    rng = random.Random(5)
    # One "a" holds a third of the rows, and some keys occur once.
    rows = [(0 if rng.random() < 0.33 else rng.randrange(30), rng.randrange(12), rng.randrange(1, 21)) for _ in range(400)]
    rows += [(40, 20, 3), (41, 20, 19)]
    design = np.zeros((len(rows), 1 + 42 + 21))
    for k, (a, b, _) in enumerate(rows):
        design[k, [0, 1 + a, 43 + b]] = 1
    penalty = np.eye(design.shape[1])
    penalty[0, 0] = 0
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([y for *_, y in rows]))
    firsts, seconds = two_way_effects(spark.createDataFrame(rows, "a long, b long, y int"), "y", ["a"], ["b"])
    firsts, seconds = firsts.collect(), seconds.collect()
    assert {r["a"] for r in firsts} == {a for a, *_ in rows} and sum(r["n"] for r in seconds) == len(rows)
    assert max(abs(r["effect"] - solution[1 + r["a"]]) for r in firsts) < 1e-7
    assert max(abs(r["effect"] - solution[43 + r["b"]]) for r in seconds) < 1e-7


def test_keys_of_many_rows_are_as_exact(spark):
    # Eight drivers who never change cars, with 4,000 to 32,000 rows each.
    sizes = [4000 * k for k in range(1, 9)]
    rows = spark.createDataFrame([(k, n) for k, n in enumerate(sizes)], "k long, n int").selectExpr("k", "explode(sequence(1, n)) AS i")
    rows = rows.selectExpr("k AS a", "k AS b", "1 + (i * (k + 3)) % (5 + 2 * k) AS y")
    means = {r["k"]: r["y"] for r in rows.groupBy(F.col("a").alias("k")).agg(F.avg("y").alias("y")).collect()}
    design = np.zeros((8, 17))
    design[:, 0] = 1
    design[range(8), range(1, 9)] = design[range(8), range(9, 17)] = 1
    weights = np.diag(sizes).astype(float)
    penalty = np.diag([0.0] + [1.0] * 16)
    solution = np.linalg.solve(design.T @ weights @ design + penalty, design.T @ weights @ np.array([means[k] for k in range(8)]))
    firsts, seconds = two_way_effects(rows, "y", ["a"], ["b"], tolerance=1e-6)
    found = [{r[key]: r["effect"] for r in df.collect()} for key, df in (("a", firsts), ("b", seconds))]
    assert max(abs(found[i][k] - solution[1 + 8 * i + k]) for i in range(2) for k in range(8)) < 2e-6


def test_no_rows(spark):
    firsts, seconds = two_way_effects(spark.createDataFrame([], "a long, b long, y int"), "y", ["a"], ["b"])
    assert firsts.count() == seconds.count() == 0
