"""Data-quality rules evaluated per group (typically per landing drop).

A rule never repairs a row; it counts violations.  All row-level rules of a
table are fused into a single aggregate, so one scan answers every range,
agreement and foreign-key check; key and sequence rules share one
pre-aggregated count of key values.  Results come back in long form
``(group..., rule, rule_order, violations)`` with zero counts included.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.current import dealt_out
from strata.operators.joins import MAX_BROADCAST_ROWS, flag_missing


# ----------------------------------------------------------------------------
# Row predicates (True when a row violates; NULL operands never violate)
# ----------------------------------------------------------------------------


def outside(c: str | Column, low: float, high: float) -> Column:
    """``c`` lies outside ``[low, high]``; NULL never violates."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce((col < low) | (col > high), F.lit(False))


def coordinates_invalid(lat: str = "lat", lng: str = "lng") -> Column:
    """Latitude outside +-90 or longitude outside +-180; a row counts once."""
    return outside(lat, -90, 90) | outside(lng, -180, 180)


def lap_duration_invalid(column: str = "milliseconds", max_ms: int = 300_000) -> Column:
    """Lap time zero, negative or above ``max_ms``."""
    col = F.col(column)
    return F.coalesce((col <= 0) | (col > max_ms), F.lit(False))


def position_invalid(column: str = "position", cars: int = 20) -> Column:
    """Running position below 1 or above the number of cars."""
    return outside(column, 1, cars)


def points_invalid(column: str = "points", max_points: float = 26) -> Column:
    """Points negative or above the most one race can award."""
    return outside(column, 0, max_points)


def grid_invalid(column: str = "grid") -> Column:
    """A negative grid slot (zero, a pit-lane start, is valid)."""
    return F.coalesce(F.col(column) < 0, F.lit(False))


def columns_disagree(a: str, b: str) -> Column:
    """Both present and unequal (a NULL in either never violates)."""
    return F.coalesce(F.col(a) != F.col(b), F.lit(False))


def null_cells(columns: Sequence[str]) -> Column:
    """Number of NULL cells among ``columns`` in a row (the token ``\\N`` is not NULL)."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


# ----------------------------------------------------------------------------
# Rules
# ----------------------------------------------------------------------------


@dataclass(frozen=True)
class RowRule:
    """Counts, per row, ``violations`` (an int column, or a boolean predicate)."""

    name: str
    violations: Column


@dataclass(frozen=True)
class UniqueRule:
    """Counts key values held by two or more rows; NULL key values group together."""

    name: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class SequenceRule:
    """Counts rows whose ``column`` differs from its 1-based place in its partition.

    Rows are ordered by ``column`` with NULL first; NULL values are never
    flagged themselves, and tied values are interchangeable.
    """

    name: str
    partition: tuple[str, ...]
    column: str


@dataclass(frozen=True)
class ParentRule:
    """Counts rows whose ``column`` is NULL or has no row in ``parent``."""

    name: str
    column: str
    parent: DataFrame
    parent_column: str


Rule = RowRule | UniqueRule | SequenceRule | ParentRule


# ----------------------------------------------------------------------------
# Uniqueness and sequence
# ----------------------------------------------------------------------------


def key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct value of ``columns`` (map-side combined before the shuffle)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Key values (within each group) held by two or more rows, with their row count."""
    return (
        key_counts(df, [*group, *keys])
        .where(F.col("_n") > 1)
        .withColumnRenamed("_n", "row_count")
    )


def _sequence_groups(df: DataFrame, partition: Sequence[str], column: str) -> DataFrame:
    """Distinct values of ``column`` per partition with their count and first place.

    The window runs over distinct values only (bounded by the length of a
    sequence), never over raw rows, so a partition holding a large share of
    the rows cannot overload one task.
    """
    counts = key_counts(df, [*partition, column])
    w = (
        Window.partitionBy(*partition)
        .orderBy(F.col(column).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1)


# Places of one repeated value are expanded in chunks of this many rows, so a
# value repeated millions of times is expanded by many tasks, not one.
PLACE_CHUNK = 100_000


def sequence_violation_rows(df: DataFrame, partition: Sequence[str], column: str) -> DataFrame:
    """One row per violating row: the partition, ``column`` and ``expected_<column>``.

    Rows sharing a value are interchangeable, so each distinct value carries
    its row count and first place; its places are re-created by expanding
    bounded chunks, spread over tasks before the expansion.
    """
    groups = _sequence_groups(df, partition, column).where(F.col(column).isNotNull())
    last = F.col("_start") + F.col("_n") - 1
    chunks = groups.select(
        *partition,
        column,
        "_start",
        last.alias("_last"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / PLACE_CHUNK).cast("long"))).alias("_chunk"),
    )
    chunks = chunks.repartition(*partition, column, "_chunk")
    lo = F.col("_start") + F.col("_chunk") * PLACE_CHUNK
    hi = F.least(lo + PLACE_CHUNK - 1, F.col("_last"))
    places = chunks.select(*partition, column, F.explode(F.sequence(lo, hi)).alias("_place"))
    return places.where(F.col("_place") != F.col(column)).select(
        *partition, column, F.col("_place").cast("int").alias(f"expected_{column}")
    )


def _sequence_counts(df: DataFrame, group: Sequence[str], rule: SequenceRule) -> DataFrame:
    col = F.col(rule.column)
    groups = _sequence_groups(df, [*group, *rule.partition], rule.column)
    hit = (col >= F.col("_start")) & (col < F.col("_start") + F.col("_n"))
    bad = F.when(col.isNull(), 0).otherwise(F.col("_n") - F.when(hit, 1).otherwise(0))
    return groups.groupBy(*group).agg(F.sum(bad).cast("bigint").alias("violations"))


def _unique_counts(df: DataFrame, group: Sequence[str], rule: UniqueRule) -> DataFrame:
    return (
        key_counts(df, [*group, *rule.keys])
        .groupBy(*group)
        .agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("violations"))
    )


def breaks_key_rule(group: Sequence[str], rule: UniqueRule | SequenceRule) -> Column:
    """Whether a row breaks ``rule`` within its group; of the rows that share a key only one does.

    All such rules can use one sort of rows that lie together, so no row is held in a hash table.
    """
    if isinstance(rule, UniqueRule):
        so_far = Window.partitionBy(*group, *rule.keys).rowsBetween(Window.unboundedPreceding, 0)
        return F.count(F.lit(1)).over(so_far) == 2
    in_order = Window.partitionBy(*group, *rule.partition).orderBy(F.col(rule.column).asc_nulls_first())
    return F.row_number().over(in_order) != F.col(rule.column)


# Places that :func:`parts_in_order` marks as bits, in two numbers of 64 bits.
MARKED_PLACES = 128


def numbering(rules: Sequence[Rule], together: Sequence[str]) -> str | None:
    """The column that must number the rows of each value of ``together``, if every key rule then holds.

    That is so if a sequence rule asks for it and the other key rules ask for no more.
    """
    column = next((r.column for r in rules if isinstance(r, SequenceRule) and set(r.partition) == set(together)), None)
    for rule in rules:
        if isinstance(rule, SequenceRule) and (set(rule.partition), rule.column) != (set(together), column):
            return None
        if isinstance(rule, UniqueRule) and not {*together, column} <= set(rule.keys):
            return None
    return column


def parts_in_order(
    df: DataFrame, group: Sequence[str], together: Sequence[str], column: str, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Per group and value of the first of ``together``: ``_in_order``, and the sums of :func:`row_sums` for ``rules``.

    The former says that ``column`` numbers the rows of each value of ``together`` 1, 2, 3 and so on.  Each place
    is marked by a bit: if as many are marked as there are rows, and the last place is that number, none is missing
    or taken twice.  So a few numbers are shuffled instead of every row.  Longer sequences count as not in order.
    """
    place = F.col(column)
    marks = []
    for first in range(1, MARKED_PLACES, 64):
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place - first).cast("int"))
        marks.append(F.bit_or(F.when(place.between(first, first + 63), bit).otherwise(F.lit(0).cast("long"))).alias(f"_m{first}"))
    df, sums = row_sums(df, rules)
    counts = df.groupBy(*group, *together).agg(F.max(place).alias("_last"), *marks, *sums.values())
    marked = sum((F.bit_count(f"_m{first}") for first in range(1, MARKED_PLACES, 64)), F.lit(0))
    in_order = F.coalesce((marked == F.col("_rows")) & (F.col("_last") == F.col("_rows")), F.lit(False))
    return counts.groupBy(*group, together[0]).agg(F.bool_and(in_order).alias("_in_order"), *(F.sum(c).alias(c) for c in sums))


# ----------------------------------------------------------------------------
# Evaluation
# ----------------------------------------------------------------------------


def row_sums(
    df: DataFrame, rules: Sequence[Rule], max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` with what its parent rules need, and sums by their names.

    ``_rows`` counts rows.  ``_c1``, ``_c2`` and so on sum the violations of the rule in that place, if it looks at single rows.
    """
    sums = {"_rows": F.count(F.lit(1)).alias("_rows")}
    for i, rule in enumerate(rules, start=1):
        if isinstance(rule, ParentRule):
            flag = f"_missing_{i}"
            df = flag_missing(df, rule.column, rule.parent, rule.parent_column, flag, max_broadcast_rows)
            violations = F.col(flag)
        elif isinstance(rule, RowRule):
            violations = rule.violations
        else:
            continue
        sums[f"_c{i}"] = F.sum(F.coalesce(_as_count(violations), F.lit(0))).cast("bigint").alias(f"_c{i}")
    return df, sums


def rule_counts(
    df: DataFrame,
    group: Sequence[str],
    rules: Sequence[Rule],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    together: Sequence[str] = (),
    total: int = 0,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Violation counts of every rule for every group of ``df``, zeros included.

    Returns ``(group..., rule, rule_order, violations)``, plus a ``rows`` rule
    (order 0) holding each group's row count so that groups without a single
    violation still appear.

    Uniqueness and sequence rules count key values before they shuffle them.  Where few rows share a
    key, ``together`` names columns of all those rules by which the rows are dealt out and sorted once for all of them.
    ``total`` is the number of rows, for :func:`dealt_out`.  With ``parts``, which :func:`parts_in_order` found for
    these rules, ``df`` need only hold the rows of parts that are not in order: no others break a rule on keys, and
    all else is known.
    """
    group = list(group)
    by_row = [i for i, rule in enumerate(rules, start=1) if isinstance(rule, (RowRule, ParentRule))]
    by_key = [(i, rule) for i, rule in enumerate(rules, start=1) if i not in by_row]
    if parts is None:
        flagged, sums = row_sums(df, rules, max_broadcast_rows)
        row_agg = flagged.groupBy(*group).agg(*sums.values())
    else:
        row_agg = parts.groupBy(*group).agg(*(F.sum(c).alias(c) for c in ("_rows", *(f"_c{i}" for i in by_row))))
    found = {0: F.col("_rows"), **{i: F.col(f"_c{i}") for i in by_row}}
    if parts is not None:
        found |= {i: F.lit(0).cast("bigint") for i, _ in by_key}

    def lines(counts: DataFrame, found: dict[int, Column]) -> DataFrame:
        # Rows made of one aggregate: a union of its columns would read the table once for each.
        names = ["rows", *(rule.name for rule in rules)]
        made = [F.struct(F.lit(names[i]).alias("rule"), F.lit(i).alias("rule_order"), n.alias("violations")) for i, n in found.items()]
        return counts.select(*group, F.inline(F.array(*made)))

    counted = [lines(row_agg, found)]
    if together and by_key:
        rows = dealt_out(df, together, total)
        broken = rows.select(*group, *(breaks_key_rule(group, rule).alias(f"_c{i}") for i, rule in by_key))
        broken = broken.groupBy(*group).agg(*(F.count_if(f"_c{i}").alias(f"_c{i}") for i, _ in by_key))
        counted.append(lines(broken, {i: F.col(f"_c{i}") for i, _ in by_key}))
    else:
        for i, rule in by_key:
            counts = (_unique_counts if isinstance(rule, UniqueRule) else _sequence_counts)(df, group, rule)
            counted.append(lines(counts, {i: F.col("violations")}))
    out = reduce(DataFrame.unionByName, counted)
    return out if parts is None else out.groupBy(*group, "rule", "rule_order").agg(F.sum("violations").alias("violations"))


def _as_count(v: Column) -> Column:
    """Booleans count 1 when true; numeric per-row counts pass through."""
    return v.cast("int")
