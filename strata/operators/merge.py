"""Upserts into current-state tables.

A current-state (silver) table holds, per key, the row of the latest delivery
that passed its checks.  Applying deliveries one by one, oldest first, is a
sequential fold; because every check looks only at its own delivery (and at
whole parent tables), the fold has a closed form that Spark evaluates in one
pass: per key, take the row of the latest passing delivery.  That is what
:func:`promote_drops` computes, with two aggregates that combine map-side, so
neither the number of deliveries nor a hot key turns into a driver loop or a
single overloaded task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.current import any_null, dealt_out, latest_by
from strata.operators.joins import broadcast_if_small
from strata.operators.quality import Rule, UniqueRule, key_counts, numbering, parts_in_order, rule_counts
from strata.session import table_root

KEY_SUFFIXES = ("Id", "ID", "Key", "Code")


class DropRejected(ValueError):
    """A delivery failed its checks; the message lists every failed rule."""


def infer_merge_keys(columns: Sequence[str], prefix_keys: dict[str, list[str]]) -> list[str] | None:
    """Merge key chosen from column names alone.

    Every column ending in ``Id``, ``ID``, ``Key`` or ``Code`` (case-sensitive),
    in column order.  With none, the lower-cased part before the first ``_`` of
    the first underscored column is looked up in ``prefix_keys``.  None when
    both fail.
    """
    keys = [c for c in columns if c.endswith(KEY_SUFFIXES)]
    if keys:
        return keys
    first = next((c for c in columns if "_" in c), None)
    if first is None:
        return None
    return prefix_keys.get(first.split("_", 1)[0].lower())


def key_conflicts(source: DataFrame, keys: Sequence[str], data_columns: Sequence[str] | None = None) -> DataFrame:
    """Non-NULL keys that hold two different rows in ``source`` (exact repeats are fine)."""
    cols = list(data_columns or source.columns)
    distinct_rows = source.where(~any_null(keys)).select(*dict.fromkeys([*keys, *cols])).distinct()
    return key_counts(distinct_rows, keys).where(F.col("_n") > 1).select(*keys)


def key_differences(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, ``_differ``: whether its rows differ in any of ``columns``.

    Rows are compared by two hashes, 96 bits together, so only numbers are shuffled, a row per key
    and task.  Hashes pass over NULLs, so where a row has NULLs is hashed too.
    """
    cells = [*columns, *(F.col(c).isNull() for c in columns)]
    hashed = rows.select(*keys, F.xxhash64(*cells).alias("_long"), F.hash(*cells).alias("_short"))
    differ = [F.min(h) != F.max(h) for h in ("_long", "_short")]
    return hashed.groupBy(*keys).agg((differ[0] | differ[1]).alias("_differ"))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge one batch: matched rows take every source column, new keys are added,
    target-only rows stay.  NULL keys never match, so such rows are all kept.

    Raises :class:`DropRejected` when the batch holds two different rows for one
    non-NULL key.
    """
    if key_conflicts(source, keys).limit(1).count():
        raise DropRejected(f"source holds two different rows for one key of {list(keys)}")
    source = source.distinct()
    incoming = source.where(~any_null(keys)).select(*keys)
    kept = target.join(incoming, list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


@dataclass
class Promotion:
    """Result of applying deliveries to a current-state table."""

    table: DataFrame  # the current-state rows afterwards
    report: DataFrame  # (drop..., rule, rule_order, violations) for every delivery
    drops: DataFrame  # (drop..., rows, violations, passed) one row per delivery
    applied: DataFrame  # the rows of the deliveries that passed


def apply_drops(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    current: DataFrame | None = None,
    replayed: DataFrame | None = None,
    together: Sequence[str] = (),
    total: int = 0,
) -> DataFrame:
    """Upsert every delivery in ``rows`` oldest first (by ``order``), onto ``current``.

    Per non-NULL key the row of the latest delivery wins (rows in ``current``
    count as older than any delivery); rows with a NULL key part never match
    and are all kept, exact repeats within a delivery once.  Rows of ``current``
    with a NULL key that came from one of the deliveries ``replayed`` are
    dropped, so re-applying a delivery is idempotent.  ``together`` and ``total`` are those of :func:`latest_by`.
    """
    cols = rows.columns
    order = list(order)
    keyed = rows.where(~any_null(keys)).withColumn("_src", F.lit(1))
    nulls = rows.where(any_null(keys)).distinct()
    if current is not None:
        current = current.select(*cols)
        keyed = keyed.unionByName(current.where(~any_null(keys)).withColumn("_src", F.lit(0)))
        old_nulls = current.where(any_null(keys))
        if replayed is not None:
            old_nulls = of_deliveries(old_nulls, replayed, "left_anti")
        nulls = old_nulls.unionByName(nulls)
    seq = [F.col("_src"), *[F.col(c) for c in order]]
    # Within one delivery a key holds only identical rows (others are refused),
    # so the delivery order alone decides and no column tie-break is needed.
    latest = latest_by(keyed, keys, seq, tie_break=False, together=together, total=total).drop("_src")
    return latest.select(*cols).unionByName(nulls)


def promote_drops(
    bronze: DataFrame,
    keys: Sequence[str],
    rules: Sequence[Rule] = (),
    drop_columns: Sequence[str] = ("date_part", "input_file_name"),
    data_columns: Sequence[str] | None = None,
    current: DataFrame | None = None,
    together: Sequence[str] = (),
) -> Promotion:
    """Check each delivery of ``bronze`` and upsert the passing ones, oldest first.

    A delivery is the rows sharing ``drop_columns`` (by default the load date and
    the landing file), ordered by those columns.  It fails when any rule counts
    a violation or when it holds two different rows (over ``data_columns``) for
    one non-NULL key; a failing delivery changes nothing.  Returns the table
    afterwards, the per-rule report and the per-delivery verdicts.

    Two passes over ``bronze``: the first evaluates every rule of every
    delivery and writes the counts as a table in the shared checkpoint folder;
    the second applies the passing deliveries, selected by a join with it.  Deliveries are
    numbered first, so a row takes a number through the shuffles instead of names and dates.
    Where few rows share a key, ``together`` names a part of it to deal them out by.  If the rules ask for
    rows numbered within ``together``, one pass finds the deliveries, the parts that are in order and what single rows
    break; then only those rows are dealt out which are not in order, or which several deliveries hold.
    """
    drop_columns = list(drop_columns)
    data_columns = list(data_columns or bronze.columns)
    parts = None
    if together and (column := numbering(rules, together)):
        parts = stored(parts_in_order(bronze, drop_columns, together, column, rules), "parts")
    rows = F.count(F.lit(1)) if parts is None else F.sum("_rows")
    # A sort hands out growing numbers, so they order the deliveries too.
    deliveries = (bronze if parts is None else parts).groupBy(*drop_columns).agg(rows.alias("_rows")).orderBy(*drop_columns)
    deliveries = stored(deliveries.withColumn("_delivery", F.monotonically_increasing_id()), "numbers")
    total = (deliveries.agg(F.sum("_rows")).first()[0] or 0) if together else 0
    deliveries = deliveries.drop("_rows")
    numbered = of_deliveries(bronze, deliveries, "inner", drop_columns)
    unique = any(isinstance(r, UniqueRule) and set(r.keys) == set(keys) for r in rules)
    if parts is None:
        report = rule_counts(numbered, ["_delivery"], rules, together=together, total=total)
    else:
        parts = of_deliveries(parts, deliveries, "inner", drop_columns)
        report = counts_of_parts(numbered, ["_delivery"], rules, together, parts)
    if not unique:
        # A uniqueness rule on the merge key already refuses such deliveries.  Keys that many rows
        # share are combined before they are shuffled; others are dealt out first.
        columns = [c for c in data_columns if c not in drop_columns]
        shared = set(keys) <= set(together)
        dealt = dealt_out(numbered, together, total) if together and not shared else numbered
        conflicts = (
            key_differences(dealt.where(~any_null(keys)), ["_delivery", *keys], columns)
            .groupBy("_delivery")
            .agg(
                F.lit("key_conflict").alias("rule"),
                F.lit(len(rules) + 1).alias("rule_order"),
                F.count_if("_differ").cast("bigint").alias("violations"),
            )
        )
        report = report.unionByName(conflicts)
    report = stored(report.join(broadcast_if_small(deliveries), "_delivery"), "deliveries")
    broken = F.sum(F.when(F.col("rule") != "rows", F.col("violations")).otherwise(0))
    drops = (
        report.groupBy(*drop_columns)
        .agg(F.sum(F.when(F.col("rule") == "rows", F.col("violations")).otherwise(0)).alias("rows"), broken.alias("violations"))
        .withColumn("passed", F.col("violations") == 0)
    )
    passing = drops.where("passed").select(*drop_columns)
    applied = of_deliveries(bronze, passing)
    if current is None:
        passed = of_deliveries(deliveries, passing)
        rows = of_deliveries(bronze, passed, "inner", drop_columns).drop(*drop_columns)
        settled = None
        if parts is not None and unique:
            # A delivery that passed holds a key once.  What no other holds is current as it is.
            held = of_deliveries(parts, passed.select("_delivery")).groupBy(together[0]).agg(F.count(F.lit(1)).alias("_n"))
            disputed = held.where("_n > 1").select(together[0])
            settled = of_deliveries(applied, disputed, "left_anti")
            rows = of_deliveries(rows, disputed)
        table = apply_drops(rows, keys, ["_delivery"], together=together, total=total)
        table = table.join(broadcast_if_small(passed), "_delivery").select(*bronze.columns)
        table = table if settled is None else settled.unionByName(table)
    else:
        total += current.count() if together else 0
        table = apply_drops(applied, keys, drop_columns, current, passing, together, total)
    return Promotion(table=table, report=report.where(F.col("rule") != "rows").select(*drop_columns, "rule", "rule_order", "violations"), drops=drops, applied=applied)


def counts_of_parts(
    df: DataFrame, group: Sequence[str], rules: Sequence[Rule], together: Sequence[str], parts: DataFrame
) -> DataFrame:
    """:func:`rule_counts` of ``df`` from its ``parts``, for which only rows of parts that are not in order are read again."""
    unruly = parts.where(~F.col("_in_order"))
    total = unruly.agg(F.sum("_rows")).first()[0] or 0
    rows = of_deliveries(df, unruly.select(*group, together[0]))
    return rule_counts(rows, group, rules, together=together, total=total, parts=parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's checkpoint folder and read back."""
    path = f"{table_root(df.sparkSession)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def of_deliveries(
    rows: DataFrame, deliveries: DataFrame, how: str = "left_semi", columns: Sequence[str] | None = None
) -> DataFrame:
    """The rows that belong to one of ``deliveries``, or with ``left_anti`` those that don't.

    ``columns`` name a delivery (by default all of ``deliveries``); an ``inner`` join adds the others to the rows.
    """
    columns = list(columns or deliveries.columns)
    named = deliveries.withColumnsRenamed({c: f"_of_{c}" for c in columns})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in columns])
    return rows.join(broadcast_if_small(named), same, how).drop(*(f"_of_{c}" for c in columns))


def raise_on_failures(promotion: Promotion, drop_columns: Sequence[str] = ("date_part", "input_file_name")) -> None:
    """Raise :class:`DropRejected` naming every failed rule of every failed delivery."""
    failed = (
        promotion.report.where(F.col("violations") > 0)
        .orderBy(*drop_columns, "rule_order")
        .select(*drop_columns, "rule", "violations")
        .collect()
    )
    if failed:
        lines = [
            f"{', '.join(str(r[c]) for c in drop_columns)}: {r['rule']} ({r['violations']} violations)"
            for r in failed
        ]
        raise DropRejected("deliveries refused:\n" + "\n".join(lines))
