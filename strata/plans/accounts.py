"""What became of every delivered row: kept, repeated, refused or replaced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small, flag_missing
from strata.operators.merge import apply_drops, stored
from strata.operators.quality import ParentRule
from strata.plans.contracts import CONTRACTS
from strata.plans.landed import bronze_from_landed, read_landed, with_file_lineage
from strata.plans.silver import DROP_COLUMNS, TOGETHER, parent_tables, result_rules, silver_table
from strata.session import table_root
from strata.sinks.tables import overwrite_table

CHECKED_OR_PLAIN = ("circuits", "drivers", "race", "constructor", "results", "laptimes", "pitstop")


def split_results(results: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Results rows that silver takes, and faulty ones with the rules that each breaks (``broken_rules``).

    Every row is judged alone.  ``repeated_key`` marks different rows of one delivery with the same resultId.
    Sound rows upsert on resultId, oldest delivery first.
    """
    columns = [*CONTRACTS["results"].columns, *DROP_COLUMNS]
    rows = results.select(*columns).distinct()
    broken = []
    for rule in result_rules(**parents):
        if isinstance(rule, ParentRule):
            rows = flag_missing(rows, rule.column, rule.parent, rule.parent_column, rule.name)
            broken.append(F.when(F.col(rule.name), rule.name))
        else:
            broken.append(F.when(rule.violations, rule.name))
    # The rows are distinct, so two of one key differ.
    keyed = rows.where("resultId IS NOT NULL").groupBy("resultId", *DROP_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("resultId", *DROP_COLUMNS)]
    repeated = keyed.select(*(F.col(c).alias(f"_{c}") for c in ("resultId", *DROP_COLUMNS)), F.lit(True).alias("repeated_key"))
    rows = rows.join(broadcast_if_small(repeated), same, "left")
    broken.append(F.when(F.col("repeated_key"), "repeated_key"))
    judged = stored(rows.select(F.array_sort(F.array_compact(F.array(*broken))).alias("broken_rules"), *columns), "judged")
    sound = apply_drops(judged.where(F.size("broken_rules") == 0).select(*columns), CONTRACTS["results"].key, DROP_COLUMNS)
    return sound, judged.where(F.size("broken_rules") > 0)


def silver_results_quarantine(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every results row that silver holds or that quarantine keeps, the latter with the rules it breaks.

    Both tables are written in full, ``silver/results`` and ``quarantine/results``, so a rerun leaves them as they are.
    A faulty row stays in quarantine even if a later delivery corrects it.
    """
    base = table_root(spark, warehouse)
    bronze = bronze_from_landed(read_landed(spark, root, "results"), "results")
    sound, faulty = split_results(bronze, parent_tables(spark, root))
    overwrite_table(sound, f"{base}/silver/results")
    overwrite_table(faulty, f"{base}/quarantine/results")
    kept = spark.read.parquet(f"{base}/silver/results").withColumn("broken_rules", F.array().cast("array<string>"))
    refused = spark.read.parquet(f"{base}/quarantine/results")
    columns = ["broken_rules", *CONTRACTS["results"].columns, "input_file_name", "date_part"]
    return kept.select(F.lit(False).alias("quarantined"), *columns).unionByName(
        refused.select(F.lit(True).alias("quarantined"), *columns)
    )


def _account(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Per landing file of ``table`` what became of its rows."""
    raw = read_landed(spark, root, table)
    contract = CONTRACTS[table].columns
    # Rows take their file's number through the shuffle, not its name.
    names = stored(raw.select("src_file").distinct().withColumn("file", F.monotonically_increasing_id()), "files")
    names = broadcast_if_small(names)
    rows = raw.join(names, "src_file").select("file", *contract)
    if table in TOGETHER:
        rows = rows.repartition(*TOGETHER[table])
    rows = rows.groupBy("file", *contract).agg(F.count(F.lit(1)).alias("n"))
    files = rows.groupBy("file").agg(F.sum("n").alias("delivered"), F.count(F.lit(1)).alias("distinct"))
    files = files.join(names, "file").drop("file")
    files = with_file_lineage(files, folder_label=table == "constructor").withColumnsRenamed(
        {"_label": "input_file_name", "_date": "date_part"}
    )
    promotion = silver_table(spark, root, table)
    kept = promotion.table.groupBy(*DROP_COLUMNS).agg(F.count(F.lit(1)).alias("kept"))
    passed = promotion.drops.select(*DROP_COLUMNS, "passed")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    refused = F.when(F.col("passed"), 0).otherwise(F.col("distinct"))
    return files.join(passed, list(DROP_COLUMNS)).join(kept, list(DROP_COLUMNS), "left").select(
        F.lit(table).alias("table_name"),
        "src_file",
        "delivered",
        (F.col("delivered") - F.col("distinct")).alias("repeated"),
        count(refused).alias("refused"),
        count(F.when(F.col("passed"), F.col("distinct") - count(F.col("kept")))).alias("replaced"),
        count(F.col("kept")).alias("in_silver"),
    )


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery of seven tables: rows delivered, repeated, refused, replaced later and still in silver.

    The last four add up to the first.
    """
    return reduce(DataFrame.unionByName, [_account(spark, root, table) for table in CHECKED_OR_PLAIN])
