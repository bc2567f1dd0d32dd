"""Database snapshots over JDBC, read in parallel key ranges when asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A full snapshot of ``table``.

    Given ``column`` and its bounds, the read is split into ``num_partitions``
    ranges of that column fetched by parallel tasks; rows whose column is NULL
    are read by the first range, so none is lost.  Credentials travel in
    ``properties`` (for example ``user`` and ``password``).
    """
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.jdbc(
                url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props
            ).first()
        )
        lower_bound, upper_bound = bounds["lo"] or 0, bounds["hi"] or 0
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(lower_bound),
        upperBound=int(upper_bound) + 1,
        numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
        properties=props,
    )
