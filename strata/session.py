"""Session helpers: a tuned SparkSession and shared scratch folders.

Every intermediate folder this library writes (staged tables, stream checkpoints,
landing copies) lives under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting, so that a lost executor or a restarted driver
can still reach it.  Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the pipelines rely on: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, Arrow for pandas batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None,
    app_name: str = "strata",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the library's defaults applied.

    ``master`` is only set when given, so a cluster submission keeps its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when unset."""
    root = _configured_root(spark)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the configured checkpoint folder, or ``default`` only when none is set."""
    root = _configured_root(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(default)
        root = _configured_root(spark)
    return root


def table_root(spark: SparkSession, given: str | None = None) -> str:
    """The folder for a run's tables: ``given``, or a fresh one under the checkpoint folder.

    A session that names no checkpoint folder uses one in its warehouse.
    """
    if given:
        return given.rstrip("/")
    ensure_checkpoint_dir(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return scratch_dir(spark, "warehouse")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
