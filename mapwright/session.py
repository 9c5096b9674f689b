"""Session settings and shared output folders.

Jobs never pick a machine-local folder on their own: anything they persist
(staged tables, quarantine tables, checkpoints) goes below the shared folder
named by ``spark.checkpoint.dir``, which on a cluster points at shared
storage.  Tests and local runs set that option when building the session.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the jobs in this package: adaptive execution
# (runtime join conversion, partition coalescing, skew-join splitting) and a
# fixed session time zone.  Every job is written to be independent of the time
# zone, but a fixed one keeps printed timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps one entry per key seen; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "mapwright",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured in ``spark.checkpoint.dir``.

    Without the setting, and without a checkpoint folder registered with the
    context, a folder in the session's warehouse serves, which all executors
    share too; a job never picks a folder that only one machine can see.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "mapwright-jobs"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return os.path.join(checkpoint_root(spark), "mapwright", job, uuid.uuid4().hex)


def stage(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where several branches of one job need the same shuffled result:
    they then read the staged columns they need (pruned at the scan) instead
    of each recomputing the shuffle, and the lineage is cut at the stage, so a
    lost executor costs a re-read rather than a recomputation.
    """
    path = os.path.join(job_dir(spark, job), "stage")
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    # The staged files replace the shuffle files, which can go at once.
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.select("*").write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEAN_SHUFFLES)
        else:
            spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
