"""Incremental, restartable loading of landed invoice files.

A run loads every ERP file not yet in the progress log with one scan of the
lines: the lines of the pending files are de-duplicated and written to a folder
of their own run; then the files are appended to the progress log with that run.
Readers only see lines of a file from the run that logged it, so a run stopped
anywhere leaves nothing half-visible, nothing is ever overwritten or deleted,
and no line is ever visible twice.

Files are ranked by arrival (``received_at``, then path) when the table is read,
so a file that is listed late still takes its place among the others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapwright.session import job_dir
from mapwright.sources.store import read_if_exists
from mapwright.sources.tables import INVOICE_COLUMNS, invoice_lines, landed_files

LOG_SCHEMA = "file_path string, received_at timestamp_ntz, run string"
LINE_SCHEMA = ("file_name string, line_no int, loaded_at timestamp_ntz, accounting_date string, "
               "quantity string, invoice_id string, invoice_line_number string, "
               "erp_commodity_id string, amount string, city string, ship_mode string, run string")


def _log_path(target: str) -> str:
    return os.path.join(target, "progress")


def _data_path(target: str) -> str:
    return os.path.join(target, "lines")


def read_progress(spark: SparkSession, target: str) -> DataFrame:
    """Files already loaded (``file_path``, ``received_at``, ``run``)."""
    log = read_if_exists(spark, _log_path(target), LOG_SCHEMA)
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def rank_files(files: DataFrame) -> DataFrame:
    """Add ``batch_order``: the 1-based rank by (received_at, file_path).

    Files are ranked within their hour of arrival, after all files of the hours
    before, so no task sorts the whole list.
    """
    files = files.withColumn("__hour", F.date_trunc("hour", "received_at"))
    before = Window.orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = files.groupBy("__hour").count().select(
        F.col("__hour").alias("__of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("__hour").orderBy("received_at", "file_path"))
    return (files.withColumn("__within", within).join(hours, F.col("__hour").eqNullSafe(F.col("__of")))
            .withColumn("batch_order", F.col("__before") + F.col("__within"))
            .drop("__hour", "__of", "__before", "__within"))


def run_ingest(spark: SparkSession, landed: DataFrame, lines: DataFrame, target: str,
               max_files: int | None = None) -> int:
    """Load pending files (at most ``max_files`` of them, earliest first).

    Returns the number of files logged by this run.
    """
    pending = (landed.where("feed = 'erp'").groupBy("file_path").agg(F.min("received_at").alias("received_at"))
               .join(read_progress(spark, target), "file_path", "left_anti"))
    if max_files is not None:
        pending = pending.orderBy("received_at", "file_path").limit(max_files)
    pending = pending.cache()
    n = pending.count()
    if n:
        run = uuid.uuid4().hex
        picked = lines.join(pending, lines["file_name"] == pending["file_path"], "left_semi")
        # Sorting within each task keeps the Parquet statistics of file_name
        # tight for readers, without a folder per landed file.
        picked.select(*INVOICE_COLUMNS).distinct().sortWithinPartitions("file_name").write.parquet(
            os.path.join(_data_path(target), f"run={run}"))
        pending.withColumn("run", F.lit(run)).write.mode("append").parquet(_log_path(target))
    pending.unpersist()
    return n


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The curated table: the lines of logged files, with their file's rank."""
    files = rank_files(read_progress(spark, target)).withColumnRenamed("file_path", "file_name")
    data = read_if_exists(spark, _data_path(target), LINE_SCHEMA)
    data = spark.createDataFrame([], LINE_SCHEMA) if data is None else data
    # There is one row per file, so all tasks can hold them and no line is shuffled.
    return data.join(F.broadcast(files), ["file_name", "run"]).select(*INVOICE_COLUMNS, "batch_order")


def incremental_file_ingest(spark: SparkSession, base_dir: str, target: str | None = None
                            ) -> DataFrame:
    """Load landed invoice files in arrival order, skipping files already loaded."""
    target = target or job_dir(spark, "incremental_file_ingest")
    run_ingest(spark, landed_files(spark, base_dir), invoice_lines(spark, base_dir), target)
    return read_ingested(spark, target)


INCREMENTAL_FILE_INGEST_SQL = """
WITH r AS (SELECT file_path, row_number() OVER (ORDER BY received_at, file_path COLLATE "C") AS batch_order
           FROM landed_files WHERE feed = 'erp')
SELECT DISTINCT l.*, r.batch_order FROM invoice_lines l JOIN r ON l.file_name = r.file_path
"""
