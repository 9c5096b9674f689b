"""The landing tables and how to read them.

``base_dir`` is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Readers return lazy DataFrames, so column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INVOICE_COLUMNS = [
    "file_name", "line_no", "loaded_at", "accounting_date", "quantity",
    "invoice_id", "invoice_line_number", "erp_commodity_id", "amount", "city",
    "ship_mode",
]
# The business fields of an invoice line: everything the sender wrote.
INVOICE_CONTENT_COLUMNS = INVOICE_COLUMNS[3:]
SHIPMENT_COLUMNS = [
    "shipment_id", "source_file", "carrier", "origin", "destination",
    "shipped_at", "received_at",
]
RATE_COLUMNS = [
    "rate_id", "rate_carrier", "rate_origin", "rate_destination",
    "rate_effective_date", "rate_expiry_date", "ocean_l1q_ou",
]
LANDED_FILE_COLUMNS = ["file_path", "feed", "received_at", "byte_size", "declared_rows"]
LINE_KEY = ["file_name", "line_no"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landing table as a lazy DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoice_lines")


def landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_files")


def shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shipments")


def freight_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "freight_rates")


def rule_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rule_mappings")


def file_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_routes")
