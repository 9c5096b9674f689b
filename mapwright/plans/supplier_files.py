"""Accept or reject supplier files as a whole: every field must fit its type."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.functions.types import TYPES, type_checks
from mapwright.session import job_dir
from mapwright.sources.csv import csv_records
from mapwright.sources.tables import read_table

# Types of invoice columns; all others are text.
INVOICE_TYPES = {"accounting_date": "date", "quantity": "int", "invoice_line_number": "int", "invoice_id": "bigint",
                 "amount": "double"}


def misfits(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """The fields that do not fit their column's type: ``file_path``, ``line_no``,
    ``column_name`` and ``value``.

    A record with more or fewer fields than its header gives one row without column
    and value.  NULL fields fit.
    """
    value = F.col("value")
    checks = type_checks(value)
    fits = F.lit(True)
    for name, type_ in types.items():
        fits = F.when(F.col("column_name") == name, checks[type_]).otherwise(fits)
    rows = records.where("record_no > 0").withColumnRenamed("record_no", "line_no")
    fields = (rows.select("file_path", "line_no", F.explode("record").alias("column_name", "value"))
              .where(value.isNotNull() & ~fits))
    cut = rows.where("fields != header_fields").select("file_path", "line_no", F.lit(None).cast("string").alias(
        "column_name"), F.lit(None).cast("string").alias("value"))
    return fields.unionByName(cut)


def accept_files(spark: SparkSession, files: DataFrame, out_dir: str, types: dict[str, str] | None = None) -> DataFrame:
    """Load the CSV ``files`` (``file_path``, ``body``) whose fields all fit ``types``.

    Their records go to the table ``<out_dir>/accepted`` with ``file_path``,
    ``line_no`` and every column of any accepted file, NULL where a file lacks it.
    Returns what the senders of the other files have to correct, see
    :func:`misfits`; one bad field rejects its whole file.
    """
    types = INVOICE_TYPES if types is None else types
    staged, report = os.path.join(out_dir, "staged"), os.path.join(out_dir, "misfits")
    records = csv_records(files.select("file_path", "body"), widths=True)
    records.write.parquet(staged)
    records = spark.read.schema(records.schema).parquet(staged)
    misfits(records, types).write.parquet(report)
    found = spark.read.parquet(report)
    accepted = records.join(found.select("file_path").distinct(), "file_path", "left_anti")
    names = accepted.where("record_no = 0").select(F.explode(F.map_keys("record")).alias("name")).distinct()
    columns = [F.col("record")[name].cast(TYPES[types.get(name, "string")]).alias(name)
               for name in sorted(row["name"] for row in names.collect()) if name not in ("file_path", "line_no")]
    (accepted.where("record_no > 0").select("file_path", F.col("record_no").alias("line_no"), *columns)
     .write.parquet(os.path.join(out_dir, "accepted")))
    return found


def accept_supplier_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the supplier files that fit the invoice types and list the faults of all others."""
    return accept_files(spark, read_table(spark, base_dir, "landed_csv"), out_dir or job_dir(spark, "accept_supplier_csv"))
