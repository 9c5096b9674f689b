"""Load landed CSV files into typed tables, one per kind of file."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.functions.types import TYPES, fitting_types, narrowest_type
from mapwright.operators.routing import file_stem
from mapwright.session import job_dir, stage
from mapwright.sources.csv import csv_records
from mapwright.sources.tables import read_table

# Kinds whose tables are written at the same time.
WRITERS = 8


def folder_name(kind: str) -> str:
    """A folder name for a kind of file, percent-encoded so that no two kinds share one.

    Spark skips folders that begin with a dot or an underscore, so these are
    encoded there too.
    """
    name = quote(kind, safe=" ")
    return f"%{ord(name[0]):02X}{name[1:]}" if name[:1] in (".", "_") else name


def column_types(records: DataFrame) -> DataFrame:
    """Per file and column, its type and that of the column in all files of its kind.

    ``records`` has ``file_path``, ``kind``, ``record_no`` and ``record``.  Every value
    says which types it fits; what fits all of them is a bitwise AND, so files and
    kinds of any size combine map-side.  The values are read once: what is found per
    file is staged, and the kinds are summed up from that.
    """
    is_record = F.col("record_no") > 0
    value = F.when(is_record, F.col("value"))
    cells = records.select("file_path", "kind", "record_no", F.explode("record").alias("column_name", "value"))
    per_file = stage(records.sparkSession, cells.groupBy("file_path", "kind", "column_name").agg(
        F.count_if(is_record).alias("records"), F.count_if(is_record & F.col("value").isNull()).alias("empty"),
        F.bit_and(F.when(value.isNotNull(), fitting_types(value))).alias("bits")), "column-types")
    per_kind = per_file.groupBy("kind", "column_name").agg(narrowest_type(F.bit_and("bits")).alias("kind_type"))
    column_type = narrowest_type(F.col("bits"))
    return per_file.join(per_kind, ["kind", "column_name"]).select(
        "file_path", "column_name", "kind", "records", "empty", column_type.alias("column_type"), "kind_type",
        F.coalesce(column_type != F.col("kind_type"), F.lit(False)).alias("deviates"))


def load_landed_files(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Write the records of CSV ``files`` (``file_path``, ``body``) as typed tables.

    Files of one kind, the stem of their name, share the table
    ``<out_dir>/tables/<kind>``: the path of the file in ``file_path`` and each column
    of the kind in the type that fits all its values.  Returns the types found, with
    the files that deviate from their kind.
    """
    staged, report = os.path.join(out_dir, "staged"), os.path.join(out_dir, "report")
    records = csv_records(files.select("file_path", file_stem("file_path").alias("kind"), "body"))
    records.write.partitionBy("kind").parquet(staged)
    records = spark.read.schema(records.schema).parquet(staged)
    column_types(records).write.parquet(report)
    types = spark.read.parquet(report)
    tables: dict[str, dict[str, str]] = {}
    for row in types.select("kind", "column_name", "kind_type").distinct().orderBy("column_name").collect():
        tables.setdefault(row["kind"], {})[row["column_name"]] = TYPES[row["kind_type"] or "string"]

    def write(kind: str) -> None:
        columns = [F.col("record")[name].cast(type_).alias(name) for name, type_ in tables[kind].items()
                   if name != "file_path"]
        (records.where((F.col("kind") == kind) & (F.col("record_no") > 0)).select("file_path", *columns)
         .write.parquet(os.path.join(out_dir, "tables", folder_name(kind))))

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, tables))
    return types


def load_typed_landed_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the landed CSV files into typed tables and report each column's type."""
    return load_landed_files(spark, read_table(spark, base_dir, "landed_csv").select("file_path", "body"),
                             out_dir or job_dir(spark, "load_typed_landed_csv"))
