"""Totals that grow file by file without reading earlier files again.

Every landed file leaves partial results behind: per ship mode its lines, their
quantity, and the commodity codes in it as bitmaps.  Bitmaps can be merged, so the
distinct codes of all files are counted exactly from them.  Codes get numbers that
never change; those are the bits.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapwright.functions.numbers import cast_int
from mapwright.operators.lines import distinct_lines
from mapwright.plans.sql_fragments import qty
from mapwright.session import job_dir, stage
from mapwright.sources import store
from mapwright.sources.tables import invoice_lines, landed_files

PARTIAL_SCHEMA = "file_name string, ship_mode string, lines long, quantity long, bucket long, codes binary"
CODE_SCHEMA = "code string, number long"
# New codes are numbered in this many groups side by side.
GROUPS = 64


def _number_codes(new: DataFrame, known: DataFrame) -> DataFrame:
    """Numbers for the codes of ``new`` that ``known`` lacks, nearly without gaps."""
    last = known.agg(F.max("number")).first()[0] or 0
    group = F.pmod(F.xxhash64("code"), F.lit(GROUPS))
    place = F.row_number().over(Window.partitionBy("group").orderBy("code"))
    return (new.join(known, "code", "left_anti").withColumn("group", group)
            .select("code", (F.lit(last) + (place - 1) * GROUPS + F.col("group") + 1).cast("long").alias("number")))


def add_files(lines: DataFrame, files: DataFrame, root: str) -> int:
    """Add the ``files`` (column ``file_name``) that are not yet part of the totals at ``root``.

    Only their lines are read, each distinct line once.  Returns how many files were
    new.  A run that stopped halfway is repeated by the next one.
    """
    spark, partials, codes = lines.sparkSession, os.path.join(root, "partials"), os.path.join(root, "codes")
    done = store.read_batches(spark, partials, PARTIAL_SCHEMA).select("file_name").distinct()
    new = stage(spark, files.select("file_name").distinct().join(done, "file_name", "left_anti"), "new-files")
    count = new.count()
    if not count:
        return 0
    batch = store.committed_batches(spark, partials)
    rows = stage(spark, distinct_lines(lines.join(new, "file_name", "left_semi"), ["ship_mode", "quantity", "erp_commodity_id"])
                 .select("file_name", "ship_mode", cast_int("quantity").cast("long").alias("quantity"),
                         F.col("erp_commodity_id").alias("code")), "new-lines")
    known = store.read_batches(spark, codes, CODE_SCHEMA)
    store.write_batch(_number_codes(rows.select("code").dropna().distinct(), known), codes, batch)
    numbers = store.read_batches(spark, codes, CODE_SCHEMA)
    bitmaps = (rows.select("file_name", "ship_mode", "code").dropna(subset=["code"]).distinct().join(numbers, "code")
               .groupBy("file_name", "ship_mode", F.bitmap_bucket_number("number").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("codes")))
    sums = rows.groupBy("file_name", "ship_mode").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
    # A file without lines is remembered too, or each run would look for them again.
    empty = new.join(rows.select("file_name").distinct(), "file_name", "left_anti")
    found = sums.unionByName(bitmaps, allowMissingColumns=True).unionByName(empty, allowMissingColumns=True)
    store.write_batch(found.select("file_name", "ship_mode", "lines", "quantity", "bucket", "codes"), partials, batch)
    return count


def mode_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, total quantity and distinct commodity codes per ship mode, from the partial
    results at ``root``."""
    partials = store.read_batches(spark, root + "/partials", PARTIAL_SCHEMA)
    sums = partials.where("lines IS NOT NULL").groupBy("ship_mode").agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"))
    codes = (partials.where("bucket IS NOT NULL").groupBy("ship_mode", "bucket").agg(F.bitmap_or_agg("codes").alias("codes"))
             .groupBy(F.col("ship_mode").alias("mode")).agg(F.sum(F.bitmap_count("codes")).alias("commodities")))
    return sums.join(codes, F.col("ship_mode").eqNullSafe(F.col("mode")), "left").select(
        "ship_mode", "lines", "quantity", F.coalesce("commodities", F.lit(0)).cast("bigint").alias("commodities"))


def incremental_mode_totals(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Totals per ship mode after the files of each year have been added in turn."""
    root = root or job_dir(spark, "incremental_mode_totals")
    lines = invoice_lines(spark, base_dir)
    files = landed_files(spark, base_dir).where("feed = 'erp'").select(F.col("file_path").alias("file_name"), "received_at")
    for (year,) in files.select(F.year("received_at").alias("year")).distinct().orderBy("year").collect():
        add_files(lines, files.where(F.year("received_at") == year), root)
    return mode_totals(spark, root)


INCREMENTAL_MODE_TOTALS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM invoice_lines)
SELECT ship_mode, count(*) AS lines, CAST(sum({qty("quantity")}) AS BIGINT) AS quantity,
       count(DISTINCT erp_commodity_id) AS commodities
FROM l GROUP BY 1
"""
