"""Remove lines that are spread over many sites.

Menus, licence notes and disclaimers repeat across sites; real prose does not.
Per line hash a HyperLogLog sketch of the sites it occurs on is built inside
every task and merged by aggregation, so a line on a billion pages costs a few
bytes.  Lines whose estimate is close to the threshold get an exact distinct
count, so the verdict on every line is exact up to the sketch's wide margin.
Short lines of prose repeat by chance, so short lines must be on more sites.
The first occurrence of a removed line stays, so no content leaves the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.session import stage

LG_K = 10
# Estimates off by less than this share are counted exactly: over six standard
# errors of a sketch with 2**LG_K registers.
MARGIN = 0.2


def remove_spread_lines(docs: DataFrame, min_sites: int = 5, min_words: int = 5, text: str = "text",
                        doc_id: str = "doc_id", site: str = "source", min_sites_short: int | None = None) -> DataFrame:
    """Remove lines found on ``min_sites`` sites.  Lines of fewer than ``min_words``
    words must be on ``min_sites_short``, by default twice as many.  Blank lines stay.

    Lines are compared without case, outer and repeated white space.  Of every
    removed line the occurrence with the smallest id and place stays.

    Returns one row per input row: ``doc_id``, ``site``, ``text`` (without the
    lines), ``n_lines`` and ``removed`` (0-based places of the removed lines).
    A NULL text stays NULL with 0 lines; rows without a site share one site of
    their own.  Repeated rows are treated alike.  Other columns are dropped.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(site).alias("site"), F.col(text).alias("text"),
                       F.xxhash64(doc_id, text).alias("row"))
    plain = F.trim(F.regexp_replace(F.lower("line"), r"[\x20\x09-\x0D]+", " "))
    long = F.length("line") - F.length(F.replace("line", F.lit(" "))) >= min_words - 1
    lines = stage(spark, docs.select("doc_id", "row", F.xxhash64("site").alias("site"),
                                     F.posexplode(F.split("text", "\n")).alias("at", "line"))
                  .withColumn("line", plain)
                  .where("line != ''")
                  .select("doc_id", "row", "site", "at", F.xxhash64("line").alias("line"),
                          F.when(long, min_sites).otherwise(min_sites_short or 2 * min_sites).alias("needed")), "spread-lines")
    # A line on enough sites occurs at least as often.
    often = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed"),
                                      F.min(F.struct("doc_id", "row", "at")).alias("kept")).where("n >= needed")
    often = stage(spark, often, "spread-often")
    repeated = lines.join(often.select("line"), "line", "left_semi")
    spread = stage(spark, repeated.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_K))).alias("sites"),
        F.max("needed").alias("needed")), "spread-sketches")
    near = F.abs(F.col("sites") - F.col("needed")) <= F.greatest(F.lit(1), F.ceil(F.col("needed") * MARGIN))
    exact = (repeated.join(spread.where(near).select("line"), "line", "left_semi")
             .select("line", "site").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites")))
    boilerplate = (spread.where(~near).select("line", "sites").unionByName(exact)
                   .join(often, "line").where("sites >= needed").select("line", "kept"))
    removed = (lines.join(boilerplate, "line")
               .where(~F.struct("doc_id", "row", "at").eqNullSafe(F.col("kept")))
               .select("row", "at").distinct().groupBy("row").agg(F.sort_array(F.collect_list("at")).alias("removed")))
    none = F.array().cast("array<int>")
    split = (docs.join(removed, "row", "left").withColumn("removed", F.coalesce("removed", none))
             .withColumn("lines", F.split("text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    return split.withColumn("kept", kept).select(
        "doc_id", "site",
        F.when(F.size("removed") == 0, F.col("text")).otherwise(
            F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), "removed")


def remove_document_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table without lines found in many sources."""
    return remove_spread_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
