"""Exact duplicates by progressive refinement.

Texts are grouped by length, then by a hash of their beginning, then by a hash
of the whole text.  Each step looks only at texts whose group still has several
rows, so a text of unique length or with a unique beginning is never hashed
whole.

The groups that survive a step are remembered in a bitmap of fixed size, which
every task gets, so no text is shuffled.  Two groups may share a bit; that
costs some needless hashing and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.session import stage

# A bitmap has this many words of 64 bits, 16 MB as rows.
BITMAP_WORDS = 1 << 20
HEAD_CHARS = 256
# A group with more than one in HOT rows is joined by broadcast; there are fewer
# than HOT of them.
HOT = 1000


def _bit(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(64 * BITMAP_WORDS))


def mark_members(rows: DataFrame, members: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add ``flag``: whether ``members`` may have a row with the same ``keys``.

    Where it is false there is none.  The table that every task gets for this has a
    fixed size, however many members there are.
    """
    bitmap = (members.select(_bit(keys).alias("__bit")).groupBy(F.shiftright("__bit", 6).alias("__word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(__bit % 64 AS int))")).alias("__bits")))
    found = rows.withColumn("__bit", _bit(keys))
    found = found.join(F.broadcast(bitmap), F.shiftright("__bit", 6) == F.col("__word"), "left")
    hit = F.expr("getbit(__bits, cast(__bit % 64 AS int)) = 1")
    return found.withColumn(flag, F.coalesce(hit, F.lit(False))).drop("__bit", "__word", "__bits")


def _mark_repeated(rows: DataFrame, candidates: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add ``flag``: whether several ``candidates`` may have the row's ``keys``."""
    return mark_members(rows, candidates.groupBy(*keys).count().where("count > 1"), keys, flag)


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", carry=()) -> DataFrame:
    """Find rows with identical texts and choose the one that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of
    its group), ``group_size``, ``kept`` and the columns named in ``carry``,
    which must not have one of these names.

    A NULL text counts as empty, and all empty texts are equal.  Of rows that
    share the largest id one stays; a row without an id stays only if no row of
    its group has one.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    full = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.struct(F.lit(0), *[F.col(c) for c in carry]).alias("__carry"),
                       full.alias("__text"), F.octet_length(full).alias("__size"))
    rows = _mark_repeated(rows, rows, ["__size"], "__same_size")
    rows = rows.withColumn("__head", F.when(F.col("__same_size"), F.xxhash64(F.substring("__text", 1, HEAD_CHARS))))
    rows = _mark_repeated(rows, rows.where("__same_size"), ["__size", "__head"], "__same_head")
    digest = F.when(F.col("__same_size") & F.col("__same_head"), F.unhex(F.sha2("__text", 256)))
    rows = stage(spark, rows.select("doc_id", "__carry", digest.alias("__digest"),
                                    F.monotonically_increasing_id().alias("__row")), "exact-duplicates")

    alone = rows.where("__digest IS NULL").withColumns(
        {"__keep": F.struct("doc_id", "__row"), "group_size": F.lit(1).cast("long")})
    shared = rows.where("__digest IS NOT NULL")
    groups = stage(spark, shared.groupBy("__digest").agg(
        F.max(F.struct("doc_id", "__row")).alias("__keep"), F.count(F.lit(1)).alias("group_size")), "exact-groups")
    is_hot = F.col("group_size") * HOT > shared.count()
    hot = F.broadcast(groups.where(is_hot))
    members = shared.join(hot, "__digest").unionByName(
        shared.join(hot, "__digest", "left_anti").join(groups.where(~is_hot), "__digest"))
    return alone.unionByName(members.select(*alone.columns)).select(
        "doc_id", F.col("__keep.doc_id").alias("keep_id"), "group_size",
        (F.col("__row") == F.col("__keep.__row")).alias("kept"), *[F.col("__carry")[c].alias(c) for c in carry])


def deduplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates in the whole ``documents`` table, with each text's SHA-256."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_duplicates(docs, carry=["text_sha256"])
