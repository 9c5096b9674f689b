"""Shuffle a corpus into shards by a Feistel permutation of its row numbers.

Rows get global numbers 0 to n-1.  A keyed Feistel network permutes the numbers
of the next even power of two; a result outside 0 to n-1 is permuted again until
it falls inside (cycle walking), so the outcome is a permutation of exactly the
n rows.  Row ``i`` goes to shard ``f(i) % shards`` at slot ``f(i) // shards``:
shard sizes differ by one row at most, slots have no gaps, and a reader can
compute where any row is without a table of places.

Row numbers follow the content of the rows, not the files or tasks they came
from, so reruns give the same shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapwright.llm.words import mix
from mapwright.session import stage

ROUNDS = 6
# Rows are numbered within bins of a hash; only the bins' sizes are summed up
# in one place.
BINS = 4096


def permute(rows: np.ndarray, n: np.ndarray | int, key: int = 0) -> np.ndarray:
    """The places of row numbers ``rows`` in a keyed permutation of 0 to n-1."""
    n = int(n)
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)

    def once(x):
        left, right = x >> half, x & low
        for i in range(ROUNDS):
            round_key = np.uint64((key * 1_000_003 + i + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + round_key) & low)
        return left << half | right

    out = once(np.asarray(rows).astype(np.uint64))
    while len(outside := np.flatnonzero(out >= n)):
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def shard_rows(docs: DataFrame, shards: int = 16, key: int = 0, order=("doc_id", "text")) -> DataFrame:
    """Add ``row``, ``shard`` and ``slot`` to every row of ``docs``.

    ``order`` names the columns whose values number the rows; rows equal in all
    of them are interchangeable.  NULLs are values like any other.  An empty
    table stays empty.  Existing columns named row, shard or slot are replaced.
    """
    docs = docs.drop("row", "shard", "slot")
    digest = F.xxhash64(*[F.col(c) for c in order])
    placed = docs.withColumns({"__digest": digest, "__bin": F.pmod(digest, F.lit(BINS))})
    sizes = placed.groupBy("__bin").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select(
        "__bin", (F.sum("__rows").over(Window.orderBy("__bin")) - F.col("__rows")).alias("__offset"),
        F.sum("__rows").over(Window.partitionBy(F.lit(0))).alias("__n"))
    within = F.row_number().over(Window.partitionBy("__bin").orderBy("__digest", *order)) - 1
    numbered = placed.withColumn("__within", within).join(offsets, "__bin")

    @F.pandas_udf("long")
    def place(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for row, n in parts:
            yield pd.Series(permute(row.to_numpy(), n.iloc[0], key) if len(row) else row)

    return (numbered.withColumn("row", F.col("__offset") + F.col("__within"))
            .withColumn("__place", place("row", "__n"))
            .withColumns({"shard": (F.col("__place") % shards).cast("int"),
                          "slot": F.floor(F.col("__place") / shards)})
            .select(*docs.columns, "row", "shard", "slot"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shards 0 to 15 of the whole ``documents`` table with equal row counts."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    slim = stage(spark, docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard-rows")
    return shard_rows(slim, order=("doc_id", "text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row")
