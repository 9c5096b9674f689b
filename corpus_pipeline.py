"""Prepare a text corpus for training: clean, de-duplicate, mix and shard.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the columns of ``documents``; the last adds where each row goes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.llm.decontaminate import with_benchmark_items
from mapwright.llm.mixing import mix_sources
from mapwright.llm.ngram_join import near_duplicates
from mapwright.llm.sharding import shard_rows
from mapwright.llm.toxicity import detect_toxicity
from mapwright.session import stage


def _filtered(docs: DataFrame, find: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """The rows of ``docs`` for which ``keep`` holds in the result of ``find``.

    ``find`` adds columns to its rows.  Columns of ``docs`` that it does not read get
    other names meanwhile, so none is replaced by a result.
    """
    others = {c: f"__kept_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    found = find(docs.withColumnsRenamed(others)).where(keep)
    return found.select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic.

    NULL and empty texts are judged like any other and stay unless such texts are
    mostly labelled toxic.  Repeated rows get the same verdict.
    """
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return _filtered(docs, lambda rows: detect_toxicity(rows, labels), "predicted = 0")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that share an id one stays.  Rows without an id stay, unless their
    group has a row with one.
    """
    found = near_duplicates(docs)
    later = found.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti").select(*docs.columns)
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    NULL and empty texts contain none and stay, as do repeated rows of clean texts.
    """
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _filtered(docs, lambda rows: with_benchmark_items(rows, benchmark), "size(benchmark_items) = 0")


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Texts without words have no size and come as often as their source is repeated
    whole.  Rows without a source are a source of their own.  Rows equal in id, source
    and text are treated alike.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "source", "text"))
    copies = (mix_sources(keyed, doc_id="__key").where("copies > 0")
              .groupBy(F.col("doc_id").alias("__key")).agg(F.max("copies").cast("int").alias("__copies")))
    return (keyed.join(copies, "__key").withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__copies"))))
            .select(*docs.columns))


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Shuffle the rows into 16 shards of equal row counts.

    NULL and empty texts and repeated rows take a place each.
    """
    return shard_rows(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, base_dir), "corpus-" + name.replace(" ", "-"))
    return docs
