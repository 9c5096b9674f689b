"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words: its share of the whole mix by weight, but
never more than ``max_epochs`` times its own size; what a full source cannot
take is shared again among the others.  A source whose target is ``r`` times
its size takes ``floor(r)`` whole copies of every document for certain.  The
rest is a fixed-size sample without replacement: each document draws a random
number ``u`` and is ranked by ``(u / (1 - u)) / (p / (1 - p))``, random odds
divided by inclusion odds, and documents are taken in that order until their
words fill the target.  Inclusion odds may differ between documents.

The draws are hashes of the document, so reruns agree.  To find where a source
is full, the ranks are cut into bins whose sizes are summed first; only the one
bin per source that holds the boundary is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapwright.session import stage

BINS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights, mix_share: float, max_epochs: float) -> DataFrame:
    """Target size per source from ``source`` and ``source_size``.

    Sources in code-point order, NULL last, take ``weights`` in turn.  With a
    common level ``x`` a source gets ``min(weight * x, max_epochs * size)``; the
    level at which the targets fill the mix follows from running sums over the
    sources in the order in which they fill up.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (rank % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_epochs)))
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = fills.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    rows = (rows.withColumn("place", F.row_number().over(fills)).withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(mix_share)))
            .withColumn("left_weight", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(full), F.lit(0.0)))
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(full), F.lit(0.0)))
                        / F.col("left_weight")))
    # The first source that the level does not fill fixes the level for all; those
    # after it, also equal ones, assume that it was filled.
    level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"),
                         F.struct("place", "level"))).over(everything)["level"]
    return rows.withColumn("at", level).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("at") * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, weights=(3, 1, 2), mix_share: float = 1.5, max_epochs: float = 2.0,
                text: str = "text", doc_id: str = "doc_id", source: str = "source",
                odds: Column | None = None, seed: str = "mix") -> DataFrame:
    """Decide how often a mix takes each document.

    ``mix_share`` is the size of the mix relative to all words.  ``odds`` are
    relative inclusion odds of a document (default 1): twice the odds make a
    further copy about twice as likely.  They must be positive; NULL counts
    as 1.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words of
    the text), ``source_size``, ``target`` (of its source), ``copies`` and
    ``taken`` (``copies * size``).  Each source's words end within half a
    document of its target.  A NULL or blank text has size 0 and gets no further
    copies.  Rows without a source form a source of their own.  Repeated rows
    are separate documents that share a draw.
    """
    spark = docs.sparkSession
    sized = stage(spark, docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(odds if odds is not None else F.lit(1.0), F.lit(1.0)).cast("double").alias("odds")),
        "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, mix_share, max_epochs)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stage(spark, targets.withColumn("certain", F.floor(ratio + 1e-12))
                    .withColumn("open", F.greatest(F.lit(0.0), F.col("target")
                                                   - F.col("certain") * F.col("source_size")))
                    .withColumn("p", F.col("open") / F.greatest("source_size", F.lit(1))),
                    "mix-targets")

    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    inclusion = F.col("p") / (1 - F.col("p")) * F.col("odds")
    ranked = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("rank", F.when((F.col("open") > 0) & (F.col("size") > 0),
                                         u / (1 - u) / inclusion))
              .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS)))
    bins = ranked.where("rank IS NOT NULL").groupBy("source", "bin").agg(
        F.sum("size").alias("words"), F.first("open").alias("open"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    # One row per source, written so that Spark sees how small it is.
    border = (bins.withColumn("upto", upto).where(F.col("upto") >= F.col("open"))
              .groupBy("source").agg(F.min(F.struct("bin", (F.col("upto") - F.col("words"))
                                                    .alias("before"))).alias("border"))
              .select("source", "border.bin", "border.before")
              .withColumnsRenamed({"source": "at", "bin": "border"}))
    border = stage(spark, border, "mix-borders")
    ranked = ranked.join(border, ranked["source"].eqNullSafe(border["at"]), "left")
    # Inside the boundary bin a document is taken if that ends nearer the target.
    run = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id"
                                                                  ).rowsBetween(Window.unboundedPreceding, 0))
    inner = ranked.where(F.col("bin") == F.col("border")).withColumn(
        "more", (F.col("before") + run - F.col("size") / 2 <= F.col("open")).cast("int"))
    outer = ranked.where(~F.coalesce(F.col("bin") == F.col("border"), F.lit(False))).withColumn(
        "more", F.coalesce((F.col("bin") < F.coalesce("border", F.lit(BINS + 1))).cast("int"), F.lit(0)))
    return inner.unionByName(outer).withColumn("copies", F.col("certain") + F.col("more")).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def mix_document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix over the whole ``documents`` table: 150% of its words, sources
    weighted 3, 1, 2 in turn, no document more than twice.  Longer documents are
    likelier to be taken again."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"),
                       odds=F.log2(2 + F.coalesce(F.length("text"), F.lit(0)))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
