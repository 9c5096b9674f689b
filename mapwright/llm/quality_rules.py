"""Quality rules: basic text statistics and an n-gram likelihood ratio.

Words and word pairs are hashed into buckets.  Two multinomials over the
buckets are counted, one from trusted documents and one from the whole corpus.
A document's score is the mean log ratio of the two over its n-grams: text
that reads like the corpus scores about zero, text made of material that
trusted documents lack scores far below.  Every document above a fixed
threshold is kept, so reruns and single documents get the same verdict.

Everything is DataFrame code and each document is judged in its own row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.llm.exact_duplicates import mark_members

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1 << 14
MOST_WORDS = (1 << 31) - 1
THRESHOLD = -0.1


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def with_buckets(docs: DataFrame) -> DataFrame:
    """Add ``__buckets``: those of all ``__words`` and pairs of neighbouring words."""
    n = F.greatest(F.size("__words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("__words", F.lit(1), n), F.slice("__words", F.lit(2), n),
                       lambda a, b: F.pmod(F.hash(a, b), F.lit(BUCKETS)))
    return docs.withColumn("__buckets", F.concat(
        F.transform("__words", lambda w: F.pmod(F.hash(w), F.lit(BUCKETS))), pairs))


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur at
    least twice in the text.

    The windows' hashes are sorted with their places, so equal ones meet; each
    step is a column of its own because a lambda would evaluate a nested
    expression anew for every element.
    """
    n = F.greatest(F.size("__words") - 2, F.lit(0))
    hashes = F.zip_with(F.zip_with(F.slice("__words", F.lit(1), n), F.slice("__words", F.lit(2), n),
                                   lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                        F.slice("__words", F.lit(3), n), lambda ab, c: F.xxhash64(ab["a"], ab["b"], c))
    places = F.flatten(F.transform("__twice", lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
    return (docs.withColumn("__hashes", hashes)
            .withColumn("__windows", F.when(
                F.size(F.array_distinct("__hashes")) < F.size("__hashes"),
                F.sort_array(F.transform("__hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
            .withColumn("__twice", F.filter("__windows", lambda w, i: (
                w["h"] == F.get("__windows", i - 1)["h"]) | (w["h"] == F.get("__windows", i + 1)["h"])))
            .withColumn("n_repeat_words", F.when(F.col("__twice").isNotNull(), F.size(F.array_distinct(places)))
                        .otherwise(0).cast("long"))
            .drop("__hashes", "__windows", "__twice"))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``__words`` and the basic counts of every text; see :func:`judge_quality`."""
    full = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumns({"__words": words_of(F.col(text)), "__lines": lines})
    return with_repeated_words(docs).withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.regexp_replace(full, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.regexp_count(full, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long")}).drop("__lines")


def log_ratios(trusted: DataFrame, corpus: DataFrame, text: str = "text") -> list[float]:
    """Per bucket, the log ratio of its shares in trusted texts and in the corpus.

    Trusted counts are filled up with BUCKETS n-grams in the corpus's proportions, so
    little trusted text gives ratios near zero.
    """
    def counts(df):
        words = df.select(words_of(F.col(text)).alias("a")).select("a", F.slice("a", 2, MOST_WORDS).alias("b"))
        # Each word with the next one, which the last word lacks.
        rows = words.select(F.inline(F.arrays_zip("a", "b"))).toDF("a", "b")
        pair = F.when(F.col("b").isNotNull(), F.pmod(F.hash("a", "b"), F.lit(BUCKETS)))
        rows = rows.select(F.explode(F.array(F.pmod(F.hash("a"), F.lit(BUCKETS)), pair)).alias("bucket"))
        found = {r[0]: r[1] for r in rows.where("bucket IS NOT NULL").groupBy("bucket").count().collect()}
        return [found.get(b, 0) for b in range(BUCKETS)]

    good, every = counts(trusted), counts(corpus)
    n_good, n_every = sum(good), sum(every)
    shares = [(n + 1) / (n_every + BUCKETS) for n in every]
    return [math.log((n + BUCKETS * q) / (n_good + BUCKETS) / q) for n, q in zip(good, shares)]


def judge_quality(docs: DataFrame, trusted: DataFrame, text: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Score every document of ``docs`` against the ``trusted`` ones.

    Keeps the columns of ``docs`` and adds ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or more than half of them in repeated
    windows), ``llr`` (mean log ratio, NULL without words) and ``kept``.

    A NULL, empty or blank text has zero counts and fails.  Without trusted
    documents or an empty corpus all ratios are flat and only the basic rules
    decide.  Existing columns with these names are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "llr", "kept")
    weights = log_ratios(trusted, docs, text) if trusted.limit(1).count() else [0.0] * BUCKETS
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    scored = with_buckets(text_statistics(docs, text))
    total = F.aggregate("__buckets", F.lit(0.0), lambda s, b: s + F.get(table, b))
    return (scored.withColumn("__total", total).withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "llr": F.when(F.size("__buckets") > 0, F.col("__total") / F.size("__buckets"))})
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("llr", F.lit(0.0)) >= threshold))
        .drop("__words", "__buckets", "__total"))


def judge_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table; documents labelled good are trusted."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 1").select("doc_id")
    # Only texts that may be trusted are shuffled to meet the labels.
    likely = mark_members(docs, good, ["doc_id"], "__likely").where("__likely").select("doc_id", "text")
    trusted = likely.join(good.hint("merge"), "doc_id", "left_semi")
    return judge_quality(docs, trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "llr")
