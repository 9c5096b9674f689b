"""Importance resampling towards a target distribution.

Word n-grams are hashed into buckets by their CRC-32.  The bucket shares of the
whole corpus and of the target texts give each bucket a gain, the log ratio of
the two, and a document's weight is the sum of the gains of its n-grams.  Adding
Gumbel noise to the weights and taking the highest scores draws documents
without replacement with odds proportional to their importance.

The noise is a hash of the document's id, so reruns draw the same documents.
Weights and scores are whole thousandths.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapwright.llm.crc import crc32_spans
from mapwright.llm.words import blocks
from mapwright.session import stage

# Bytes of a word: ASCII digits and letters and everything outside ASCII.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class _Features:
    """The hashed n-grams of a block of texts, A-Z as a-z, in ``bucket``;
    ``text`` says whose each is, ``n_words`` how many words a text has."""

    def __init__(self, texts: pa.Array, sizes: tuple[int, int], buckets: int):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
        at = at - at[0]
        raw = raw + (((raw >= 65) & (raw <= 90)).view(np.uint8) << 5)
        inside = np.append(IN_WORD[raw], False)
        border = np.zeros(len(raw) + 1, bool)
        border[at] = True
        opens = inside & (border | ~np.append(False, inside[:-1]))
        starts = np.flatnonzero(opens)
        ends = np.flatnonzero(np.append(False, inside[:-1]) & (border | ~inside))
        first = np.searchsorted(starts, at)
        # All words in a row, one space after each, so that n-grams are spans too.
        lengths = ends - starts
        packed_end = np.cumsum(lengths + 1) - 1
        packed = np.full(int(lengths.sum()) + len(starts), 32, np.uint8)
        keep = np.ones(len(packed), bool)
        keep[packed_end] = False
        packed[keep] = raw[inside[:-1]]
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        self.n_words = np.diff(first)
        bucket, text = [], []
        for n in range(sizes[0], sizes[1] + 1):
            begin = np.flatnonzero(np.arange(len(starts)) + n <= first[owner + 1])
            spans = crc32_spans(packed, (packed_end - lengths)[begin], packed_end[begin + n - 1])
            bucket.append(spans % np.uint32(buckets))
            text.append(owner[begin])
        self.bucket, self.text = np.concatenate(bucket).astype(np.int64), np.concatenate(text)


def bucket_counts(texts: DataFrame, sizes: tuple[int, int] = (1, 1), buckets: int = 10_000) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                total += np.bincount(_Features(block.column("text"), sizes, buckets).bucket, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of target and corpus shares per bucket, in thousandths, rounded down.

    Every bucket counts once more than it was seen.
    """
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _ranked(rows: DataFrame, order, name: str) -> tuple[DataFrame, int]:
    """Add ``name``, the place (from 1) of each row in a total order, and count the rows.

    Ranges of the order are sorted each on its own; only their sizes are summed
    up in one place.
    """
    placed = stage(rows.sparkSession, rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "__at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("__at", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")
    sizes = sizes.select("__part", before.alias("__before"), "__rows")
    n = sizes.agg(F.sum("__rows")).first()[0] or 0
    within = F.col("__at").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(sizes), part == F.col("__part")).withColumn(
        name, F.col("__before") + within + 1).drop("__at", "__part", "__before", "__rows"), n


def importance_resample(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        sizes: tuple[int, int] = (1, 1), buckets: int = 10_000, percent: int = 10,
                        min_words: int = 20, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the ``target`` texts.

    ``sizes`` are the shortest and longest n-grams.  ``target`` has its texts in
    a column of the same name.  Returns one row per input row: ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the highest score;
    NULL if not drawn).  Ties go to the smaller id.

    Documents with fewer than ``min_words`` words, so also NULL and empty texts,
    are never drawn and don't count towards the percentage.  Repeated rows are
    documents of their own with equal scores.  Without target texts the weights
    still favour words that are rare in the corpus.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(rows, sizes, buckets),
                         bucket_counts(target.select(F.col(text).cast("string").alias("text")), sizes, buckets))

    def weigh(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                found = _Features(block.column("text"), sizes, buckets)
                n = len(found.n_words)
                weight = np.zeros(n, np.int64)
                np.add.at(weight, found.text, gains[found.bucket])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(np.bincount(found.text, minlength=n)), pa.array(weight),
                     pa.array(found.n_words)], ["doc_id", "n_features", "weight", "n_words"])

    key = F.concat(F.lit(seed + ":"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = stage(docs.sparkSession, rows.mapInArrow(
        weigh, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_features long, weight long, n_words long")
        .withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(draw)))), "resampling-scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible, n = _ranked(scored.where(F.col("n_words") >= min_words).select(*columns),
                          [F.desc("score"), F.asc("doc_id")], "rank")
    drawn = F.when(F.col("rank") <= percent * n // 100, F.col("rank"))
    others = scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return eligible.withColumn("rank", drawn).unionByName(others)


def resample_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of the ``documents`` table to resemble the ``benchmark`` texts."""
    return importance_resample(spark.read.parquet(f"{base_dir}/documents.parquet"),
                               spark.read.parquet(f"{base_dir}/benchmark.parquet"))
