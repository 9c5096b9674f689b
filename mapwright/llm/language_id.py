"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier on
hashed character n-grams tells languages whose bit is 1 from those whose bit is
0.  A text's language is the one whose codeword fits the classifiers' outputs
with the least loss, so a few wrong bits do no harm; if a second codeword fits
nearly as well, the text is flagged as ambiguous.

The classifiers are ratios of n-gram frequencies, counted over all training
texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.llm.words import Words, blocks

BUCKETS = 1 << 15
SHARPNESS = 8.0
UNKNOWN = "und"


def codewords(n: int) -> np.ndarray:
    """``n`` distinct codewords as rows of -1 and 1, at least one bit each.

    Up to five languages get every split of the languages into two groups; more
    languages get random splits, ten per doubling of their number.
    """
    if n <= 5:
        splits = range(1, max(2, 1 << (n - 1)))
        bits = np.array([[(s >> i) & 1 for s in splits] for i in range(n)]).reshape(n, -1)
        return bits * 2 - 1
    rng = np.random.default_rng(n)
    while True:
        code = rng.integers(0, 2, (n, int(10 * np.ceil(np.log2(n))))) * 2 - 1
        if len(np.unique(code, axis=0)) == n and (np.abs(code.sum(0)) < n).all():
            return code


def _ngrams(words: Words) -> np.ndarray:
    """The bucket of the three bytes that start at each byte but the last two."""
    d = words.data.astype(np.uint32)
    d[(d < 65) | ((d > 90) & (d < 97)) | ((d > 122) & (d < 128))] = 32
    code = d[:-2] * np.uint32(0x9E3779B1) ^ d[1:-1] * np.uint32(0x85EBCA6B) ^ d[2:] * np.uint32(0xC2B2AE35)
    return code >> np.uint32(32 - 15)


def _ranges(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last n-gram of each text."""
    first = words.at[:-1]
    return first, np.maximum(words.at[1:] - 2, first)


def count_ngrams(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and their n-gram counts over all rows (text, lang)."""
    def run(batches):
        for batch in batches:
            counts = {}
            for block in blocks(batch, "text"):
                words = Words(block.column("text"))
                if len(words.data) < 3:
                    continue
                grams = _ngrams(words)
                for lang, a, b in zip(block.column("lang").to_pylist(), *_ranges(words)):
                    counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    counts[lang] += np.bincount(grams[a:b], minlength=BUCKETS)
            for lang, total in counts.items():
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                    ["lang", "bucket", "n"])
    rows = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", F.col("lang").cast("string"))
            .mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((len(langs), BUCKETS))
    counts[np.searchsorted(langs, rows["lang"].to_numpy(dtype=object)), rows["bucket"].to_numpy()] = rows["n"]
    return langs, counts


def bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Per n-gram bucket and bit, the log ratio of the two groups' frequencies."""
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    mean = [(shares.T @ side) / np.maximum(side.sum(0), 1) + 1e-9 for side in (ones, zeros)]
    return np.log(mean[0] / mean[1]).astype(np.float32)


def identify_languages(docs: DataFrame, training: DataFrame, text: str = "text", doc_id: str = "doc_id"
                       ) -> DataFrame:
    """Predict the language of every text of ``docs``.

    ``training`` has ``text`` and ``lang``; rows with a NULL in either are left
    out.  Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` (0 to
    1) and ``ambiguous`` (the runner-up scores at least half as much).  A NULL text,
    or one without a letter, is ``und`` with score 0, and so is every text if
    nothing was learned.  Extra columns are ignored; repeated rows agree.
    """
    langs, counts = count_ngrams(training)
    code = codewords(max(len(langs), 1))
    shared = docs.sparkSession.sparkContext.broadcast(
        (bit_classifiers(counts, code) if langs else np.zeros((BUCKETS, code.shape[1]), np.float32)))

    def predict(block):
        words = Words(block.column("text"))
        first, last = _ranges(words)
        n = np.maximum(last - first, 1)[:, None]
        outputs = np.zeros((len(block), code.shape[1]))
        if len(words.data) >= 3:
            grams = _ngrams(words)
            for bit in range(code.shape[1]):
                sums = np.append(0.0, np.cumsum(shared.value[:, bit][grams], dtype=np.float64))
                outputs[:, bit] = sums[np.minimum(last, len(grams))] - sums[np.minimum(first, len(grams))]
        outputs *= SHARPNESS / n
        loss = np.logaddexp(0, -outputs[:, None, :] * code[None]).sum(2)
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        odds /= odds.sum(1, keepdims=True)
        best = odds.argmax(1)
        top = np.sort(odds, 1)
        second = top[:, -2] if odds.shape[1] > 1 else np.zeros(len(block))
        known = np.array([bool(langs) and t is not None and any(map(str.isalpha, t))
                          for t in block.column("text").to_pylist()], bool)
        names = [langs[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.where(known, top[:, -1], 0.0), known & (second * 2 >= top[:, -1])

    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                names, score, ambiguous = predict(block)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)],
                    ["doc_id", "lang_pred", "score", "ambiguous"])
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def identify_document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table; every fourth document by the
    CRC32 of its id is held out of training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
