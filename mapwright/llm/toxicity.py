"""Toxicity by non-negative positive-unlabelled learning.

Confirmed toxic texts are positives; everything else is unlabelled text that
hides some toxic ones.  A linear classifier minimises the risk estimated from
the two and the share of toxic texts (the class prior): the risk of calling
positives negative is subtracted from the unlabelled risk, and that difference is
kept from going below zero, which is where such a classifier would overfit.

Features are the words of a text and the first bytes of its longer words, so
inflected forms of a term count as the term.  Spark finds them and scores every
text; numpy trains on a bounded sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.llm.words import Words, blocks, mix
from mapwright.session import stage

STEMS = (4, 5, 6, 7)
POSITIVE_LIMIT, UNLABELLED_LIMIT = 5_000, 20_000
EDGES = b".,;:!?()[]{}\"'|#*$%&<>"
_EDGE = np.isin(np.arange(256), np.frombuffer(EDGES, np.uint8))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word without outer punctuation, and of its stems."""
    start, end = words.start.copy(), words.end.copy()
    for _ in range(4):
        start += (start < end) & _EDGE[words.data[np.minimum(start, len(words.data) - 1)]]
        end -= (start < end) & _EDGE[words.data[end - 1]]
    text = words.text_of_word()
    full = start < end
    texts, hashes = [text[full]], [words.hashes(start[full], end[full])]
    for size in STEMS:
        longer = end - start > size
        texts.append(text[longer])
        hashes.append(mix(words.hashes(start[longer], start[longer] + size)))
    return np.concatenate(texts), np.concatenate(hashes)


def _present(words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, place in ``features``) pairs; ``features`` is sorted."""
    if not len(words.start) or not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text, hashes = _features(words)
    place = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    hit = features[place] == hashes
    both = np.unique(text[hit] * len(features) + place[hit])
    return both // len(features), both % len(features)


def fit_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], n_features: int, prior: float,
             steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) that minimise the non-negative risk.

    Each example is the list of its features.  Full-batch Adam with the logistic
    loss; where the corrected negative risk drops below zero, the step climbs
    back instead.
    """
    def flat(rows):
        return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, []]).astype(np.int64)

    (pr, pf), (ur, uf) = flat(positive), flat(unlabelled)
    w = np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)

    def outputs(rows, features, n):
        return np.bincount(rows, w[features], minlength=n) + w[-1]

    def gradient(rows, features, slope):
        return np.append(np.bincount(features, slope[rows], minlength=n_features), slope.sum())

    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(outputs(pr, pf, len(positive)), -30, 30)))
        u = 1 / (1 + np.exp(-np.clip(outputs(ur, uf, len(unlabelled)), -30, 30)))
        negative = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        down = gradient(ur, uf, u / len(u)) - prior * gradient(pr, pf, p / len(p))
        g = prior * gradient(pr, pf, (p - 1) / len(p)) + down if negative >= 0 else -down
        g[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def train(docs: DataFrame, positives: DataFrame, unlabelled: DataFrame, prior: float
          ) -> tuple[np.ndarray, np.ndarray]:
    """Features (sorted hashes) and weights from two lists of ``doc_id``.

    At most POSITIVE_LIMIT and UNLABELLED_LIMIT documents are used, picked by a
    hash of their id.  Every feature of at least three confirmed texts is weighed.
    """
    spark = docs.sparkSession

    def pick(ids, limit):
        ids = ids.select("doc_id").where("doc_id IS NOT NULL").distinct()
        return F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def hashes(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                words = Words(block.column("text"))
                text, h = _features(words) if len(words.start) else (np.zeros(0, int), np.zeros(0, np.uint64))
                both = np.unique(np.stack([text.astype(np.uint64), h]), axis=1)[1]
                yield pa.RecordBatch.from_arrays([pa.array(both.view(np.int64))], ["feature"])

    toxic = pick(positives, POSITIVE_LIMIT)
    counted = (docs.join(toxic, "doc_id", "left_semi").select("text").mapInArrow(hashes, "feature long")
               .groupBy("feature").count().where("count >= 3"))
    features = np.sort(counted.select("feature").toArrow().column(0).to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast(features)

    def present(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                text, place = _present(Words(block.column("text")), shared.value)
                ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [block.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32)))],
                    ["toxic", "features"])

    sample = docs.join(toxic, "doc_id", "left_semi").select("text", F.lit(True).alias("toxic")).unionByName(
        docs.join(pick(unlabelled, UNLABELLED_LIMIT), "doc_id", "left_semi").select("text", F.lit(False).alias("toxic")))
    sample = stage(spark, sample.mapInArrow(present, "toxic boolean, features array<int>"), "toxicity-sample")
    n_pos, n_unl = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_pos or not n_unl:
        return features[:0], np.array([-5.0])
    found = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("seen"), F.count_if(~F.col("toxic")).alias("other")).toArrow()
    seen, other = np.zeros(len(features)), np.zeros(len(features))
    for counts, name in ((seen, "seen"), (other, "other")):
        counts[found.column("feature").to_numpy()] = found.column(name).to_numpy()
    # Keep features whose count in toxic texts is no accident: the log-likelihood
    # ratio against the count that unlabelled texts lead one to expect.
    expected = (np.maximum(other - prior * seen * n_unl / n_pos, 0) + 1) / n_unl * n_pos
    evidence = seen * np.log(np.maximum(seen, 1) / expected) - (seen - expected)
    kept = np.flatnonzero((seen > 3 * expected) & (evidence > 10))
    new = np.full(len(features), -1, np.int32)
    new[kept] = np.arange(len(kept))

    def narrow(batches):
        for batch in batches:
            lists = batch.column("features")
            places = new[lists.flatten().to_numpy()]
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            ends = np.append(0, np.cumsum(places >= 0))[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(places[places >= 0]))],
                ["toxic", "features"])

    # Only what training uses comes to one place.
    rows = sample.mapInArrow(narrow, sample.schema).toArrow()
    positive, unlabelled = ([x.values.to_numpy() for x in rows.filter(pc.equal(rows.column("toxic"), is_toxic))
                             .column("features")] for is_toxic in (True, False))
    return features[kept], fit_nnpu(positive, unlabelled, len(kept), prior)


def toxicity_of(spark: SparkSession, features: np.ndarray, weights: np.ndarray):
    """A column function that scores whole texts from 0 to 1."""
    shared = spark.sparkContext.broadcast((features, weights))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features, weights = shared.value
        scores = [np.zeros(0)]
        for block in blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            text, place = _present(Words(block.column("text")), features)
            total = np.bincount(text, weights[place], minlength=len(block)) + weights[-1]
            scores.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
        return pa.array(np.concatenate(scores))
    return score


def detect_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    toxic: str = "toxic") -> DataFrame:
    """Learn from ``labels`` and score every document.

    ``labels`` holds ``doc_id`` and ``toxic`` (1: confirmed).  Other labels only
    serve to estimate the class prior.  Every fifth document by the CRC32 of its id
    is held out of training.

    Keeps the rows and columns of ``docs`` and adds ``held_out``, ``score`` (0 to 1)
    and ``predicted`` (1 from a score of 0.5); existing columns with these names are
    replaced.  A NULL, empty or blank text gets the score of a text without any
    feature.  Rows with a NULL id are scored and never learned from.  Without any
    confirmed toxic text every score is near 0.
    """
    docs = docs.drop("held_out", "score", "predicted")
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def held_out(column):
        return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0

    labels = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).alias("toxic")).where(
        F.col("toxic").isNotNull() & ~held_out("doc_id"))
    share = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    model = train(slim, labels.where("toxic = 1"), slim.where(~held_out("doc_id")), min(max(share, 0.001), 0.5))
    return (docs.withColumn("held_out", F.coalesce(held_out(doc_id), F.lit(False)))
            .withColumn("score", toxicity_of(docs.sparkSession, *model)(F.col(text)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def score_document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    return detect_toxicity(spark.read.parquet(f"{base_dir}/documents.parquet"),
                           spark.read.parquet(f"{base_dir}/labels.parquet")).select(
        "doc_id", "held_out", "score", "predicted")
