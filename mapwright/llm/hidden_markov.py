"""Score texts with a hidden Markov language model.

A text is a chain of hidden states, each of which emits a word class, which emits
a word.  Frequent words are classes of their own; other words share a class with
words that end alike.  States thus have tables of a fixed size, while word
frequencies within a class come from counts over the whole training corpus.

Training is Baum-Welch: every task runs the forward-backward recursion over its
texts, Spark sums the expected counts, and the sums give the next parameters.
Scoring uses the scaled forward recursion over the whole text.  Texts are cut into
pieces whose state-to-state probabilities are computed side by side and then
multiplied in order, which gives the exact probability for texts of any length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.llm.words import Words, blocks, mix
from mapwright.session import stage

STATES, ITERATIONS = 8, 6
HEAD, TAIL = 8192, 512          # frequent words; classes of other words
END = HEAD + TAIL               # class of the end of a text
CLASSES = END + 1
PIECE = 256
PIECES_AT_ONCE = 1024


def _endings(words: Words) -> np.ndarray:
    """The class of each word by its last three bytes."""
    return (mix(words.hashes(np.maximum(words.start, words.end - 3), words.end)) % np.uint64(TAIL)).astype(np.int32)


def count_words(texts: DataFrame) -> DataFrame:
    """word (hash), ending and n over all texts."""
    def run(batches):
        for batch in batches:
            parts = []
            for block in blocks(batch, "text"):
                words = Words(block.column("text"))
                if len(words.start):
                    h, at, n = np.unique(words.hashes(), return_index=True, return_counts=True)
                    parts.append(pd.DataFrame({"word": h.view(np.int64), "ending": _endings(words)[at], "n": n}))
            if parts:
                total = pd.concat(parts).groupby(["word", "ending"], as_index=False)["n"].sum()
                yield pa.RecordBatch.from_pandas(total, preserve_index=False)
    return (texts.select("text").mapInArrow(run, "word long, ending int, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def _sequences(docs: DataFrame, head: np.ndarray, head_logs: np.ndarray) -> DataFrame:
    """Every text as classes, with the words that are not classes of their own."""
    shared = docs.sparkSession.sparkContext.broadcast((head, np.argsort(head), head_logs))

    def run(batches):
        head, order, logs = shared.value
        ranked = head[order]
        for batch in batches:
            for block in blocks(batch, "text"):
                words = Words(block.column("text"))
                h = words.hashes()
                at = np.minimum(np.searchsorted(ranked, h), max(len(ranked) - 1, 0))
                own = ranked[at] == h if len(ranked) else np.zeros(len(h), bool)
                classes = HEAD + _endings(words) if len(h) else np.zeros(0, np.int32)
                classes[own] = order[at[own]]
                with_end = np.insert(classes, words.first[1:], END).astype("<u2")
                ends = words.first + np.arange(len(words.first))
                raw = with_end.tobytes()
                tail = np.flatnonzero(~own)
                tails = np.searchsorted(tail, words.first).astype(np.int32)
                known = np.bincount(words.text_of_word()[own], logs[classes[own]], minlength=len(block))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("held_out"), pa.array(np.diff(ends)),
                     pa.array([raw[2 * a:2 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(tails), pa.array(h[tail].view(np.int64))), pa.array(known.astype(float))],
                    ["doc_id", "held_out", "n_tokens", "classes", "tail", "head_log"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens long, classes binary, "
                                "tail array<long>, head_log double")


def _pieces(texts: list[bytes]):
    """Pieces of at most PIECE classes, longest first, a bounded number at a time:
    text of each piece, its place in the text, lengths, classes by step."""
    rows = [(t, k, x[a:a + PIECE]) for t, x in enumerate(np.frombuffer(raw, "<u2") for raw in texts)
            for k, a in enumerate(range(0, len(x), PIECE))]
    rows.sort(key=lambda r: -len(r[2]))
    for i in range(0, len(rows), PIECES_AT_ONCE):
        part = rows[i:i + PIECES_AT_ONCE]
        size = np.array([len(x) for _, _, x in part])
        grid = np.zeros((size[0], len(part)), np.int64)
        for j, (_, _, x) in enumerate(part):
            grid[:len(x), j] = x
        yield (np.array([t for t, _, _ in part]), np.array([k for _, k, _ in part]), size, grid)


def expected_counts(texts: list[bytes], start, move, emit) -> np.ndarray:
    """Forward-backward over all pieces: expected emissions (a row per class),
    moves (a row per state) and starts (the last row)."""
    n = len(start)
    total = np.zeros((CLASSES + n + 1, n))
    for _, _, size, grid in _pieces(texts):
        steps = len(grid)
        active = np.searchsorted(-size, -np.arange(steps), "left")
        seen = emit[grid]
        forward, scale = np.zeros_like(seen), np.ones(grid.shape)
        for t in range(steps):
            a = active[t]
            now = (start if t == 0 else forward[t - 1, :a] @ move) * seen[t, :a]
            scale[t, :a] = now.sum(1)
            forward[t, :a] = now / scale[t, :a, None]
        after = np.ones(seen.shape[1:])
        moves = np.zeros((n, n))
        for t in range(steps - 1, -1, -1):
            if t + 1 < steps:
                a = active[t + 1]
                ahead = seen[t + 1, :a] * after[:a] / scale[t + 1, :a, None]
                moves += forward[t, :a].T @ ahead
                after[:a] = ahead @ move.T
            seen_now = forward[t, :active[t]] * after[:active[t]]
            forward[t, :active[t]] = seen_now
        total[CLASSES:CLASSES + n] += moves * move
        total[-1] += forward[0].sum(0)
        inside = np.arange(steps)[:, None] < size
        for k in range(n):
            total[:CLASSES, k] += np.bincount(grid[inside], forward[..., k][inside], minlength=CLASSES)
    return total


def log_likelihoods(texts: list[bytes], start, move, emit) -> np.ndarray:
    """Natural log probability of each whole class sequence."""
    n, found = len(start), {}
    for text, place, size, grid in _pieces(texts):
        active = np.searchsorted(-size, -np.arange(len(grid)), "left")
        # through[p, i, j]: from state i before the piece to state j at its end.
        # A text opens in a state drawn from ``start``, so it has no first move.
        enter = np.where(place[:, None, None] == 0, np.eye(n), move)
        through, logs = enter * emit[grid[0]][:, None, :], np.zeros(len(size))
        for t in range(1, len(grid)):
            a = active[t]
            now = (through[:a].reshape(-1, n) @ move).reshape(a, n, n) * emit[grid[t, :a]][:, None, :]
            if t % 4 == 3:
                top = now.max((1, 2))
                logs[:a] += np.log(top)
                now /= top[:, None, None]
            through[:a] = now
        for p in range(len(size)):
            found[text[p], place[p]] = through[p], logs[p]
    out = np.zeros(len(texts))
    for t in range(len(texts)):
        state, k = start, 0
        while (t, k) in found:
            through, log = found[t, k]
            state = state @ through
            top = state.sum()
            out[t] += log + np.log(top)
            state, k = state / top, k + 1
    return out


def fit(sequences: DataFrame, states: int = STATES, iterations: int = ITERATIONS, seed: int = 7):
    """Baum-Welch over all sequences: start, move and emission probabilities."""
    rng = np.random.default_rng(seed)
    start = np.full(states, 1 / states)
    move = np.eye(states) * 0.9 + 0.1 / states
    emit = np.exp(rng.normal(0, 0.5, (CLASSES, states)))
    emit /= emit.sum(0)
    names = [f"s{k}" for k in range(states)]
    for _ in range(iterations):
        shared = sequences.sparkSession.sparkContext.broadcast((start, move, emit))

        def run(batches, shared=shared):
            total = 0
            for batch in batches:
                total = total + expected_counts(batch.column("classes").to_pylist(), *shared.value)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)))] + [pa.array(c) for c in total.T],
                                                 ["row", *names])
        sums = (sequences.select("classes").mapInArrow(run, "row long, " + ", ".join(f"{c} double" for c in names))
                .groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).toPandas())
        if not len(sums):
            break
        total = np.zeros((CLASSES + states + 1, states))
        total[sums["row"].to_numpy()] = sums[names].to_numpy()
        overall = total[:CLASSES].sum(1, keepdims=True) + 0.1
        emit = total[:CLASSES] + 50 * overall / overall.sum()
        emit /= emit.sum(0)
        move = total[CLASSES:-1] + 1
        move /= move.sum(1, keepdims=True)
        start = total[-1] + 1
        start /= start.sum()
    return start, move, emit


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Train on the rows where ``held_out`` is false or NULL and score all rows.

    Tokens are the words of a text, A-Z as a-z, and one end.  Returns one row per
    input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by single token
    frequencies with one added) and ``score`` (log10 probability by the model).
    NULL, empty and blank texts are just an end.  Repeated rows score alike.
    Without training rows no token is known and all states are alike.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = stage(spark, count_words(training), "hmm-words")
    n_texts = training.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, types = n_words + n_texts, distinct + (n_texts > 0)

    top = counts.orderBy(F.desc("n"), "word").limit(HEAD).toPandas()
    head = top["word"].to_numpy(np.int64).view(np.uint64)
    least = (int(top["n"].iloc[-1]), int(top["word"].iloc[-1])) if len(top) else (0, 0)
    tail = counts.where((F.col("n") < least[0]) | ((F.col("n") == least[0]) & (F.col("word") > least[1])))
    # One more than its count for each word, and one for all unseen words.
    sizes = np.ones(TAIL)
    for row in tail.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        sizes[row["ending"]] += row["n"]

    # The ids stay what they are once they are written.
    sequences = stage(spark, _sequences(docs, head, np.log10(top["n"].to_numpy(float) + 1))
                      .withColumn("id", F.monotonically_increasing_id()), "hmm-sequences")
    model = spark.sparkContext.broadcast((*fit(sequences.where(~F.col("held_out"))), np.log10(sizes)))

    def score(batches):
        *hmm, logs = model.value
        for batch in batches:
            texts = batch.column("classes").to_pylist()
            found = log_likelihoods(texts, *hmm) / np.log(10)
            for i, raw in enumerate(texts):
                x = np.frombuffer(raw, "<u2")
                found[i] -= logs[x[(x >= HEAD) & (x < END)] - HEAD].sum()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*batch.schema.names[:-1], "model"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = sequences.select("id", "doc_id", "held_out", "n_tokens", "head_log", F.size("tail").alias("n_tail"),
                              "classes").mapInArrow(
        score, f"id long, doc_id {kind}, held_out boolean, n_tokens long, head_log double, n_tail int, model double")
    words = sequences.select("id", F.explode("tail").alias("word")).join(tail.select("word", "n"), "word")
    seen = words.groupBy("id").agg(F.count(F.lit(1)).alias("seen"), F.sum(F.log10(F.col("n") + 1)).alias("tail_log"))
    tail_log = F.coalesce("tail_log", F.lit(0.0))
    end_log = float(np.log10(n_texts + 1))
    return scored.join(seen, "id", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - F.col("n_tail") - int(n_texts == 0) + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("head_log") + tail_log + end_log
         - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("model") + tail_log).alias("score"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; every seventh document by the CRC32 of
    its id is held out of training."""
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"),
                       F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
