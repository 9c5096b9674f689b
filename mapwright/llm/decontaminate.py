"""Find benchmark items inside training texts.

The benchmark items are the indexed documents of a BM25 search and every
passage of every training text is a query.  Item scores are divided by the score
an item gives itself, so one threshold fits short and long items.  Items longer
than a passage are indexed in pieces, and one piece leads to the item.  The search
returns every item above the threshold, pruned as in block-max WAND: a passage
whose terms' best scores cannot reach the threshold is skipped, then blocks of
items whose best scores cannot reach it are, and only the rest is scored.

Every passage above the threshold is checked, and the best that passes is
reported.  It passes if both parts of the item occur in it: its question (all but
the last sentence) and its answer (the last sentence).  Overlap is the share of
the part's neighbouring word pairs.  One altered word would spoil all pairs of a
short answer, so those before it count too; the answer's own words must then
occur as well, or the question alone would do.  Punctuation only separates words,
so marks put around a copied item do not hide it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.llm.words import Words, blocks, mix
from mapwright.session import stage

K1, B = 1.2, 0.75
PASSAGE = 64           # words; a query is two neighbouring passages
ITEM_BLOCK = 8         # items per block of the index
ANSWER_PAIRS = 5       # word pairs at least by which an answer is recognized
# An index is broadcast, so it holds at most this much item text; a larger
# benchmark is searched in several passes.
INDEX_BYTES = 16 << 20


@dataclass
class Index:
    """Postings by term: items and impacts, and blocks with their best impacts.

    Each piece of a long item is an item of its own here; ``whole`` has its place
    in ``ids`` and ``parts``.
    """

    ids: list
    terms: np.ndarray
    best: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_first: np.ndarray
    block_ids: np.ndarray
    block_best: np.ndarray
    block_opens: np.ndarray
    parts: list
    whole: np.ndarray


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _words(texts: pa.Array) -> Words:
    """Words without punctuation, all letters in lower case."""
    return Words(pc.utf8_lower(texts), lower=False, punctuation=False)


def build_index(items: list[tuple]) -> Index:
    """Index ``(item_id, text)`` rows; items without words are left out."""
    sentences = [re.split(r"[.?!][\x20\x09-\x0D]+", text or "") for _, text in items]
    words = _words(pa.array([s for item in sentences for s in item], pa.string()))
    hashes, sizes = words.hashes(), np.diff(words.first)
    ends = np.cumsum([0] + [len(item) for item in sentences])
    ids, parts, rows, whole = [], [], [], []
    for (item_id, _), opens, closes in zip(items, ends[:-1], ends[1:]):
        a, b = words.first[opens], words.first[closes]
        if b > a:
            filled = sizes[opens:closes]
            answer = int(filled[filled > 0][-1])
            pairs = _pairs(hashes[a:b])
            cut = max(0, len(pairs) - answer)
            parts.append((pairs[:cut], pairs[max(0, min(cut, len(pairs) - ANSWER_PAIRS)):], hashes[b - answer:b], b - a))
            for piece in np.array_split(hashes[a:b], -(-(b - a) // PASSAGE)):
                rows.append(np.unique(piece, return_counts=True))
                whole.append(len(ids))
            ids.append(item_id)
    sizes = np.array([c.sum() for _, c in rows], float)
    term = np.concatenate([np.zeros(0, np.uint64)] + [t for t, _ in rows])
    count = np.concatenate([np.zeros(0)] + [c for _, c in rows])
    item = np.repeat(np.arange(len(rows)), [len(t) for t, _ in rows])
    terms, term = np.unique(term, return_inverse=True)
    df = np.bincount(term, minlength=len(terms))
    idf = np.log(1 + (len(rows) - df + 0.5) / (df + 0.5))
    norm = K1 * (1 - B + B * sizes[item] / max(sizes.mean(), 1)) if len(rows) else count
    impact = idf[term] * count * (K1 + 1) / (count + norm)
    impact /= np.bincount(item, impact, minlength=len(rows))[item]
    order = np.lexsort((item, term))
    term, item, impact = term[order], item[order], impact[order]
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    opens = np.flatnonzero(np.diff(term * (len(rows) + 1) + item // ITEM_BLOCK, prepend=-1))
    return Index(ids, terms, np.maximum.reduceat(impact, first[:-1]) if len(terms) else impact, item,
                 impact, np.searchsorted(term[opens], np.arange(len(terms) + 1)), item[opens] // ITEM_BLOCK,
                 np.maximum.reduceat(impact, opens) if len(opens) else impact, np.append(opens, len(item)), parts, np.array(whole, int))


def _gather(first: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """All places in ``lists``, where list k goes from ``first[k]`` up to ``first[k + 1]``."""
    sizes = first[lists + 1] - first[lists]
    return np.repeat(first[lists] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def search(index: Index, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
    """All items scoring at least ``threshold`` for a query of distinct terms.

    Postings are read only in blocks whose best scores can reach it.
    """
    at = _gather(index.block_first, terms)
    bound = np.bincount(index.block_ids[at], index.block_best[at])
    live = bound >= threshold - 1e-9
    if not live.any():
        return []
    at = _gather(index.block_opens, at[live[index.block_ids[at]]])
    scores = np.bincount(index.items[at], index.impacts[at])
    return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= threshold - 1e-9)]


def _overlap(part: np.ndarray, pairs: np.ndarray) -> float:
    return float(np.isin(part, pairs).mean()) if len(part) else 1.0


def _hits(index: Index, words: Words, threshold: float, overlap: float):
    """(text, item, score, question overlap, answer overlap) of a block of texts."""
    hashes, text = words.hashes(), words.text_of_word()
    if not len(hashes) or not len(index.terms):
        return
    place = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[place] == hashes)
    # Number the passages of all texts; a gap after each text keeps texts apart.
    per_text = -(-np.diff(words.first) // PASSAGE) + 1
    base = np.cumsum(per_text) - per_text
    passage = base[text[known]] + (known - words.first[text[known]]) // PASSAGE
    both = np.unique(passage * len(index.terms) + place[known])
    passage, term = both // len(index.terms), both % len(index.terms)
    bound = np.bincount(passage, index.best[term], minlength=per_text.sum() + 1)
    first = np.searchsorted(passage, np.arange(per_text.sum() + 2))
    likely = bound[:-1] + bound[1:] >= threshold
    likely[base + per_text - 1] = False  # from a gap, a query would be the next text's
    pairs, found = _pairs(hashes), {}
    for p in np.flatnonzero(likely):
        query = np.unique(term[first[p]:first[p + 2]])
        t = int(np.searchsorted(base, p, "right")) - 1
        at = words.first[t] + int(p - base[t]) * PASSAGE
        for piece, score in search(index, query, threshold):
            item = int(index.whole[piece])
            if score <= found.get((t, item), (0,))[0]:
                continue
            question, answer, own, size = index.parts[item]
            a, b = max(words.first[t], at - size), min(words.first[t + 1], at + 2 * PASSAGE + size)
            near = pairs[a:b - 1]
            shares = _overlap(question, near), min(_overlap(answer, near), _overlap(own, hashes[a:b]))
            if min(shares) >= overlap:
                found[t, item] = score, *shares
    for (t, item), hit in found.items():
        yield t, item, *hit


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.6,
                         text: str = "text", item_id: str = "item_id", item_text: str = "text",
                         into: str = "benchmark_items") -> DataFrame:
    """Add to each text the benchmark items it contains.

    Keeps the rows and columns of ``docs`` and adds ``into`` (replaced if it
    exists): an array of structs with ``item_id``, ``score`` (share of the item's own
    BM25 score, or of its best piece's, reached by the best passage that holds it), ``question_overlap`` and
    ``answer_overlap``; empty for clean texts.  Letter case does not count.  An item of one
    sentence is all answer.  Texts and items without words, such as NULL, empty
    and blank ones or punctuation alone, match nothing.
    Repeated items are reported once each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    passes = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES + 1
    kind = (f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, score: double, "
            "question_overlap: double, answer_overlap: double>>")

    def finder(shared):
        @F.arrow_udf(kind)
        def find(texts: pa.Array) -> pa.Array:
            index, ends, rows = shared.value, [0], []
            for block in blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
                hits = sorted(_hits(index, _words(block.column("text")), threshold, overlap))
                ends += (len(rows) + np.searchsorted([h[0] for h in hits], np.arange(len(block)), "right")).tolist()
                rows += hits
            fields = [pa.array([index.ids[h[1]] for h in rows], item_type)] + [
                pa.array([h[k] for h in rows], pa.float64()) for k in (2, 3, 4)]
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                fields, ["item_id", "score", "question_overlap", "answer_overlap"]))
        return find

    item_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    def search_part(k, texts):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        rows = [(r["item_id"], r["text"]) for r in part.orderBy("item_id", "text").collect()]
        return finder(spark.sparkContext.broadcast(build_index(rows)))(texts)

    if passes == 1:
        return docs.withColumn(into, search_part(0, F.col(text)))
    # One job per index, so that a worker holds one at a time.  The row numbers
    # stay what they are once they are written.
    docs = stage(spark, docs.withColumn("__row", F.monotonically_increasing_id()), "benchmark-texts")
    found = [stage(spark, docs.select("__row", search_part(k, F.col(text)).alias("__found"))
                   .where(F.size("__found") > 0), "benchmark-hits") for k in range(passes)]
    hits = reduce(DataFrame.unionByName, found).groupBy("__row").agg(
        F.array_sort(F.flatten(F.collect_list("__found"))).alias("__found"))
    return (docs.join(hits, "__row", "left").withColumn(into, F.coalesce("__found", F.array().cast(kind)))
            .drop("__row", "__found"))


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table inside the whole ``documents`` table: a row
    for each document and item it contains."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return with_benchmark_items(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).select(
        "doc_id", F.inline("benchmark_items"))
