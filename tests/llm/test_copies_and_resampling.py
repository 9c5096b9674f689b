"""Exact duplicates, CRC-32 spans and importance resampling against brute force."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np

from mapwright.llm.crc import BLOCK, crc32_spans
from mapwright.llm.exact_duplicates import HEAD_CHARS, deduplicate_documents, exact_duplicates
from mapwright.llm.resampling import importance_resample, resample_documents


def test_largest_id_of_equal_texts_stays(spark):
    long = "x" * HEAD_CHARS
    rows = [(1, long + "a"), (2, long + "b"), (3, long + "a"), (4, None), (5, ""), (6, "é"), (7, "ab"), (8, "ab "),
            (None, "ab"), (None, "alone"), (9, "twice"), (9, "twice"), (10, "z" * 200_000)]
    rows += [(100 + i, "hot") for i in range(50)]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, source string, __size int")
    found = exact_duplicates(docs.repartition(5), carry=["source", "__size"]).collect()
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    expected = [(i, max((x for x in groups[t or ""] if x is not None), default=None), len(groups[t or ""])) for i, t in rows]
    assert sorted(map(str, expected)) == sorted(str(tuple(r[:3])) for r in found)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept) and {r.source for r in found} == {"s"}
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_document_table_is_deduplicated(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    size = collections.Counter(texts.values())
    keep = {}
    for i, t in texts.items():
        keep[t] = max(i, keep.get(t, i))
    found = deduplicate_documents(spark, odd_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        t = texts[r.doc_id]
        assert r[1:] == (keep[t], size[t], r.doc_id == keep[t], hashlib.sha256(t.encode()).hexdigest())


def test_crc_of_spans_of_any_length():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    spans = [(a, a + n) for n in (1, 2, 3, 4, 5, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK, 3 * BLOCK + 7) for a in (0, 11)]
    found = crc32_spans(data, *np.array(spans).T)
    assert found.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]
    assert len(crc32_spans(data, np.zeros(0, int), np.zeros(0, int))) == 0


def brute_force(docs, target, sizes, percent, least):
    """The draw, one document at a time."""
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i:i + n]) for n in range(sizes[0], sizes[1] + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    s, t = (collections.Counter(b for x in texts for b in features(x)[1]) for texts in ([x for _, x in docs], target))
    n_s, n_t = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= least))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(order[:percent * len(order) // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_resampling_equals_brute_force(spark):
    texts = ["Alpha beta-gamma 12 ", "É été ALPHA\x00x ", "w" * 700 + " tail "]
    rows = [(i, None if i % 11 == 0 else "" if i % 13 == 0 else texts[i % 3] * (i % 9)) for i in range(120)]
    target = ["alpha Beta", None, "tail tail"]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, rank int").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for sizes in ((1, 1), (1, 3)):
        found = importance_resample(docs, wanted, sizes=sizes, percent=30, min_words=4).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, target, sizes, 30, 4)
    assert importance_resample(docs.limit(0), wanted).count() == 0
    assert importance_resample(docs, wanted.limit(0)).count() == len(rows)


def test_document_table_is_resampled(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    found = resample_documents(spark, odd_dir).collect()
    assert sorted(map(tuple, found)) == brute_force(docs, target, (1, 1), 10, 20)
