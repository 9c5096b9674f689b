"""Ties between sources, input columns named like results, template pages and capitals."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mapwright.llm.decontaminate import with_benchmark_items
from mapwright.llm.mixing import source_targets
from mapwright.llm.ngram_join import near_duplicates
from mapwright.llm.quality_rules import judge_quality
from tests.conftest import data_dir


def filled(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share the mix by weight; what full sources leave goes to the others."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))}
    target, left, budget = {}, set(sizes), share * sum(sizes.values())
    while left:
        level = budget / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in left}
        for s in full:
            target[s] = most * sizes[s]
            budget -= target[s]
        left -= full
    return target


def test_targets_of_equal_sources(spark):
    draw = random.Random(2)
    cases = [(100, 10, 20, 100), (5, 5, 5, 5, 5, 5), (7,), (0, 0, 3)] + [
        tuple(draw.choice([1, 10, 10, 20, 400]) for _ in range(draw.randrange(1, 9))) for _ in range(12)]
    for case in cases:
        sizes = {f"s{i}": n for i, n in enumerate(case)}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
        assert found == pytest.approx(filled(sizes)), case


def test_quality_keeps_columns_named_like_helpers(spark):
    names = ["words", "lines", "buckets", "windows", "twice", "hashes", "total", "score"]
    docs = spark.createDataFrame([(1, "a b " * 40), (2, None)], "doc_id long, text string").select(
        "*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    for r in judge_quality(docs, docs).collect():
        assert [r[n] for n in names] == [f"{n}{r.doc_id}" for n in names]


def test_pipeline_filters_keep_columns_named_like_results(spark):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    names = ["score", "predicted", "held_out", "benchmark_items"]
    docs = docs.select("*", *[F.col("doc_id").alias(n) for n in names])
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_benchmark_leaks):
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns
        assert kept.count() > 100 and kept.where(" OR ".join(f"{n} != doc_id" for n in names)).count() == 0


def test_benchmark_items_in_capitals_are_found(spark):
    item = "какая река течёт через этот старый город на севере страны. это волга и её притоки"
    docs = spark.createDataFrame([(1, f"начало {item.upper()} конец"), (2, "совсем другой текст о погоде")], "doc_id long, text string")
    found = with_benchmark_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: [h.item_id for h in r.benchmark_items] for r in found} == {1: [7], 2: []}


def components(texts):
    def grams(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    sets, group = {i: grams(t) for i, t in texts}, {i: i for i, _ in texts}
    for a, b in itertools.combinations(sets, 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_template_pages_link_only_where_similar(spark):
    draw = random.Random(5)
    template = [f"t{i}" for i in range(100)]
    texts = []
    for i in range(260):
        own = [f"w{draw.randrange(10 ** 6)}" for _ in range(draw.choice([0, 1, 4, 8, 9, 10, 16, 25]))]
        cut = template[:draw.choice([100, 100, 90])]
        texts.append((i, " ".join(own + cut if draw.random() < 0.5 else cut + own)))
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(6)).collect()
    assert {r.doc_id: r.component_id for r in found} == components(texts)
