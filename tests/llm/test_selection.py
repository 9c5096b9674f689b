"""Mixing, sharding, URL rules, quality rules and the whole pipeline."""

import collections
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mapwright.llm.mixing import mix_sources
from mapwright.llm.quality_rules import judge_quality
from mapwright.llm.sharding import permute, shard_rows
from mapwright.llm.url_filters import RULES, absolute_url, filter_urls, page_links
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, copies string"


def test_sources_reach_their_targets(spark):
    rows = [(i, "w " * (i % 9 + 1), "abc"[min(i % 7, 2)], "x") for i in range(3000)]
    rows += [(None, None, None, None), (5000, "x y", None, None), (5000, "x y", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and found_again(found, mix_sources(docs.repartition(7)).collect())
    taken, size, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
        assert r.taken <= 2 * r.size and r.source_size >= r.size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 9 and target[s] <= 2 * size[s] for s in target)
    assert mix_sources(docs.limit(0)).count() == 0


def found_again(a, b):
    return sorted(map(str, a)) == sorted(map(str, b))


def test_higher_odds_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'a b c' text", "'s' source")
    found = mix_sources(docs, mix_share=0.5, odds=(docs["doc_id"] % 2) * 3 + 1).groupBy("doc_id").max("copies").collect()
    share = [sum(r[1] for r in found if r[0] % 2 == k) for k in (0, 1)]
    assert share[1] > 1.5 * share[0] and sum(share) == 2000


def test_permutation_has_no_gaps():
    for n in (1, 2, 3, 17, 1000):
        assert sorted(permute(np.arange(n), n)) == list(range(n))
    assert permute(np.arange(1000), 1000, key=1).tolist() != permute(np.arange(1000), 1000).tolist()


def test_shards_are_even_and_reproducible(spark):
    rows = [(i, None if i % 9 == 0 else "same" if i % 3 else str(i), "s", "x") for i in range(500)] + [(1, "same", "s", "x")] * 5
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("copies", "slot")
    found = shard_rows(docs, 7).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert found_again(found, shard_rows(docs.repartition(5), 7).collect())
    assert shard_rows(docs.limit(0)).count() == 0


def test_url_verdicts_follow_rules_then_aliases(spark):
    link = '<link href="https://two.example.net/es/1" rel="canonical">'  # made-up pages
    rows = [(1, "http://WWW.example.com/en/x?a", None), (2, "https://a.example.com/en/", ""), (3, "http://b.com", ""),
            (4, "https://one.example.org/p", link), (5, "https://two.example.net/es/1/#top", ""), (6, None, link),
            (7, "no address", ""), (8, "http://one.example.org/p?utm_source=x", ""), (9, "http://notexample.com/en/", ""),
            (9, "http://notexample.com/en/", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules, page_links(pages)).collect()}
    assert found == {
        1: ("www.example.com", "/en/x", "www.example.com/en/", "allow"), 2: ("a.example.com", "/en/", "example.com/en/", "block"),
        3: ("b.com", "", None, "allow"), 4: ("one.example.org", "/p", None, "block"),
        5: ("two.example.net", "/es/1/", "net/es/", "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("one.example.org", "/p", None, "block"), 9: ("notexample.com", "/en/", "com/", "allow")}
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_links_to_urls_without_a_page_pass_on_their_rules(spark):
    # made-up pages: their canonical links name addresses that were never fetched
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "https://a.org/x/p?q", link("https://b.net/es/1")), (2, "https://c.net/de/y/p", link("../../es/2")),
            (3, "https://d.org/", link("mailto:someone")), (4, "https://e.org/1", link("//e.net/fr/1")),
            (5, "https://f.org/1", link("https://f.com/1")), (5, "https://f.org/1", link("https://f.net/es/"))]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: r.verdict for r in filter_urls(pages, rules, page_links(pages)).collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow"}


@pytest.mark.parametrize("target", ["https://x.org/", "//h.org/a", "/a/b", "?q=1", "#top", "c", "./c", "../c", "../../../c", "d/e?f"])
def test_relative_links_are_resolved_like_urljoin(spark, target):
    for base in ("http://g.org/a/b/c?x=/y", "http://g.org", "http://g.org/a/"):
        found = spark.range(1).select(absolute_url(F.lit(target), F.lit(base))).first()[0]
        assert found.split("#")[0].rstrip("/") == urljoin(base, target).split("#")[0].rstrip("/")


def test_quality_counts_and_verdicts(spark):
    prose = " ".join(f"w{i % 40 + i // 40 * (i % 2) }" for i in range(80))
    junk = " ".join(f"<{i}|{i * i}>" for i in range(80))
    rows = [(i, prose, "s", "x") for i in range(30)] + [(50, junk, "s", "x"), (51, "a b c a b c\n\na b c a b c\n x", "s", "x"),
                                                        (52, None, None, None), (53, "é É", "s", "x"), (54, "", "s", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("copies", "kept")
    found = {r.doc_id: r for r in judge_quality(docs, docs.where("doc_id < 20")).collect()}
    assert found[0].kept and not found[0].base_failed and not found[50].kept and not found[50].base_failed
    r = found[51]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (13, 13, 0, 1, 12)
    assert (found[52].n_words, found[53].word_chars, found[54].llr) == (0, 2, None) and found[50].n_symbols == 240
    assert judge_quality(docs.limit(0), docs).count() == 0


def test_pipeline_stages_hand_on_documents(spark):
    base = data_dir("odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, function in corpus_pipeline.STAGES[:-1]:
        assert function(spark, docs.limit(0), base).columns == columns, name
    found = corpus_pipeline.run(spark, base)
    assert found.columns == [*columns, "row", "shard", "slot"] and 0.8 * before < found.count() < 1.5 * before
