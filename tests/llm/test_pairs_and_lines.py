"""Near duplicates, spread lines and benchmark items against brute force.

All texts are made up for these tests.
"""

import random
import re

import pyarrow as pa
import pytest

from mapwright.llm.decontaminate import build_index, search, with_benchmark_items
from mapwright.llm.line_spread import remove_spread_lines
from mapwright.llm.ngram_join import near_duplicates
from mapwright.llm.words import Words

SCHEMA = "doc_id long, text string, source string, n long"


def words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    quoted = " ".join(words(rng, 30))
    rows = []
    for i in range(60):
        text = words(rng, rng.choice([3, 8, 40, 120]))
        rows.append(" ".join(text) + (" " + quoted if i % 3 == 0 else ""))
        for _ in range(i % 4):
            copy = list(text)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(99))
            rows.append("\t".join(copy).upper() if i % 2 else "\n".join(copy))
    base = words(rng, 100)
    for i in range(60):  # one large group of near copies
        rows.append(" ".join(base[:i] + ["x" + str(i)] + base[i + 1:]))
    rows += [None, None, "", " \n\t", "One", "one", "é É", "word " * 3000]
    return [(i * 3 + 1, t, "s" + str(i % 7), i) for i, t in enumerate(rows)]


def test_words_split_on_ascii_space_only():
    w = Words(pa.array([None, " Ab c\x0bd ", "", "x", "É\x1f"]))
    assert w.first.tolist() == [0, 0, 2, 2, 3, 4]
    assert [bytes(w.data[a:b]).decode() for a, b in zip(w.start, w.end)] == ["ab c", "d", "x", "É\x1f"]


def test_near_duplicates_match_brute_force(spark, corpus):
    sets = {}
    for i, text, *_ in corpus:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    found = near_duplicates(spark.createDataFrame(corpus, SCHEMA)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), label[i]) for i in sets}
    assert len(found) == len(corpus)


def test_near_duplicates_without_ids_or_rows(spark):
    text = "a b c d e f g"
    rows = [(None, text, "s", 1), (7, text, None, None), (7, text, None, None), (None, "other words here", "s", 1)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.component_id or 0, r.copies) for r in found) == [(0, 1), (7, 3), (7, 3), (7, 3)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_spread_lines_keep_their_first_occurrence(spark):
    notice = "All rights are reserved here"
    rows = [(i, f"text {i}\n{notice if i % 2 else notice.upper() + ' '}", f"s{i % 6}", i) for i in range(12)]
    rows += [(100 + i, "only five sites see  this\nshort", f"s{i % 4}", 0) for i in range(20)]
    rows += [(200, None, None, None), (201, "", "s1", 1)]
    found = {r.doc_id: r for r in remove_spread_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].text == rows[0][1] and found[0].removed == []
    assert all(found[i].text == f"text {i}" and found[i].removed == [1] for i in range(1, 12))
    assert all(found[100 + i].removed == [] for i in range(20))
    assert found[200].text is None and found[200].n_lines == 0 and found[201].text == ""
    assert remove_spread_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_lines_are_removed_when_widely_spread(spark):
    rows = [(i, f"text {i}\nAll rights reserved.\n\n{'Home' if i < 9 else 'Yes ' + str(i)}", f"s{i}", i) for i in range(12)]
    found = {r.doc_id: r.removed for r in remove_spread_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: []} | {i: [1] for i in range(1, 12)}
    fewer = remove_spread_lines(spark.createDataFrame(rows, SCHEMA), min_sites_short=9).collect()
    assert {r.doc_id: r.removed for r in fewer} == {0: []} | {i: [1, 3] if i < 9 else [1] for i in range(1, 12)}


def test_benchmark_search_returns_all_items_above_the_threshold():
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, rng.randrange(3, 40)))) for i in range(70)] + [(99, " "), (98, None)]
    index = build_index(items)
    assert 99 not in index.ids and 98 not in index.ids
    for _ in range(200):
        query = sorted({rng.randrange(len(index.terms)) for _ in range(rng.randrange(1, 60))})
        scores = {}
        for term in query:
            for k in range(*index.block_opens[index.block_first[term:term + 2]]):
                scores[index.items[k]] = scores.get(index.items[k], 0) + index.impacts[k]
        want = {i for i, s in scores.items() if s >= 0.3}
        assert {i for i, _ in search(index, pa.array(query).to_numpy(), 0.3)} == want


def test_benchmark_items_are_found_inside_texts(spark):
    rng = random.Random(9)
    items = [(i, " ".join(words(rng, 25)) + ". " + " ".join(words(rng, 6)) + ".") for i in range(30)]
    question = items[3][1].split(". ")[0]
    fill = [" ".join(words(rng, n)) for n in (0, 5, 70, 500)]
    rows = [(i, f"{fill[i % 4]} {items[i][1].upper()} {fill[(i + 1) % 4]}", "s", i) for i in range(12)]
    rows += [(50, question + " " + fill[2], "s", 0), (51, fill[3], "s", 0), (52, None, None, None), (53, "", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n", "item_id")
    bench = spark.createDataFrame(items + [(None, None), (40, "")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.benchmark_items] for r in with_benchmark_items(docs, bench).collect()}
    assert found == {i: [i] for i in range(12)} | {50: [], 51: [], 52: [], 53: []}
    assert with_benchmark_items(docs, bench.limit(0)).where("size(benchmark_items) > 0").count() == 0


def test_benchmark_items_with_short_answers_are_found(spark):
    items = [(1, "Which river runs through the old town and under nine stone bridges? Osel."),
             (2, "Name the two metals that the smith of the northern village melts. Tin, lead.")]
    river, metals = (text for _, text in items)
    rows = ["so### " + river + "### and%%% on", "\u201c" + metals + "\u201d&&& more", river.replace("stone bridges", "stone arches"),
            river.replace(" Osel.", ""), metals.replace("Tin, lead.", "Nobody knows."), river.replace("? ", "?")]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(rows)], SCHEMA)
    found = with_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: [x.item_id for x in r.benchmark_items] for r in found} == {
        0: [1], 1: [2], 2: [1], 3: [], 4: [], 5: [1]}


def test_benchmark_items_are_found_beside_better_scoring_passages(spark):
    rng = random.Random(4)
    question, answer = words(rng, 40), words(rng, 12)
    item = " ".join(question) + ". " + " ".join(answer)
    altered = " ".join(question[:36] + ["else"] * 4) + ". " + " ".join(answer)
    mixed = question + answer
    rng.shuffle(mixed)
    far = " ".join("fill" + str(i) for i in range(400))
    # The second text has all words of the item in another order, far from the altered copy.
    rows = [(0, altered, "s", 0), (1, item, "s", 0), (2, f"{altered} {far} {' '.join(mixed)}", "s", 0), (3, far, "s", 0),
            (4, item, "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    found = with_benchmark_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    scores = {r.doc_id: [x.score for x in r.benchmark_items] for r in found}
    assert {i: len(s) for i, s in scores.items()} == {0: 1, 1: 1, 2: 1, 3: 0, 4: 1}
    assert scores[0][0] < 0.99 and scores[2][0] < 0.99 < scores[1][0]


def test_long_benchmark_items_are_found(spark):
    item = " ".join(f"w{i}" for i in range(900)) + ". " + " ".join(f"a{i}" for i in range(8))
    fill = " ".join(f"fill{i}" for i in range(150))
    part = " ".join(item.split()[:400])  # without the answer
    docs = spark.createDataFrame([(0, f"{fill} {item} {fill}", "s", 0), (1, f"{fill} {part}", "s", 0)], SCHEMA)
    bench = spark.createDataFrame([(5, "short one. yes"), (6, item)], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.benchmark_items] for r in with_benchmark_items(docs, bench).collect()}
    assert found == {0: [6], 1: []}


def test_punctuation_can_separate_words():
    w = Words(pa.array(["\u00abAb\u00bb,c\u2019d### ***", "\u3001", "x\u3002", "e\u0301", None]), punctuation=False)
    assert [bytes(w.data[a:b]).decode() for a, b in zip(w.start, w.end)] == ["ab", "c", "d", "x", "e\u0301"]
    assert w.first.tolist() == [0, 3, 3, 4, 5, 5]


def test_a_benchmark_searched_in_several_passes_gives_the_same_items(spark, monkeypatch):
    rng = random.Random(12)
    text = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    items = [(i, f"{text(30)}. {text(8)}") for i in range(40)]
    rows = [(i, f"{text(i)} {items[i][1]} {text(20)} {items[(i * 7) % 40][1]}", "kept") for i in range(0, 40, 3)]
    rows += [(100, text(300), "kept"), (101, None, None), (101, None, None), (102, "", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, benchmark_items string")
    bench = spark.createDataFrame(items, "item_id long, text string")

    def found():
        got = with_benchmark_items(docs, bench)
        assert got.columns == docs.columns
        return sorted((r.doc_id, [x.item_id for x in r.benchmark_items]) for r in got.collect())
    once = found()
    assert all({i, (i * 7) % 40} <= set(hits) for i, hits in once if i < 100) and not any(h for i, h in once if i >= 100)
    monkeypatch.setattr("mapwright.llm.decontaminate.INDEX_BYTES", 2000)
    assert found() == once
