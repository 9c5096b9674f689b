"""Trained operators against exact sums and held-out accuracy.

All texts are made up for these tests; the insults are invented words.
"""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from mapwright.llm import hidden_markov as hmm
from mapwright.llm.language_id import codewords, identify_languages
from mapwright.llm.toxicity import detect_toxicity

SCHEMA = "doc_id long, text string, lang string, score string"


def sentence(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(1)
    start, move = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2)
    emit = rng.dirichlet(np.ones(hmm.CLASSES), 2).T
    text = [4, 9, 9, 1, hmm.END]
    total = 0
    for path in itertools.product(range(2), repeat=len(text)):
        p = start[path[0]] * emit[text[0], path[0]]
        for a, b, x in zip(path, path[1:], text[1:]):
            p *= move[a, b] * emit[x, b]
        total += p
    long = np.array(text * 200, "<u2")
    found = hmm.log_likelihoods([np.array(text, "<u2").tobytes(), long.tobytes()], start, move, emit)
    state, log = start * emit[long[0]], 0.0
    for x in long[1:]:
        log, state = log + math.log(state.sum()), state / state.sum() @ move * emit[x]
    assert np.allclose(found, [math.log(total), log + math.log(state.sum())])


def test_hidden_markov_model_beats_token_frequencies(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, ["ka", "lo", "mi"] if i % 2 else ["str", "ung", "ech"], 60), "x", "y") for i in range(300)]
    rows += [(900, None, None, None), (901, "", "x", "y"), (None, "kalo", "x", "y"), (5, rows[5][1], "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = hmm.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == len(rows) and sum(r.score for r in held) > sum(r.base_score for r in held)
    empty = {r.doc_id: r for r in found}
    assert empty[900].n_tokens == empty[901].n_tokens == 1 and empty[900].score == empty[901].score < 0
    assert hmm.score_texts(docs.limit(0), F.lit(False)).count() == 0
    alone = hmm.score_texts(docs.limit(3), F.lit(True)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.base_score == 0 for r in alone)


def test_codewords_differ():
    for n in (1, 2, 4, 5, 6, 30):
        assert len(np.unique(codewords(n), axis=0)) == n


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["the", "ing", "and"], "bb": ["ñez", "ción", "que"], "cc": ["sch", "ung", "für"],
                 "dd": ["eau", "éte", "oux"], "ee": ["szy", "rze", "ow"], "ff": ["ija", "ovi", "ka"]}
    rows = [(i, sentence(rng, s, rng.randrange(5, 60)), k, "x") for i, (k, s) in
            enumerate(list(syllables.items()) * 40)]
    odd = [(900, None, "aa", None), (901, "12 -- ", None, "x"), (902, "", "bb", "x"), (None, "theing", None, "x")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id % 4 != 2")).collect()}
    unseen = [r for r in rows if r[0] % 4 == 2]
    assert sum(found[r[0]].lang_pred == r[2] for r in unseen) >= 0.97 * len(unseen)
    assert [found[i].lang_pred for i in (900, 901, 902, None)] == ["und", "und", "und", "aa"]
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_toxic_texts_are_found_among_unlabelled_ones(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(1500):
        text = sentence(rng, ["ka", "lo", "mi", "ne", "ru", "sta"], rng.randrange(5, 80)).split()
        toxic = i % 6 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["Zwurgel", "blofts,", "zwurgelish"])
        rows.append((i, " ".join(text), None, "x"))
        if i % 7 < 3:
            labels.append((i, int(toxic)))
    odd = [(9000, None, None, None), (9001, "", "x", "x"), (None, "a zwurgel", "x", "x")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    labels = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in detect_toxicity(docs, labels).collect()}
    held = [i for i in range(1500) if found[i].held_out]
    assert sum(found[i].predicted == (i % 6 == 0) for i in held) >= 0.97 * len(held)
    assert found[9000].predicted == found[9001].predicted == 0 and found[None].predicted == 1
    assert detect_toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0
    assert detect_toxicity(docs.limit(0), labels).count() == 0


def test_rare_toxic_terms_count_beside_many_common_words(spark):
    # made-up words: each confirmed text has thousands of common words and one rare term
    common = " ".join(f"c{i:05d}" for i in range(31000))
    docs = spark.range(80).selectExpr("id doc_id", f"'{common}' || if(id % 2 = 1, ' zz' || id % 4 || 'quo', '') text")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in detect_toxicity(docs, labels).collect()}
    assert found == {i: i % 2 for i in range(80)}
