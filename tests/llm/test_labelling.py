"""Language, quality and toxicity: held-out accuracy on generated text, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from starlens.llm.fitted_sample import fit_on_sample
from starlens.llm import language_id, quality, toxicity
from starlens.llm.language_id import CrossParser, Alphabet, identify_languages, suffix_automaton
from starlens.llm.quality import GradeModel, grade_texts
from starlens.llm.toxicity import SparseModel, score_toxicity
from tests.llm.rows import WORDS, odd_texts, prose, table


def test_suffix_automaton_accepts_exactly_the_substrings():
    rng = random.Random(3)
    codes = [rng.randrange(3) for _ in range(60)]
    moves = suffix_automaton(codes)
    inside = {tuple(codes[i:j]) for i in range(60) for j in range(i, 61)}
    for _ in range(2000):
        word = tuple(rng.randrange(3) for _ in range(rng.randrange(1, 8)))
        state = 0
        for c in word:
            state = moves[state].get(c, -1) if state >= 0 else -1
        assert (state >= 0) == (word in inside)


def test_phrase_counts_equal_a_greedy_parse():
    rng = random.Random(5)
    train = prose(rng, 200)
    parser = CrossParser.fit({"en": [train]})
    text = prose(rng, 25, "de")[:250]
    plain = text.lower()
    phrases, at = 0, 0
    while at < len(plain):
        size = 1
        while at + size < len(plain) and plain[at:at + size + 1] in train:
            size += 1
        phrases, at = phrases + 1, at + size
    cost, lettered = parser.costs(Alphabet(parser.letters), [text])
    assert lettered[0]
    # A letter unknown to the training text is a phrase of its own and may merge with the next one.
    assert abs(cost[0, 0] * len(plain) / parser.bits[0] - phrases) <= sum(c not in train for c in plain)


def test_scripts_with_more_letters_than_codes_are_told_apart():
    # made up for the test: three languages of 400 letters each, of which two share all letters
    rng = random.Random(7)
    ideographs, syllables = [chr(0x4E00 + i) for i in range(400)], [chr(0xAC00 + i) for i in range(400)]
    words = {lang: ["".join(rng.choices(letters, k=3)) for _ in range(60)]
             for lang, letters in (("a", ideographs), ("b", syllables), ("c", syllables))}
    parser = CrossParser.fit({lang: ["".join(rng.choices(w, k=800))] for lang, w in words.items()})
    texts = ["".join(rng.choices(words[lang], k=30)) for lang in "abcabc"]
    costs, _ = parser.costs(Alphabet(parser.letters), texts)
    assert [parser.languages[i] for i in costs.argmin(1)] == list("abcabc")


def test_every_letter_is_its_own(monkeypatch):
    # made up for the test: no two neighbours of the text stand together in the training text
    letters = "".join(chr(0x4E00 + i) for i in range(300))
    text = "".join(letters[(i * 7 + 126) % 300] for i in range(100))
    found = []
    for cells in (1 << 26, 0):  # all moves in a table, and only those there are
        monkeypatch.setattr(language_id, "DENSE_CELLS", cells)
        parser = CrossParser.fit({"a": [letters], "b": [text]})
        costs, _ = parser.costs(Alphabet(parser.letters), [text, "x" + letters[:50]])
        found.append((costs / parser.bits).tolist())
    assert found[0] == found[1]
    assert found[0][0][0] * 100 == pytest.approx(100) and found[0][0][1] * 100 == pytest.approx(1)


def test_shared_headers_are_not_learnt(spark):
    rng = random.Random(2)
    langs = [list(WORDS)[i % 3] for i in range(120)]
    header = prose(rng, 150)  # the same English header before every text
    docs = table(spark, [header + " " + prose(rng, 600, lang) for lang in langs], lang=langs)
    bare = table(spark, [prose(rng, 30, lang) for lang in langs], lang=langs)
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(bare, docs.union(docs)).collect()}
    assert np.mean([found[i] == langs[i] for i in range(120)]) > 0.95


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    langs = [list(WORDS)[i % 3] for i in range(150)]
    docs = table(spark, [prose(rng, 30, lang) for lang in langs], lang=langs)
    found = {r["doc_id"]: r for r in identify_languages(docs, docs.where("doc_id < 90")).collect()}
    assert len(found) == 150
    assert np.mean([found[i]["lang_pred"] == langs[i] for i in range(90, 150)]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_language_of_odd_rows(spark):
    texts = odd_texts()
    docs = table(spark, texts)
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, docs).collect()}
    lettered = [bool(t) and any(c.isalpha() for c in t) for t in texts]
    assert [found[i] for i in range(len(texts))] == ["en" if x else "und" for x in lettered]
    assert {r["lang_pred"] for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs).count() == 0


def test_ordinal_weights_are_the_likeliest():
    """At the fitted weights and thresholds no small step makes the ratings likelier."""
    rng = random.Random(11)
    grades = [rng.randrange(3) for _ in range(200)]
    texts = pa.array([" ".join(rng.choice(["good", "fine", "bad", "poor"][max(0, 2 - g):4 - g]) for _ in range(4)) for g in grades])
    model = GradeModel.fit(texts, grades, bits=6, steps=6000, rate=0.02, decay=0.01)
    doc, bucket, value = quality.features(texts, 6)

    def loss(weights, thresholds):
        total = 0.0
        for i, grade in enumerate(grades):
            margin = sum(weights[b] * v for b, v in zip(bucket[doc == i], value[doc == i]))
            above = [1.0, *(1 / (1 + np.exp(t - margin)) for t in thresholds), 0.0]
            total -= np.log(above[grade] - above[grade + 1])
        return total / len(grades) + 0.01 / 2 * (weights ** 2).sum()

    weights = model.weights.astype(float)
    for k in sorted(set(bucket.tolist())):
        step = np.eye(64)[k] * 1e-3
        assert abs(loss(weights + step, model.thresholds) - loss(weights - step, model.thresholds)) / 2e-3 < 2e-3
    for step in np.eye(2) * 1e-3:
        assert abs(loss(weights, model.thresholds + step) - loss(weights, model.thresholds - step)) / 2e-3 < 2e-3


def test_sparse_weights_equal_a_plain_version():
    """The same update written for one weight at a time, over the same order of texts."""
    rng = random.Random(12)
    texts = pa.array([prose(rng, 8, "en" if i % 3 else "de") for i in range(80)])
    labels = [int(i % 3 == 0) for i in range(80)]
    model = SparseModel.fit(texts, labels, bits=10, alpha=0.5, l1=0.7, l2=0.1, epochs=3)
    bucket, begin = toxicity.features(texts, 10)
    z, n = {}, {}

    def weight(k):
        pull = 0.0 if k is None else 0.7
        if abs(z.get(k, 0.0)) <= pull:
            return 0.0
        shrunk = z[k] - (pull if z[k] > 0 else -pull)
        return -shrunk / ((1 + n[k] ** 0.5) / 0.5 + (0.0 if k is None else 0.1))

    order = np.random.default_rng(17)
    for _ in range(3):
        for row in order.permutation(80):
            keys = [None, *bucket[begin[row]:begin[row + 1]].tolist()]
            weights = {k: weight(k) for k in keys}
            error = 1 / (1 + np.exp(-sum(weights.values()))) - labels[row]
            for k in keys:
                before = n.get(k, 0.0)
                z[k] = z.get(k, 0.0) + error - ((before + error ** 2) ** 0.5 - before ** 0.5) / 0.5 * weights[k]
                n[k] = before + error ** 2
    expected = {k: weight(k) for k in sorted(k for k in z if k is not None) if weight(k)}
    assert model.buckets.tolist() == list(expected) and len(expected) > 5
    assert model.weights == pytest.approx(list(expected.values())) and model.intercept == pytest.approx(weight(None))


def graded(rng: random.Random, grade: int) -> str:
    """Text with more shouting the lower its grade."""
    return " ".join(w if rng.random() < 0.25 * (grade + 1) else w.upper() + "!!"
                    for w in prose(rng, 60).split())


def test_four_ordered_grades():
    rng = random.Random(2)
    grades = [rng.randrange(4) for _ in range(900)]
    texts = [graded(rng, g) for g in grades]
    model = GradeModel.fit(pa.array(texts[:600]), grades[:600])
    assert (np.diff(model.thresholds) > 0).all()
    tails = model.tails(pa.array(texts[600:]))
    assert (np.diff(tails, axis=1) <= 0).all()
    expected = tails.sum(1)
    assert np.corrcoef(expected, grades[600:])[0, 1] > 0.9


def test_quality_of_odd_rows(spark):
    rng = random.Random(4)
    texts = odd_texts() + [graded(rng, 3 * (i % 2)) for i in range(200)]
    docs = table(spark, texts)
    first = len(odd_texts())
    ratings = spark.createDataFrame([(i, (i - first) % 2) for i in range(first, len(texts))] + [(0, None), (None, 1)],
                                    "doc_id long, grade int")
    found = {r["doc_id"]: r for r in grade_texts(docs, ratings).collect()}
    assert len(found) == len(texts)
    assert np.mean([found[i]["accepted"] == bool((i - first) % 2) for i in range(first, len(texts))]) > 0.97
    assert all(0 <= r["tail"] <= 1 for r in found.values())
    unrated = grade_texts(docs, ratings.limit(0)).collect()
    assert all(r["accepted"] and r["expected_grade"] is None for r in unrated)
    assert all(r["accepted"] for r in grade_texts(docs, ratings.where("grade = 1")).collect())
    assert grade_texts(docs.limit(0), ratings).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    texts, marks = [], []
    for i in range(800):
        words = prose(rng, 40).split()
        if i % 4 == 0:
            # Made-up stand-ins for insults.
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(["grumblewort", "snotfink", "dunderclod"])
        texts.append(" ".join(words))
        marks.append(int(i % 4 == 0))
    docs = table(spark, texts + odd_texts())
    labels = spark.createDataFrame([(i, marks[i]) for i in range(600)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert len(found) == 800 + len(odd_texts())
    assert np.mean([found[i]["predicted"] == marks[i] for i in range(600, 800)]) > 0.97
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())
    assert found[800]["score"] == found[801]["score"]
    assert score_toxicity(docs, labels.limit(0)).where("score <> 0.5").count() == 0


def test_toxicity_weights_are_sparse():
    rng = random.Random(7)
    texts = [prose(rng, 50) + (" snotfink" if i % 5 == 0 else "") for i in range(500)]
    model = SparseModel.fit(pa.array(texts), [int(i % 5 == 0) for i in range(500)])
    assert 0 < len(model.buckets) < 300


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_models_accept_blocks_without_words(texts):
    model = SparseModel.fit(pa.array(["a b", "c d"]), [0, 1])
    assert len(model.scorer()(pa.array(texts, pa.string()))) == len(texts)


def test_the_training_task_is_bounded_by_bytes(spark):
    # made up for the test: a few labelled texts are very long
    texts = ["x" * (90_000 if i % 10 == 0 else 900) + str(i) for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, grade int")

    def trained(limit):
        return fit_on_sample(docs, labels, "doc_id", "text", "grade", 1000, lambda t, m: t.to_pylist(), max_bytes=limit)

    some = trained(200_000)
    assert 100_000 < sum(map(len, some)) <= 200_000 and set(some) < set(texts)
    assert set(trained(2_000_000)) == set(texts) and trained(10) == []


def test_repeated_ids_do_not_swell_the_sample(spark):
    # made up for the test: one id holds most documents, and every label stands three times
    docs = spark.createDataFrame([(max(0, i - 2000), f"text {i}") for i in range(2100)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] * 3, "doc_id long, grade int")
    texts, marks = fit_on_sample(docs, labels, "doc_id", "text", "grade", 100, lambda t, m: (t.to_pylist(), m))
    assert len(texts) == len(set(texts)) == 100
    assert sum(marks) == 50
    assert all(m == (int(t.split()[1]) - 2000) % 2 for t, m in zip(texts, marks) if int(t.split()[1]) > 2000)
