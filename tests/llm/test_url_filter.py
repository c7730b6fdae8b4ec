"""Character models against a plain version, rules, thresholds and held-out URLs. All addresses are made up."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starlens.llm.url_filter import (AFTER, BEFORE, best_threshold, character_chances, judge_urls, longest_rule,
                                     url_host, url_path)

ROWS = "page_id long, url string, accepted boolean"


def plain_chances(texts: list[str], others: list[str], order: int) -> dict[str, float]:
    """Chance of each window's last character, by recursion over ever shorter contexts."""
    def windows(text):
        padded = BEFORE * order + text + AFTER
        return [padded[i:i + order + 1] for i in range(len(padded) - order)]

    grams, followers, totals = Counter(), defaultdict(set), Counter()
    for text in texts:
        for w in windows(text):
            for n in range(order + 1):
                gram = w[order - n:]
                grams[gram] += 1
                totals[gram[:-1]] += 1
                followers[gram[:-1]].add(gram[-1])
    every = {w for text in texts + others for w in windows(text)}
    known = len({w[-1] for w in every})

    def chance(gram):
        if not gram:
            return 1 / known
        shorter = chance(gram[1:])
        kinds = len(followers[gram[:-1]])
        total = totals[gram[:-1]] + kinds
        return (grams[gram] + kinds * shorter) / total if total else shorter

    return {w: chance(w) for w in every}


def test_chances_equal_a_plain_version(spark):
    good, bad, order = ["abcab", "abd", "é"], ["xyx", "abx", ""], 2
    counts: dict = defaultdict(lambda: [0, 0])
    for i, texts in enumerate((good, bad)):
        for text in texts:
            padded = BEFORE * order + text + AFTER
            for at in range(len(padded) - order):
                counts[padded[at:at + order + 1]][i] += 1
    table = spark.createDataFrame([(w, *n) for w, n in counts.items()], "window string, good long, bad long")
    found = {r["window"]: (r["good"], r["bad"]) for r in character_chances(table, order, ("good", "bad")).collect()}
    expected = [plain_chances(good, bad, order), plain_chances(bad, good, order)]
    assert found.keys() == expected[0].keys()
    for window, pair in found.items():
        assert pair == pytest.approx([e[window] for e in expected])


def test_parts_and_rules(spark):
    rules = ["com/", "example.com/en/", "www.example.com/en/", "net/es/"]
    cases = [
        ("http://A.Example.COM/en/1?x=/en/", "a.example.com", "/en/1", "example.com/en/"),
        ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("https://example.com", "example.com", "", None),
        ("https://x.net/es", "x.net", "/es", None),
        ("https://x.net?to=http://y.com/", "x.net", "", None),
        ("a://b#c://d/e", "b", "", None),
        ("mailto:me", "", "", None), ("", "", "", None), (None, "", "", None),
    ]
    urls = spark.createDataFrame([(c[0],) for c in cases], "url string").select(
        "url", url_host("url").alias("host"), url_path("url").alias("path"))
    assert [tuple(r) for r in urls.withColumn("rule", longest_rule("host", "path", rules)).collect()] == cases


def test_threshold_errs_least(spark):
    rows = [(-2.0, False), (-1.0, False), (0.5, False), (0.7, True), (1.0, True), (9.0, None)]
    scored = spark.createDataFrame(rows, "score double, accepted boolean")
    assert best_threshold(scored) == pytest.approx(0.7)
    assert best_threshold(scored.where("accepted")) == 0.0
    assert best_threshold(scored.limit(0)) == 0.0


def test_unseen_urls_are_told_apart(spark):
    def url(kind, i):
        name = ("garden", "museum", "library")[i % 3] if kind else ("casino", "jackpot", "poker")[i % 3]
        return f"http://{name}{i * 7919 % 997}.test/{i * 31 % 101}"

    rows = [(i, url(i % 2, i), i % 2 == 1 if i < 300 else None) for i in range(400)]
    judged = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, ROWS)).collect()}
    assert sum(judged[i] == (i % 2 == 1) for i in range(300, 400)) >= 95


def test_odd_rows(spark):
    long = "http://a.test/" + "é?" * 50_000
    rows = [(1, None, None), (2, "", None), (3, "no scheme", True), (4, "http://A.test/x", True), (4, "https://a.test/x", None),
            (None, "http://b.test/", False), (6, long, None), (6, long, None)]
    table = spark.createDataFrame(rows, ROWS).withColumn("text", F.lit(1)).withColumn("score", F.lit(1))
    found = judge_urls(table).collect()
    assert len(found) == len(rows) and all(math.isfinite(r["score"]) for r in found)
    assert len({r["score"] for r in found if r["page_id"] == 4}) == 1
    assert judge_urls(table.limit(0)).count() == 0
    assert judge_urls(table.withColumn("accepted", F.lit(None).cast("boolean"))).where("verdict").count() == len(rows)
