"""Films under two ids, accounts that act as one, and error gains. Titles and accounts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.operators.links import linked_groups
from starlens.plans.gains import gain_intervals, poisson_weight
from starlens.plans.integrity import alike_titles, coordinated_users, title_core
from starlens.workspace import Workspace

RATINGS = "user_id long, movie_id long, rating double, rated_at long"


def one_edit(a: str, b: str) -> bool:
    """Equal, or one inserted, deleted or replaced character apart, tried one by one."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_alike_titles_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    titles = ["".join(rng.choice("abé") for _ in range(rng.randint(0, 5))) + f" (200{rng.randint(0, 1)})" for _ in range(300)]
    titles += ["Same Film (1999)"] * 40 + ["same-film 1999", "SAME  FLIM (1999)", "", "1999", "日本 1999", "日本語 1999", "x" * 900 + "1999"]
    movies = spark.createDataFrame(list(enumerate(titles, 1)), "movie_id long, title string")
    core = {r["movie_id"]: r["core"] for r in movies.select("movie_id", title_core("title").alias("core")).collect()}
    expected = {}
    for m in core:
        first = next((o for o in range(1, m) if min(len(core[m]), len(core[o])) >= 5 and core[m][-4:] == core[o][-4:]
                      and one_edit(core[m], core[o])), None)
        if first:
            expected[m] = first
    assert {r["movie_id"]: r["first_id"] for r in alike_titles(movies).collect()} == expected


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    days = [d * 86400 + 1 for d in range(1, 4)]
    marks = {}
    for u in range(120):
        marks[u] = {m: rng.choice(days) for m in rng.sample(range(12 if u % 2 else 400), rng.randint(1, 9))}
    for u in range(120, 240):  # copies with a few changes, of small and large users
        source = dict(marks[rng.randrange(120)]) if u < 200 else {m: days[m % 3] for m in range(90)}
        for m in rng.sample(sorted(source), min(len(source), rng.randint(0, max(1, len(source) // 8)))):
            source.pop(m)
        marks[u] = source | {rng.randrange(500, 600): days[0] for _ in range(rng.randint(0, 2))}
    marks[500], marks[501] = {1: days[0], 2: days[1]}, {1: days[0], 2: days[1]}
    rows = [(u, m, 3.0, t + rng.randrange(1000)) for u, own in marks.items() for m, t in own.items()]

    sets = {u: set(own.items()) for u, own in marks.items() if own}
    root = {u: u for u in sets}

    def find(u):
        while root[u] != u:
            u = root[u]
        return u

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both >= 2 and 5 * both >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    groups: dict = {}
    for u in sets:
        groups.setdefault(find(u), []).append(u)
    expected = {(u, g, len(members), len(sets[u])) for g, members in groups.items() if len(members) > 1 for u in members}
    assert len(expected) > 50
    found = coordinated_users(spark.createDataFrame(rows, RATINGS), Workspace(spark))
    assert {tuple(r) for r in found.collect()} == expected


def test_long_chains_are_one_group(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 99)], "a long, b long"))
    found = {r["key"]: r["root"] for r in linked_groups(links, Workspace(spark).stage).collect()}
    assert found == {k: 0 for k in range(61)} | {99: 99, 100: 99}


def test_weights_are_poisson(spark):
    counts = dict(spark.range(200_000).groupBy(poisson_weight("id")).count().collect())
    for k, share in enumerate((0.3679, 0.3679, 0.1839, 0.0613)):
        assert counts[k] / 200_000 == pytest.approx(share, abs=0.005)


def test_intervals_equal_a_plain_bootstrap(spark):
    rng = np.random.default_rng(9)
    n = rng.integers(1, 20, 400)
    sse = np.column_stack([n * rng.gamma(2, 0.5, 400), n * rng.gamma(2, 0.45, 400)])
    errors = spark.createDataFrame([(i, int(c), float(a), float(b)) for i, (c, (a, b)) in enumerate(zip(n, sse))],
                                   "user_id long, n long, sse_0 double, sse_1 double")
    row, = gain_intervals(errors, ["old", "new"]).collect()
    assert gain_intervals(errors.orderBy(F.desc("user_id")), ["old", "new"]).collect()[0][4:] == row[4:]

    def gain(users):
        old, new = np.sqrt(sse[users].sum(0) / n[users].sum())
        return old - new

    assert row["n_users"] == 400 and row["gain"] == pytest.approx(gain(np.arange(400)))
    low, high = np.percentile([gain(rng.integers(0, 400, 400)) for _ in range(20_000)], [2.5, 97.5])
    assert abs(row["gain_low"] - low) < (high - low) / 10 and abs(row["gain_high"] - high) < (high - low) / 10
    empty, = gain_intervals(errors.limit(0), ["old", "new"]).collect()
    assert tuple(empty) == ("old", "new", 0, None, None, None)
