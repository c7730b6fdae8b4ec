"""Sittings, distinct users of any period, learning curve and steady periods, worked by hand or by trying everything."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.plans.activity import daily_users, sittings, users_in_periods
from starlens.plans.history import learning_curve, period_ends, steady_periods

RATINGS = "user_id long, movie_id long, rating double, rated_at long"
DAY = 86400


def test_a_sitting_ends_after_the_gap(spark):
    times = [100, 100, 1900, 3700, 5501, 253402300799]
    rows = [(1, i, 1.0 + i % 2, t) for i, t in enumerate(times)] + [(2, 1, 5.0, 1901)]
    found = sittings(spark.createDataFrame(rows, RATINGS), 1800).collect()
    assert sorted(map(tuple, found)) == [
        (1, 100, 3700, 4, 1.5), (1, 5501, 5501, 1, 1.0), (1, 253402300799, 253402300799, 1, 2.0), (2, 1901, 1901, 1, 5.0)]


def test_distinct_users_of_any_range(spark):
    rng = np.random.default_rng(5)
    rows = [(int(u), 1, 3.0, int(t)) for u, t in zip(rng.integers(0, 30_000, 60_000), rng.integers(DAY, 400 * DAY, 60_000))]
    ratings = spark.createDataFrame(rows * 2 + [(-1, 1, 1.0, 0), (-2, 1, 1.0, None)], RATINGS)
    daily = daily_users(ratings)
    assert daily.agg(F.max(F.octet_length("users"))).first()[0] < 20_000
    start = date(1970, 1, 1)
    asked = [(start + timedelta(a), start + timedelta(b)) for a, b in [(1, 399), (30, 30), (50, 90), (5, 4), (900, 901), (50, 90)]]
    found = {(r["from_day"], r["to_day"]): r["n_users"] for r in users_in_periods(daily, asked).collect()}
    assert len(found) == 5
    for first, last in set(asked):
        exact = len({u for u, _, _, t in rows if first <= start + timedelta(t // DAY) <= last})
        assert abs(found[first, last] - exact) <= max(2, 0.03 * exact)


def test_months_years_and_the_whole_span(spark):
    day = {d: (date.fromisoformat(d) - date(1970, 1, 1)).days * DAY + 5 for d in ("2023-12-31", "2024-02-01", "2024-02-29")}
    daily = daily_users(spark.createDataFrame([(i, 1, 1.0, t) for i, t in enumerate(day.values())], RATINGS))
    found = sorted((str(r[0]), str(r[1]), r[2]) for r in users_in_periods(daily).collect())
    assert found == [("2023-01-01", "2023-12-31", 1), ("2023-12-01", "2023-12-31", 1), ("2023-12-31", "2024-02-29", 3),
                     ("2024-01-01", "2024-12-31", 2), ("2024-02-01", "2024-02-29", 2)]
    assert users_in_periods(daily.limit(0)).count() == 0


def test_learning_curve_counts_only_earlier_seconds(spark):
    rows = [(1, 1, 4.0, DAY - 1), (2, 1, 2.0, DAY - 1), (3, 1, 3.0, DAY), (4, 1, 5.0, 3 * DAY), (5, 2, 1.0, 7)]
    found = {r["from_n"]: r for r in learning_curve(spark.createDataFrame(rows, RATINGS)).collect()}
    assert {n: r["n_ratings"] for n, r in found.items()} == {0: 3, 2: 2}  # mean 3; bands 0, and 2 to 3
    assert found[2]["rmse_plain"] == pytest.approx(np.sqrt((0 + 2.0 ** 2) / 2))
    assert found[0]["rmse_mean"] == found[0]["rmse_plain"] == found[0]["rmse_shrunk"] == pytest.approx(np.sqrt(6 / 3))


def test_cuts_equal_those_of_trying_all():
    rng = np.random.default_rng(6)
    for _ in range(60):
        days = int(rng.integers(1, 9))
        ratings = [rng.integers(1, 11, rng.integers(1, 12)) / 2 for _ in range(days)]
        best = []
        for cuts in range(days):
            for ends in combinations(range(days - 1), cuts):
                edges = [-1, *ends, days - 1]
                parts = [np.concatenate(ratings[a + 1:b + 1]) for a, b in zip(edges, edges[1:])]
                best.append((round(sum(((p - p.mean()) ** 2).sum() + 10 for p in parts), 6), len(parts), edges[1:]))
        n, t, q = (np.array([f(r) for r in ratings]) for f in (len, np.sum, lambda r: (r ** 2).sum()))
        assert period_ends(n, t, q, 10.0) == min(best)[2]


def test_a_change_of_taste_gives_two_periods(spark):
    rows = [(u, 7, 1.0 if u < 5 else 5.0, (u + 1) * DAY) for u in range(10)] + [(1, 8, 3.0, DAY)]
    found = steady_periods(spark.createDataFrame(rows, RATINGS)).orderBy("movie_id", "period").collect()
    assert [(r["movie_id"], r["period"], r["from_day"].day, r["to_day"].day, r["n_ratings"], r["mean_rating"]) for r in found] == [
        (7, 1, 2, 6, 5, 1.0), (7, 2, 7, 11, 5, 5.0), (8, 1, 2, 2, 1, 3.0)]
