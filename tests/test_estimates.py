"""Approximate profiles stay within their error bounds, the joint fit
reaches the least-squares minimizer, and the study resumes after a stop."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
from pyspark.sql import functions as F

from starlens.plans import inputs
from starlens.plans.approx import approx_distinct_counts, approx_rating_quartiles, approx_top_movies
from starlens.plans.least_squares import fit_joint_biases
from starlens.plans.model import fit_baseline
from starlens.plans.study import movie_rating_study
from starlens.workspace import Workspace, read_table


def test_approx_distinct_within_three_percent(spark, sf01):
    r = read_table(spark, sf01, "ratings")
    exact = r.agg(
        F.count_distinct("user_id"), F.count_distinct("movie_id"),
        F.count_distinct(F.when(F.col("movie_id").isNotNull(), F.struct("user_id", "movie_id")))).first()
    got = approx_distinct_counts(spark, sf01).first()
    for est, true in zip(got, exact):
        assert abs(est - true) <= 0.03 * true


def test_approx_quartiles_rank_error(spark, sf01):
    clean = inputs.clean(spark, sf01)
    values = sorted(r[0] for r in clean.select("rating").collect())
    n = len(values)
    got = approx_rating_quartiles(spark, sf01).first()
    assert list(got) == sorted(got)
    for p, q in zip((0.25, 0.5, 0.75), got):
        positions = [i for i, v in enumerate(values) if v == q]
        assert positions, "each quartile is a value of the data"
        assert min(abs(i - p * n) for i in (positions[0], positions[-1])) <= 0.01 * n or \
            positions[0] <= p * n <= positions[-1]


def test_approx_top_movies_bounds(spark, sf01):
    r = read_table(spark, sf01, "ratings").filter(F.col("movie_id").isNotNull())
    n = r.count()
    true = {x["movie_id"]: x["count"] for x in r.groupBy("movie_id").count().collect()}
    got = {x["movie_id"]: x["n"] for x in approx_top_movies(spark, sf01).collect()}
    assert len(got) <= 100
    assert {m for m, c in true.items() if c > 0.01 * n} <= set(got)
    for m, c in got.items():
        assert true[m] >= 0.005 * n and abs(c - true[m]) <= 0.001 * n


def exact_minimizer(pdf, lam):
    mu = pdf.rating.mean()
    movies = {v: i for i, v in enumerate(sorted(pdf.movie_id.unique()))}
    users = {v: i for i, v in enumerate(sorted(pdf.user_id.unique()))}
    m = len(movies)
    a = np.eye(m + len(users)) * lam
    b = np.zeros(m + len(users))
    for mid, uid, r in zip(pdf.movie_id, pdf.user_id, pdf.rating):
        i, j = movies[mid], m + users[uid]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        b[i] += r - mu
        b[j] += r - mu
    x = np.linalg.solve(a, b)
    return mu, {k: x[i] for k, i in movies.items()}, {k: x[m + i] for k, i in users.items()}


def objective(pdf, mu, b_i, b_u, lam):
    pred = mu + pdf.movie_id.map(b_i) + pdf.user_id.map(b_u)
    return float(((pdf.rating - pred) ** 2).sum() + lam * (sum(v * v for v in b_i.values()) + sum(v * v for v in b_u.values())))


def test_joint_fit_reaches_minimizer(spark, sf001):
    lam = 3.0
    clean = inputs.clean(spark, sf001)
    movies, users, _ = fit_joint_biases(clean, Workspace(spark), lam)
    pdf = clean.toPandas()
    mu, want_i, want_u = exact_minimizer(pdf, lam)
    got_i = {r["movie_id"]: r["b_i"] for r in movies.collect()}
    got_u = {r["user_id"]: r["b_u"] for r in users.collect()}
    assert max(abs(got_i[k] - v) for k, v in want_i.items()) < 1e-4
    assert max(abs(got_u[k] - v) for k, v in want_u.items()) < 1e-4
    one = fit_baseline(clean, ("movie", "user"), lam)
    pass_i = {r["movie_id"]: r["b_i"] for r in one.movies.collect()}
    pass_u = {r["user_id"]: r["b_u"] for r in one.users.collect()}
    assert objective(pdf, mu, got_i, got_u, lam) <= objective(pdf, mu, pass_i, pass_u, lam) + 1e-9


def test_study_resumes_from_written_tables(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "study")
    first = [tuple(r) for r in movie_rating_study(spark, sf001, out).collect()]
    assert [r[0] for r in first] == [1, 2, 3, 4, 5, 6]
    tables, = [os.path.join(out, name) for name in os.listdir(out)]
    written = Workspace(spark, tables, resume=True)
    for name in ("dev", "train", "test", "validation", "errors", "leaderboard", "movie_lambda_curve"):
        assert written.exists(name)
    # a stop after the splits: the later tables are missing, the rest is reused
    for name in ("errors", "leaderboard", "validation_lambda_curve"):
        shutil.rmtree(os.path.join(tables, name))
    again = [tuple(r) for r in movie_rating_study(spark, sf001, out).collect()]
    assert again == first
    assert again == [tuple(r) for r in movie_rating_study(spark, sf001).collect()]
