"""Yearly effects against single fits, and recommendations for listed users."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlens.plans import inputs
from starlens.plans.drift import effects_over_time
from starlens.plans.model import fit_baseline


def test_each_year_equals_a_fit_of_its_own(spark, sf001):
    found = effects_over_time(spark, sf001).toPandas()
    year = 2020
    own = found[found.year == year]
    clean = inputs.clean(spark, sf001).where(F.year(F.timestamp_seconds("rated_at")) == year)
    model = fit_baseline(clean, ("movie", "user"), 3.0)
    for kind, effects, key, value in (("movie", model.movies, "movie_id", "b_i"), ("user", model.users, "user_id", "b_u")):
        want = {r[key]: r[value] for r in effects.collect()}
        rows = own[own.effect_of == kind]
        assert set(rows.id) == set(want)
        assert all(e == pytest.approx(want[i], abs=2e-9) for i, e in zip(rows.id, rows.effect))
        assert rows.n.sum() == own[own.effect_of == "mean"].n.iloc[0]
    means = found[found.effect_of == "mean"].sort_values("year")
    assert means.change.iloc[1:].tolist() == pytest.approx(means.effect.diff().iloc[1:].tolist(), abs=3e-9)
    assert means.change.isna().tolist() == [True] + [False] * (len(means) - 1)
