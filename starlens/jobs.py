"""Every job by name, for the command line. Each takes (spark, tables_dir)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starlens.plans import (
    activity,
    approx,
    as_delivered,
    backtest,
    deliveries,
    diagnostics,
    drift,
    explore,
    factors,
    fits,
    gains,
    history,
    integrity,
    leaderboard,
    least_squares,
    recommend,
    refresh,
    similar,
    splits,
    study,
    tables,
    tastes,
)
from starlens.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [tables, explore, fits, diagnostics, splits, leaderboard, deliveries, recommend, study,
            approx, least_squares, drift, backtest, similar, factors, refresh,
            as_delivered, activity, history, gains, integrity, tastes, streaming]


def all_jobs() -> dict[str, Job]:
    """Public functions of the job modules that take (spark, tables_dir),
    need no other argument and return a DataFrame."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes = [p.name for p in params[:2]] == ["spark", "tables_dir"]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes and optional and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))
