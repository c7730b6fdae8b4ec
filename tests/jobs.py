"""Find a job function by its name."""

from __future__ import annotations

from starlens.jobs import all_jobs


def job(name: str):
    return all_jobs()[name]
