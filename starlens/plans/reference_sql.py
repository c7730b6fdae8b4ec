"""Plain-SQL statements of what the jobs return, for checking them with an
independent engine (written for DuckDB, over views named ratings,
movie_lines and rating_lines).

Each ``<job>.sql`` file beside the jobs is the body of one statement; the
shared definitions in ``base_tables.sql`` (clean ratings, movies, valid
delivery lines, the rated table and both holdouts) are put in front of it.
The holdouts order rows by the same seeded md5 as the Spark jobs, so even
results that depend on the held rows can be checked.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BASE = "base_tables"


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _BASE)


def reference_sql(name: str) -> str:
    """The complete statement for one job."""
    base = (_HERE / f"{_BASE}.sql").read_text()
    base = "\n".join(line for line in base.splitlines() if not line.startswith("--")).strip()
    body = (_HERE / f"{name}.sql").read_text().strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {base}{joiner}{body}"
