"""Joins of very many rows with a table of one row or a few per key, in tasks of bounded size.

A popular movie can hold a tenth of all ratings. A join that gathers a key's rows in
one task, or sorts them there, needs memory that grows with that key. Here the
rows are dealt out in parts of about ``TASK_ROWS``. The rows of a key that has more are
cut into pieces, and the key's row in the table is copied to each piece. A task keeps only its
part of the table in memory; the rows stream past it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 500_000


@dataclass(frozen=True)
class Spread:
    """How to deal out rows: the number of parts, the keys with more than ``TASK_ROWS`` rows
    (so there are at most rows / ``TASK_ROWS``), and the number of pieces each of these is cut into."""

    parts: int
    popular: tuple[int, ...] = ()
    pieces: int = 1

    def by(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` in parts by a key that no great share of them has in common."""
        return rows.repartition(self.parts, key)

    def join(self, rows: DataFrame, table: DataFrame, key: str, cut_by: str | None = None, how: str = "inner",
             also: Sequence[str] = ()) -> DataFrame:
        """``rows`` joined with ``table``, which has one row or a few per ``key``, and per the keys in ``also``.

        The rows of popular keys are cut into pieces by the column ``cut_by``, if it is given.
        """
        keys = [key, *also]
        if cut_by is None or not self.popular:
            return rows.repartition(self.parts, *keys).join(table.hint("shuffle_hash"), keys, how)
        popular = F.coalesce(F.col(key).isin(*self.popular), F.lit(False))
        piece = F.when(popular, F.pmod(F.xxhash64(cut_by), F.lit(self.pieces)).cast("int")).otherwise(0)
        copies = F.explode(F.sequence(F.lit(0), F.when(popular, self.pieces - 1).otherwise(0)))
        cut = rows.withColumn("_piece", piece).repartition(self.parts, *keys, "_piece")
        return cut.join(table.withColumn("_piece", copies).hint("shuffle_hash"), [*keys, "_piece"], how).drop("_piece")


def spread_of(df: DataFrame, n: int, most: int, popular: list[int]) -> Spread:
    """The spread of ``n`` rows whose most frequent key has ``most`` of them."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-n // TASK_ROWS))
    return Spread(parts, tuple(sorted(popular)), max(1, -(-most // TASK_ROWS)))


def popular_keys(key: str, n: str) -> Column:
    """Aggregate over key counts ``n``: the keys with more than ``TASK_ROWS`` rows."""
    return F.collect_list(F.when(F.col(n) > TASK_ROWS, F.col(key)))
