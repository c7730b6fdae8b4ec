"""The two holdouts of the study and the jobs that report on them.

outer: 10% of the rated table (seed 1) held for final validation. Held rows
       whose user or movie is not among the unheld rows return to dev.
inner: 20% of dev (seed 2) held for testing. Such cold rows are dropped.

The inner split has its own seed: with one seed the rows the outer split
returned have the lowest hashes and would all be held again.

Each split is made when it is first asked for. Only its held rows are written,
with their seen flags; all other rows are read from the split's input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.split import label_holdout, stratified_holdout as _holdout, warm
from starlens.plans import inputs
from starlens.workspace import Workspace, publish, publishes

OUTER = (0.1, 1)
INNER = (0.2, 2)


class Splits:
    """Both holdouts of a written table of ratings, and their four parts.

    ``outer`` and ``inner`` have the table's columns plus stratum, held, user_seen
    and movie_seen. With ``write_parts`` the parts are written as tables of the
    workspace, and every later step reads those.
    """

    def __init__(self, ratings: DataFrame, ws: Workspace, outer=OUTER, inner=INNER, write_parts: bool = False):
        self.ratings = ratings
        self.ws = ws
        self.shares = {"outer": outer, "inner": inner}
        self.write_parts = write_parts

    def _label(self, df: DataFrame, name: str) -> DataFrame:
        share, seed = self.shares[name]
        return label_holdout(df, share, seed, stage=self.ws.stage, name=f"{name}_held")

    def _part(self, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        def build() -> DataFrame:
            return rows().select(*self.ratings.columns)

        return self.ws.table(name, build) if self.write_parts else build()

    @cached_property
    def outer(self) -> DataFrame:
        return self._label(self.ratings, "outer")

    @cached_property
    def inner(self) -> DataFrame:
        return self._label(self.dev, "inner")

    @cached_property
    def dev(self) -> DataFrame:
        return self._part("dev", lambda: self.outer.filter(~warm(self.outer)))

    @cached_property
    def validation(self) -> DataFrame:
        return self._part("validation", lambda: self.outer.filter(warm(self.outer)))

    @cached_property
    def train(self) -> DataFrame:
        return self._part("train", lambda: self.inner.filter(~F.col("held")))

    @cached_property
    def test(self) -> DataFrame:
        return self._part("test", lambda: self.inner.filter(warm(self.inner)))


def make_splits(ratings: DataFrame, ws: Workspace, outer=OUTER, inner=INNER) -> Splits:
    """Both holdouts of ratings that are costly to compute: they are written first."""
    return Splits(ws.stage(ratings, "ratings"), ws, outer, inner)


def study_splits(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> Splits:
    """Both holdouts of the clean ratings. Titles play no part in a split, so
    they are joined only to the tables that show them."""
    return make_splits(inputs.clean(spark, tables_dir), ws or Workspace(spark))


def scoring_splits(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> Splits:
    """Both holdouts for fitting and scoring models, which read their parts many times.

    Each part that is asked for is written once, with only the three columns that models use."""
    ws = ws or Workspace(spark)
    ratings = inputs.clean(spark, tables_dir).select("user_id", "movie_id", "rating")
    return Splits(ws.stage(ratings, "ratings"), ws, write_parts=True)


def stratified_holdout(spark: SparkSession, tables_dir: str, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Every clean rating with its stratum and whether it is held out."""
    return _holdout(inputs.clean(spark, tables_dir), p, seed).select(
        "user_id", "movie_id", "rating", "stratum", "held")


def _publish_parts(parts: dict[str, DataFrame], movies: DataFrame, out_dir: str | None, flag: str) -> DataFrame:
    """Write two parts of a split with titles; all their rows, flagged if in the second."""
    first, second = (publish(inputs.with_titles(df, movies), out_dir, name) for name, df in parts.items())
    return first.withColumn(flag, F.lit(False)).unionByName(second.withColumn(flag, F.lit(True)))


@publishes
def split_dev_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rated row once, flagged in_validation. It writes the ``dev`` and
    ``validation`` tables; the same seed gives the same rows on every re-run."""
    s = study_splits(spark, tables_dir)
    parts = {"dev": s.dev, "validation": s.validation}
    return _publish_parts(parts, inputs.movies(spark, tables_dir), out_dir, "in_validation")


@publishes
def split_train_test(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and test rows of dev, flagged in_test; cold held rows dropped.
    It writes the ``train`` and ``test`` tables."""
    s = study_splits(spark, tables_dir)
    parts = {"train": s.train, "test": s.test}
    return _publish_parts(parts, inputs.movies(spark, tables_dir), out_dir, "in_test")


def returned_cold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held rows of the outer split that went back to dev, and why."""
    s = study_splits(spark, tables_dir)
    return s.outer.filter(F.col("held") & ~warm(s.outer)).select(
        "user_id", "movie_id", "rating", "user_seen", "movie_seen")


def report(labelled: DataFrame, name: str, cold_returns: bool) -> DataFrame:
    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    agg = labelled.agg(
        F.count("*").alias("n_input"),
        count_if(F.col("held")).alias("n_held"),
        count_if(F.col("held") & ~warm(labelled)).alias("n_cold"),
    )
    rest = F.col("n_input") - F.col("n_held") + (F.col("n_cold") if cold_returns else F.lit(0))
    return agg.select(
        F.lit(name).alias("split"),
        F.coalesce("n_input", F.lit(0)).cast("bigint").alias("n_input"),
        F.coalesce("n_held", F.lit(0)).cast("bigint").alias("n_held"),
        F.coalesce("n_cold", F.lit(0)).cast("bigint").alias("n_cold"),
        F.coalesce(rest, F.lit(0)).cast("bigint").alias("n_rest"),
        F.coalesce(F.col("n_held") - F.col("n_cold"), F.lit(0)).cast("bigint").alias("n_holdout"),
    )


def split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of both splits: input, held, cold, rest and holdout."""
    s = study_splits(spark, tables_dir)
    return report(s.outer, "outer", True).unionByName(report(s.inner, "inner", False))
