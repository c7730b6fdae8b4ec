"""A movie's ratings in order of time: what its first ratings predict, and when its mean changed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.plans import inputs
from starlens.plans.model import global_mean
from starlens.workspace import publish, publishes

PERIODS = "array<struct<from_day: date, to_day: date, n_ratings: bigint, mean_rating: double>>"


def earlier_ratings(dated: DataFrame) -> DataFrame:
    """Each rating with ``n`` and ``t``: how many ratings its movie had in earlier seconds, and their sum.

    Running totals are taken over the days of a movie and again within each day, so a
    hot movie's ratings are spread over as many groups as it has days.
    """
    days = dated.select("movie_id", "rated_at", "rating", inputs.utc_day().alias("day"))
    before = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.groupBy("movie_id", "day").agg(F.count("*").alias("c"), F.sum("rating").alias("s")).select(
        "movie_id", "day", F.sum("c").over(before).alias("n_days"), F.sum("s").over(before).alias("t_days"))
    in_day = Window.partitionBy("movie_id", "day").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    today = days.withColumn("n_today", F.count("*").over(in_day)).withColumn("t_today", F.sum("rating").over(in_day))
    nothing = F.lit(0)
    return today.join(totals, ["movie_id", "day"]).select(
        "movie_id", "rating", (F.coalesce("n_days", nothing) + F.col("n_today")).alias("n"),
        (F.coalesce("t_days", nothing) + F.coalesce("t_today", nothing)).alias("t"))


def learning_curve(dated: DataFrame, lam: float = 3.0) -> DataFrame:
    """Errors of three predictions of a rating, by how many earlier ones its movie had, in bands from powers of two.

    The predictions are the mean of all ratings, the mean of the movie's earlier ones, and that shrunk by ``lam``.
    """
    mu, _ = global_mean(dated)
    n, mean = F.col("n"), F.lit(mu).cast("double")
    residual = F.col("t") - n * mean
    predictions = {"mean": mean, "plain": mean + F.when(n > 0, residual / n).otherwise(0.0),
                   "shrunk": mean + residual / (n + F.lit(lam))}
    # The binary digits of n give its greatest power of two exactly.
    band = F.when(n > 0, F.expr("shiftleft(1L, length(bin(n)) - 1)")).otherwise(F.lit(0).cast("long"))
    return earlier_ratings(dated).groupBy(band.alias("from_n")).agg(
        F.count("*").alias("n_ratings"),
        *(F.sqrt(F.avg(F.pow(F.col("rating") - p, 2))).alias(f"rmse_{name}") for name, p in predictions.items()))


def movie_learning_curve(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """How many ratings a movie needs before its own mean predicts better than the mean of all."""
    return learning_curve(inputs.dated(spark, tables_dir), lam)


def period_ends(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series of days so that squared differences from each period's mean, plus
    ``penalty`` per period, are least: the last day of each period.

    The best division of every tail is built on those of shorter tails, which tries all cuts. Costs are
    compared to 6 decimals; fewer periods win a tie, then the earlier end.
    """
    n, t, q = (np.concatenate(([0], np.cumsum(x))) for x in (counts, sums, squares))
    days = len(counts)
    cost, periods, end = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.zeros(days, dtype=int)
    for i in range(days - 1, -1, -1):
        total = t[i + 1:] - t[i]
        whole = q[i + 1:] - q[i] - total * total / (n[i + 1:] - n[i]) + penalty + cost[i + 1:]
        rounded = np.round(whole, 6)
        least = np.flatnonzero(rounded == rounded.min())
        best = least[np.argmin(periods[i + 1 + least])]
        cost[i], periods[i], end[i] = whole[best], periods[i + 1 + best] + 1, i + best
    ends, at = [], 0
    while at < days:
        ends.append(int(end[at]))
        at = end[at] + 1
    return ends


def steady_periods(dated: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Each movie's rated days in periods of steady ratings, by least cost.

    Spark adds up each movie's days first. A task then holds the days of one movie at a time, not its ratings.
    """
    day = F.struct(inputs.utc_day().alias("day"))
    days = dated.groupBy("movie_id", day["day"].alias("day")).agg(
        F.count("*").alias("n"), F.sum("rating").alias("t"), F.sum(F.col("rating") * F.col("rating")).alias("q"))
    series = days.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("day", "n", "t", "q"))).alias("days"))

    @F.pandas_udf(PERIODS)
    def divide(parts: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for part in parts:
            found = []
            for dates, n, t, q in zip(part["day"], part["n"], part["t"], part["q"]):
                start, periods = 0, []
                for end in period_ends(n, t, q, penalty):
                    count = int(n[start:end + 1].sum())
                    periods.append((dates[start], dates[end], count, float(t[start:end + 1].sum()) / count))
                    start = end + 1
                found.append(periods)
            yield pd.Series(found)

    fields = F.struct(*(F.col(f"days.{c}").alias(c) for c in ("day", "n", "t", "q")))
    return series.select("movie_id", F.posexplode(divide(fields)).alias("place", "found")).select(
        "movie_id", (F.col("place") + 1).alias("period"), "found.*")


@publishes
def rating_shift_points(spark: SparkSession, tables_dir: str, penalty: float = 10.0, out_dir: str | None = None) -> DataFrame:
    """When each movie's mean rating changed. It writes ``rating_periods``."""
    return publish(steady_periods(inputs.dated(spark, tables_dir), penalty), out_dir, "rating_periods")
