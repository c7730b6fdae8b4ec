"""When users are active: sittings, and distinct users over any range of days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import inputs
from starlens.workspace import publish, publishes

SKETCH_BITS = 14  # 16 KB a day; a standard error of 0.8 %


def sittings(dated: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's ratings in groups without a pause longer than ``gap`` seconds.

    Spark's session windows end at a pause of their length, so theirs lies between ``gap`` and the next
    whole second. A user has one rating per movie, which bounds what is ordered together.
    """
    window = F.session_window(F.timestamp_seconds("rated_at"), f"{gap * 1000 + 500} milliseconds")
    return dated.groupBy("user_id", window.alias("window")).agg(
        F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at"),
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")).drop("window")


@publishes
def rating_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800, out_dir: str | None = None) -> DataFrame:
    """How many movies users rate in one sitting, and how generous they are. It writes ``sittings``."""
    return publish(sittings(inputs.dated(spark, tables_dir), gap), out_dir, "sittings")


def daily_users(ratings: DataFrame) -> DataFrame:
    """One sketch of the distinct users of each UTC day, of the same size however many there are."""
    return inputs.with_time(ratings).groupBy(inputs.utc_day().alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def users_in_periods(daily: DataFrame, periods: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """(from_day, to_day, n_users) for each different period, both days included, from daily sketches alone.

    Without ``periods``: every calendar month and year that has a day, and the span of all days.
    """
    spark = daily.sparkSession
    shape = "from_day date, to_day date"

    def period(start, end):
        return F.struct(F.lit(start).cast("date").alias("from_day"), F.lit(end).cast("date").alias("to_day"))

    if periods is None:
        first, last = daily.agg(F.min("day"), F.max("day")).first()
        of_day = F.array(period(F.trunc("day", "month"), F.last_day("day")),
                         period(F.trunc("day", "year"), F.make_date(F.year("day"), F.lit(12), F.lit(31))),
                         period(first, last))
    else:
        asked = F.array(*(period(*p) for p in periods)).cast("array<struct<from_day: date, to_day: date>>")
        of_day = F.filter(asked, lambda p: (p["from_day"] <= F.col("day")) & (F.col("day") <= p["to_day"]))
    merged = daily.select("users", F.inline(F.array_distinct(of_day))).groupBy("from_day", "to_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"))
    if periods is None:
        return merged
    return spark.createDataFrame(sorted(set(periods)), shape).join(merged, ["from_day", "to_day"], "left").fillna(0)


@publishes
def distinct_users_any_period(spark: SparkSession, tables_dir: str, periods: Sequence[tuple[date, date]] | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """About how many different users rated in each period, within 3 %. It writes the summaries, ``daily_users``."""
    daily = publish(daily_users(inputs.ratings(spark, tables_dir)), out_dir, "daily_users")
    return users_in_periods(daily, periods)
