"""Effects refitted per rating year, to see how baselines drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.plans import inputs
from starlens.plans.model import mean_and_spread
from starlens.workspace import Workspace, publish, publishes

LAST_SECOND = 253402300799  # of the year 9999
ALL_YEARS = 0


def yearly_effects(clean: DataFrame, ws: Workspace, lam: float = 3.0) -> DataFrame:
    """Per year and for all ratings together (year 0): mean, movie and user effects.

    The year is one more key of every aggregate, so all years are fitted in one
    pass over the ratings. Ratings without a known time count only in year 0."""
    known = F.col("rated_at").between(1, LAST_SECOND)
    day = F.floor(F.col("rated_at") / F.lit(86400)).cast("int")
    year = F.when(known, F.year(F.date_add(F.lit("1970-01-01").cast("date"), day)))
    sets = F.array_compact(F.array(F.lit(ALL_YEARS), year))
    rows = clean.select("user_id", "movie_id", "rating", F.explode(sets).alias("year"))
    means = ws.stage(rows.groupBy("year").agg(F.avg("rating").alias("mu"), F.count("*").alias("n")), "means")
    # One row per calendar year, so at most some thousands.
    rest = rows.join(F.broadcast(means.select("year", "mu")), "year").withColumn("r", F.col("rating") - F.col("mu"))
    shrunk = F.sum("r") / (F.count("*") + F.lit(lam))
    movies = ws.stage(rest.groupBy("year", "movie_id").agg(shrunk.alias("effect"), F.count("*").alias("n")), "movies")
    _, _, spread = mean_and_spread(clean)
    left = (spread.join(rest.select("user_id", "movie_id", "year", "r"), movies.select("year", "movie_id", "effect"),
                        "movie_id", "user_id", also=["year"])
            .select("year", "user_id", (F.col("r") - F.col("effect")).alias("r")))
    users = (spread.by(left, "user_id").groupBy("year", "user_id").agg(shrunk.alias("effect"), F.count("*").alias("n")))
    return (means.select("year", F.lit("mean").alias("effect_of"), F.lit(0).cast("bigint").alias("id"),
                         F.col("mu").alias("effect"), "n")
            .union(movies.select("year", F.lit("movie"), "movie_id", "effect", "n"))
            .union(users.select("year", F.lit("user"), "user_id", "effect", "n")))


@publishes
def effects_over_time(spark: SparkSession, tables_dir: str, lam: float = 3.0, out_dir: str | None = None) -> DataFrame:
    """Each year's effects, their change since the entity's latest earlier year, and
    their distance from the effects fitted on all ratings."""
    ws = Workspace(spark)
    effects = ws.stage(yearly_effects(ws.stage(inputs.clean(spark, tables_dir), "clean"), ws, lam), "effects")
    whole = effects.where(F.col("year") == ALL_YEARS).select("effect_of", "id", F.col("effect").alias("overall"))
    before = F.lag("effect").over(Window.partitionBy("effect_of", "id").orderBy("year"))
    yearly = effects.where(F.col("year") != ALL_YEARS).withColumn("before", before).join(whole, ["effect_of", "id"])
    return publish(yearly.select(
        "year", "effect_of", "id", F.round("effect", 9).alias("effect"), "n",
        F.round(F.col("effect") - F.col("before"), 9).alias("change"),
        F.round(F.col("effect") - F.col("overall"), 9).alias("snapshot_gap")), out_dir, "effects_over_time")
