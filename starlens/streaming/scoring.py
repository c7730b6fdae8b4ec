"""Scoring delivered ratings against a fixed model as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.plans.model import Baseline
from starlens.sources.deliveries import parse_rating_lines


def delivery_errors(lines: DataFrame, model: Baseline) -> DataFrame:
    """Per delivery file: valid lines with a prediction (n_scored), valid
    lines of an unseen user or movie (n_cold), and the rmse of the scored.

    The model's effect tables are static; each micro-batch joins them
    (stream-static left joins) and the per-file sums live in the state store.
    """
    valid, _ = parse_rating_lines(lines)
    scored = model.predict(valid.select("file_name", "user_id", "movie_id", "rating"))
    err = F.pow(F.col("rating") - F.col("pred"), 2)
    sums = scored.groupBy("file_name").agg(
        F.sum(F.when(F.col("pred").isNotNull(), 1).otherwise(0)).cast("bigint").alias("n_scored"),
        F.sum(F.when(F.col("pred").isNull(), 1).otherwise(0)).cast("bigint").alias("n_cold"),
        F.sum(err).alias("_sse"),
    )
    return sums.select(
        "file_name", "n_scored", "n_cold",
        F.when(F.col("n_scored") > 0, F.sqrt(F.col("_sse") / F.col("n_scored"))).alias("rmse"))
