"""Running aggregates over a stream, kept in Spark's state store.

The aggregate state lives in the query's checkpoint, so a restarted query
continues from it without counting any input twice. Each micro-batch emits
the complete (small) result and writes it once as version ``v=<batch id>``;
the newest complete version is the current result. A re-run batch finds its
version already written. Nothing is overwritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import in_star_range
from starlens.workspace import complete_attempt, versions, write_once


def movie_rating_counts(stream: DataFrame) -> DataFrame:
    """Per non-null movie_id: all rows, rows with a valid rating, and the
    mean of the valid ratings."""
    valid = in_star_range("rating")
    return stream.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.when(valid, 1).otherwise(0)).cast("bigint").alias("n_valid"),
        F.sum(F.when(valid, F.col("rating"))).alias("_sum"),
    ).select("movie_id", "n_rows", "n_valid", (F.col("_sum") / F.col("n_valid")).alias("mean_rating"))


def global_mean(stream: DataFrame) -> DataFrame:
    """One row: valid rated rows (repeats counted) and their mean rating."""
    ok = stream.filter(F.col("movie_id").isNotNull() & in_star_range("rating"))
    return ok.groupBy().agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))


class VersionedResult:
    """A complete-mode streaming result written as one folder per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.results = f"{self.root}/result"
        self.checkpoint = f"{self.root}/_checkpoint"
        self.schema = None

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{self.results}/v={batch_id}")

    def run(self, aggregated: DataFrame, available_now: bool = True):
        self.schema = aggregated.schema
        writer = (
            aggregated.writeStream.outputMode("complete")
            .foreachBatch(self._write)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def table(self) -> DataFrame:
        have = versions(self.spark, self.results)
        if not have:
            if self.schema is None:
                raise RuntimeError(f"no result written under {self.results}")
            # the stream has seen no input yet: the result is empty
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(complete_attempt(self.spark, f"{self.results}/v={have[-1]}"))
