"""Title delivered ratings as they stream in, with a catalogue that streams in beside them.

A rating gets the entry that was in force when it arrived. One whose movie has no entry yet waits,
for as long as it takes, and is released by the movie's first entry. What counts is when
lines were received, not when a stream gets to them. So each stream only parses its lines and
writes them down, rejected ones apart, under its own batch ids. A separate step, a turn, decides
which entry each new rating gets, and decides anew for earlier ratings of movies whose
entries have changed since. Its decisions are upserted into the table of titled ratings.

Before a turn, the batches it covers are written down, so that a stopped turn is
finished over the same lines. The result does not depend on batch sizes, on which
stream runs ahead, or on stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.latest import latest_per_key
from starlens.plans.as_delivered import entries_in_force, with_entries_in_force
from starlens.sources.catalogue import parse_catalogue_lines
from starlens.sources.deliveries import parse_rating_lines
from starlens.streaming.ingest import StreamedTable
from starlens.workspace import Workspace, complete_attempt, newest, numbered, write_once


class LineLog:
    """The accepted and rejected lines of one stream, in folders ``accepted`` and ``rejected`` per batch."""

    def __init__(self, spark: SparkSession, root: str, parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]]):
        self.spark = spark
        self.root = root
        self.parse = parse

    def _batch(self, lines: DataFrame, batch_id: int) -> None:
        for name, rows in zip(("accepted", "rejected"), self.parse(lines)):
            write_once(rows, f"{self.root}/{name}/batch={batch_id}")

    def run(self, stream: DataFrame):
        """Process what is there and stop; a later run goes on from there."""
        return stream.writeStream.foreachBatch(self._batch).option(
            "checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start()

    def newest(self) -> int:
        """The last batch whose accepted lines are complete, -1 before the first."""
        last = newest(self.spark, f"{self.root}/accepted", "batch=")
        return -1 if last is None else last

    def rows(self, name: str, after: int = -1, upto: int | None = None) -> DataFrame | None:
        """Lines of the batches from ``after``, not included, to ``upto``; None if there are none."""
        folder = f"{self.root}/{name}"
        wanted = numbered(self.spark, folder, "batch=", after, upto)
        return self.spark.read.parquet(*(complete_attempt(self.spark, f"{folder}/batch={b}") for b in wanted)) if wanted else None


class TitledRatings(StreamedTable):
    """Ratings with their entries; of two decisions on a rating the later one holds."""

    schema = ("line_id bigint, user_id bigint, movie_id bigint, rating double, title string, genres string, "
              "released_at timestamp, turn int")
    keys = ["line_id"]

    def latest(self, candidates: DataFrame) -> DataFrame:
        return latest_per_key(candidates, self.keys, [F.col("turn")], [c for c in candidates.columns if c != "line_id"])


class TitledDeliveries:
    """Both streams and the titled ratings, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ratings = LineLog(spark, f"{root}/ratings", parse_rating_lines)
        self.entries = LineLog(spark, f"{root}/entries", lambda lines: parse_catalogue_lines(lines, keep=("received_at",)))
        self.titled = TitledRatings(spark, f"{root}/titled")

    def start_from(self, movies: DataFrame) -> None:
        """Start with the first catalogue, unless already begun."""
        self.movies = Workspace(self.spark, f"{self.root}/first", resume=True).table("movies", lambda: movies)
        self.titled.start_from(self.spark.createDataFrame([], self.titled.schema))

    def _covered(self, turn: int) -> tuple[int, int]:
        """The last batches of ratings and entries that a turn covers."""
        if turn < 0:
            return -1, -1
        row = self.spark.read.parquet(complete_attempt(self.spark, f"{self.root}/turns/v={turn}")).first()
        return row["ratings"], row["entries"]

    def release(self) -> None:
        """Title what both streams have brought so far. To be called when they pause or after any batch."""
        last = newest(self.spark, f"{self.root}/turns", "v=")
        last = -1 if last is None else last
        if last >= 0:
            self._decide(last)
        now = self.ratings.newest(), self.entries.newest()
        if now != self._covered(last):
            write_once(self.spark.createDataFrame([now], "ratings int, entries int"), f"{self.root}/turns/v={last + 1}")
            self._decide(last + 1)

    def _decide(self, turn: int) -> None:
        folder = f"{self.titled.root}/changes/batch={turn}"
        if complete_attempt(self.spark, folder) is not None:
            return
        (ratings_before, entries_before), (ratings_now, entries_now) = self._covered(turn - 1), self._covered(turn)
        ratings = self.ratings.rows("accepted", ratings_before, ratings_now)
        earlier = self.ratings.rows("accepted", -1, ratings_before) if ratings_before >= 0 else None
        changed = self.entries.rows("accepted", entries_before, entries_now)
        if earlier is not None and changed is not None:
            again = earlier.join(changed.select("movie_id").distinct(), "movie_id", "left_semi").select(*earlier.columns)
            ratings = again if ratings is None else ratings.unionByName(again)
        if ratings is None:
            ratings = self.spark.createDataFrame([], "line_id bigint, user_id bigint, movie_id bigint, rating double, "
                                                     "received_at timestamp")
        entries = self.entries.rows("accepted", -1, entries_now)
        write_once(self._titles(ratings, entries).withColumn("turn", F.lit(turn)), folder)
        if (turn + 1) % self.titled.compact_every == 0:
            self.titled.compact(turn)

    def _titles(self, ratings: DataFrame, entries: DataFrame | None) -> DataFrame:
        if entries is None:
            entries = self.spark.createDataFrame([], "movie_id bigint, title string, genres string, file_name string, "
                                                     "line_id bigint, received_at timestamp")
        in_time = Window.partitionBy("movie_id").orderBy(F.asc_nulls_first("since"))
        # A movie's first entry also serves the ratings that came before it and waited.
        serves = entries_in_force(self.movies, entries).withColumn("arrived", F.col("since")).withColumn(
            "since", F.when(F.row_number().over(in_time) > 1, F.col("since")))
        found = with_entries_in_force(ratings.select("line_id", "user_id", "movie_id", "rating", "received_at"), serves,
                                      also=("arrived",))
        return found.where("title IS NOT NULL").select(
            "line_id", "user_id", "movie_id", "rating", "title", "genres",
            F.greatest("received_at", "arrived").alias("released_at"))

    def table(self) -> DataFrame:
        """The titled ratings as of the last turn."""
        return self.titled.table().drop("turn")

    def waiting(self) -> DataFrame:
        """Valid ratings whose movie has no entry as of the last turn."""
        return self.ratings.rows("accepted").join(self.titled.table().select("line_id"), "line_id", "left_anti")

    def quarantine(self) -> DataFrame:
        """Rejected lines of both streams, with the ``stream`` they came in."""
        parts = [log.rows("rejected").withColumn("stream", F.lit(name))
                 for name, log in (("ratings", self.ratings), ("catalogue", self.entries)) if log.rows("rejected") is not None]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
