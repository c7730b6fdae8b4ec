"""Keep a table of latest entries current from a stream of raw lines.

Each micro-batch parses its lines and writes two folders under its batch id:
the rejected lines (quarantine) and the accepted ones (changes). Its cost grows
with the batch, not with the table. The table itself is a base version plus the
changes of later batches:

    base/v=N         the buckets of the table that changed up to batch N (v=-1 is the start)
    files/v=N        for every bucket, the base folder that holds it as of batch N
    changes/batch=M  the accepted rows of batch M

Each of these folders is written once, into an attempt subfolder; nothing is
ever overwritten or removed.

Reading the table upserts the changes after the newest base into it.
Every ``compact_every`` batches, and when asked, the changes are folded into
a new base version. Only the buckets they touch are read and written again.

The upsert keeps the row with the greatest merge order, so it is idempotent and
independent of batching: late lines never overwrite a newer entry and
re-delivered lines change nothing. Structured Streaming re-runs a batch that
did not commit with the same input; the batch then finds the folders it
already completed and writes only the missing ones, with the same rows, so a
stop at any point followed by a restart loses no line and applies none twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans.tables import merge_candidates
from starlens.sources.catalogue import latest_entries, parse_catalogue_lines
from starlens.sources.deliveries import parse_rating_lines
from starlens.workspace import complete_attempt, newest, numbered, write_attempt, write_once


class StreamedTable:
    """Folders under ``root``: base/, files/, changes/, quarantine/ and _checkpoint/.

    ``buckets`` must stay the same for one table. Choose it so that a bucket is a small
    share of the table, yet many megabytes.
    """

    schema: str
    keys: list[str]

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 8, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/_checkpoint"
        self.compact_every = compact_every
        self.buckets = buckets

    def parse(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Accepted rows, in the table's columns, and rejected lines."""
        raise NotImplementedError

    def latest(self, candidates: DataFrame) -> DataFrame:
        """The winning row of each key."""
        raise NotImplementedError

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("int")

    def _files(self, version: int) -> dict[int, str]:
        """The folder of every bucket, at most ``buckets`` entries."""
        rows = self.spark.read.parquet(complete_attempt(self.spark, f"{self.root}/files/v={version}")).collect()
        return {r["bucket"]: r["folder"] for r in rows}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/base/{f}" for f in folders])

    def _write_base(self, df: DataFrame, version: int, unchanged: dict[int, str]) -> None:
        # Rebalancing gives each bucket few files, and several tasks if it is large.
        spread = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        folder = f"{self.root}/base/v={version}"
        written = complete_attempt(self.spark, folder)
        if written is None:
            written = write_attempt(spread, folder, partition_by=["bucket"])
        found = self.spark.read.schema(f"{self.schema}, bucket int").parquet(written).select("bucket").distinct()
        place = written.removeprefix(f"{self.root}/base/")
        files = unchanged | {r["bucket"]: f"{place}/bucket={r['bucket']}" for r in found.collect()}
        table = self.spark.createDataFrame(sorted(files.items()), "bucket int, folder string")
        write_once(table.coalesce(1), f"{self.root}/files/v={version}")

    def start_from(self, rows: DataFrame) -> None:
        """Write the first rows as base version -1 unless a base exists."""
        if newest(self.spark, f"{self.root}/files", "v=") is None:
            self._write_base(rows, -1, {})

    def _changes(self, after: int, upto: int | None = None) -> DataFrame | None:
        root = f"{self.root}/changes"
        wanted = numbered(self.spark, root, "batch=", after, upto)
        if not wanted:
            return None
        return self.spark.read.parquet(*[complete_attempt(self.spark, f"{root}/batch={b}") for b in wanted])

    def _upsert(self, current: DataFrame, changes: DataFrame) -> DataFrame:
        """``current`` with changes merged in.

        Rows whose key the changes do not touch pass through; only touched keys are
        regrouped. They are found with anti- and semi-joins against the changed
        keys, which adaptive execution broadcasts while they are small, so the
        table is not shuffled then.
        """
        touched = changes.select(*self.keys).distinct()
        same = current.join(touched, self.keys, "left_anti").select(*current.columns)
        old = current.join(touched, self.keys, "left_semi").select(*current.columns)
        return same.unionByName(self.latest(old.unionByName(changes)))

    def _batch(self, lines: DataFrame, batch_id: int) -> None:
        accepted, rejected = self.parse(lines)
        write_once(rejected, f"{self.root}/quarantine/batch={batch_id}")
        write_once(accepted, f"{self.root}/changes/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto: int | None = None) -> None:
        """Fold the changes up to batch ``upto`` (all, by default) into a new
        base version. Re-running it writes the same rows."""
        if upto is None:
            upto = newest(self.spark, f"{self.root}/changes", "batch=")
        base = newest(self.spark, f"{self.root}/files", "v=", upto)
        if upto is None or base == upto:
            return
        changes = self._changes(base, upto)
        touched = {r["bucket"] for r in changes.select(self._bucket().alias("bucket")).distinct().collect()}
        files = self._files(base)
        current = self._rows([folder for bucket, folder in files.items() if bucket in touched])
        self._write_base(self._upsert(current, changes), upto, files)

    def run(self, stream: DataFrame, available_now: bool = True):
        """Start the stream; with ``available_now`` it processes what is
        there and stops. Returns the StreamingQuery."""
        writer = stream.writeStream.foreachBatch(self._batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def table(self) -> DataFrame:
        """The table as of now: the newest base with later changes upserted."""
        base = newest(self.spark, f"{self.root}/files", "v=")
        current = self._rows(list(self._files(base).values()))
        changes = self._changes(base)
        return current if changes is None else self._upsert(current, changes)

    def quarantine(self) -> DataFrame:
        """Rejected lines of all batches so far (line_id, file_name, line)."""
        root = f"{self.root}/quarantine"
        batches = numbered(self.spark, root, "batch=")
        return self.spark.read.parquet(*[complete_attempt(self.spark, f"{root}/batch={b}") for b in batches])


class DeliveryIngest(StreamedTable):
    """The latest rating per user and movie: the latest rated_at, a delivery
    before the snapshot, then the higher line_id."""

    schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint, source string, line_id bigint"
    keys = ["user_id", "movie_id"]

    def start_from(self, rows: DataFrame) -> None:
        """Start from clean snapshot ratings."""
        super().start_from(rows.select(
            *self.keys, "rating", "rated_at", F.lit("snapshot").alias("source"),
            F.lit(None).cast("bigint").alias("line_id")))

    def parse(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        valid, rejected = parse_rating_lines(lines)
        return valid.select(*self.keys, "rating", "rated_at", F.lit("delivery").alias("source"), "line_id"), rejected

    def latest(self, candidates: DataFrame) -> DataFrame:
        return merge_candidates(candidates)


class CatalogueIngest(StreamedTable):
    """The latest catalogue entry per movie: the greatest file_name, then the highest line_id."""

    schema = "movie_id bigint, title string, genres string, file_name string, line_id bigint"
    keys = ["movie_id"]

    def start_from(self, rows: DataFrame) -> None:
        """Start from parsed movies, which any delivered entry replaces."""
        super().start_from(rows.select(
            "movie_id", "title", "genres", F.lit(None).cast("string").alias("file_name"), "line_id"))

    def parse(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        return parse_catalogue_lines(lines)

    def latest(self, candidates: DataFrame) -> DataFrame:
        return latest_entries(candidates)
