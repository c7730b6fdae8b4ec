"""The streaming jobs over a folder of tables, run to completion.

Each job streams its input table with an available-now trigger and returns
the final result table. Its state and outputs live under the session's
shared checkpoint folder, so running it again resumes from the saved progress
instead of starting over, unless files it has read were replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.plans import inputs
from starlens.plans.model import fit_baseline
from starlens.streaming.aggregates import VersionedResult, global_mean, movie_rating_counts
from starlens.streaming.ingest import CatalogueIngest, DeliveryIngest
from starlens.streaming.scoring import delivery_errors
from starlens.streaming.source import read_stream
from starlens.streaming.titles import TitledDeliveries
from starlens.workspace import (
    Workspace,
    complete_attempt,
    files_below,
    input_fingerprint,
    newest,
    read_table,
    shared_dir,
    table_path,
    write_once,
)


def _root(spark: SparkSession, tables_dir: str, job: str, streamed: str | tuple[str, ...],
          fixed: tuple[str, ...] = ()) -> str:
    """The folder of a job's stream over one or more ``streamed`` tables.

    It is named after the job and the files of its ``fixed`` inputs. The files that the stream
    is given are written down before it reads them. As long as all of them are there
    unchanged, it goes on and reads only new ones. Once one is gone or replaced, what the
    stream has counted no longer stands for the table, and a new stream starts from nothing.
    """
    root = f"{shared_dir(spark)}/{job}-{input_fingerprint(spark, tables_dir, job, tables=fixed)}"
    names = (streamed,) if isinstance(streamed, str) else streamed
    files = [f for name in names for f in files_below(spark, table_path(tables_dir, name))]
    stream, before, last = 0, None, newest(spark, f"{root}/given", "v=")
    if last is not None:
        rows = spark.read.parquet(complete_attempt(spark, f"{root}/given/v={last}")).collect()
        stream, before = rows[0]["stream"], {r["file"] for r in rows if r["file"]}
        if not before <= set(files):
            stream += 1
    if before != set(files):
        given = spark.createDataFrame([(stream, f) for f in files or [None]], "stream int, file string")
        write_once(given.coalesce(1), f"{root}/given/v={0 if last is None else last + 1}")
    return f"{root}/stream={stream}"


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = read_table(spark, tables_dir, name).schema
    return read_stream(spark, table_path(tables_dir, name), schema, max_files_per_trigger)


def stream_delivery_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Latest rating per (user_id, movie_id) after streaming all deliveries
    into the clean snapshot."""
    ingest = DeliveryIngest(spark, root or _root(spark, tables_dir, "stream_delivery_ingest", "rating_lines", ("ratings",)))
    ingest.start_from(inputs.clean(spark, tables_dir))
    lines = _stream(spark, tables_dir, "rating_lines").select("line_id", "file_name", "received_at", "line")
    ingest.run(lines).awaitTermination()
    ingest.compact()
    return ingest.table()


def stream_catalogue_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Latest catalogue entry per movie after streaming all catalogue deliveries
    into the first catalogue."""
    ingest = CatalogueIngest(spark, root or _root(spark, tables_dir, "stream_catalogue_ingest", "catalogue_lines", ("movie_lines",)))
    ingest.start_from(inputs.movies(spark, tables_dir))
    ingest.run(_stream(spark, tables_dir, "catalogue_lines").select("line_id", "file_name", "line")).awaitTermination()
    ingest.compact()
    return ingest.table()


def stream_movie_rating_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-movie row counts and mean valid stars over the streamed snapshot."""
    out = VersionedResult(spark, root or _root(spark, tables_dir, "stream_movie_rating_counts", "ratings"))
    out.run(movie_rating_counts(_stream(spark, tables_dir, "ratings"))).awaitTermination()
    return out.table()


def stream_global_mean(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running count and mean of valid stars over the streamed snapshot."""
    out = VersionedResult(spark, root or _root(spark, tables_dir, "stream_global_mean", "ratings"))
    out.run(global_mean(_stream(spark, tables_dir, "ratings"))).awaitTermination()
    return out.table()


def stream_delivery_rmse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per delivery file: scored and cold lines and rmse of the fixed
    snapshot model (lambda 0)."""
    root = root or _root(spark, tables_dir, "stream_delivery_rmse", "rating_lines", ("ratings",))
    ws = Workspace(spark, f"{root}/model", resume=True)
    clean = ws.table("clean", lambda: inputs.clean(spark, tables_dir))
    model = fit_baseline(clean, ("movie", "user"), 0.0)
    model.movies = ws.table("movie_effects", lambda: model.movies)
    model.users = ws.table("user_effects", lambda: model.users)
    out = VersionedResult(spark, root)
    lines = _stream(spark, tables_dir, "rating_lines").select("line_id", "file_name", "received_at", "line")
    out.run(delivery_errors(lines, model)).awaitTermination()
    return out.table()


def stream_titled_deliveries(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Delivered ratings with their movie's entry, once it has one, and when they were released."""
    streamed = ("rating_lines", "catalogue_lines")
    titled = TitledDeliveries(spark, root or _root(spark, tables_dir, "stream_titled_deliveries", streamed, ("movie_lines",)))
    titled.start_from(inputs.movies(spark, tables_dir))
    for log, name in zip((titled.ratings, titled.entries), streamed):
        log.run(_stream(spark, tables_dir, name).select("line_id", "file_name", "received_at", "line")).awaitTermination()
    titled.release()
    return titled.table()
