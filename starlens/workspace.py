"""Where jobs put the tables they write, and how they read their inputs.

Intermediate tables (split labels, fitted effects, stream state) are written
as Parquet under the shared folder the cluster names in ``spark.checkpoint.dir``.
A written table cuts the lineage, survives lost executors, and is read back
with column pruning and filter pushdown, which an in-memory cache does not give.
"""

from __future__ import annotations

import hashlib
import inspect
import tempfile
import uuid
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

TABLES = ("ratings", "movie_lines", "rating_lines", "catalogue_lines")


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings.

    Only a local-mode session, whose executors all run on this machine, may
    go without one: it then gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def files_below(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of every data file at or below ``path``, in
    order, from the file system that holds it; nothing if there is none.

    Files that Spark does not read, such as the marker of a finished write, are left out."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(found)


def fingerprint(spark: SparkSession, paths: Sequence[str], *params: object) -> str:
    """A short id of the library version, parameters, and every file at or below some paths."""
    from starlens import __version__

    seen = [__version__, *map(repr, params)]
    for path in paths:
        hpath, fs = _fs(spark, path)
        seen += [str(fs.makeQualified(hpath)), *files_below(spark, path)]
    return hashlib.sha1("\n".join(seen).encode()).hexdigest()[:16]


def input_fingerprint(spark: SparkSession, tables_dir: str, *params: object, tables: tuple[str, ...] = TABLES) -> str:
    """A short id for a job run over given inputs and parameters.

    It includes the library version, the folder's full path and the files of the
    named tables, so a job that restarts over the same inputs finds the tables
    it already wrote, and a job over changed inputs, or a newer version
    of the library, starts afresh. A streamed table is left out of ``tables``: its
    new files continue the stream.
    """
    hpath, fs = _fs(spark, tables_dir)
    folder = str(fs.makeQualified(hpath))
    return fingerprint(spark, [table_path(tables_dir, name) for name in tables], folder, *params)


def publishes(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Gives each set of inputs and parameters of a job an output folder of its own.

    The job's named tables go to ``<out_dir>/<id>/``, with the id of
    ``input_fingerprint``: the same call finds its tables complete, and a call over
    changed inputs or with other parameters writes new ones. Without ``out_dir``
    they go to a fresh folder under the session's shared folder.
    """
    shape = inspect.signature(job)

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        call = shape.bind(*args, **kwargs)
        call.apply_defaults()
        given = call.arguments
        spark, tables_dir, out_dir = given["spark"], given["tables_dir"], given["out_dir"]
        if out_dir is None:
            given["out_dir"] = f"{shared_dir(spark)}/published-{uuid.uuid4().hex[:12]}"
        else:
            params = {k: v for k, v in given.items() if k not in ("spark", "tables_dir", "out_dir")}
            given["out_dir"] = f"{out_dir.rstrip('/')}/{input_fingerprint(spark, tables_dir, params)}"
        return job(*call.args, **call.kwargs)

    return run


def _is_complete(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first complete ``attempt=...`` folder inside ``folder``, or None.

    Tables are never overwritten: each write goes to a fresh attempt folder,
    and a table is complete once one attempt has its ``_SUCCESS`` marker.
    Attempts of one table hold the same rows, so any complete one serves.
    """
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath))
    for name in names:
        if name.startswith("attempt=") and _is_complete(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    return None


def write_attempt(df: DataFrame, folder: str, compression: str | None = None,
                  partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` into a new attempt folder of ``folder`` and return its path.
    Nothing existing is replaced or removed."""
    path = f"{folder}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by, compression=compression)
    return path


def write_once(df: DataFrame, folder: str) -> str:
    """The complete attempt of ``folder``, written now if there is none yet.
    A re-run of the same deterministic step finds it and writes nothing."""
    done = complete_attempt(df.sparkSession, folder)
    return done if done is not None else write_attempt(df, folder)


class Workspace:
    """A folder of Parquet tables written by one job run.

    ``stage`` writes a DataFrame and returns it read back from storage.
    ``resume=True`` makes ``stage`` reuse a table that a previous, stopped
    run of the same job already completed, so the job restarts from there.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, resume: bool = False):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/starlens-{uuid.uuid4().hex[:12]}").rstrip("/")
        self.resume = resume

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return complete_attempt(self.spark, self.path(name)) is not None

    def stage(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back. ``compression``
        names a Parquet codec other than the session's, such as zstd for texts.

        A name is written once per run: a second write of it is refused. On
        resume a complete table is reused as it is. Writes never replace or
        remove files; a stopped write leaves an incomplete attempt that is
        ignored.
        """
        done = complete_attempt(self.spark, self.path(name))
        if done is not None:
            if self.resume:
                return self.spark.read.parquet(done)
            raise ValueError(f"table {name!r} is already written in {self.root}")
        return self.spark.read.parquet(write_attempt(df, self.path(name), compression))

    def table(self, name: str, build) -> DataFrame:
        """Like ``stage``, but ``build()`` (which may run Spark jobs of its own)
        is only called when the table is not already complete on resume."""
        if self.resume and self.exists(name):
            return self.read(name)
        return self.stage(build(), name)

    def read(self, name: str) -> DataFrame:
        done = complete_attempt(self.spark, self.path(name))
        if done is None:
            raise FileNotFoundError(f"table {name!r} is not complete in {self.root}")
        return self.spark.read.parquet(done)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def _numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    found = [n.removeprefix(prefix) for n in names if n.startswith(prefix)]
    return sorted(int(n) for n in found if n.lstrip("-").isdigit())


def numbered(spark: SparkSession, root: str, prefix: str, after: int | None = None, upto: int | None = None) -> list[int]:
    """Numbers N of the complete ``<root>/<prefix>N`` folders, ascending, with ``after`` < N <= ``upto``."""
    return [n for n in _numbers(spark, root, prefix)
            if (after is None or n > after) and (upto is None or n <= upto)
            and complete_attempt(spark, f"{root}/{prefix}{n}") is not None]


def newest(spark: SparkSession, root: str, prefix: str, upto: int | None = None) -> int | None:
    """The greatest number that ``numbered`` would find, or None."""
    for n in reversed(_numbers(spark, root, prefix)):
        if (upto is None or n <= upto) and complete_attempt(spark, f"{root}/{prefix}{n}") is not None:
            return n
    return None


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers N of the complete ``<root>/v=N`` folders, ascending."""
    return numbered(spark, root, "v=")


def publish(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as ``<out_dir>/<name>`` and return it read back.

    An existing complete table there is kept and returned as it is, so a
    re-run over the same inputs changes nothing; remove the folder to
    rebuild it. The table is first written as an attempt under ``<out_dir>/_attempts`` and
    moved to its name when complete, so a stopped write never stands in the way of
    the next one. Should something incomplete have the name, it is left alone
    and the table stays where it was written. Without an ``out_dir`` the
    DataFrame is returned unwritten.
    """
    if out_dir is None:
        return df
    spark = df.sparkSession
    path = f"{out_dir.rstrip('/')}/{name}"
    if _is_complete(spark, path):
        return spark.read.parquet(path)
    written = write_once(df, f"{out_dir.rstrip('/')}/_attempts/{name}")
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath) and fs.rename(_fs(spark, written)[0], hpath):
        return spark.read.parquet(path)
    return spark.read.parquet(written)
