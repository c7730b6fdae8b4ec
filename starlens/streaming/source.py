"""Reading a Parquet table as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlens.workspace import is_file


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a Parquet folder, or over one Parquet file.

    New files that land in a folder are picked up by later micro-batches.
    A file stream needs a folder, so a single file is read through a pattern
    that matches only that file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)
