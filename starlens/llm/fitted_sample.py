"""Fitting a text model on a bounded sample of labelled rows."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.workspace import Workspace


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                  max_rows: int, fit: Callable[[pa.Array, list[int]], Any], max_bytes: int = 64 << 20) -> Any:
    """The model that ``fit(texts, labels)`` makes, in one task, of a sample.

    The sample is every labelled id when there are at most ``max_rows``, and
    otherwise the ids whose hash falls below the share that gives
    about that many. Rows with a null label or text are left out. An id that is repeated
    gives one text, and the smallest of its labels. Texts are used whole. If those of the sample
    have more than ``max_bytes`` together, ids are taken in order of hash, passing over
    those whose text does not fit any more, so the task never holds more than that. Only
    the model comes back to the caller.
    """
    named = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("_id")).agg(F.min(F.col(label_col).cast("int")).alias("_label"))
    total = named.count()
    if total > max_rows:
        named = named.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int((1 << 30) * max_rows / total))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        text, labels = pa.array([], pa.large_string()), []
        if held:
            rows = pa.Table.from_batches(held).sort_by([("_id", "ascending"), ("_label", "ascending")])
            text = pa.concat_arrays([c.cast(pa.large_string()) for c in rows["_text"].chunks])
            labels = rows["_label"].to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(text, labels))])], ["model"])

    # The sample's ids and labels are bounded by max_rows, so they are safe to broadcast.
    sample = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
              .where(F.col("_text").isNotNull()).join(F.broadcast(named), "_id")
              .groupBy("_id", "_label").agg(F.min_by("_text", F.xxhash64("_text")).alias("_text"))
              .select(F.xxhash64("_id").alias("_id"), "_label", "_text"))
    sample = Workspace(docs.sparkSession).stage(sample, "sample", compression="zstd")
    sizes = sample.select("_id", F.octet_length("_text").alias("size"))
    if (sizes.agg(F.sum("size")).first()[0] or 0) > max_bytes:
        fitting, left = [], max_bytes
        for row in sizes.orderBy("_id").collect():  # no more than max_rows
            if row["size"] <= left:
                fitting.append((row["_id"],))
                left -= row["size"]
        sample = sample.join(F.broadcast(docs.sparkSession.createDataFrame(fitting, "_id long")), "_id", "left_semi")
    made = sample.repartition(1).mapInArrow(train, "model binary").first()
    return pickle.loads(made["model"]) if made else fit(pa.array([], pa.large_string()), [])
