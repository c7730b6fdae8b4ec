"""Running a Python function over blocks of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

BLOCK_BYTES = 1 << 20
SPAN_ROWS = 4096


def blocks(text: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` bytes of text each (one row at least),
    so that memory follows the block and not the batch Spark sends."""
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(text).to_pylist()):
        if i > start and (held + (n or 0) > limit or i - start >= SPAN_ROWS):
            yield start, i
            start, held = i, 0
        held += n or 0
    if start < len(text):
        yield start, len(text)


def map_texts(docs: DataFrame, keep: list[str], text_col: str, schema: str,
              make: Callable[[], Callable[..., dict]], id_col: str | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` with what a function finds in each text.

    ``make()`` runs once per task and returns the function, which takes a
    block of texts and returns one array or list per column of ``schema``. With
    ``id_col`` it also takes the values of that column. Null texts arrive as null.
    """
    out = _parse_datatype_string(schema)
    kept = docs.select(*(F.col(f"`{c}`") for c in keep))
    names = list(dict.fromkeys((*keep, text_col, *([id_col] if id_col else []))))
    full = StructType(kept.schema.fields + out.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(out).types
        work = make()
        for batch in batches:
            own = batch.columns[:len(keep)]
            given = [batch.column(names.index(c)) for c in (text_col, id_col) if c]
            for lo, hi in blocks(given[0]):
                found = work(*(c.slice(lo, hi - lo) for c in given))
                columns = [c.slice(lo, hi - lo) for c in own]
                columns += [found[n] if isinstance(found[n], pa.Array) else pa.array(found[n], kind)
                            for n, kind in zip(out.names, types)]
                yield pa.RecordBatch.from_arrays(columns, full.names)

    return docs.select(*(F.col(f"`{c}`") for c in names)).mapInArrow(run, full)
