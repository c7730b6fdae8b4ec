"""Near-duplicate detection with SimHash and meet-in-the-middle ball hashing.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it. Two fingerprints that differ in at most ``2 r`` bits have a value
between them that is ``r`` bits or fewer from both. So every distinct fingerprint emits all
values within ``r`` bits, and fingerprints that meet at one are near copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrow_rows import map_texts
from starlens.llm.components import connected
from starlens.workspace import Workspace

SEED = 42
COUNTED_AT_ONCE = 1 << 15


def shingle_hashes(text: str, length: int) -> list[int]:
    """XXH64 of each run of ``length`` words, or of all words if there are fewer."""
    words = text.encode().lower().split()
    if len(words) <= length:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    return [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in zip(*(words[i:] for i in range(length)))]


def fingerprint(hashes: list[int]) -> int:
    """The 64 majority bits; 0 without hashes."""
    values = np.array(hashes, ">u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(values), COUNTED_AT_ONCE):
        block = values[start:start + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(values)).tobytes(), "big", signed=True)


def near_links(prints: DataFrame, max_distance: int, ws: Workspace) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``print`` within ``max_distance`` bits.

    The distinct values meet at a midpoint only if they are near each other, so
    linking each to the smallest one there loses no connection.
    """
    masks = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    signed = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks))
    emitted = (prints.select("print", F.explode(signed).alias("mask"))
               .select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("middle")))
    meeting = ws.stage(emitted.groupBy("middle").agg(F.min("print").alias("a"), F.max("print").alias("top"))
                       .where("a <> top").select("middle", "a"), "middles")
    return (emitted.join(meeting, "middle").select("a", F.col("print").alias("b")).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: tuple[str, ...] = ("doc_id",), shingle_words: int = 3, max_distance: int = 2,
                only_kept: bool = False) -> DataFrame:
    """``keep`` columns of every row of ``docs``, with its group of near copies.

    ``fingerprint`` is the SimHash of the whole text's word shingles in hexadecimal
    (ASCII letters in lower case, words cut at ASCII white space; 0 for null and
    wordless texts, which link like any other). Rows whose fingerprints differ in
    at most ``max_distance`` bits (an even number) are linked, and ``component_id`` is the
    smallest id that a row reaches over links, itself included; null ids count
    only where there is no other. ``kept`` marks one row of each group, with that id.
    ``only_kept`` returns those rows and nothing else.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    ws = Workspace(docs.sparkSession)

    def make():
        def hashed(texts: pa.Array) -> dict:
            return {"print": [fingerprint(shingle_hashes(t or "", shingle_words)) for t in texts.to_pylist()]}

        return hashed

    alias = {c: f"_{i}" for i, c in enumerate(dict.fromkeys((*keep, id_col, text_col)))}
    plain = docs.select(*(F.col(f"`{c}`").alias(a) for c, a in alias.items()))
    held = [alias[c] for c in dict.fromkeys((*keep, id_col))]
    rows = ws.stage(map_texts(plain, held, alias[text_col], "print long", make)
                    .withColumn("row", F.monotonically_increasing_id()), "prints", compression="zstd")
    first = F.struct(F.col(alias[id_col]).isNull().alias("no_id"), F.col(alias[id_col]).alias("id"), "row")
    prints = ws.stage(rows.groupBy("print").agg(F.min(first).alias("first")), "distinct")
    roots = connected(near_links(prints, max_distance, ws), ws)
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), "first")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    own = [F.col(alias[c]).alias(c) for c in keep]
    if only_kept:
        return rows.join(firsts.select("first.row"), "row", "left_semi").select(*own)
    groups = rooted.select("print", "root").join(firsts, "root").select("print", "first")
    return rows.join(groups, "print").select(
        *own, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))
