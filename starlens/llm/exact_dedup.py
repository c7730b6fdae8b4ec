"""Exact deduplication by most-significant-byte-first radix partitioning.

Texts are split by their leading bytes, groups that are still shared are split by
the bytes that follow, and so on until a group is a single text or all its texts
have ended; those are equal. No digest takes part in the comparison.

The work is spread in two steps. Each task first sorts and splits the texts it reads, so of
many copies only one text per task travels on. Those are dealt out by prefix:
a prefix that too many different texts share is made longer until its parts are small, and
every part is then split to the end in one place, which holds each text once.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrow_rows import BLOCK_BYTES, map_texts
from starlens.workspace import Workspace

SPACES = b"\t\n\v\f\r "
SPACE_RUN = r"[\x20\x09-\x0D]+"
FIRST_PREFIX = 16
PART_BYTES = 32 << 20


def squeeze(text: bytes) -> bytes:
    """The text with every run of ASCII white space as one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * (text[0] in SPACES) + b" ".join(words) + b" " * (text[-1] in SPACES)


def equal_groups(texts: list[bytes]) -> Iterator[list[int]]:
    """Positions of equal texts, one list for every distinct text."""
    todo = [(list(range(len(texts))), 0, 8)]
    while todo:
        rows, depth, width = todo.pop()
        split: dict[bytes, list[int]] = defaultdict(list)
        for row in rows:
            split[texts[row][depth:depth + width]].append(row)
        for digit, group in split.items():
            if len(group) == 1 or len(digit) < width:
                yield group
            else:
                todo.append((group, depth + width, 4 * width))


def prefix_parts(texts: DataFrame, rows_limit: int, bytes_limit: int = PART_BYTES) -> Column:
    """The shortest prefix of the squeezed ``text`` that no more than about ``rows_limit`` different
    texts, or ``bytes_limit`` of them, share: a number hashed from it.

    ``head`` holds the first prefix. Each pass counts the prefixes of one length below those found
    too common, of which there are few, as each has that many texts. Equal texts have
    all prefixes in common and count once. Only the numbers reach the driver and the plan.
    """
    squeezed = F.regexp_replace("text", SPACE_RUN, " ").cast("binary")
    width, prefix, below, part = FIRST_PREFIX, F.col("head"), F.lit(True), F.xxhash64("head")

    def shared(rows: DataFrame, count: Column, size: Column) -> list[int]:
        sizes = rows.groupBy(F.xxhash64(prefix).alias("prefix")).agg(count.alias("count"), size.alias("size"))
        common = (F.col("count") > 1) & ((F.col("count") > rows_limit) | (F.col("size") > bytes_limit))
        return [r["prefix"] for r in sizes.where(common).select("prefix").collect()]

    while True:
        rows = texts.where(below & (F.octet_length(prefix) == width))
        common = shared(rows, F.count("*"), F.sum(F.octet_length("text")))
        if common:
            # Whole texts are read only where there are many.
            different = F.approx_count_distinct(squeezed)
            common = shared(rows.where(F.xxhash64(prefix).isin(common)), different, different * F.avg(F.octet_length("text")))
        if not common:
            return part
        below = below & F.xxhash64(prefix).isin(common)
        width *= 4
        prefix = F.substring(squeezed, 1, width)
        part = F.when(below, F.xxhash64(prefix)).otherwise(part)


class Part:
    """Texts of one part. Once the new ones outgrow those known to differ, they are
    split, and only one text of each value is held on."""

    def __init__(self):
        self.held: list[tuple[int, bytes]] = []
        self.known = self.known_bytes = self.new_bytes = 0

    def add(self, row: int, text: bytes) -> list[tuple[int, int]]:
        self.held.append((row, text))
        self.new_bytes += len(text) + 64
        return self.split() if self.new_bytes > max(BLOCK_BYTES, self.known_bytes) else []

    def split(self) -> list[tuple[int, int]]:
        """Each row added since the last split, with the first one of equal text."""
        pairs, firsts = [], []
        for group in equal_groups([text for _, text in self.held]):
            first = min(group)
            firsts.append(self.held[first])
            pairs.extend((self.held[i][0], self.held[first][0]) for i in group if i >= self.known)
        self.held, self.known = firsts, len(firsts)
        self.known_bytes, self.new_bytes = sum(len(text) + 64 for _, text in firsts), 0
        return pairs


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (``part``, ``row``, ``text``) sorted by part, each row with the first one of equal text."""
    def made(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        leads, roots = zip(*pairs) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(leads, pa.int64()), pa.array(roots, pa.int64())], ["lead", "root"])

    name, part = None, Part()
    for batch in batches:
        pairs: list[tuple[int, int]] = []
        for own, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if own != name:
                pairs.extend(part.split())
                name, part = own, Part()
            pairs.extend(part.add(row, squeeze(text.as_py().encode())))
        yield made(pairs)
    yield made(part.split())


class Collapser:
    """Points the equal texts of one task at one of them, its lead."""

    def __init__(self, first_row: int):
        self.next_row = first_row
        self.repeated: list[tuple[bytes, int]] = []

    def __call__(self, texts: pa.Array) -> dict:
        """Row number, lead, digest and, for leads, first bytes of each text.

        The last text is remembered for the next block, as copies follow each other in
        sorted texts. So are texts that occur more than once, up to the size of a block,
        for copies that differ in white space and stand elsewhere."""
        own = [squeeze(t.encode()) if t else b"" for t in texts.to_pylist()]
        before = len(self.repeated)
        plain = [text for text, _ in self.repeated] + own
        rows = [row for _, row in self.repeated] + list(range(self.next_row, self.next_row + len(own)))
        self.next_row += len(own)
        leads, digests, heads = list(rows), [""] * len(rows), [None] * len(rows)
        last, again, idle, held = [], [], [], 0
        for group in equal_groups(plain):
            lead = min(group)
            digest = hashlib.sha256(plain[lead]).hexdigest() if group[-1] >= before or len(group) > 1 else ""
            for i in group:
                leads[i], digests[i] = rows[lead], digest
            if lead >= before:
                heads[lead] = plain[lead][:FIRST_PREFIX]
            if group[-1] == len(plain) - 1:
                last.append((plain[lead], rows[lead]))
            elif len(group) > 1:
                again.append((plain[lead], rows[lead]))
            elif lead < before:
                idle.append((plain[lead], rows[lead]))
        self.repeated = last
        for text, row in again + idle:
            held += len(text) + 64
            if held <= BLOCK_BYTES:
                self.repeated.append((text, row))
        return {"row": rows[before:], "lead": leads[before:], "text_sha256": digests[before:], "head": heads[before:]}


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: tuple[str, ...] = ("doc_id",), only_kept: bool = False) -> DataFrame:
    """``keep`` columns of every row of ``docs``, with the row that stands for its text.

    Texts are equal when they are after every run of ASCII white space became
    one space; null counts as empty. Of equal texts the row with the smallest id
    stays (a null id only if there is no other; of rows with the same id, one).
    Added are ``keep_id`` (the id of that row), ``group_size`` (how many
    rows share the text), ``kept`` (whether this row stays) and ``text_sha256`` of
    the text as compared. ``only_kept`` returns the rows that stay and nothing else.
    """
    ws = Workspace(docs.sparkSession)
    alias = {c: f"_{i}" for i, c in enumerate(dict.fromkeys((*keep, id_col, text_col)))}
    plain = docs.select(*(F.col(f"`{c}`").alias(a) for c, a in alias.items()))
    marked = map_texts(plain.sortWithinPartitions(alias[text_col]), list(alias.values()), alias[text_col],
                       "row long, lead long, text_sha256 string, head binary",
                       lambda: Collapser(TaskContext.get().partitionId() << 36))
    if text_col not in keep:
        marked = marked.withColumn(alias[text_col], F.when(F.col("row") == F.col("lead"), F.col(alias[text_col])))
    # Row numbers hold only within one run of the tasks, so they are written down.
    rows = ws.stage(marked, "texts", compression="zstd")
    leads = rows.where("head IS NOT NULL").select("head", "row", F.coalesce(alias[text_col], F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = prefix_parts(leads, max(64, leads.count() // (4 * parts)))
    roots = ws.stage(leads.select(part.alias("part"), "row", "text").repartition("part").sortWithinPartitions("part")
                     .mapInArrow(settle, "lead long, root long"), "roots")
    first = F.struct(F.col(alias[id_col]).isNull().alias("no_id"), F.col(alias[id_col]).alias("id"), "row")
    by_lead = rows.groupBy("lead").agg(F.min(first).alias("first"), F.count("*").alias("n"))
    groups = by_lead.join(roots, "lead").groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("group_size"))
    own = [F.col(alias[c]).alias(c) for c in keep]
    if only_kept:
        return rows.join(groups.select("first.row"), "row", "left_semi").select(*own)
    answers = roots.join(groups, "root").select("lead", "first", "group_size")
    return rows.join(answers, "lead").select(
        *own, F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
