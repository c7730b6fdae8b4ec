"""Exact and near copies against brute force over all pairs."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from starlens.llm.components import connected
from starlens.llm.exact_dedup import Collapser, equal_groups, find_copies, prefix_parts, settle
from starlens.llm.simhash_dedup import near_copies
from starlens.workspace import Workspace
from tests.llm.rows import odd_texts, prose, table


def corpus(seed: int) -> list[str | None]:
    """Odd rows, a large group of copies, copies that differ in white space, and near copies."""
    rng = random.Random(seed)
    base = [prose(rng, 120) for _ in range(40)]
    near = [re.sub(r"\w+$", "changed", t) for t in base[:10]]
    header = prose(rng, 30)
    texts = odd_texts() + base + near + [t.replace(" ", "\n ", 1) for t in base[:5]] + [base[0]] * 90
    return texts + [f"{header} {i}" for i in range(200)] + [header]


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_equal_groups():
    texts = [b"", b"a" * 8, b"a" * 9, b"a" * 8, b"", b"a" * 40, b"a" * 40 + b"b", b"a" * 40, b"b"]
    assert sorted(map(sorted, equal_groups(texts))) == [[0, 4], [1, 3], [2], [5, 7], [6], [8]]


def test_exact_copies(spark):
    texts = corpus(1)
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(plain(t), []).append(i)
    docs = table(spark, texts).repartition(7)
    rows = find_copies(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = plain(texts[r["doc_id"]])
        same = groups[text]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(same), len(same), r["doc_id"] == min(same))
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = find_copies(docs, keep=tuple(docs.columns), only_kept=True)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(min, groups.values()))


def test_common_prefixes_are_split_further(spark):
    texts = [b"shared beginning of them all %03d" % i for i in range(300)] + [b"other", b""]
    rows = spark.createDataFrame([(t.decode(), bytearray(t[:16])) for t in texts], "text string, head binary")
    part = prefix_parts(rows, 64)
    sizes = [r["count"] for r in rows.groupBy(part.alias("part")).count().collect()]
    assert sum(sizes) == 302 and max(sizes) <= 64


def test_copies_of_long_texts_have_one_lead_in_a_task():
    work = Collapser(10)
    leads = [work(pa.array([text]))["lead"] for text in ["a " * 600_000] * 3 + ["b " * 600_000] * 2]
    assert leads == [[10], [10], [10], [13], [13]]


def test_equal_texts_do_not_lengthen_the_prefix(spark):
    text = "one long text that stands here many times " * 50
    rows = spark.createDataFrame([(text, bytearray(text[:16].encode()))] * 300, "text string, head binary")
    parts = rows.select(prefix_parts(rows, 64).alias("part")).distinct().collect()
    assert parts == rows.select(F.xxhash64("head")).distinct().collect()


def test_parts_are_bounded_by_bytes(spark):
    # made up for the test: few texts, but long ones that begin alike
    texts = ["the same long beginning " * 5 + f"{i:02d} " + "x" * 20_000 for i in range(20)]
    rows = spark.createDataFrame([(t, bytearray(t[:16].encode())) for t in texts], "text string, head binary")
    part = prefix_parts(rows, 1000, bytes_limit=50_000)
    sizes = rows.groupBy(part.alias("part")).agg(F.sum(F.length("text")).alias("size")).collect()
    assert len(sizes) == 20 and max(r["size"] for r in sizes) < 50_000


def test_copies_are_settled_while_a_part_is_read():
    def batches():
        for i in range(12):
            yield pa.RecordBatch.from_arrays([pa.array([b"p"] * 2), pa.array([2 * i, 2 * i + 1]),
                                              pa.array(["x " * 300_000, f"lone {i}"])], ["part", "row", "text"])

    found = [b.to_pylist() for b in settle(batches())]
    assert len(found[-1]) <= 6
    assert sorted((r["lead"], r["root"]) for b in found for r in b) == [(i, i if i % 2 else 0) for i in range(24)]


@pytest.mark.parametrize("find", [find_copies, near_copies])
def test_repeated_and_null_ids(spark, find):
    rows = [(None, "same text"), (3, "same text"), (3, "same text"), (None, "lone and different words here"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit(1)).withColumn("lead", F.lit(2))
    kept = find(docs, keep=("doc_id", "text", "row", "lead"), only_kept=True).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [
        (0, "lone and different words here"), (3, "same text"), (5, "")]
    assert find(docs).count() == 5
    assert find(docs.limit(0)).count() == 0


def brute_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    texts = corpus(2)
    prints = list(map(brute_fingerprint, texts))
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    rows = near_copies(table(spark, texts).repartition(5)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["fingerprint"] == f"{prints[r['doc_id']]:016x}"
        assert r["component_id"] == find(r["doc_id"])
        assert r["kept"] == (r["doc_id"] == r["component_id"])
    with pytest.raises(ValueError):
        near_copies(table(spark, texts), max_distance=3)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(8)
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(200, 260)]
    links = chain + star + [(7, 7), (900, 800), (800, 900)]
    rng.shuffle(links)
    found = connected(spark.createDataFrame(links, "a long, b long"), Workspace(spark)).collect()
    assert {r["node"]: r["root"] for r in found} == \
        {i: 1 for i in range(2, 61)} | {i: 100 for i in range(200, 260)} | {900: 800}
    assert connected(spark.createDataFrame([], "a long, b long"), Workspace(spark)).count() == 0
