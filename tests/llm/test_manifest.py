"""The digest tree against a plain one built in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from starlens.llm.merkle_manifest import build_manifest, folded, row_digest, siblings
from tests.llm.rows import DOCS, odd_texts, table

FIELDS = ("doc_id", "source", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(digests: list[str], fanout: int) -> tuple[str, list[str]]:
    """The last digest, and each leaf's siblings in one text."""
    beside, members = [""] * len(digests), [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, over = [], []
        for start in range(0, len(digests), fanout):
            run = digests[start:start + fanout]
            for i, below in enumerate(members[start:start + fanout]):
                for leaf in below:
                    beside[leaf] += "".join(run[:i] + run[i + 1:])
            above.append(digest(*run))
            over.append(sum(members[start:start + fanout], []))
        digests, members = above, over
    return digests[0], beside


def plain_manifest(rows, fanout: int) -> list[tuple]:
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["source"], []).append((r["doc_id"], digest(*(framed(r[c]) for c in FIELDS))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append(plain_tree([leaf for _, leaf in groups[name]], fanout))
    root, above = plain_tree([subroot for subroot, _ in trees], fanout)
    return [(i, leaf, subroot, root, own + up) for name, (subroot, beside), up in zip(names, trees, above)
            for (i, leaf), own in zip(groups[name], beside)]


def found(docs, fanout: int) -> list[tuple]:
    manifest = build_manifest(docs, FIELDS, fanout=fanout)
    assert manifest.where(folded("leaf", "proof") != F.col("root")).count() == 0
    return [tuple(r) for r in manifest.select("doc_id", "leaf", "subroot", "root", siblings("proof")).collect()]


def key(row: tuple) -> tuple:
    return (row[0] is not None, row[0] or 0, *row[1:])


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_a_plain_tree(spark, fanout):
    docs = table(spark, odd_texts() * 2)
    more = [(5, "again", "s1", "en", 1)] * 2 + [(None, "no id", "é", "en", 1), (None, None, "z", "en", 1)]
    docs = docs.unionByName(spark.createDataFrame(more, "doc_id long, text string, source string, lang string, n_chars long"))
    docs = docs.withColumn("tree", F.lit("x")).withColumn("place", F.lit("x"))
    assert sorted(found(docs, fanout), key=key) == sorted(plain_manifest(docs.collect(), fanout), key=key)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(7, "a", "en", "s", 1)], DOCS)
    (_, leaf, subroot, root, beside), = found(one, 3)
    assert leaf == subroot == root and beside == ""
    assert found(one.limit(0), 3) == []


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = table(spark, ["one", "two", "three", "four", "five"]).withColumn(
        "changed", row_digest("doc_id", "source", F.upper("text")))
    manifest = build_manifest(docs, FIELDS, keep=("changed",))
    assert manifest.where(folded("changed", "proof") == F.col("root")).count() == 0


def test_lengths_keep_fields_apart(spark):
    row = spark.createDataFrame([("ab", "c", "a", "bc", None)], "a string, b string, c string, d string, e string")
    assert row.where(row_digest("a", "b") == row_digest("c", "d")).count() == 0
    assert row.select(row_digest("a", "e")).first()[0] == digest("2:ab-")
