"""Property test: the parsing expressions agree with a plain-Python
statement of the same rules on random text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlens.functions.columns import decimal_text, split_fixed, whole_number

WHITE = " \t\n\r\f\x0b"
ALPHABET = "0123456789 .:\tab+-"


def py_whole(s: str):
    t = s.strip(WHITE)
    if t and all(c in "0123456789" for c in t):
        v = int(t)
        return v if v < 2**63 else None
    return None


def py_decimal(s: str):
    t = s.strip(WHITE)
    head, dot, tail = t.partition(".")
    digits = "0123456789"
    if head and all(c in digits for c in head) and (not dot or (tail and all(c in digits for c in tail))):
        return float(t)
    return None


def py_split3(s: str):
    parts = s.split("::", 2)
    return parts + [""] * (3 - len(parts))


texts = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=200)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_parsers_agree_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    a, b, c = split_fixed("s", "::", 3)
    rows = df.select("i", whole_number("s").alias("w"), decimal_text("s").alias("d"),
                     a.alias("a"), b.alias("b"), c.alias("c")).orderBy("i").collect()
    for r, v in zip(rows, values):
        assert r["w"] == py_whole(v), v
        assert r["d"] == py_decimal(v), v
        assert [r["a"], r["b"], r["c"]] == py_split3(v), v


def test_seeded_hash_matches_md5(spark):
    import hashlib

    from starlens.functions.columns import seeded_hash

    got = spark.range(1).select(seeded_hash(5, F.lit(12).cast("bigint"), F.lit(7).cast("bigint"))).first()[0]
    assert got == hashlib.md5(b"5:12:7").hexdigest()
