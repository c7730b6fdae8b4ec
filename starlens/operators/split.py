"""Exact, seeded, stratified holdouts.

Rows are cut into strata at the quartiles of a value column. Within each
stratum, rows are ordered by a seeded md5 of their key and the first
``ceil(p * n)`` are held out. The order depends only on the seed and the key,
so the same rows are held under any partitioning or row order.

A window over a whole stratum would sort up to a quarter of the data in one
task. Instead only the last held row of each stratum is looked up: one aggregate
counts rows per (stratum, first hash digits), running totals over that small
table name the bucket with the cut, and that bucket is cut again by further
digits until it is small enough to rank. Whether a row is held is then a plain
comparison with at most four literals, so labels need no shuffle and no table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starlens.functions.columns import seeded_hash

QUARTILES = [0.0, 0.25, 0.5, 0.75]
HASH_DIGITS = 32
DIGITS_PER_CUT = 4


def exact_quartiles(df: DataFrame, col: str = "rating") -> tuple[int, list[float] | None]:
    """Row count and exact quantiles at 0, 0.25, 0.5, 0.75 (linear interpolation).

    ``percentile`` aggregates partially per task, keeping a count per distinct
    value, so it is cheap for ratings, which take few distinct values.
    """
    row = df.agg(F.count("*").alias("n"), F.percentile(col, QUARTILES).alias("q")).first()
    q = [float(v) for v in row["q"]] if row["q"] is not None else None
    return int(row["n"]), q


def stratum_of(col: str | Column, q: Sequence[float]) -> Column:
    """Number of j in 1..3 with value > q[j] and q[j] > q[j-1].

    Strata are closed on the right, and equal quantiles merge strata.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.lit(0)
    for j in range(1, len(q)):
        if q[j] > q[j - 1]:
            s = s + F.when(c > F.lit(q[j]), 1).otherwise(0)
    return s.cast("int")


def _by_stratum(values: dict[int, object], default: object) -> Column:
    expr = F.lit(default)
    for s, v in values.items():
        expr = F.when(F.col("stratum") == s, v).otherwise(expr)
    return expr


def _last_held(x: DataFrame, p: float, keys: Sequence[str], bucket_rows: int) -> list[Row]:
    """Per stratum, the hash and key of the last held row. ``x`` has stratum and _h."""
    upto = Window.partitionBy("stratum").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    take = F.ceil(F.lit(Decimal(str(p))) * F.sum("c").over(Window.partitionBy("stratum"))).cast("bigint")
    for digits in range(DIGITS_PER_CUT, HASH_DIGITS + 1, DIGITS_PER_CUT):
        bucket = F.substring("_h", 1, digits)
        counts = x.groupBy("stratum", bucket.alias("_b")).agg(F.count("*").alias("c"))
        before = F.col("upto") - F.col("c")
        cuts = (
            counts.withColumn("upto", F.sum("c").over(upto)).withColumn("take", take)
            .filter((before < F.col("take")) & (F.col("take") <= F.col("upto")))
            .select("stratum", "_b", "c", (F.col("take") - before).alias("rest"))
            .collect()
        )
        x = x.filter(bucket == _by_stratum({r["stratum"]: r["_b"] for r in cuts}, None))
        take = _by_stratum({r["stratum"]: r["rest"] for r in cuts}, None)
        if all(r["c"] <= bucket_rows for r in cuts):
            break
    place = F.row_number().over(Window.partitionBy("stratum").orderBy("_h", *keys))
    return x.withColumn("_place", place).filter(F.col("_place") == take).select("stratum", "_h", *keys).collect()


def stratified_holdout(
    df: DataFrame,
    p: float,
    seed: int,
    keys: Sequence[str] = ("user_id", "movie_id"),
    value: str = "rating",
    bucket_rows: int = 1_000_000,
) -> DataFrame:
    """All rows of ``df`` with ``stratum`` and ``held``.

    Exactly ``ceil(p * n)`` rows of each stratum of n rows are held, with p
    taken as a decimal (``ceil(0.07 * 100)`` is 7). ``keys`` must be unique.
    ``bucket_rows`` is the most rows that one task may rank. ``df`` is read
    three times or more, so pass a written table if it is costly to compute.
    """
    n, q = exact_quartiles(df, value)
    if n == 0:
        return df.withColumn("stratum", F.lit(None).cast("int")).withColumn(
            "held", F.lit(None).cast("boolean"))
    labelled = df.withColumn("stratum", stratum_of(value, q))
    hashed = seeded_hash(seed, *keys)
    last = _last_held(labelled.select("stratum", hashed.alias("_h"), *keys), p, keys, bucket_rows)

    def up_to(cut: Row) -> Column:
        end = [F.lit(cut[k]).cast(df.schema[k].dataType).alias(k) for k in keys]
        return F.struct(hashed.alias("_h"), *keys) <= F.struct(F.lit(cut["_h"]).alias("_h"), *end)

    return labelled.withColumn("held", _by_stratum({r["stratum"]: up_to(r) for r in last}, False))


def label_holdout(
    df: DataFrame,
    p: float,
    seed: int,
    keys: Sequence[str] = ("user_id", "movie_id"),
    value: str = "rating",
    user: str = "user_id",
    item: str = "movie_id",
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
    name: str = "held_rows",
) -> DataFrame:
    """``stratified_holdout`` plus ``user_seen`` and ``movie_seen``.

    For a held row they tell whether its user and its movie occur among the
    unheld rows; the check runs once, before any row could be returned.
    Unheld rows are seen by definition.

    With ``stage(df, name)`` only the held rows, a share p of the input, are
    written with their flags; the unheld rows are read from ``df`` itself.
    """
    labelled = stratified_holdout(df, p, seed, keys, value)
    rest = labelled.filter(~F.col("held"))
    users = rest.select(user).distinct().withColumn("user_seen", F.lit(True))
    items = rest.select(item).distinct().withColumn("movie_seen", F.lit(True))
    held = (
        labelled.filter(F.col("held"))
        .join(users, user, "left")
        .join(items.hint("shuffle_hash"), item, "left")  # does not sort the rows of a popular item
        .fillna(False, subset=["user_seen", "movie_seen"])
    )
    if stage is not None:
        held = stage(held, name)
    rest = rest.withColumn("user_seen", F.lit(True)).withColumn("movie_seen", F.lit(True))
    return rest.unionByName(held)


def warm(labelled: DataFrame) -> Column:
    """A held row whose user and movie both occur among the unheld rows."""
    return F.col("held") & F.col("user_seen") & F.col("movie_seen")
