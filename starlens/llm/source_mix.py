"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture over
the rows it has. A document's number of copies is drawn from the Poisson
distribution with that mean, by inverting the distribution function at a value
hashed from the document's id, text and source, and for rows that repeat these, from
their place among the equal ones. The draw is the same in every run and needs no count of
copies so far, and the copies are then shuffled over the whole mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.workspace import Workspace


def poisson_distribution(mean: Column) -> Column:
    """Chances of at most 0, 1, 2, ... copies, until what is left is beyond double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(mean) - F.log(k)
        return F.struct(log.alias("log"),
                        F.array_append(state["sums"], F.element_at(state["sums"], -1) + F.exp(log)).alias("sums"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["sums"])) \
        .otherwise(F.array(F.lit(1.0)))


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)


def repetition_rates(docs: DataFrame, source_col: str, weights: DataFrame | None, tempering: float,
                     total: int | None) -> DataFrame:
    """``source`` and ``mean``, the copies that each of its rows gets on average."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n", F.lit(tempering)))
    else:
        given = weights.select(F.col("source").alias("named"), F.greatest("weight", F.lit(0.0)).alias("weight"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left") \
            .select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sums = weighted.agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).first()
    scale = (total if total is not None else sums["n"] or 0) / (sums["weight"] or 1.0)
    return weighted.select("source", (F.col("weight") * scale / F.col("n")).alias("mean"))


def repeats(rows: DataFrame) -> DataFrame:
    """``number`` of every row whose ``key`` is not unique, and ``nth``, its place from 1 among those of that key.

    Rows are counted within each task that numbered them, and the tasks' counts are then added
    up, so a key that fills the table is not gathered in one place.
    """
    keys = rows.select("key", "number", F.shiftright("number", 33).alias("task"))
    of_key = Window.partitionBy("key")
    counts = keys.groupBy("key", "task").agg(F.count("*").alias("n")).select(
        "key", "task", F.sum("n").over(of_key).alias("all"),
        (F.sum("n").over(of_key.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("key", "task").orderBy("number"))
    return keys.join(counts.where(F.col("all") > 1), ["key", "task"]).select(
        "number", (F.col("before") + place).alias("nth"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id",
                source_col: str = "source", tempering: float = 0.5, total: int | None = None,
                seed: int = 20, copy_col: str | None = "copy", text_col: str = "text") -> DataFrame:
    """The columns of ``docs``, with each row as often as drawn, and ``copy_col`` counting
    its copies from 1 (None leaves that column out). A column of that name in ``docs`` stays
    as it is, and the count's name gets underscores behind it until it is free.

    ``weights`` gives a ``weight`` per ``source``; sources without one, or with none above 0,
    are left out. By default a source weighs its number of rows to the power
    ``tempering``, which lifts small sources. The mixture has ``total`` rows on
    average, by default as many as ``docs``. Rows without a source form a source of their
    own. Every row has a draw of its own, also without an id or when it repeats another
    row. Rows stand in random order.
    """
    names = {c.lower() for c in docs.columns}
    while copy_col and copy_col.lower() in names:
        copy_col += "_"
    ws = Workspace(docs.sparkSession)
    # A written table has a known size, by which Spark decides whether to broadcast it.
    rates = ws.stage(repetition_rates(docs, source_col, weights, tempering, total)
                     .select(F.col("source").alias("named"), poisson_distribution(F.col("mean")).alias("chances")),
                     "rates")
    key = F.xxhash64(*(F.col(f"`{c}`") for c in (id_col, text_col, source_col)))
    # Row numbers hold only within one run of the tasks, so they are written down.
    rows = ws.stage(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key"),
                                F.col(f"`{source_col}`").alias("source"),
                                F.monotonically_increasing_id().alias("number")), "rows", compression="zstd")
    drawn = (rows.join(ws.stage(repeats(rows), "repeats"), "number", "left").fillna(1, "nth")
             .join(rates, F.col("source").eqNullSafe(F.col("named"))).withColumn("draw", uniform(seed, "key", "nth")))
    copies = F.size(F.filter("chances", lambda c: c <= F.col("draw")))
    copied = (drawn.withColumn("copies", copies).where("copies > 0")
              .select("row", "key", "nth", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
              .withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "nth", "copy"))
              .repartition("place").sortWithinPartitions("place"))
    return copied.select("row.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
