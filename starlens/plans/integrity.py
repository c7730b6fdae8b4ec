"""What distorts the ratings: films listed under two ids, and accounts that act as one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.links import linked_groups
from starlens.plans import inputs
from starlens.workspace import Workspace, publish, publishes

ENDING = 4  # the characters two titles must share at the end, normally the year
PAIRED_UP_TO = 50  # marks up to which users are compared by pairs of marks


def title_core(title: str | Column) -> Column:
    """Letters and digits of a title in lower case."""
    return F.regexp_replace(F.lower(title), r"[^\p{L}\p{Nd}]", "")


def alike_titles(movies: DataFrame) -> DataFrame:
    """(movie_id, first_id): movies whose title is at most one character off that of one with a lower id.

    No pair of titles is formed. Each title is listed as it is, and once without each of its characters.
    Two titles that differ by a missing character meet where one is whole and the other is not; those
    that differ in one character meet where both lack the same place. So at each meeting point
    it is enough to keep the lowest id. Movies with the same title are one entry, however many there are.
    """
    cores = movies.select("movie_id", title_core("title").alias("core")).where(F.length("core") > ENDING)
    entries = cores.groupBy("core").agg(F.min("movie_id").alias("low")).withColumn(
        "stem", F.left("core", F.length("core") - ENDING))
    ending = F.right("core", F.lit(ENDING))

    def point(kind: str, place: Column, text: Column) -> Column:
        # Two hashes of 64 bits stand for the text, so that a long title does not grow with its square.
        return F.struct(F.lit(kind).alias("kind"), F.xxhash64(F.lit(1), place, ending, text).alias("h1"),
                        F.xxhash64(F.lit(2), place, ending, text).alias("h2"))

    def lacking(i: Column) -> Column:
        text = F.concat(F.substring("stem", F.lit(1), i - 1), F.substring("stem", i + 1, F.length("stem")))
        return F.array(point("short", F.lit(0), text), point("replaced", i, text))

    points = F.concat(F.array(point("whole", F.lit(0), F.col("stem"))),
                      F.flatten(F.transform(F.sequence(F.lit(1), F.length("stem")), lacking)))
    listed = entries.select("core", "low", F.inline(points))
    # A meeting point has no more titles than there are characters to put in, times places for them.
    there = Window.partitionBy("h1", "h2")
    lowest = {kind: F.min(F.when(F.col("kind") == kind, F.col("low"))).over(there) for kind in ("whole", "short", "replaced")}
    met = (F.when(F.col("kind") == "whole", lowest["short"]).when(F.col("kind") == "short", lowest["whole"])
           .otherwise(lowest["replaced"]))
    first = listed.select("core", F.least("low", met).alias("first_id")).groupBy("core").agg(F.min("first_id").alias("first_id"))
    return cores.join(first, "core").where("first_id < movie_id").select("movie_id", "first_id")


def duplicate_catalogue_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films that the catalogue lists under two ids with nearly the same title, and how their ratings are split."""
    movies = inputs.movies(spark, tables_dir).select("movie_id", "title")
    rated = inputs.clean(spark, tables_dir).groupBy("movie_id").agg(F.count("*").alias("n"))
    known = movies.join(rated, "movie_id", "left").select("movie_id", "title", F.coalesce("n", F.lit(0)).alias("n_ratings"))
    first = known.toDF("first_id", "first_title", "n_first")
    return alike_titles(movies).join(known, "movie_id").join(first, "first_id").select(
        "movie_id", "title", "first_id", "first_title", "n_ratings", "n_first")


def user_marks(dated: DataFrame) -> DataFrame:
    """(user_id, marks): the movies each user rated with the day, rarest first over all users, then by value.

    A user has at most one mark per movie."""
    marks = dated.select("user_id", "movie_id", inputs.utc_day().alias("day"))
    users = marks.groupBy("movie_id", "day").agg(F.count("*").alias("n"))
    return marks.join(users, ["movie_id", "day"]).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "movie_id", "day"))).alias("marks"))


def alike_sets(sets: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links (a, b) that join all different sets with at least 4 of every 5 marks in common; each set has a ``key``.

    Sets this alike share one of their rarest marks: at most a fifth of a set can be missing from the other, so
    one of the first fifth and one more must be common, and two of the first fifth and two more. Small sets
    meet by such pairs of marks, which keeps a popular movie's day from bringing all its users together; large
    ones by single marks. Whoever meets is then compared in full, so nothing is missed or taken for granted.

    All who meet are first compared with the lowest key there. Those linked to it are in one group, and their
    links among each other add nothing, so only the others are compared with everyone: a large
    group of near copies takes work in proportion to its size.
    """
    size, marks = F.col("size"), F.col("marks")
    sized = sets.withColumn("size", F.size("marks")).where(size >= 4)  # smaller sets this alike are equal
    spare = size - F.ceil(size * 4 / 5).cast("int")
    # Marks of one user only cannot be shared.
    singles = F.transform(F.filter(F.slice(marks, F.lit(1), spare + 1), lambda m: m["n"] > 1), lambda m: F.xxhash64(m))
    rare = F.filter(F.slice(marks, F.lit(1), spare + 2), lambda m: m["n"] > 1)
    pairs = F.flatten(F.transform(rare, lambda m, i: F.transform(
        F.slice(rare, i + 2, F.size(rare)), lambda other: F.xxhash64(m, other))))
    points = F.concat(F.when(size <= PAIRED_UP_TO * 5 / 4, pairs).otherwise(F.array().cast("array<bigint>")),
                      F.when(size > PAIRED_UP_TO, singles).otherwise(F.array().cast("array<bigint>")))
    listed = stage(sized.select("key", "size", F.explode(F.array_distinct(points)).alias("point")), "points")

    def linked(met: DataFrame) -> DataFrame:
        shared = F.size(F.array_intersect("marks_a", "marks_b"))
        in_all = F.size("marks_a") + F.size("marks_b") - shared
        return met.distinct().join(sets.toDF("a", "marks_a"), "a").join(sets.toDF("b", "marks_b"), "b").where(
            shared * 5 >= in_all * 4).select("a", "b")

    first = listed.groupBy("point").agg(F.min("key").alias("a"))
    to_first = stage(linked(listed.join(first, "point").where("key > a").select("a", F.col("key").alias("b"))), "first-links")
    placed = listed.join(first, "point").join(to_first.withColumnRenamed("b", "key").withColumn("near", F.lit(True)),
                                              ["a", "key"], "left")
    others = placed.where("near IS NULL AND key > a").select("point", F.col("key").alias("one"), F.col("size").alias("size_one"))
    close = (F.col("size") * 5 >= F.col("size_one") * 4) & (F.col("size_one") * 5 >= F.col("size") * 4)
    met = others.join(listed, "point").where((F.col("one") != F.col("key")) & close).select(
        F.least("one", "key").alias("a"), F.greatest("one", "key").alias("b"))
    return to_first.union(linked(met))


def coordinated_users(dated: DataFrame, ws: Workspace) -> DataFrame:
    """(user_id, group_id, group_size, n_marks) of users who rate the same movies on the same days.

    Users with the same marks are one set, named after its lowest user, so copies are never paired."""
    known = user_marks(dated).where(F.size("marks") >= 2)
    users = ws.stage(known.withColumn("print", F.sha2(F.to_json("marks"), 256)), "marks")
    sets = ws.stage(users.groupBy("print").agg(F.min("user_id").alias("key"), F.first("marks").alias("marks")), "sets")
    roots = linked_groups(alike_sets(sets.select("key", "marks"), ws.stage), ws.stage)
    named = sets.select("print", "key").join(roots, "key", "left").select("print", F.coalesce("root", "key").alias("group_id"))
    members = users.select("user_id", "print", F.size("marks").cast("long").alias("n_marks")).join(named, "print")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return members.join(sizes, "group_id").select("user_id", "group_id", "group_size", "n_marks")


@publishes
def coordinated_raters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Groups of accounts whose ratings would distort the movie effects. It writes ``rater_groups``."""
    return publish(coordinated_users(inputs.dated(spark, tables_dir), Workspace(spark)), out_dir, "rater_groups")
