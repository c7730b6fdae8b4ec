"""URLs accepted or rejected by rules, and by two character models where no rule fits.

Each model gives the chance of a character after the ones before it: one learns from
accepted URLs, one from rejected ones. Contexts have any length up to ``order``; a context's
counts are mixed with the estimate of the next shorter one, which weighs more the less a
context was seen and the more characters followed it (Witten-Bell smoothing). A URL's
score is the mean log ratio of the two chances over its characters, less a threshold set on
labelled URLs that the models have not seen.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.workspace import Workspace

BEFORE, AFTER = "\u0002", "\u0003"  # stand for what precedes and follows a URL
BINS_PER_UNIT = 100


def url_host(url: str | Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: str, path: str, rules: Sequence[str]) -> Column:
    """The longest rule that fits a URL, or null.

    A rule is a host and the start of a path, such as ``example.com/en/``. It fits that host and all its
    subdomains. The rules are part of the plan: meant for a list that people keep by hand.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        same_host = (F.col(host) == name) | F.endswith(F.col(host), F.lit(f".{name}"))
        found = F.when(same_host & F.startswith(F.col(path), F.lit(f"/{start}")), rule).otherwise(found)
    return found


def _windows(text: str, order: int) -> Column:
    """Every character of a text and its end, each behind the ``order`` characters before it."""
    padded = F.concat(F.array_repeat(F.lit(BEFORE), order), F.split(text, ""), F.array(F.lit(AFTER)))
    # As a function's argument the characters are cut once, not again for each window.
    return F.get(F.transform(F.array(F.filter(padded, lambda c: c != "")), lambda chars: F.transform(
        F.sequence(F.lit(order + 1), F.size(chars)),
        lambda end: F.concat(*(F.get(chars, end - back) for back in range(order + 1, 0, -1))))), 0)


def character_chances(counts: DataFrame, order: int, classes: Sequence[str]) -> DataFrame:
    """For every window, the chance of its last character after the others, by class.

    ``counts`` has ``window``, of ``order`` + 1 characters, and how often each class has it, which may be
    0. The counts of shorter contexts are sums of these. No context has more rows than there are characters.
    """
    known = counts.select(F.right("window", F.lit(1))).distinct().count()
    shorter = None
    for length in range(order + 1):
        grams = counts.groupBy(F.right("window", F.lit(length + 1)).alias("gram")).agg(*(F.sum(c).alias(c) for c in classes))
        same_context = Window.partitionBy(F.left("gram", F.lit(length)))
        seen = [F.sum(c).over(same_context).alias(f"{c}_all") for c in classes]
        kinds = [F.sum((F.col(c) > 0).cast("long")).over(same_context).alias(f"{c}_kinds") for c in classes]
        grams = grams.select("*", *seen, *kinds)
        if shorter is None:
            grams = grams.select("*", *(F.lit(1.0 / max(known, 1)).alias(f"{c}_before") for c in classes))
        else:
            grams = grams.withColumn("tail", F.right("gram", F.lit(length))).join(shorter, "tail")

        def chance(c: str) -> Column:
            total = F.col(f"{c}_all") + F.col(f"{c}_kinds")
            mixed = (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_before")) / total
            return F.when(total > 0, mixed).otherwise(F.col(f"{c}_before"))

        name = "window" if length == order else "tail"
        suffix = "" if length == order else "_before"
        shorter = grams.select(F.col("gram").alias(name), *(chance(c).alias(f"{c}{suffix}") for c in classes))
    return shorter


def best_threshold(scored: DataFrame, score: str = "score", accepted: str = "accepted") -> float:
    """The score from which on accepting errs least, both classes weighing the same; 0 if one has no rows.

    Scores are taken in steps of 0.01. They are means of log chances, so the steps that occur are few.
    """
    step = F.floor(F.col(score) * BINS_PER_UNIT).alias("step")
    counts = scored.where(F.col(accepted).isNotNull()).groupBy(step).agg(
        F.count_if(F.col(accepted)).alias("good"), F.count_if(~F.col(accepted)).alias("bad"))
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    right = (1 - F.coalesce(F.sum("good").over(below), F.lit(0)) / F.sum("good").over(every)
             + F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.sum("bad").over(every))
    both = (F.sum("good").over(every) > 0) & (F.sum("bad").over(every) > 0)
    best = counts.select("step", F.when(both, F.round(right, 9)).alias("right")).where("right IS NOT NULL").orderBy(
        F.desc("right"), F.abs("step"), "step").first()
    return best["step"] / BINS_PER_UNIT if best else 0.0


def judge_urls(rows: DataFrame, url_col: str = "url", accepted_col: str = "accepted", order: int = 4,
               keep: Sequence[str] = ("page_id",), held_out: int = 4) -> DataFrame:
    """The ``keep`` columns of every row with ``score`` and ``verdict``: true if the URL is taken for an accepted one.

    The boolean ``accepted_col`` labels the URLs to learn from and is null elsewhere. One label in ``held_out``
    sets the threshold, the others train the models. The scheme plays no part, and host letters have no case. A
    repeated URL counts once, as rejected if any of its rows is. A null URL is judged like an empty one.
    Without labels of both kinds, the score only compares with an untrained model.
    """
    ws = Workspace(rows.sparkSession)
    url = F.col(f"`{url_col}`")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    text = F.coalesce(F.when(F.contains(url, F.lit("://")), F.concat(url_host(url), rest)).otherwise(url), F.lit(""))
    given = rows.select(*(F.col(f"`{c}`") for c in keep), F.struct(text.alias("text"),
                        F.col(f"`{accepted_col}`").alias("accepted")).alias("url read"))
    texts = given.groupBy(F.col("url read.text").alias("text")).agg(F.min("url read.accepted").alias("accepted"))
    calibrates = F.pmod(F.xxhash64("text"), F.lit(held_out)) == 0
    texts = ws.stage(texts.select("text", "accepted", calibrates.alias("calibrates"),
                                  F.monotonically_increasing_id().alias("number")), "urls")
    windows = texts.select("number", F.when(~F.col("calibrates"), F.col("accepted")).alias("teaches"),
                           F.explode(_windows("text", order)).alias("window"))
    counts = ws.stage(windows.groupBy("window").agg(
        F.count_if("teaches").alias("good"), F.count_if(~F.col("teaches")).alias("bad")), "windows")
    chances = character_chances(counts, order, ("good", "bad"))
    ratios = ws.stage(chances.select("window", F.log(F.col("good") / F.col("bad")).alias("ratio")), "ratios")
    scores = windows.select("number", "window").join(ratios, "window").groupBy("number").agg(F.avg("ratio").alias("score"))
    scored = ws.stage(texts.join(scores, "number").select("text", "accepted", "calibrates", "score"), "scores")
    threshold = best_threshold(scored.where("calibrates"))
    verdicts = scored.select("text", (F.col("score") - threshold).alias("score"))
    return given.withColumn("text read", F.col("url read.text")).join(
        verdicts.withColumnRenamed("text", "text read"), "text read").select(
        *(F.col(f"`{c}`") for c in keep), "score", (F.col("score") >= 0).alias("verdict"))
