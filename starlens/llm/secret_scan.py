"""Finding secrets in text: fixed patterns, and hard-to-guess credential values.

Three patterns find assignments to credential names, cloud access keys and
long hexadecimal strings. Besides, every value that stands in a credential
context (``pwd: ...``, ``Bearer ...``, ``://user:...@host``) is priced by the
number of guesses it takes, and values that take many are reported too, so that
``password = changeme`` is left alone where a random value is not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrow_rows import map_texts
from starlens.llm.guess_cost import COMMON, COMMON_WORDS, WordCosts, guess_cost
from starlens.workspace import Workspace

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# More may stand around a credential name, as in DB_PASSWORD_PROD or secretKey; after short words only
# behind a separator or a change of case, so that "author" and "passage" are no credentials.
CREDENTIAL = re.compile(
    r"pass(?:word|wd|phrase|code|wort)|(?:api|access|private|secret|auth|signing|encryption)[_-]?key|credential"
    r"|(?:pass|pwd|secret|token|auth(?:orization)?)s?[0-9]*+(?=$|[_.-]|(?-i:(?<=[a-z])(?=[A-Z])))",
    re.IGNORECASE | re.ASCII)
SCHEME = r"(?:bearer\x20|basic\x20)?"
# A whole name and what leads to its value. Each character is tried for one name only, so any length takes linear time.
NAMED = re.compile(r"""(?<![\w.-])([\w.-]++)["']?(?:[\x20\t]*+(?:=>|[:=])|[\x20\t]++is[\x20\t])[\x20\t]*+""" + SCHEME,
                   re.IGNORECASE | re.ASCII)
VALUE = re.compile(
    r'"' + SCHEME + r'(?P<double>(?:[^"\\\n]|\\.){6,}+)"' + "|'" + SCHEME + r"(?P<single>(?:[^'\\\n]|\\.){6,}+)'"
    + r"""|["']?(?P<bare>[^\s"',;<>]{6,})""", re.IGNORECASE | re.ASCII)
LOGIN = re.compile(r"://[^\s:/@]++:([^\s:/@]{6,}+)@")
# What a program puts in place of a value: a call, an element, a dotted name or a type.
CODE = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)*(?:\(.*|\[.*)|[A-Za-z_]+(?:\.[A-Za-z_]+)+")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "key", "credential", "auth", "://")


def pattern_spans(text: str, lower: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of what the fixed patterns find, leftmost first and
    without overlaps for each kind. Matches that are too short are dropped."""
    if any(w in lower for w in ASSIGN_WORDS):
        yield from ((*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12)
    if "AKIA" in text:
        yield from ((*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18)
    yield from ((*m.span(), "hex") for m in HEX.finditer(text))


def named_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every value behind the name of a credential, but for code."""
    at = 0
    while named := NAMED.search(text, at):
        at = named.end()
        if CREDENTIAL.search(named[1]) and (value := VALUE.match(text, at)):
            at = value.end()
            if not (value.lastgroup == "bare" and CODE.fullmatch(value["bare"])):
                yield value.span(value.lastgroup)


def priced_values(text: str, lower: str, words: WordCosts = COMMON) -> Iterator[tuple[int, int, float]]:
    """Start, end and log10 of the guesses of every value in a credential context. None overlap."""
    if any(w in lower for w in CONTEXT_WORDS):
        end = 0
        for a, b in sorted([*named_values(text), *(m.span(1) for m in LOGIN.finditer(text))]):
            if a >= end:
                yield a, b, guess_cost(text[a:b], words)
                end = b


def frequent_words(docs: DataFrame, text_col: str, count: int, least: int = 10) -> list[str]:
    """The words that stand most often by themselves in all texts, most common first.

    At most ``count`` words of 3 to 20 letters, each found ``least`` times or more. Parts of random
    values are no words."""
    token = F.explode(F.split(F.lower(F.col(f"`{text_col}`")), r"\s+"))
    counts = docs.select(token.alias("token")).groupBy(
        F.regexp_extract("token", r"^\p{L}{3,20}(?=\p{P}?$)", 0).alias("word")).count()
    known = counts.where((F.col("word") != "") & (F.col("count") >= least)).orderBy(F.desc("count"), "word").limit(count)
    # Written first: a direct collect would send that many words of every task to the driver.
    rows = Workspace(docs.sparkSession).stage(known, "words").collect()
    return [r["word"] for r in sorted(rows, key=lambda r: (-r["count"], r["word"]))]


def listed(spans: list[tuple[int, int, str]]) -> str:
    """``kind:start:end`` of each span by start, then by kind as in ``KINDS``, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_secrets(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 min_log10_guesses: float = 10.0, dictionary_words: int = 20_000) -> DataFrame:
    """``keep`` columns of every row of ``docs``, with the spans found in its text.

    ``base_spans`` are those of the fixed patterns and ``spans`` all of them, as
    text; ``n_assign``, ``n_access``, ``n_hex`` and ``n_guess`` count them by kind.
    A credential value is reported from ``min_log10_guesses`` on. ``hardest`` is the
    highest log10 of guesses of any credential value, null without one. Guesses know the
    ``dictionary_words`` most frequent words of the texts themselves. Positions
    count code points, ends are exclusive. Null and empty texts have no spans.
    """
    names = {kind: f"n_{kind}" for kind in KINDS}
    known = WordCosts((*COMMON_WORDS, *frequent_words(docs, text_col, dictionary_words)))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def make():
        words = shared.value

        def scan(texts: pa.Array) -> dict:
            out = {c: [] for c in (*names.values(), "base_spans", "spans", "hardest")}
            for text in texts.to_pylist():
                text = text or ""
                lower = text.lower()
                base = list(pattern_spans(text, lower))
                priced = list(priced_values(text, lower, words))
                spans = base + [(a, b, "guess") for a, b, cost in priced if cost >= min_log10_guesses]
                for kind, name in names.items():
                    out[name].append(sum(s[2] == kind for s in spans))
                out["base_spans"].append(listed(base))
                out["spans"].append(listed(spans))
                out["hardest"].append(max((cost for _, _, cost in priced), default=None))
            return out

        return scan

    schema = ", ".join(f"{n} long" for n in names.values()) + ", base_spans string, spans string, hardest double"
    return map_texts(docs, list(keep), text_col, schema, make)
