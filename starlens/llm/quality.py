"""Text quality by ordinal regression on graded ratings.

A cumulative-link model shares one set of weights between all grades: the
chance that a text's grade exceeds ``k`` is ``sigmoid(w . x - t_k)`` with
ordered thresholds ``t_0 < t_1 < ...``. The features ``x`` are hashed tokens,
hashed token shapes (runs of letters, capitals, digits and each punctuation
mark) and repetitions of the previous token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starlens.llm.arrow_rows import blocks, map_texts
from starlens.llm.fitted_sample import fit_on_sample
from starlens.llm.hashed_text import SPACE_BYTE, runs, scramble, span_hashes, text_bytes

_byte = np.arange(256)
SHAPE = _byte.astype(np.uint8)
SHAPE[(_byte >= ord("a")) & (_byte <= ord("z")) | (_byte >= 128)] = ord("a")
SHAPE[(_byte >= ord("A")) & (_byte <= ord("Z"))] = ord("A")
SHAPE[(_byte >= ord("0")) & (_byte <= ord("9"))] = ord("0")


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash bucket and value of each feature; a text's values have unit length."""
    data, offsets = text_bytes(texts)
    starts, ends, owner = runs(~SPACE_BYTE[data], offsets)
    tokens = span_hashes(data, starts, ends)
    shape = SHAPE[data]
    kept = np.ones(len(data), bool)
    kept[1:] = shape[1:] != shape[:-1]
    kept[starts] = True
    place = np.concatenate(([0], np.cumsum(kept)))
    shapes = span_hashes(shape[kept], place[starts], place[ends])
    again = np.flatnonzero((tokens[1:] == tokens[:-1]) & (owner[1:] == owner[:-1])) + 1
    mark = np.full(len(again), 1, np.uint64)
    hashes = np.concatenate([tokens, scramble(shapes + np.uint64(1)), scramble(mark)])
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    pairs, counts = np.unique((np.concatenate([owner, owner, owner[again]]) << bits) + buckets, return_counts=True)
    doc = pairs >> bits
    size = np.sqrt(np.bincount(doc, counts.astype(float) ** 2, len(texts)))
    return doc, pairs & ((1 << bits) - 1), counts / size[doc]


def sample_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``features`` of many texts, a block at a time, as memory for a block is many times its text."""
    found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
    for lo, hi in blocks(texts):
        doc, bucket, value = features(texts.slice(lo, hi - lo), bits)
        found.append(((doc + lo).astype(np.int32), bucket.astype(np.int32), value.astype(np.float32)))
    doc, bucket, value = map(np.concatenate, zip(*found))
    return doc, bucket, value


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class GradeModel:
    """Weights by bucket, and the ordered thresholds between neighbouring grades."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray
    bits: int

    @classmethod
    def fit(cls, texts: pa.Array, ratings: list[int], bits: int = 16, steps: int = 150,
            rate: float = 0.1, decay: float = 1e-5) -> GradeModel:
        """Maximum likelihood by Adam on the whole sample. The gaps between the
        thresholds are kept positive by fitting their logarithms."""
        grades = sorted(set(ratings))
        y = np.searchsorted(grades, ratings)
        cuts = max(len(grades) - 1, 0)
        if not cuts:
            return cls(grades, np.zeros(1 << bits), np.zeros(0), bits)
        doc, bucket, value = sample_features(texts, bits)
        above = [np.clip((y > k).mean(), 1e-3, 1 - 1e-3) for k in range(cuts)]
        first = np.log((1 - np.array(above)) / np.array(above))
        gaps = np.log(np.maximum(np.diff(first), 1e-2))
        theta = np.concatenate([np.zeros(1 << bits), first[:1], gaps])
        speed, scale = np.zeros(len(theta)), np.zeros(len(theta))
        rows = np.arange(len(y))
        for step in range(1, steps + 1):
            w, first, gaps = theta[:1 << bits], theta[1 << bits], np.exp(theta[(1 << bits) + 1:])
            t = first + np.concatenate(([0.0], np.cumsum(gaps)))
            margin = np.bincount(doc, w[bucket] * value, len(y))
            over = np.pad(sigmoid(margin[:, None] - t), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
            chance = np.maximum(over[rows, y] - over[rows, y + 1], 1e-12)
            slope = over * (1 - over)
            pull = np.zeros((len(y), cuts + 2))
            pull[rows, y] -= slope[rows, y] / chance
            pull[rows, y + 1] += slope[rows, y + 1] / chance
            by_cut = -pull[:, 1:-1].mean(0)
            grad = np.concatenate([np.bincount(bucket, pull.sum(1)[doc] * value, 1 << bits) / len(y) + decay * w,
                                   [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * gaps])
            speed += 0.1 * (grad - speed)
            scale += 0.01 * (grad ** 2 - scale)
            theta = theta - rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
        t = theta[1 << bits] + np.concatenate(([0.0], np.cumsum(np.exp(theta[(1 << bits) + 1:]))))
        return cls(grades, theta[:1 << bits].astype(np.float32), t, bits)

    def tails(self, texts: pa.Array) -> np.ndarray:
        """By text and threshold, the chance of a grade above it."""
        doc, bucket, value = features(texts, self.bits)
        margin = np.bincount(doc, self.weights[bucket] * value, len(texts))
        return sigmoid(margin[:, None] - self.thresholds)


def grade_texts(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                grade_col: str = "grade", keep: tuple[str, ...] = ("doc_id",), accept: int | None = None,
                max_rows: int = 12_000) -> DataFrame:
    """``keep`` columns of every row of ``docs``, with ``expected_grade``,
    ``tail`` (the chance that the grade is ``accept`` or more; by default any
    but the lowest grade) and ``accepted`` (that chance is at least one half).

    The model is fitted on at most about ``max_rows`` rated rows. Null and empty
    texts are scored from the thresholds alone. With one grade only, every text
    gets it and a tail of 1 or 0; with none the grade is null and all are accepted.
    """
    model = fit_on_sample(docs, ratings, id_col, text_col, grade_col, max_rows, GradeModel.fit)
    floor = accept if accept is not None else (model.grades + [0])[min(1, max(len(model.grades) - 1, 0))]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        grader = shared.value
        grades = np.array(grader.grades, float)
        cut = int(np.searchsorted(grades, floor))

        def score(texts: pa.Array) -> dict:
            if not len(grades):
                return {"expected_grade": [None] * len(texts), "tail": [1.0] * len(texts),
                        "accepted": [True] * len(texts)}
            tails = np.pad(grader.tails(texts), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
            expected = grades[0] + tails[:, 1:-1] @ np.diff(grades)
            return {"expected_grade": expected, "tail": tails[:, cut].copy(), "accepted": tails[:, cut] >= 0.5}

        return score

    return map_texts(docs, list(keep), text_col, "expected_grade double, tail double, accepted boolean", make)
