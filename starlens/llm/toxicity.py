"""Toxicity by logistic regression, trained with FTRL-proximal.

Features are hashed words, neighbouring pairs and skip-grams (pairs with one
word between them) of the lower-cased text, each present or absent. FTRL
gives every weight its own learning rate and keeps most of them at exactly zero, so the
fitted model is a short list of buckets and weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starlens.llm.arrow_rows import blocks, map_texts
from starlens.llm.fitted_sample import fit_on_sample
from starlens.llm.hashed_text import WORD_BYTE, pairs, runs, span_hashes, text_bytes


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets present in each text, ordered by text, and where each text's begin."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    starts, ends, owner = runs(WORD_BYTE[data], offsets)
    words = span_hashes(data, starts, ends)
    found = [(words, owner), pairs(words, owner, 1), pairs(words, owner, 2)]
    keys = np.unique(np.concatenate([(o << bits) + (h >> np.uint64(64 - bits)).astype(np.int64) for h, o in found]))
    return keys & ((1 << bits) - 1), np.searchsorted(keys, np.arange(len(texts) + 1) << bits)


def sample_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``features`` of many texts, a block at a time, as memory for a block is many times its text."""
    found = [features(texts.slice(lo, hi - lo), bits) for lo, hi in blocks(texts)]
    sizes = np.concatenate([np.diff(begin) for _, begin in found] or [np.zeros(0, np.int64)])
    buckets = np.concatenate([bucket.astype(np.int32) for bucket, _ in found] or [np.zeros(0, np.int32)])
    return buckets, np.concatenate(([0], np.cumsum(sizes)))


def sigmoid(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class SparseModel:
    """The buckets with a weight, their weights, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[int], bits: int = 18, alpha: float = 2.0, beta: float = 1.0,
            l1: float = 12.0, l2: float = 0.1, epochs: int = 10) -> SparseModel:
        """FTRL-proximal over the texts in shuffled order. The intercept is not shrunk."""
        bucket, begin = sample_features(texts, bits)
        z, n = np.zeros(1 << bits), np.zeros(1 << bits)
        z0 = n0 = 0.0

        def weights(at: np.ndarray) -> np.ndarray:
            pull = np.maximum(np.abs(z[at]) - l1, 0)
            return -np.sign(z[at]) * pull / ((beta + np.sqrt(n[at])) / alpha + l2)

        order = np.random.default_rng(17)
        for _ in range(epochs):
            for row in order.permutation(len(labels)):
                at = bucket[begin[row]:begin[row + 1]]
                w, w0 = weights(at), -z0 * alpha / (beta + n0 ** 0.5)
                error = sigmoid(w.sum() + w0) - labels[row]
                square = error * error
                z[at] += error - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / alpha * w
                n[at] += square
                z0 += error - ((n0 + square) ** 0.5 - n0 ** 0.5) / alpha * w0
                n0 += square
        kept = np.flatnonzero(np.abs(z) > l1)
        return cls(kept, weights(kept), -z0 * alpha / (beta + n0 ** 0.5), bits)

    def scorer(self):
        """A function from texts to the chance of label 1."""
        table = np.zeros(1 << self.bits)
        table[self.buckets] = self.weights

        def score(texts: pa.Array) -> np.ndarray:
            bucket, begin = features(texts, self.bits)
            sums = np.concatenate(([0.0], np.cumsum(table[bucket])))
            return sigmoid(sums[begin[1:]] - sums[begin[:-1]] + self.intercept)

        return score


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", keep: tuple[str, ...] = ("doc_id",),
                   max_rows: int = 12_000) -> DataFrame:
    """``keep`` columns of every row of ``docs``, with ``score`` (the chance of
    label 1) and ``predicted`` (1 from a score of one half).

    The model is fitted on at most about ``max_rows`` labelled rows. Null, empty
    and wordless texts get the intercept's score; without labels that is 0.5.
    """
    model = fit_on_sample(docs, labels, id_col, text_col, label_col, max_rows, SparseModel.fit)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        score = shared.value.scorer()

        def rate(texts: pa.Array) -> dict:
            chance = score(texts)
            return {"score": chance, "predicted": (chance >= 0.5).astype(np.int32)}

        return rate

    return map_texts(docs, list(keep), text_col, "score double, predicted int", make)
