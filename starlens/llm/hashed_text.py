"""Hashed words of a block of texts, computed on whole byte buffers at once.

Words are runs of ASCII letters and digits or non-ASCII bytes of the UTF-8
text. Each gets a 64-bit polynomial hash; sequences combine their words' hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)

_byte = np.arange(256)
WORD_BYTE = (_byte >= 128) | np.isin(_byte, [ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"])
SPACE_BYTE = np.isin(_byte, [9, 10, 11, 12, 13, 32])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spreads the information of every bit over all bits."""
    h = (h ^ (h >> np.uint64(32))) * SCRAMBLE
    return h ^ (h >> np.uint64(29))


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of each run of true bytes; runs end with their text."""
    edge = np.zeros(len(member) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], member))
    after = np.concatenate((member, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(offsets, starts, "right").astype(np.int64) - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, the same wherever the span stands."""
    powers = np.full(len(data) + 1, BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    inverse = np.full(len(data) + 1, BASE_INVERSE)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return scramble((sums[ends] - sums[starts]) * inverse[starts])


def pairs(words: np.ndarray, owner: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word with the one ``distance`` places on in the same text, and their text."""
    same = owner[distance:] == owner[:-distance]
    joined = scramble(words[:-distance] * BASE + words[distance:] + np.uint64(distance))
    return joined[same], owner[distance:][same]
