"""BPE encoding that reuses chunks shared between documents.

Texts are cut where a rolling hash of the last 16 bytes hits a pattern, so a
passage that stands in many documents is cut at the same places in all of them and
its chunks are encoded once per task. A cut can fall inside a word. There the join
is repaired: the word's two halves are put together and encoded again, up to the
white space on either side, where both encodings agree because no token spans it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starlens.llm.arrow_rows import map_texts
from starlens.llm.hashed_text import text_bytes
from starlens.llm.token_counts import load_tokenizer

WINDOW = 16
CHUNK_BITS = 9
REMEMBERED_BYTES = 48 << 20
REMEMBERED_WORDS = 500_000
SPACES = b"\t\n\v\f\r "


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """The polynomial hash of every run of 16 bytes, by joining runs of half the length."""
    hashes, base, width = data.astype(np.uint32) + np.uint32(1), np.uint32(0x01000193), 1
    while width < WINDOW:
        hashes = hashes[:-width] * base + hashes[width:]
        base, width = np.uint32(int(base) ** 2 & 0xFFFFFFFF), 2 * width
    return hashes


def cut(texts: pa.Array) -> Iterator[list[bytes]]:
    """The chunks of each text, about 512 bytes long on average."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes()
    if len(data) >= WINDOW:
        hit = (rolling_hashes(data) * np.uint32(0x9E3779B1)) >> np.uint32(32 - CHUNK_BITS) == 0
        hit[1:] &= ~hit[:-1].copy()
        cuts = np.flatnonzero(hit) + WINDOW
    else:
        cuts = np.zeros(0, np.int64)
    first = np.searchsorted(cuts, offsets[:-1] + WINDOW)
    last = np.searchsorted(cuts, offsets[1:])
    for lo, hi, a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first.tolist(), last.tolist()):
        edges = [lo, *cuts[a:b].tolist(), hi]
        yield [raw[i:j] for i, j in zip(edges, edges[1:]) if i < j]


class ChunkEncoder:
    """Encodes texts chunk by chunk, remembering chunks and words up to a bound."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = ["a b", "a", "b", " \n"]
        both, a, b, gap = (self.tokenizer.encode(p, add_special_tokens=False).ids for p in probe)
        if both != a + b or gap:
            raise ValueError("the tokenizer must drop white space between words")
        self.zero, = self.tokenizer.encode("0", add_special_tokens=False).ids
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes, bool]] = {}
        self.held = 0
        size = self.tokenizer.get_vocab_size()
        self.tokens = None if self.tokenizer.decoder else [self.tokenizer.id_to_token(i) for i in range(size)]

    def learn(self, words: set[bytes]) -> None:
        """Encodes the words that are not remembered.

        Words go to the tokenizer many at a time, with the word ``0`` between
        them, and those that contain a 0 themselves go alone: most of the cost
        of a short text is the call."""
        new = words.difference(self.words)
        alone = [w for w in new if b"0" in w]
        found = self.tokenizer.encode_batch_fast([w.decode() for w in alone], add_special_tokens=False)
        self.words.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(alone, found))
        rest = list(new.difference(alone))
        if rest:
            joined, = self.tokenizer.encode_batch_fast([b" 0 ".join(rest).decode()], add_special_tokens=False)
            ids = np.array(joined.ids, "<u4")
            ends = (4 * np.append(np.flatnonzero(ids == self.zero), len(ids))).tolist()
            raw = ids.tobytes()
            self.words.update((w, raw[a:b]) for w, a, b in zip(rest, [0, *(e + 4 for e in ends)], ends))

    @staticmethod
    def parts(chunk: bytes) -> tuple[bytes, list[bytes], bytes, bool]:
        """The word that a chunk ends, its whole words, the word it begins, and
        whether it has white space; without any it is all one part of a word."""
        words = chunk.split()
        opens, closes = chunk[0] in SPACES, chunk[-1] in SPACES
        if len(words) == 1 and not opens and not closes:
            return chunk, [], b"", False
        head = b"" if opens else words[0]
        tail = b"" if closes else words[-1]
        return head, words[not opens:len(words) - (not closes)], tail, True

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cuts = list(cut(texts))
        if self.held > REMEMBERED_BYTES:
            self.chunks, self.held = {}, 0
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        new = {c: self.parts(c) for c in set().union(*cuts).difference(self.chunks)}
        self.learn({w for _, words, _, _ in new.values() for w in words})
        for chunk, (head, words, tail, spaced) in new.items():
            ids = b"".join(map(self.words.__getitem__, words))
            self.chunks[chunk] = head, ids, tail, spaced
            self.held += len(chunk) + len(ids) + 300
        joins: list[list[bytes]] = []
        for chunks in cuts:
            pieces, open_word = [], b""
            for chunk in chunks:
                head, ids, tail, spaced = self.chunks[chunk]
                open_word += head
                if spaced:
                    pieces += (open_word, ids)
                    open_word = tail
            joins.append([*pieces, open_word])
        self.learn({w for pieces in joins for w in pieces[::2] if w})
        self.words[b""] = b""
        return [b"".join(self.words[p] if i % 2 == 0 else p for i, p in enumerate(pieces)) for pieces in joins]

    def decode(self, ids: bytes) -> str:
        """The text the tokenizer gives for token ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokens is None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join([self.tokens[i] for i in numbers])


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text",
                 keep: tuple[str, ...] = ("doc_id",), decoded: bool = False) -> DataFrame:
    """``keep`` columns of every row of ``docs``, with ``ids`` and, if asked for, ``decoded``.

    ``definition`` is the JSON definition of a BPE tokenizer that drops white
    space; others raise ValueError. ``ids`` packs each token id into four bytes, lowest first, as
    training loaders read them, and equals the tokenizer's own encoding without
    added tokens, truncation or padding. ``decoded`` is the tokenizer's decoding of the ids.
    Null and empty texts have no ids and decode to the empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        encoder = ChunkEncoder(shared.value)

        def encode(texts: pa.Array) -> dict:
            ids = encoder.encode(texts)
            return {"ids": ids} | ({"decoded": [encoder.decode(i) for i in ids]} if decoded else {})

        return encode

    return map_texts(docs, list(keep), text_col, "ids binary" + ", decoded string" * decoded, make)
