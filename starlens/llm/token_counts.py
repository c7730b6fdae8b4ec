"""Counting tokens of a byte-level BPE vocabulary without merging most of the text.

Most words of a text are single tokens. Which vocabulary strings encode alone as
one token is established once, by encoding the vocabulary itself. In a text,
pieces from that list count as one, and only the other distinct pieces are merged.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starlens.llm.arrow_rows import map_texts

# The split pattern of byte-level BPE vocabularies.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
REMEMBERED = 300_000


def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, working on the calling thread alone:
    Spark already runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def whole_tokens(definition: str) -> list[str]:
    """The vocabulary strings that are one piece of text and encode alone as one token."""
    tokenizer = load_tokenizer(definition)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in dict.fromkeys(texts) if t and t not in special and PIECE.fullmatch(t)]
    return [t for t, e in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            if len(e.ids) == 1]


class TokenCounter:
    """Counts tokens with a memory of the pieces seen so far, bounded in size."""

    def __init__(self, definition: str, whole: list[str]):
        self.tokenizer = load_tokenizer(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = dict.fromkeys(whole, 1)
        self.merged: dict[str, int] = dict(self.whole)
        self.agreed: dict[str, bool] = {}

    def splits_alike(self, char: str) -> bool:
        """Whether the pattern here and the tokenizer's own put ``char`` in the same
        class. They can differ for characters that Unicode added lately."""
        if char not in self.agreed:
            probe = f"a{char}1{char}!{char} x"
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)
            self.agreed[char] = [span for _, span in pieces] == [m.span() for m in PIECE.finditer(probe)]
        return self.agreed[char]

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Texts with a special string or a character that is
        classed differently are left to the tokenizer."""
        direct = [not any(s in t for s in self.special) and all(map(self.splits_alike, set(t))) for t in texts]
        pieces = [PIECE.findall(t) if ok else [] for t, ok in zip(texts, direct)]
        if len(self.merged) > len(self.whole) + REMEMBERED:
            self.merged = dict(self.whole)
        rest = list(set().union(*pieces).difference(self.merged))
        self.merged.update((p, len(e.ids)) for p, e in
                           zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)))
        size = self.merged.__getitem__
        return [sum(map(size, p)) if ok else len(self.tokenizer.encode(t, add_special_tokens=False).ids)
                for t, p, ok in zip(texts, pieces, direct)]


def count_tokens(docs: DataFrame, definition: str, text_col: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row of ``docs``, with ``n_tokens``.

    ``definition`` is the JSON definition of a byte-level BPE tokenizer with the
    usual split pattern. Counts equal the tokenizer's own, without begin, end or
    other added tokens; special strings inside a text count as one token each.
    Null and empty texts have 0 tokens.
    """
    split = json.loads(definition)["pre_tokenizer"]
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("the tokenizer must split like a byte-level BPE vocabulary")
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def make():
        counter = TokenCounter(*shared.value)

        def count(texts: pa.Array) -> dict:
            return {"n_tokens": counter.counts([t or "" for t in texts.to_pylist()])}

        return count

    return map_texts(docs, list(keep), text_col, "n_tokens long", make)
