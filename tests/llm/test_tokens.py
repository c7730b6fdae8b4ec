"""Token counts and encodings equal those of the tokenizers themselves."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm.chunked_bpe import ChunkEncoder, cut, encode_texts
from starlens.llm.token_counts import TokenCounter, count_tokens, whole_tokens
from tests.llm.rows import odd_texts, prose, table


def definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


BYTES = definition("byte_bpe_50k.json")
WORDS = definition("word_bpe_49k.json")


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(BYTES, whole_tokens(BYTES))


@pytest.fixture(scope="module")
def encoder():
    return ChunkEncoder(WORDS)


def texts() -> list[str | None]:
    rng = random.Random(11)
    shared = prose(rng, 400)
    return odd_texts() + [f"{prose(rng, 9)} {shared} it's {prose(rng, 5)}" for _ in range(20)]


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_counts_of_any_text(counter, text):
    assert counter.counts([text]) == [len(counter.tokenizer.encode(text, add_special_tokens=False).ids)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=4))
def test_encoding_of_any_text(encoder, some):
    long = [" ".join(some) * 9, *some]
    found = encoder.encode(pa.array(long, pa.string()))
    for text, ids in zip(long, found):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids) == encoder.tokenizer.decode(expected, skip_special_tokens=False)


def test_chunks_put_together_are_the_text_and_shared_passages_share_chunks():
    some = [t for t in texts() if t]
    chunks = list(cut(pa.array(some)))
    assert [b"".join(c).decode() for c in chunks] == some
    assert len(set(chunks[-1]) & set(chunks[-2])) >= 2


def test_counted_table(spark, counter):
    docs = table(spark, texts())
    found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, BYTES).collect()}
    assert found == {i: len(counter.tokenizer.encode(t or "").ids) for i, t in enumerate(texts())}
    assert count_tokens(docs.limit(0), BYTES).count() == 0
    with pytest.raises(ValueError):
        count_tokens(docs, WORDS)


def test_encoded_table(spark, encoder):
    docs = table(spark, texts())
    for row in encode_texts(docs, WORDS, decoded=True).collect():
        ids = encoder.tokenizer.encode(texts()[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == encoder.tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), WORDS).count() == 0


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        ChunkEncoder(BYTES)
