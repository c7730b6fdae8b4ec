"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the house of many small windows stands near an old river where people walk every evening".split(),
    "de": "das haus mit vielen kleinen fenstern steht am alten fluss wo menschen jeden abend gehen über".split(),
    "fr": "la maison aux petites fenêtres est près du vieux fleuve où les gens marchent chaque soir".split(),
}


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated, and text outside the ordinary."""
    return [None, "", " ", " \n\t ", "x", "x" * 70_000, "word " * 9_000, "Ünï cödé 日本語 🎉", "a\x00b \x1c c",
            "A b  c\n\nd", "A b c d", " A b c d ", "<|endoftext|>", "1234 5678", "...!!!***", "İſK ΑΣ"]


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], f"s{i % 3}" if i % 7 else None,
             len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
