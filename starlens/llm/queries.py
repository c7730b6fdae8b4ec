"""The corpus operators applied to a folder of Parquet tables.

Each function takes the session and the folder, reads whole tables there
(``documents``, ``labels``, ``pages``, ``embeddings``) and returns one row per document,
or per neighbour found. Tokenizer definitions come from ``tokenizer_dir``, by
default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.chunked_bpe import encode_texts
from starlens.llm.exact_dedup import find_copies
from starlens.llm.language_id import identify_languages
from starlens.llm.merkle_manifest import build_manifest, folded, row_digest, siblings
from starlens.llm.quality import grade_texts
from starlens.llm.secret_scan import find_secrets
from starlens.llm.simhash_dedup import near_copies
from starlens.llm.source_mix import mix_sources
from starlens.llm.token_counts import count_tokens
from starlens.llm.toxicity import score_toxicity
from starlens.llm.url_filter import judge_urls, longest_rule, url_host, url_path
from starlens.llm.vector_search import nearest_vectors
from starlens.llm.whitening import whiten_vectors
from starlens.workspace import read_table


def fold(id_col: str, folds: int) -> Column:
    """The part of a fixed division of the rows that an id belongs to."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def tokenizer_definition(name: str, tokenizer_dir: str | None = None) -> str:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, tokenizer_definition("byte_bpe_50k.json", tokenizer_dir), keep=("doc_id", "n_bytes"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_ratings(labels: DataFrame) -> DataFrame:
    """Ratings in three grades: 0 for a text of poor quality, 1 for a good one with
    toxic language, 2 for a good and clean one."""
    clean = F.coalesce(F.col("toxic"), F.lit(0)) == 0
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 1 + clean.cast("int"))
                         .alias("grade"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether its text is good enough to keep."""
    return grade_texts(read_table(spark, tables_dir, "documents"),
                       document_ratings(read_table(spark, tables_dir, "labels")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic, learnt from four fifths of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    found = score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those of the fixed patterns."""
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans",
        "n_guess", "hardest")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more than their size, whole texts included."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near copies."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return find_copies(read_table(spark, tables_dir, "documents"))


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text they decode to."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"),
                           tokenizer_definition("word_bpe_49k.json", tokenizer_dir), decoded=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digest tree of all documents, and whether each is found intact after half of them lost their line breaks."""
    original = row_digest(*LEAF_FIELDS)
    joined_lines = row_digest(*LEAF_FIELDS[:-1], F.translate("text", "\n", ""))
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "received", F.when(fold("doc_id", 2) == 0, joined_lines).otherwise(original))
    found = build_manifest(docs, LEAF_FIELDS, keep=("received",)).withColumn("folded_root", folded("received", "proof"))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings("proof"), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, tables_dir: str, rules: dict[str, str] = URL_RULES) -> DataFrame:
    """Whether to allow or block every page's URL: by the longest rule that fits, else by its
    likeness to the URLs that the rules allow or block."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path"))
    ruled = pages.withColumn("rule", longest_rule("host", "path", list(rules)))
    allowed = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "allow"])
    judged = judge_urls(ruled.withColumn("accepted", allowed), keep=("page_id", "host", "path", "rule", "accepted"))
    return judged.select("page_id", "host", "path", "rule",
                         F.when(F.coalesce("accepted", "verdict"), "allow").otherwise("block").alias("verdict"), "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four directions in which they vary most, each scaled to unit variance."""
    found = whiten_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
