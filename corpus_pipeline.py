"""From raw documents to a mixed, encoded training corpus, in five stages.

Every stage takes the documents that the one before it kept, is written as Parquet
under the cluster's shared folder and read again, so a lost executor costs at
most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.chunked_bpe import encode_texts
from starlens.llm.exact_dedup import find_copies
from starlens.llm.quality import grade_texts
from starlens.llm.queries import document_ratings, tokenizer_definition
from starlens.llm.simhash_dedup import near_copies
from starlens.llm.source_mix import mix_sources
from starlens.workspace import Workspace, read_table


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is likelier good than poor, learnt from the rated ones."""
    ratings = document_ratings(read_table(spark, tables_dir, "labels"))
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return grade_texts(rows, ratings, keep=("document",)).where("accepted").select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of all that have the same text."""
    return find_copies(docs, keep=tuple(docs.columns), only_kept=True)


def distinct_in_substance(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies(docs, keep=tuple(docs.columns), only_kept=True)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target shares."""
    return mix_sources(docs, copy_col=None)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, four bytes each, ready for training."""
    found = encode_texts(docs, tokenizer_definition("word_bpe_49k.json"), keep=("doc_id", "lang", "source"))
    return found.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("keep good texts", good_texts),
    ("drop exact copies", distinct_texts),
    ("drop near copies", distinct_in_substance),
    ("mix sources", mixture),
    ("encode", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; the result is the encoded corpus."""
    ws = Workspace(spark)
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = ws.stage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
