"""From raw documents to a deduplicated, mixed and tokenized training corpus.

Each stage takes (spark, docs, folder of Parquet tables) and returns the
documents it keeps. Its result is stored before the next stage starts, so a
later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.jaccard import near_duplicates
from shopfloor.llm.mixing import mix_sources
from shopfloor.llm.pieces import encode_texts
from shopfloor.llm.quality import keep_good
from shopfloor.llm.staging import stage
from shopfloor.llm.substrings import cut_repeats


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules accept, learned from the table of labels."""
    return keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near-duplicates.

    Rows without a doc_id stay.
    """
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages that a document with a smaller doc_id holds too."""
    return cut_repeats(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents left out or repeated so that the sources have their target weights."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with the SentencePiece ids of their texts."""
    return encode_texts(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The finished corpus, made from the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables), f"corpus-{name}")
    return docs
