"""Turns stored documents into a clean, tokenized training corpus.

Each stage takes the documents that the stage before it kept and returns those that
it keeps itself; the last one returns their token counts and digests. ``folder``
holds the stored tables that stages learn from or compare with.

A stage accepts nulls in any column, repeated rows and further columns of any name.
Documents without text are judged like any other text: the quality stage decides on
them by its score for empty texts, and those that stay are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import byte_bpe, decontamination, jaccard_join, quality, toxicity
from claimflow.llm.frames import stored, tokenizer_file


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one struct, where no operator's column can clash with them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "text"]
    return docs.select("doc_id", "text", F.struct(*rest).alias("_document"))


def _unpacked(docs: DataFrame) -> list[Column]:
    return [F.col("text").alias(c) if c.lower() == "text" else F.col(f"_document.`{c}`") for c in docs.columns]


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being good is at least 0.3."""
    scored = quality.score_quality(_packed(docs), *quality.quality_model(spark, folder), keep_text=True)
    return scored.filter(F.col("score") >= quality.THRESHOLD).select(_unpacked(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    scored = toxicity.match(_packed(docs), toxicity.lexicon_from(spark, folder), keep_text=True)
    return scored.filter(F.col("score") < toxicity.THRESHOLD).select(_unpacked(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that similar texts and copies connect."""
    kept = jaccard_join.one_of_each_class(_packed(docs))
    return kept.select(_unpacked(docs))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(_packed(docs), items)
    return found.filter(F.size("hit_words") == 0).select(_unpacked(docs))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes."""
    return byte_bpe.encoded_digests(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
