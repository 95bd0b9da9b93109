"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of input tables) and returns a DataFrame. ``run`` writes each
stage's result to the session's shared folder and hands the written table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.llm import credentials, language, minhash, packing, queries, toxicity
from ratelake.llm.common import stored


def identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is clear; those without letters, or of no known language, go."""
    return language.keep_identified(docs, queries.language_model(spark, root))


def civil(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, root))


def distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def redacted(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return credentials.redact_secrets(docs, credentials.infer_formats(docs))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of all documents."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [("language", identified), ("toxicity", civil), ("near-duplicates", distinct), ("secrets", redacted), ("packing", packed)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
