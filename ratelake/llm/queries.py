"""The corpus operators applied to the tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm import bpe, credentials, interactions, language, licenses, likelihood, minhash, neighbours, packing, sharding, topk, toxicity
from ratelake.llm.common import fold


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_fold(result: DataFrame, folds: int, held: int) -> DataFrame:
    """Mark the rows of the fold that takes no part in training."""
    marked = result.withColumn("held_out", fold("doc_id", folds) == held)
    return marked.select("doc_id", "held_out", *[c for c in result.columns if c != "doc_id"])


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of at most 1024 tokens; the checksum is of the piece's 32-bit ids."""
    pieces = packing.pack(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Learned from three of four folds of the labels."""
    labels = read(spark, root, "labels").where(fold("doc_id", 4) != 2)
    return toxicity.learn(read(spark, root, "documents"), labels)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    return with_fold(toxicity.score_toxicity(read(spark, root, "documents"), toxicity_model(spark, root)), 4, 2)


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors within each label."""
    return neighbours.link_vectors(read(spark, root, "embeddings"))


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_licenses(read(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards."""
    return sharding.assign_shards(read(spark, root, "documents"), 40)


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector."""
    return topk.top_products(read(spark, root, "embeddings"))


def language_model(spark: SparkSession, root: str) -> language.ByteNetwork:
    """Learned from two of three folds of the documents."""
    return language.learn(read(spark, root, "documents").where(fold("doc_id", 3) != 1))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document."""
    return with_fold(language.predict_language(read(spark, root, "documents"), language_model(spark, root)), 3, 1)


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    docs = read(spark, root, "documents")
    return credentials.find_secrets(docs, credentials.infer_formats(docs))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return minhash.near_duplicates(read(spark, root, "documents"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.digest_encodings(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def score_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from four of five folds."""
    docs = read(spark, root, "documents")
    return with_fold(likelihood.score_texts(docs, *likelihood.learn(docs.where(fold("doc_id", 5) != 1))), 5, 1)


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each language, in every order of applying them."""
    return interactions.audit_filters(spark, f"{root}/documents.parquet", read(spark, root, "labels"))
