"""Named jobs over the corpus tables; each takes the session and the folder of the tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import (bpe, byte_bpe, embedding_dedup, jaccard_join, language_model, nearest, packing,
                           phrases, pseudonyms, quality, secrets, toxicity, whitening)
from basketlab.llm.vocabularies import vocabulary
from basketlab.sources.tables import read_table, spread


def _digests(tokens: DataFrame, decoded: Column) -> DataFrame:
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_join.jaccard_groups(read_table(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(read_table(spark, base_dir, "documents"),
                                    read_table(spark, base_dir, "labels"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training sequence that each piece of each document goes to."""
    return packing.pack(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(read_table(spark, base_dir, "documents"),
                                  read_table(spark, base_dir, "labels"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and linked credential parts in every document."""
    return secrets.secret_report(read_table(spark, base_dir, "documents"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(read_table(spark, base_dir, "embeddings"))


def pseudonymized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced by keyed pseudonyms.

    The key is the session setting ``spark.basketlab.pseudonymKey``. Without
    it every run has a random key, so values stay linked within that run only.
    """
    key = spark.conf.get("spark.basketlab.pseudonymKey", uuid.uuid4().hex)
    return pseudonyms.pseudonymize(read_table(spark, base_dir, "documents").select("doc_id", "text"), key)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``tokenizer`` is the path of the vocabulary file; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or vocabulary("word_bpe_49k.json")
    texts = read_table(spark, base_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(texts, tokenizer).drop("text")
    return _digests(bpe.decode(encoded, tokenizer), F.encode("decoded", "UTF-8"))


def document_byte_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to.

    ``tokenizer`` is the path of a file of ranks; by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or vocabulary("byte_bpe_50k.tiktoken")
    texts = spread(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    encoded = byte_bpe.encode(texts, tokenizer).drop("text")
    return _digests(byte_bpe.decode(encoded, tokenizer), F.col("decoded"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(spread(read_table(spark, base_dir, "documents").select("lang", "text")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the four strongest components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"))


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a language model of the corpus."""
    return language_model.score_documents(read_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.nearest(read_table(spark, base_dir, "embeddings"))
