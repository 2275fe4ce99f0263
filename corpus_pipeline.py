"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Stages are written
as Parquet and read again, so a lost executor never sets the job back further
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.llm.jaccard_join import one_per_group
from basketlab.llm.packing import pack
from basketlab.llm.quality import good_documents
from basketlab.llm.secrets import mask_secrets
from basketlab.llm.toxicity import civil_documents
from basketlab.session import scratch_path
from basketlab.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of low quality go."""
    return good_documents(docs, read_table(spark, base_dir, "labels"))


def keep_civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Toxic documents go."""
    return civil_documents(docs, read_table(spark, base_dir, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return one_per_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Passwords, keys and linked credential parts are masked in the texts."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, base_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
