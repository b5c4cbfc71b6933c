"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, stored as Parquet in between,
so a lost executor costs a stage some tasks and never the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterforge.config import new_run_dir
from rosterforge.llm import exact_dedup, language_id, near_dedup, packing, secret_scan
from rosterforge.llm.texts import read_table
from rosterforge.llm.vocab import vocabulary_file


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a prevailing language."""
    return language_id.drop_unidentified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_near_copies(docs, new_run_dir(spark, "near_dedup"))


def secrets_removed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.redact(docs, secret_scan.train(secret_scan.training_samples(docs)))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens."""
    return packing.pack_texts(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("secrets", secrets_removed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    work_dir = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work_dir}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
