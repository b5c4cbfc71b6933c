"""Exact duplicates: documents with the same text but for white space.

Texts are grouped by a 128-bit hash and by their bytes, so two texts with the
same hash stay apart.  Each task first folds its own copies together, and only
groups of two or more are joined back to the documents; a text that a third of
all rows share is one row of that side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.config import new_run_dir
from rosterforge.llm.texts import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def content(text: str) -> Column:
    """The text without its ASCII white space; null is empty."""
    return F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), WHITE_SPACE, "")


def copies(docs: DataFrame, work_dir: str, doc_id: str = "doc_id", text: str = "text", content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every row, the document that stands for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Of equal texts the longest original stays, then the smallest id; of rows
    that agree in both, all stay, since the id can't tell them apart.  Null ids
    count as smallest.  Groups are written below ``work_dir``, a new folder.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.char_length(F.col(text).cast("string")), F.lit(0)).alias("n_chars"),
        content(text).alias("content"),
    )
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id"))
    groups = (
        rows.groupBy(content_hash(F.col("content")).alias("hash"), "content")
        .agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
        .where("group_size > 1")
        .select("group_size", F.col("best.doc_id").alias("keep_id"), F.sha2("content", 256).alias("text_sha256"))
    )
    groups.write.parquet(f"{work_dir}/groups")
    found = spark.read.schema(groups.schema).parquet(f"{work_dir}/groups")
    joined = rows.select("doc_id", F.sha2("content", 256).alias("text_sha256")).join(found, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay: of equal texts the longest original, then the smallest id, then the smallest row."""
    row = F.struct((-F.coalesce(F.char_length(text), F.lit(0))).alias("shorter"), F.col(doc_id).alias("id"), F.struct(*docs.columns).alias("row"))
    grouped = docs.groupBy(F.md5(content(text)).alias("hash"), content(text).alias("content"))
    return grouped.agg(F.min(row).alias("best")).select("best.row.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return copies(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "exact_dedup"))
