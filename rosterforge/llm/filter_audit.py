"""How document filters interact: what each removes, in every order.

Each document's failed filters make a small bit mask, and everything the audit
reports is a sum over the counts of equal masks.  The one filter that looks at
other documents, exact copies, starts with a counting Bloom filter.  Every task
counts the texts' hashes, the counts are merged by adding, and a text with a
counter that no other text has raised is surely unique.  Only the texts left
over are shuffled and compared whole.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Sequence
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.config import new_run_dir
from rosterforge.llm.texts import map_texts, read_table

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#$%&*|"
# Filters in the order of their bits: short, repetitive, upper-case and symbol-laden texts, and copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

# A block of the Bloom filter: 512 counters for about 64 texts, four of them for each text.
WORDS_IN_BLOCK = 8
TEXTS_IN_BLOCK = 64
COUNTERS = 4
# At most about 100 MB are broadcast.  With more blocks' worth of texts, more of them are compared whole.
MAX_BLOCKS = 1 << 20

AUDIT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)


def failed_filters(text: str) -> int:
    """The bits of the filters A to D that a text fails."""
    words = WORD.findall(text)
    short = len(words) < 200
    repetitive = 100 * len(set(words)) < 50 * len(words)
    upper = 100 * sum(map(text.count, ascii_uppercase)) > 2 * len(text)
    return short | repetitive << 1 | upper << 2 | any(map(text.__contains__, SYMBOLS)) << 3


def _block(blocks: int) -> Column:
    return F.pmod(F.col("text_hash"), F.lit(blocks)).alias("block")


def _counters() -> list[Column]:
    """The text's counters within its block."""
    draws = F.xxhash64("text_hash")
    return [F.shiftrightunsigned(draws, 9 * i).bitwiseAND(F.lit(64 * WORDS_IN_BLOCK - 1)).cast("int") for i in range(COUNTERS)]


def repeated_counters(hashes: DataFrame, blocks: int) -> DataFrame:
    """The merged filter: for each block, a bit for every counter raised by two rows or more.

    ``hashes`` has a row for each text with its ``text_hash``.  Counters are added
    up in each task before they are shuffled, so a text with many copies sends
    four small rows from a task.
    """
    raised = hashes.select(_block(blocks), F.explode(F.array_distinct(F.array(*_counters()))).alias("at"))
    twice = raised.groupBy("block", "at").count().where(F.col("count") > 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % 64)
    of_word = [F.bit_or(F.when(F.floor(F.col("at") / 64) == i, bit)) for i in range(WORDS_IN_BLOCK)]
    return twice.groupBy("block").agg(F.array(*[F.coalesce(w, F.lit(0).cast("long")) for w in of_word]).alias("repeated"))


def _maybe_repeated() -> Column:
    """Whether another text may have the hash, by the block's ``repeated`` bits (null: none)."""
    bits = [F.getbit(F.get("repeated", F.floor(at / 64).cast("int")), at % 64) == 1 for at in _counters()]
    return F.coalesce(bits[0] & bits[1] & bits[2] & bits[3], F.lit(False))


def failures(docs: DataFrame, work_dir: str, part: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` (the filters' bits) of every document.

    A null text is an empty one, and a null part an empty string.  A text is a
    copy if a row with a smaller ``doc_id`` has the same text; rows that repeat an
    id with its text, and rows without an id, are no copies.  ``work_dir`` is a new
    folder for the flags, which no later step reads the unique texts for.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    work = lambda: lambda found: [pa.array([failed_filters(t) for t in found], pa.int32())]
    map_texts(texts, "own int", work, ("doc_id", "part", "text_hash")).write.parquet(f"{work_dir}/flags")
    flags = docs.sparkSession.read.parquet(f"{work_dir}/flags")

    blocks = min(MAX_BLOCKS, max(1, math.ceil(flags.count() / TEXTS_IN_BLOCK)))
    repeated_counters(flags, blocks).write.parquet(f"{work_dir}/repeated")
    repeated = F.broadcast(docs.sparkSession.read.parquet(f"{work_dir}/repeated"))
    possible = texts.withColumn("block", _block(blocks)).join(repeated, "block").where(_maybe_repeated())
    firsts = possible.groupBy("text_hash", "text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "text_hash", F.lit(True).alias("first"))
    marked = flags.withColumn("block", _block(blocks)).join(repeated, "block", "left").withColumn("possible", _maybe_repeated())
    copy = F.col("possible") & F.col("doc_id").isNotNull() & F.col("first").isNull()
    marked = marked.drop("block", "repeated").join(firsts, ["doc_id", "text_hash"], "left")
    return marked.select("doc_id", "part", F.when(copy, F.col("own") + COPY).otherwise(F.col("own")).alias("failed"))


def interactions(masks: pd.DataFrame) -> pd.DataFrame:
    """The audit of one part from its mask counts: a row for each order of the filters and step."""
    failed, counts = masks["failed"].to_numpy(), masks[["docs", "good", "toxic"]].to_numpy().T
    docs, good, toxic = counts
    sizes = np.array([int(m).bit_count() for m in failed])
    rows = []
    for order in itertools.permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, 1):
            fails, gone = (failed & 1 << f) > 0, (failed & before) > 0
            now = fails & ~gone
            before |= 1 << f
            # Of the orders, one in as many as the document fails filters puts this one first.
            shapley = (docs[fails] * math.factorial(len(FILTERS)) // sizes[fails]).sum()
            rows.append((
                "".join(FILTERS[i] for i in order), step, docs[(failed & before) == 0].sum(), docs[now].sum(), docs[fails & gone].sum(),
                docs[failed == 1 << f].sum(), good[now].sum(), toxic[now].sum(), shapley,
            ))
    names = [c.split()[0] for c in AUDIT.split(", ")]
    return pd.DataFrame(rows, columns=names[1:]).assign(part=masks["part"].iloc[0])[names]


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes in each part, for all orders of applying them.

    ``failed`` comes from ``failures``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  A document without a label counts as neither good nor toxic, and one
    with several as both that any of them says.  A part's audit is made from the
    counts of at most 32 masks.  No documents give no rows.
    """
    is_one = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("long"))
    known = labels.groupBy("doc_id").agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic"))
    masks = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("docs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    )
    return masks.groupBy("part").applyInPandas(interactions, AUDIT)


def document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the five filters over all documents, by source."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return audit(failures(docs, new_run_dir(spark, "filter_audit")), labels)
