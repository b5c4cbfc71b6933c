"""A table of token ids in document order, compressed by a grammar.

Each row of the store is a shard: a run of neighbouring documents with the pair
rules found in it, the length every rule expands to, and the documents' symbols.
A shard can be decoded alone, and one document without the rest of its shard.
Shards are stored as Parquet, so Spark commits them as a whole and any file
system it knows can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterforge.config import new_run_dir
from rosterforge.llm.grammar import Grammar, compress
from rosterforge.llm.texts import TEXT, read_table, slices
from rosterforge.llm.vocab import text_encoder, vocabulary_file

SHARD_IDS = 1_000_000
# Equal words of a slice are encoded once, so larger slices take less time and more memory.
SLICE_BYTES = 16_000_000
SHARD = (
    "part int, start bigint, tokens bigint, first_id bigint, last_id bigint, doc_ids array<bigint>, doc_symbols array<int>, "
    "base int, rules binary, rule_lengths binary, symbols binary"
)


def _u4(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def write_tokens(docs: DataFrame, vocabulary_path: str, dest: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and store their ids at ``dest`` in ascending order of ``doc_id``.

    ``end_id`` closes every document; a null or empty text is that id alone.
    Rows without a ``doc_id`` come first, and rows that repeat one stay
    neighbours.  ``dest`` must not exist yet.
    """
    source = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias(TEXT)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(vocabulary_path), _u4(np.array([end_id]))
        part, start, held, names, count = TaskContext.get().partitionId(), 0, [], [], 0

        def shard() -> pa.RecordBatch:
            sizes = np.array([len(x) // 4 for x in held])
            symbols, own, grammar = compress(np.frombuffer(b"".join(held), "<u4"), sizes)
            row = {
                "part": part, "start": start, "tokens": int(sizes.sum()), "doc_ids": names, "doc_symbols": own.tolist(),
                "first_id": next((n for n in names if n is not None), None), "last_id": names[-1],  # nulls come first
                "base": grammar.base, "rules": _u4(grammar.rules), "rule_lengths": _u4(grammar.lengths), "symbols": _u4(symbols),
            }
            return pa.RecordBatch.from_pylist([row], SHARD_ARROW)

        for batch in batches:
            for piece in slices(batch, size=SLICE_BYTES):
                for name, ids in zip(piece.column("doc_id").to_pylist(), encoder.encode(piece.column(TEXT).to_pylist())):
                    held.append(ids + end)
                    names.append(name)
                    count += len(ids) // 4 + 1
                    if count >= SHARD_IDS:
                        yield shard()
                        start, held, names, count = start + count, [], [], 0
        if held:
            yield shard()

    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", TEXT)
    ordered.mapInArrow(run, SHARD).write.option("compression", "zstd").parquet(dest)


SHARD_ARROW = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int32())), ("base", pa.int32()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
    ("symbols", pa.binary()),
])


def _grammar(row: dict) -> tuple[Grammar, np.ndarray]:
    """The grammar of a shard and its symbols."""
    rules, lengths, symbols = (np.frombuffer(row[c], "<u4").astype(np.int64) for c in ("rules", "rule_lengths", "symbols"))
    return Grammar(row["base"], rules.reshape(-1, 2), lengths), symbols


def read_span(spark: SparkSession, path: str, doc_id: int, start: int = 0, stop: int | None = None) -> DataFrame:
    """Ids ``start`` to ``stop`` of one document, its end id included: ``doc_id`` and ``ids`` (binary, 32-bit).

    Only shards whose range of ids holds the document are read, and of those only
    the symbols that the span lies in are expanded.  A document that was stored
    several times gives several rows, an unknown one none.
    """
    shards = spark.read.schema(SHARD).parquet(path).where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                grammar, symbols = _grammar(row)
                ends = np.cumsum(row["doc_symbols"])
                spans = [symbols[ends[i] - row["doc_symbols"][i]:ends[i]] for i, name in enumerate(row["doc_ids"]) if name == doc_id]
                found = [_u4(grammar.ids_between(own, start, 2**62 if stop is None else stop)) for own in spans]
                yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(found), pa.int64()), pa.array(found, pa.binary())], names=["doc_id", "ids"])

    return shards.mapInArrow(run, "doc_id bigint, ids binary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (all ids stored before it) and ``ids`` (binary, 32-bit)."""
    shards = spark.read.schema(SHARD).parquet(path)
    # One row for each writing task, so this side is small whatever the input.
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                grammar, symbols = _grammar(row)
                at, start, out = 0, row["before"] + row["start"], []
                for doc_id, own in zip(row["doc_ids"], row["doc_symbols"]):
                    ids = _u4(grammar.expand(symbols[at:at + own]))
                    out.append((doc_id, start, ids))
                    at, start = at + own, start + len(ids) // 4
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    return shards.join(F.broadcast(parts), "part").mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def stored_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Store the ids of all documents and report what the store gives back."""
    dest = new_run_dir(spark, "token_store")
    write_tokens(read_table(spark, tables_dir, "documents"), vocabulary_path or vocabulary_file("word_bpe_49k.json"), dest, end_id=2)
    return read_tokens(spark, dest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
