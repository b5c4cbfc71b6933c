"""Packing tokenized documents into training sequences of a fixed length.

Documents are dealt at random to groups, and every group is packed on its own:
whole sequences are cut off long documents, and the rests are placed first-fit
decreasing.  A tournament tree over the sequences' free room finds the first
one that fits in logarithmic time.  What then lies in the emptiest sequences is
cut to fill the room left in the others, so that each group leaves at most one
sequence partly empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterforge.llm.texts import TEXT, read_table, slices
from rosterforge.llm.vocab import text_encoder, vocabulary_file

# About this much text is packed at a time, in one worker.
GROUP_BYTES = 8_000_000
ADDED = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

# A piece: its document's number, its first token there, its length.
Piece = tuple[int, int, int]


class RoomTree:
    """A tournament tree: each node holds the larger free room of its two children."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, (bins - 1).bit_length())
        self.most = [room] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """Take ``length`` from the first bin with enough room and return its number."""
        node, most = 1, self.most
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        found = node - self.leaves
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(pieces: list[Piece], length: int) -> list[list[Piece]]:
    """Bins of pieces; equal lengths keep their order."""
    tree = RoomTree(len(pieces), length)
    bins: list[list[Piece]] = []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        at = tree.take(piece[2])
        if at == len(bins):
            bins.append([])
        bins[at].append(piece)
    return bins


def fill_up(bins: list[list[Piece]], length: int) -> list[list[Piece]]:
    """Cut the pieces of the emptiest bins to fill the room in the others."""
    order = sorted(bins, key=lambda b: -sum(p[2] for p in b))
    room = [length - sum(p[2] for p in b) for b in order]
    at = 0
    while at < len(order):
        if not room[at]:
            at += 1
        elif at == len(order) - 1:
            break
        else:
            doc, start, size = order[-1].pop()
            cut = min(size, room[at])
            order[at].append((doc, start, cut))
            room[at] -= cut
            if cut < size:
                order[-1].append((doc, start + cut, size - cut))
            if not order[-1]:
                order.pop()
    return order


def pack(sizes: Sequence[int], length: int) -> list[list[Piece]]:
    """Sequences of at most ``length`` tokens that hold each token of the documents once."""
    whole = [[(doc, start, length)] for doc, size in enumerate(sizes) for start in range(0, size - length + 1, length)]
    rests = [(doc, size - size % length, size % length) for doc, size in enumerate(sizes) if size % length]
    return whole + fill_up(first_fit_decreasing(rests, length), length)


def pack_texts(
    docs: DataFrame,
    vocabulary_path: str,
    length: int = 1024,
    end_id: int = 0,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Tokenize whole texts and pack them: one row per piece of a document.

    Returns the ``keep`` columns, ``start`` (the document's tokens before the
    piece), ``length``, ``ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in its
    sequence).  ``end_id`` closes every document, so a null or empty text is one
    token long.  Repeated rows are packed as often as they occur.  A kept column
    with the name of an added one gives way to it.
    """
    new = T.StructType.fromDDL(ADDED)
    kept = [c for c in keep if c not in new.names]
    source = docs.select(*kept, F.coalesce(F.col(text).cast("string"), F.lit("")).alias(TEXT))
    schema = T.StructType([f for f in source.schema.fields if f.name != TEXT] + new.fields)
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, ids = text_encoder(vocabulary_path), [], []
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                ids += [x + end for x in encoder.encode(part.column(TEXT).to_pylist())]
                rows.append(part.select(kept))
        if not ids:
            return
        held = pa.Table.from_batches(rows)
        # Rows arrive in any order; sorted, a repeated task packs the same.
        order = sorted(range(len(ids)), key=ids.__getitem__)
        sequences = pack([len(ids[i]) // 4 for i in order], length)
        first = TaskContext.get().partitionId() << 32
        for at in range(0, len(sequences), 2048):
            out = []
            for number, pieces in enumerate(sequences[at:at + 2048], first + at):
                offset = 0
                for doc, start, size in pieces:
                    own = ids[order[doc]]
                    out.append((order[doc], start, size, own[4 * start:4 * (start + size)], len(own) // 4, number, offset))
                    offset += size
            doc, *columns = zip(*out)
            table = held.take(pa.array(doc)).combine_chunks()
            types = [pa.int64(), pa.int64(), pa.binary()] + [pa.int64()] * 3
            arrays = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns]
            yield pa.RecordBatch.from_arrays(
                arrays + [pa.array(c, t) for c, t in zip(columns, types)], names=schema.names
            )

    return source.repartition(groups, F.xxhash64(*source.columns)).mapInArrow(run, schema)


def packed_pieces(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    path = vocabulary_path or vocabulary_file("byte_bpe_50k.json")
    packed = pack_texts(read_table(spark, tables_dir, "documents"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
