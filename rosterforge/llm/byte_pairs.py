"""Byte-level BPE encoding and decoding from a file of token ranks.

Encoding doesn't replay the merges.  All vocabulary tokens inside a piece are
found at once with an Aho-Corasick automaton (bytes are mapped to Latin-1, so
that one byte is one character), and the piece is covered from the left with
the longest token that fits behind its predecessor.  Two tokens fit when merging
their joined bytes gives just those two; a cover in which all neighbours fit is
the one that the merges produce.  Where nothing fits, the last token is taken
back and that position never tried again, so the time is linear in the length.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.llm.chunks import ChunkEncoder
from rosterforge.llm.texts import map_texts, read_table
from rosterforge.llm.vocab import vocabulary_file

# The published split pattern of this vocabulary family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairCodec:
    """Encodes and decodes with ``ranks``: token bytes to rank, lower ranks merged first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self._fitting: dict[tuple[int, int], bool] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The merges themselves, lowest rank first; for short strings."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are merged anew."""
        key = (left, right)
        if key not in self._fitting:
            if len(self._fitting) > 300_000:
                self._fitting.clear()
            self._fitting[key] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return self._fitting[key]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        starting: list[list[tuple[int, int]]] = [[] for _ in piece]
        for last, found in self.automaton.iter(piece.decode("latin-1")):
            starting[last + 1 - found[1]].append(found)  # shortest first
        path: list[tuple[int, int]] = []
        given_up = bytearray(len(piece) + 1)
        at = 0
        while at < len(piece):
            options = starting[at]
            while options:
                token, length = options.pop()
                if not given_up[at + length] and (not path or self.fits(path[-1][0], token)):
                    path.append((token, length))
                    at += length
                    break
            else:
                given_up[at] = 1
                at -= path.pop()[1]
        return [token for token, _ in path]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        ids: list[int] = []
        for piece in self.pattern.findall(text):
            ids += self.encode_piece(piece.encode())
        return np.array(ids, dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def codec(path: str) -> tuple[BytePairCodec, ChunkEncoder]:
    """A rank file's codec and its word cache, made once in each Python process."""
    made = BytePairCodec(read_ranks(path))
    return made, ChunkEncoder(lambda chunks: [made.encode(c) for c in chunks])


def encode_texts(docs: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Encode every whole text: the ``keep`` columns and ``ids``.

    ``ids`` is binary, a little-endian unsigned 32-bit integer for each token.
    Null and empty texts have no ids; strings that look like special tokens are
    ordinary text.  Rows are kept as they are, repeated ones too.
    """

    def make():
        encoder = codec(ranks_path)[1]
        return lambda texts: [pa.array(encoder.encode(texts), pa.binary())]

    return map_texts(docs, "ids binary", make, keep, text)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``ids`` stand for; null ids give no bytes."""
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name not in ("ids", "decoded")]
        + ["ids binary", "decoded binary"]
    )
    others = [c for c in encoded.columns if c not in ("ids", "decoded")]

    def run(batches):
        decode = codec(ranks_path)[0].decode
        for batch in batches:
            decoded = pa.array([decode(x or b"") for x in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return encoded.select(*others, "ids").mapInArrow(run, schema)


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode all documents and decode them again; digests of both ways show a true round trip."""
    path = ranks_path or vocabulary_file("byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
