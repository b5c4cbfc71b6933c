"""Tokenizing whole texts with a cache of their words.

Both tokenizer families used here split a text before they merge anything, and
a single space between two non-space characters always starts a new piece.  So
a text can be cut at such spaces, every chunk encoded on its own, and the ids
joined: the result is that of encoding the whole text.  Words repeat, so most
chunks come from the cache.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
CACHED_CHARS = 64
ENDINGS = ".,!?;:&*$#"


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids through a bounded cache.

    ``encode_chunks`` encodes a list of strings, each exactly as if it were a
    whole text.  ``any_case`` says that it gives the same ids for capitals A to Z,
    so that words are cached once.  ``limit`` bounds the number of cached chunks.  A full cache keeps
    those that were met again since it was last full, so words that occur once
    don't drive out the common ones.  That changes the speed and never the ids.
    """

    def __init__(self, encode_chunks: Callable[[Sequence[str]], list[bytes]], limit: int = 400_000, any_case: bool = False):
        self._encode_chunks = encode_chunks
        self._limit = limit
        self._any_case = any_case
        self._known: dict[str, bytes] = {}
        self._met_again: set[str] = set()

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        """The ids of chunks, which are named by their keys."""
        known, distinct = self._known, set(chunks)
        new = distinct.difference(known)
        self._met_again |= distinct - new
        # Punctuation after a letter is a piece of its own, so the word before it may be known.
        # Vocabularies may normalize texts, which turns a few letters into a letter and a mark.
        ended = [(c, c.rstrip(ENDINGS)) for c in new if c[-1:] in ENDINGS]
        ended = [(c, word, "  " + c[len(word):]) for c, word in ended if normalize("NFC", word[-1:].lower()).isalpha()]
        bare = new.difference([c for c, _, _ in ended])
        bare.update([part for _, *parts in ended for part in parts if part not in known])
        known.update(zip(bare, self._encode_chunks([c[2:] if c[:2] == "  " else " " + c for c in bare])))
        known.update([(c, known[word] + known[ending]) for c, word, ending in ended])
        found = list(map(known.__getitem__, chunks))
        for c in [c for c in new.union(bare) if len(c) > CACHED_CHARS]:
            del known[c]
        return found

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, four bytes an id."""
        if not texts:
            return []
        if len(self._known) > self._limit:
            self._known = {c: self._known[c] for c in self._met_again}
            self._met_again = set()
        whole = pa.array(texts, pa.string())
        split = pc.split_pattern(pc.ascii_lower(whole) if self._any_case else whole, " ")
        starts = split.offsets.to_numpy()
        coded = split.values.dictionary_encode()
        words, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        # A part that is empty or has white space at an end stood beside a space
        # that starts no piece of its own; such texts are cut with care below.
        trimmed = pc.utf8_trim_whitespace(coded.dictionary)
        ragged = pc.or_(pc.not_equal(trimmed, coded.dictionary), pc.equal(trimmed, "")).to_numpy(zero_copy_only=False)
        careful = np.logical_or.reduceat(ragged[place], starts[:-1])
        # The first chunk has no space before it; its key has two, which no other key starts with.
        firsts = ["  " + words[i] for i in place[starts[:-1]]]
        place[starts[:-1]] = len(words) + np.arange(len(texts))
        ids = self._look_up([w if not r else "x" for w, r in zip(words, ragged)] + firsts)
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, first = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(size) - size
        # Lay the ids of all chunks in the order of the text.
        sizes = size[place]
        ends = np.cumsum(sizes)
        out = flat[np.repeat(first[place] - (ends - sizes), sizes) + np.arange(ends[-1])].tobytes()
        cuts = [0, *(4 * ends[starts[1:] - 1]).tolist()]
        encoded = [out[a:b] for a, b in zip(cuts, cuts[1:])]
        for i in np.flatnonzero(careful):
            parts = INNER_SPACE.split(texts[i])
            encoded[i] = b"".join(self._look_up(["  " + parts[0], *parts[1:]]))
        return encoded
