"""Encoding texts with a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from rosterforge.llm.chunks import ChunkEncoder

JOINED_CHUNKS = 128
BATCH = 256


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Library:
    """Encodes many short chunks in few calls of the library.

    A chunk of letters is one piece.  The vocabulary marks the first token of a
    piece with its space or the last one with a word end, so words can be joined,
    encoded in one call and told apart again.  Other chunks are joined with a word
    between them that is one token, and told apart at that token.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        normalizer = self.tokenizer.normalizer
        self.any_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.closing = np.array([t.endswith("</w>") for t in tokens])
        self.opening = np.array([t.startswith("\u0120") for t in tokens])  # stands for a space
        whole = np.flatnonzero(self.closing if self.closing.any() else self.opening)
        words = [" " + tokens[i].removesuffix("</w>").removeprefix("\u0120") for i in whole[-1000:]]
        self.between, self.mark = next((w, ids[0]) for w, ids in zip(words, self._ids(words)) if len(ids) == 1 and w[1:].isalpha())

    def _ids(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        # The library's results are large, so only a few are held at a time.
        for at in range(0, len(texts), BATCH):
            for e in self.tokenizer.encode_batch_fast(texts[at:at + BATCH], add_special_tokens=False):
                yield np.array(e.ids, "<u4")

    def __call__(self, chunks: Sequence[str]) -> list[bytes]:
        out: list[bytes | None] = [None] * len(chunks)
        words = [i for i, c in enumerate(chunks) if c[:1] == " " and c[1:].isalpha()]
        groups = [words[i:i + JOINED_CHUNKS] for i in range(0, len(words), JOINED_CHUNKS)]
        for group, ids in zip(groups, self._ids(["".join([chunks[i] for i in group]) for group in groups])):
            if self.closing.any():
                cuts = np.append(0, np.flatnonzero(self.closing[ids]) + 1)
            else:
                cuts = np.append(np.flatnonzero(self.opening[ids]), len(ids))
            if len(cuts) == len(group) + 1:  # else a letter changed into several characters
                data, cuts = ids.tobytes(), (4 * cuts).tolist()
                for i, a, b in zip(group, cuts, cuts[1:]):
                    out[i] = data[a:b]
        # White space at an end would belong to the piece beside it.
        others = [i for i, c in enumerate(chunks) if out[i] is None and c[:1] == " " and not (c[1:2].isspace() or c[-1].isspace())]
        groups = [others[i:i + JOINED_CHUNKS] for i in range(0, len(others), JOINED_CHUNKS)]
        for group, ids in zip(groups, self._ids([self.between.join([chunks[i] for i in group]) for group in groups])):
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            if len(ends) == len(group):  # else a chunk holds the word itself
                data, ends = ids.tobytes(), (4 * ends).tolist()
                for i, a, b in zip(group, [-4, *ends], ends):
                    out[i] = data[a + 4:b]
        alone = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(alone, self._ids([chunks[i] for i in alone])):
            out[i] = ids.tobytes()
        return out


@lru_cache(maxsize=4)
def text_encoder(path: str) -> ChunkEncoder:
    """The encoder of a vocabulary file, made once in each Python process."""
    library = _Library(path)
    return ChunkEncoder(library, any_case=library.any_case)
