"""Grammar compression of token ids: frequent pairs become symbols of their own.

Re-Pair on arrays.  Each round counts all neighbouring pairs of the sequence,
gives every pair that is frequent enough a new symbol, and replaces its
occurrences; rounds go on while they shorten the sequence.  No pair crosses the
end of a document, so each document is a slice of the symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIN_COUNT = 12
LEAST_GAIN = 0.02
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
MIX = np.int64(0x1E3779B97F4A7C15)


@dataclass
class Grammar:
    """``rules[i]`` is the pair behind symbol ``base + i``; ``lengths[i]`` is how many ids it expands to."""

    base: int
    rules: np.ndarray
    lengths: np.ndarray

    def __post_init__(self):
        """Write out all expansions, so that decoding is one gather."""
        flat = self.rules.ravel().astype(np.int64)
        while (nested := flat >= self.base).any():
            twice = np.repeat(flat, 1 + nested)
            at = (np.cumsum(1 + nested) - 2)[nested]
            twice[at], twice[at + 1] = self.rules[flat[nested] - self.base].T
            flat = twice
        self._ids = np.concatenate([np.arange(self.base), flat])
        self._size = np.concatenate([np.ones(self.base, np.int64), self.lengths])
        self._first = np.concatenate([np.arange(self.base), self.base + np.cumsum(self.lengths) - self.lengths])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids behind symbols."""
        size = self._size[symbols]
        shift = self._first[symbols] - (np.cumsum(size) - size)
        return self._ids[np.arange(size.sum()) + np.repeat(shift, size)]

    def ids_between(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a sequence, expanding only the symbols they lie in."""
        ends = np.cumsum(self._size[symbols])
        start, stop = max(0, start), min(stop, int(ends[-1]) if len(ends) else 0)
        if start >= stop:
            return np.array([], np.int64)
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        skipped = int(ends[first] - self._size[symbols[first]])
        return self.expand(symbols[first:last + 1])[start - skipped:stop - skipped]


def compress(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Compress the joined ids of documents that have ``sizes`` ids each.

    Returns the symbols, the number of symbols of each document and the grammar.
    """
    symbols = ids.astype(np.int64)
    base = int(symbols.max()) + 1 if len(symbols) else 0
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    rules, lengths = [np.zeros((0, 2), np.int64)], [np.ones(base, np.int64)]
    known = base
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        pairs[last[:-1]] = -1
        slot = ((pairs * MIX) >> np.int64(64 - SLOT_BITS)) & (SLOTS - 1)
        # Only pairs in well-filled slots can be frequent; only those are sorted.
        ordered = np.sort(pairs[(np.bincount(slot, minlength=SLOTS) >= MIN_COUNT)[slot]])
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
        counts = np.diff(np.append(starts, len(ordered)))
        frequent = ordered[starts[(counts >= MIN_COUNT) & (ordered[starts] >= 0)]]
        if not len(frequent):
            break
        # A slot names one frequent pair; another one in it gets its turn in the next round.
        named = np.zeros(SLOTS, np.int32)
        named[((frequent * MIX) >> np.int64(64 - SLOT_BITS)) & (SLOTS - 1)] = np.arange(len(frequent))
        place = named[slot]
        found = np.flatnonzero(frequent[place] == pairs)
        # Of pairs that overlap in a row, every second one is replaced.
        row = np.concatenate([[True], np.diff(found) != 1])
        nth = np.arange(len(found)) - np.maximum.accumulate(np.where(row, np.arange(len(found)), 0))
        found = found[nth % 2 == 0]
        if len(found) < LEAST_GAIN * len(symbols):
            break
        rule = place[found]
        is_used = np.bincount(rule, minlength=len(frequent)) > 0
        used, symbol = np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[rule]
        pair = np.stack([frequent[used] >> 32, frequent[used] & 0xFFFFFFFF], axis=1)
        size = np.concatenate(lengths)
        rules.append(pair)
        lengths.append(size[pair].sum(axis=1))
        symbols[found] = known + symbol
        known += len(used)
        last[found] = last[found + 1]
        stay = np.ones(len(symbols), bool)
        stay[found + 1] = False
        symbols, last = symbols[stay], last[stay]
    ends = np.flatnonzero(last) + 1
    own = np.zeros(len(sizes), np.int64)
    own[sizes > 0] = np.diff(ends, prepend=0)
    return symbols, own, Grammar(base, np.concatenate(rules), np.concatenate(lengths[1:] or [np.zeros(0, np.int64)]))
