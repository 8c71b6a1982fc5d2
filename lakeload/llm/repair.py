"""Re-Pair grammar compression of id sequences, with random access to any sequence.

Frequent pairs of neighbouring ids become new symbols, again and again. A round replaces, all over
the shard at once, every pair that is more frequent there than the pairs it overlaps. Pairs never
cross the end of a sequence, so each sequence keeps a symbol range of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIN_USES = 8
# A round that removes fewer symbols than this share ends the compression.
MIN_GAIN = 0.04
_BUCKET_BITS = 20


@dataclass
class Grammar:
    """``rules[k]`` are the two symbols of symbol ``first_rule + k``; ``lengths[k]`` the ids it stands for."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    ends: np.ndarray  # of each sequence, in symbols

    def sequence(self, k: int) -> np.ndarray:
        """The ids of sequence ``k`` alone."""
        return self.expand(self.symbols[self.ends[k - 1] if k else 0:self.ends[k]])

    def sequences(self) -> list[np.ndarray]:
        """The ids of every sequence."""
        # All rules written out once, after the plain ids; each symbol then copies its part.
        rules = self.expand(np.arange(len(self.rules), dtype=np.uint32) + np.uint32(self.first_rule))
        table = np.append(np.arange(self.first_rule, dtype=np.uint32), rules)
        start = np.append(np.arange(self.first_rule), self.first_rule + np.cumsum(self.lengths) - self.lengths).astype(np.int32)
        size = np.append(np.ones(self.first_rule, np.int32), self.lengths.astype(np.int32))[self.symbols]
        after = np.cumsum(size, dtype=np.int32)
        place = np.repeat(start[self.symbols] - after + size, size)
        place += np.arange(len(place), dtype=np.int32)
        return np.split(table[place], np.append(0, after)[self.ends[:-1]]) if len(self.ends) else []

    def size(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        rule = symbols.astype(np.int64) - self.first_rule
        return np.where(rule >= 0, self.lengths[np.maximum(rule, 0)] if len(self.lengths) else 1, 1)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Symbols back to ids: each pass replaces every rule by its two symbols."""
        symbols = symbols.astype(np.uint32)
        while len(symbols):
            rule = symbols >= self.first_rule
            if not rule.any():
                break
            width = np.where(rule, 2, 1)
            at = np.cumsum(width) - width
            out = np.empty(int(width.sum()), np.uint32)
            out[at[~rule]] = symbols[~rule]
            pairs = self.rules[symbols[rule] - self.first_rule]
            out[at[rule]], out[at[rule] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = out
        return symbols

    def id_between(self, k: int, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of sequence ``k``, expanding only the symbols that hold them."""
        symbols = self.symbols[self.ends[k - 1] if k else 0:self.ends[k]]
        after = np.cumsum(self.size(symbols))
        first, last = np.searchsorted(after, start, "right"), np.searchsorted(after, stop, "left") + 1
        skipped = after[first - 1] if first else 0
        return self.expand(symbols[first:last])[start - skipped:stop - skipped]


def compress(sequences: list[np.ndarray], first_rule: int) -> Grammar:
    """A grammar for id sequences whose ids are all below ``first_rule``."""
    sizes = np.array([len(s) for s in sequences], np.int64)
    symbols = np.concatenate([*sequences, np.empty(0, np.uint32)]).astype(np.uint64)
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    rules, lengths = [np.empty((0, 2), np.uint32)], np.empty(0, np.int64)
    next_rule = first_rule
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        bucket = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)
        # Pairs that share a bucket count together, which only affects which of two overlapping pairs wins.
        uses = np.zeros(len(pairs) + 2, np.int32)
        uses[1:-1] = np.bincount(bucket[~last[:-1]], minlength=1 << _BUCKET_BITS).astype(np.int32)[bucket]
        uses[1:-1][last[:-1]] = 0
        here = uses[1:-1]
        chosen = np.flatnonzero((here >= MIN_USES) & (here > uses[:-2]) & (here >= uses[2:]))
        used, name, times = np.unique(pairs[chosen], return_inverse=True, return_counts=True)
        frequent = times >= MIN_USES
        chosen, name = chosen[frequent[name]], (np.cumsum(frequent) - 1)[name[frequent[name]]]
        used = used[frequent]
        if len(chosen) < max(MIN_USES, MIN_GAIN * len(symbols)):
            break
        new = np.stack([used >> np.uint64(32), used & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        rules.append(new)
        part = new.astype(np.int64) - first_rule
        lengths = np.append(lengths, np.where(part >= 0, lengths[np.maximum(part, 0)] if len(lengths) else 1, 1).sum(1))
        symbols[chosen] = name.astype(np.uint64) + np.uint64(next_rule)
        last[chosen] = last[chosen + 1]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, last = symbols[keep], last[keep]
        next_rule += len(used)
    ends = np.zeros(len(sizes), np.int64)
    ends[sizes > 0] = np.flatnonzero(last) + 1
    return Grammar(first_rule, np.concatenate(rules), lengths, symbols.astype(np.uint32), np.maximum.accumulate(ends))
