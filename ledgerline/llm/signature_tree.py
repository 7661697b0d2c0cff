"""Signature trees: pairs of similar sets by a dual traversal that prunes whole groups of pairs.

A set's signature is a bitmap in which the r-th of its tokens that hash to slot s sets bit (r, s).
Two sets have at most as many tokens in common as their signatures have bits in common. A node holds
the bitmaps of its sets combined with OR and the range of their sizes, so the same bound holds for
any pair below two nodes.
"""

import numpy as np

FANOUT = 8
_PAIRS = 1 << 15


class SignatureTree:
    """A tree over `sets`, each a sorted array of distinct 64-bit token hashes."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        # Alike sets often have the same smallest token: next to each other they share nodes.
        self.order = np.lexsort((sizes, [s[0] if len(s) else 0 for s in sets]))
        self.sets = [sets[i] for i in self.order]
        sizes = sizes[self.order]
        slots = 1 << int(max(8, min(16, np.ceil(np.log2(max(1, sizes.max()))))))
        owner, tokens = np.repeat(np.arange(len(sets)), sizes), np.concatenate(self.sets)
        cell = owner * slots + (tokens >> np.uint64(13)).astype(np.int64) % slots
        cell.sort()
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        rank = np.arange(len(cell)) - np.repeat(first, np.diff(np.append(first, len(cell))))
        words = slots // 64
        bits = np.zeros((len(sets), (int(rank.max(initial=0)) + 1) * words), dtype=np.uint64)
        slot = cell % slots
        np.bitwise_or.at(bits, (cell // slots, rank * words + slot // 64), np.uint64(1) << (slot % 64).astype(np.uint64))
        self.levels = [(bits, sizes, sizes)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def linking(self, percent: int) -> list[tuple[int, int]]:
        """Pairs that link all sets which a chain of similar pairs links, in positions of the given list.

        Two sets are similar if 100 * intersection >= percent * union. Pairs of sets that are linked
        already needn't be looked at, so a group of n near copies takes about n comparisons.
        """
        self.group = np.arange(len(self.sets))
        self.links: list[tuple[int, int]] = []
        for i in range(1, len(self.sets)):
            self._compare(i - 1, i, percent)
            self._compare(0, i, percent)
        self._descend(len(self.levels) - 1, np.zeros((1, 2), dtype=np.int64), percent)
        return [(int(self.order[a]), int(self.order[b])) for a, b in self.links]

    def _compare(self, a: int, b: int, percent: int) -> None:
        if self.group[a] == self.group[b]:
            return
        x, y = self.sets[a], self.sets[b]
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return
        at = np.searchsorted(x, y)
        common = np.count_nonzero(x[np.minimum(at, len(x) - 1)] == y)
        if 100 * common >= percent * (len(x) + len(y) - common):
            self.links.append((a, b))
            self.group[self.group == self.group[b]] = self.group[a]

    def _descend(self, level: int, pairs: np.ndarray, percent: int) -> None:
        for lo in range(0, len(pairs), _PAIRS):
            a, b = pairs[lo : lo + _PAIRS].T
            span = FANOUT**level
            least = np.minimum.reduceat(self.group, np.arange(0, len(self.group), span))
            most = np.maximum.reduceat(self.group, np.arange(0, len(self.group), span))
            bits, low, high = self.levels[level]
            keep = (np.minimum(least[a], least[b]) != np.maximum(most[a], most[b])) & (
                100 * np.minimum(high[a], high[b]) >= percent * np.maximum(low[a], low[b])
            )
            a, b = a[keep], b[keep]
            if not len(a):
                continue
            common = np.minimum(_common_bits(bits, a, b), np.minimum(high[a], high[b]))
            keep = (100 + percent) * common >= percent * (low[a] + low[b])
            a, b = a[keep], b[keep]
            if not level:
                for i, j in zip(a.tolist(), b.tolist()):
                    self._compare(i, j, percent)
                continue
            child = np.arange(FANOUT)
            x = np.repeat(a * FANOUT, FANOUT**2) + np.tile(np.repeat(child, FANOUT), len(a))
            y = np.repeat(b * FANOUT, FANOUT**2) + np.tile(np.tile(child, FANOUT), len(b))
            below = len(self.levels[level - 1][0])
            real = (x < below) & (y < below) & ((x < y) if level == 1 else (x <= y))
            self._descend(level - 1, np.stack([x[real], y[real]], axis=1), percent)


def _common_bits(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty(len(a), dtype=np.int64)
    step = max(1, (8 << 20) // max(1, bits.shape[1] * 8))
    for lo in range(0, len(a), step):
        out[lo : lo + step] = np.bitwise_count(bits[a[lo : lo + step]] & bits[b[lo : lo + step]]).sum(1)
    return out
