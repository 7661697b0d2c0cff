"""Token ids of many texts from a tokenizer library, each distinct word encoded once per worker.

Tokenizers treat white-space separated words independently of one another, and natural text repeats
its words, so the ids of a text are those of its words one after another.
"""

from collections.abc import Callable, Sequence

import numpy as np

from ledgerline.llm.words import Words, word_hashes

#: Distinct words that a worker remembers. Beyond it starts anew; results don't depend on it.
REMEMBERED = 2_000_000


class WordIds:
    """Ids by word for one tokenizer: a sorted table of word hashes that points into one flat array."""

    def __init__(self, encode: Callable[[Sequence[str]], Sequence[Sequence[int]]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.slot = np.zeros(0, dtype=np.int64)
        self.start = np.zeros(1, dtype=np.int64)
        self.flat = np.zeros(0, dtype=np.int32)

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of ids of each word."""
        if not len(words.begin):
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        distinct, example, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.clear()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        if not known.all():
            self._learn(words, distinct[~known], example[~known], at[~known])
            at = np.searchsorted(self.keys, distinct)
        slot = self.slot[at][which]
        counts = self.start[slot + 1] - self.start[slot]
        ends = np.cumsum(counts)
        within = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
        return self.flat[np.repeat(self.start[slot], counts) + within], counts

    def _learn(self, words: Words, keys: np.ndarray, example: np.ndarray, at: np.ndarray) -> None:
        data = words.data.tobytes()
        ids = self.encode([data[a:b].decode() for a, b in zip(words.begin[example].tolist(), words.end[example].tolist())])
        counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        new = np.fromiter((i for x in ids for i in x), dtype=np.int32, count=int(counts.sum()))
        self.keys = np.insert(self.keys, at, keys)
        self.slot = np.insert(self.slot, at, np.arange(len(keys)) + len(self.start) - 1)
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(counts)])
        self.flat = np.concatenate([self.flat, new])
