"""Vectorised words and word hashes for whole Arrow batches of texts.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Everything here works on one contiguous byte array for all texts of a batch,
so no Python object is made for a word. A null text has no words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, dtype=np.uint8)  # 1: an ASCII letter, 2: another printable ASCII character
_KIND[33:127] = 2
_KIND[65:91] = _KIND[97:123] = 1
_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of a batch of texts, as byte offsets into one array."""

    data: np.ndarray  # bytes of all texts
    begin: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # of each text, the index of its first word; one more entry closes the last

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; `lower` also turns A-Z into a-z, and nothing else."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cut = at[(at > 0) & (at < len(data))]  # two texts may meet without white space
    begins[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    begin = np.flatnonzero(begins)
    return Words(data, begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, at))


def part_words(words: Words) -> Words:
    """Cut words further wherever an ASCII letter meets another ASCII character."""
    kind = _KIND[words.data]
    cut = np.flatnonzero(kind[:-1] * kind[1:] == 2) + 1
    cut = cut[~np.isin(cut, words.begin)]
    begin, end = np.sort(np.concatenate([words.begin, cut])), np.sort(np.concatenate([words.end, cut]))
    return Words(words.data, begin, end, np.searchsorted(begin, np.append(words.begin, len(words.data))[words.first]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words.begin):
        return np.zeros(0, dtype=np.uint64)
    length = words.end - words.begin
    out = np.zeros(len(length), dtype=np.uint64)
    left = np.arange(len(length))
    short = 24
    for k in range(short):  # Horner's rule over the k-th byte of all words that have one
        if k:
            left = left[length[left] > k]
        if not len(left):
            break
        out[left] = out[left] * _BASE + _BYTE_CODES[words.data[words.begin[left] + k]]
    for i in left[length[left] > short] if len(left) else ():
        tail = words.data[words.begin[i] + short : words.end[i]].tobytes()
        out[i] ^= np.uint64(hash_bytes(tail))
    return mix(out ^ length.astype(np.uint64))


def hash_bytes(data: bytes) -> int:
    """A 64-bit hash of one byte string."""
    import xxhash

    return xxhash.xxh3_64_intdigest(data)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of every `width` consecutive words, whichever texts they are in."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, np.uint64(seed * 2 + 1))
    for k in range(width):
        out *= _BASE
        out += hashes[k : k + n]
    return mix(out)
