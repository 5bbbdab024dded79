"""Hashes of the words and word shingles of whole batches of texts.

All texts of a batch are joined and hashed with a few numpy passes over their bytes, so no
Python code runs per word.  A word is a run of ASCII letters and digits and of any non-ASCII
characters, after lower-casing, so case, spacing and ASCII punctuation do not matter.  A
shingle is five words in a row; a text with fewer words has one shingle of all its words, and
a text without words has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(of: int, n: int) -> np.ndarray:
    """of**0 .. of**(n-1) modulo 2**64."""
    out = np.full(n, of, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and each text's first word as an index
    (one more entry than texts)."""
    found, first, _ = runs_of([(t or "").lower().encode("utf-8", "replace") for t in texts], WORD_BYTE)
    return found, first


def runs_of(parts: list[bytes], word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As words_of, for encoded texts and any table of the 256 byte values that make up words
    (a line break must not be one: it separates the texts).  Also the last two bytes of every
    word as a number."""
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1
    data = np.frombuffer(b"\n".join([b"", *parts, b""]), dtype=np.uint8)
    inside = word_byte[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = change[0::2], change[1::2]
    # Prefix sums of byte * BASE**position give the polynomial hash of any stretch.
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts]
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    return mixed(found), first, data[ends - 2].astype(np.int64) * 256 + data[ends - 1]


WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[128:] = True
WORD_BYTE[[*b"abcdefghijklmnopqrstuvwxyz0123456789"]] = True
#: What stands between spaces, tabs and line ends, punctuation included.
TOKEN_BYTE = np.ones(256, dtype=bool)
TOKEN_BYTE[[*range(0x09, 0x0E), 0x20]] = False


def shingles_of(texts: list[str | None], n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle of all texts in order, and each text's first shingle as an
    index (one more entry than texts)."""
    return joined_words(*words_of(texts), n)


def joined_words(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As shingles_of, for words that are hashed already."""
    counts = np.diff(first)
    if not len(words):
        return words, np.zeros(len(first), dtype=np.int64)
    # Rolling sums of word * BASE**position, so any run of words has a hash, short ones too.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers(BASE, len(words)))])
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], made)
    to = np.minimum(at + n, np.repeat(first[1:], made))
    return mixed((sums[to] - sums[at]) * powers(INVERSE, len(words))[at]), bounds
