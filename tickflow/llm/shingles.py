"""Hashed word shingles of texts."""

from __future__ import annotations

import numpy as np

WORDS = 5


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing of every value, in which each input bit reaches all output bits."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each non-empty word: its bytes times a random factor for each place."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(sizes) - sizes
    letters = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    factors = mixed(np.arange(1, sizes.max(initial=0) + 1)) | np.uint64(1)
    letters *= factors[np.arange(len(letters)) - np.repeat(starts, sizes)]
    return mixed(np.add.reduceat(letters, starts)) if len(words) else np.empty(0, dtype=np.uint64)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The ascending distinct shingle hashes of each text.

    Words are separated by ASCII white space and A-Z count as a-z. A text with
    fewer than ``WORDS`` words is one shingle; one without words has none.
    """
    split = [(t or "").encode().lower().split() for t in texts]
    hashes = word_hashes([w for words in split for w in words])
    factors = mixed(np.arange(101, 101 + WORDS)) | np.uint64(1)
    sets, start = [], 0
    whole = np.zeros(max(0, len(hashes) - WORDS + 1), dtype=np.uint64)
    for i, factor in enumerate(factors):
        whole += hashes[i : i + len(whole)] * factor
    whole = mixed(whole).view(np.int64)
    for words in split:
        n = len(words)
        if n >= WORDS:
            sets.append(np.unique(whole[start : start + n - WORDS + 1]))
        elif n:
            short = (hashes[start : start + n] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mixed(np.array([short])).view(np.int64))
        else:
            sets.append(np.empty(0, dtype=np.int64))
        start += n
    return sets
