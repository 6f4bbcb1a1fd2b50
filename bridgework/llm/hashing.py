"""Word and shingle hashes of many texts at once, in numpy.

A word's hash is a polynomial in 64-bit arithmetic over random values of its bytes,
read off a running sum, so no word is ever cut out as a string. Two different
shingles share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at a time; longer words are taken whole.
WINDOW = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: ASCII white space; and all ASCII characters but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NO_WORD = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_values(fold_case: bool) -> np.ndarray:
    """A random number for each byte, the same for A-Z and a-z if case is folded."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


class WordHasher:
    def __init__(self, separators: np.ndarray = WHITE_SPACE, fold_case: bool = True):
        self.separators, self.values = separators, letter_values(fold_case)
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            steps = np.full(size, BASE, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = np.uint64(INVERSE)
            self.inverses = np.cumprod(steps, dtype=np.uint64)

    def _windows(self, gaps: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of about WINDOW bytes that cut no word."""
        start = 0
        while start < len(gaps):
            end = min(start + WINDOW, len(gaps))
            while end < len(gaps) and not gaps[end - 1]:
                ahead = np.flatnonzero(gaps[end : end + WINDOW])
                end = min(len(gaps), end + (int(ahead[0]) + 1 if len(ahead) else WINDOW))
            yield start, end
            start = end

    def words(self, texts: list[str]) -> list[np.ndarray]:
        """The hashes of each text's words, in order."""
        parts = [t.encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        gaps = self.separators[data]
        places, hashes = [], []
        for start, end in self._windows(gaps):
            edges = np.flatnonzero(np.diff(gaps[start:end], prepend=True, append=True))
            begin, stop = edges[::2], edges[1::2]
            self._grow(end - start + 1)
            sums = np.zeros(end - start + 1, np.uint64)
            np.cumsum(self.values[data[start:end]] * self.powers[: end - start], out=sums[1:])
            places.append(begin + start)
            hashes.append(mixed((sums[stop] - sums[begin]) * self.inverses[begin]))
        first = np.searchsorted(np.concatenate(places), np.cumsum([0, *(len(p) + 1 for p in parts)]))
        every = np.concatenate(hashes)
        return [every[a:b] for a, b in zip(first[:-1], first[1:])]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, in order; of the whole sequence if it is shorter, none if it is empty."""
    size = min(size, len(words))
    if not size:
        return words
    runs = len(words) - size + 1
    total = words[:runs].copy()
    for i in range(1, size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + runs]
    return mixed(total)
