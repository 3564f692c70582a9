"""Word shingles of a text as 64-bit hashes."""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_PART = 1 << 20  # bytes of a text hashed at once
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """``_BASE`` and its inverse to the powers 0 to ``_PART - 1``, modulo 2**64."""
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(_PART, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each white-space separated word, with A to Z lower-cased.

    Texts are hashed part by part, so that memory beyond the text and its
    hashes is the same for all; a word may run over any number of parts.
    """
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    powers, inverses = _powers()
    found: list[np.ndarray] = []
    begun, length = 0, 0  # hash and length of the word that the last part ended in
    for start in range(0, len(data), _PART):
        part = data[start : start + _PART]
        edges = np.flatnonzero(np.diff(_SPACES[part], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        # Polynomial hash of a word: a difference of running sums, shifted back to power 0.
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[: len(part)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * inverses[starts]
        sizes = ends - starts
        if length and len(starts) and not starts[0]:
            hashes[0] = (begun + pow(_BASE, length, 1 << 64) * int(hashes[0])) % (1 << 64)
            sizes[0] += length
        elif length:
            found.append(np.array([begun], np.uint64))
        begun, length = 0, 0
        if len(ends) and ends[-1] == len(part):
            begun, length = int(hashes[-1]), int(sizes[-1])
            hashes = hashes[:-1]
        found.append(hashes)
    if length:
        found.append(np.array([begun], np.uint64))
    return mix(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total + words[k : k + len(total)])
    return np.unique(total)
