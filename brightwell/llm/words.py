"""Words and character patterns of whole texts as NumPy arrays."""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PIECE = 1 << 22
_BLOCK = 1 << 18
_powers = np.zeros((2, 0), np.uint64)


def pieces(text: bytes, size: int = _PIECE) -> list[bytes]:
    """The text cut before white space into parts of about ``size`` bytes."""
    found, start = [], 0
    while len(text) - start > size:
        cut = min((at for s in SPACES if (at := text.find(s, start + size)) >= 0), default=len(text))
        found.append(text[start:cut])
        start = cut
    return [*found, text[start:]] if start < len(text) or not found else found


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, and of its inverse, modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, 1 << 16)), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(codes: np.ndarray) -> np.ndarray:
    """64-bit codes with every input bit spread over the output."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(29))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the bytes starts, and a 64-bit hash of it.

    Bytes are hashed in blocks of whole words, as each takes many times its size in memory.
    """
    blank = _IS_SPACE[data]
    first = ~blank
    first[1:] &= blank[:-1]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, [*range(0, len(data), _BLOCK), len(data)]))
    for i, j in zip(cuts, cuts[1:]):
        begin, end = starts[i], starts[j] if j < len(starts) else len(data)
        up, down = powers(end - begin)
        terms = np.where(blank[begin:end], 0, data[begin:end].astype(np.uint64) + np.uint64(1)) * up[: end - begin]
        at = starts[i:j] - begin
        hashes[i:j] = mixed(np.add.reduceat(terms, at) * down[at])
    return starts, hashes
