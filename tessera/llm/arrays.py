"""Words and word windows of many texts as numpy arrays.

Words are runs of bytes other than the six ASCII white-space bytes, so a text
never has to be decoded. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(WHITE_SPACE)] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_blocks(texts: list[bytes | None], block_bytes: int = 1 << 20):
    """(first, last + 1) index ranges of consecutive texts of about ``block_bytes`` in all; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"") + 1
        if size and size + n > block_bytes:
            yield first, i
            first, size = i, 0
        size += n
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, in order, and the number of words of each text."""
    hashes, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for first, end in text_blocks(texts):
        block = [t or b"" for t in texts[first:end]]
        data = np.frombuffer(b"\n".join(block) + b"\n", dtype=np.uint8)
        space = IS_SPACE[data]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts]))
        text_ends = np.cumsum([len(t) + 1 for t in block])
        counts.append(np.diff(np.searchsorted(starts, text_ends), prepend=0))
    return np.concatenate(hashes), np.concatenate(counts)


def windows(hashes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words within one text, and the index of its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    combined = hashes[:n].copy()
    for k in range(1, length):
        combined *= _STEP
        combined += hashes[k : k + n]
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(text[:n] == text[length - 1 :])
    return mix(combined[starts]), starts


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` places lie in [start, start + length) of any start."""
    change = np.zeros(n + length + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:n] > 0
