"""Word shingle sets as 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A word's hash is
a polynomial over its bytes, read off one running sum for the whole block of texts, so the
cost is a few vector operations per byte and no Python work per word.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One pseudo-random value per byte; in the second table, A-Z have those of a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER_VALUES = BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _LOWER_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power_table(sign: int, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the multiplier (or of its inverse), modulo 2**64, kept between calls."""
    have = _powers[sign]
    if len(have) < n:
        base = np.full(1 << max(16, (n - 1).bit_length()), _MULTIPLIER if sign > 0 else _INVERSE, np.uint64)
        base[0] = 1
        have = _powers[sign] = np.multiply.accumulate(base)
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each span of a block of bytes; equal spans have equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(1, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(-1, len(data) + 1)[starts]
    return mix(hashes ^ (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word in a block of UTF-8 bytes."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(data, starts, ends, _LOWER_VALUES), starts


def shingle_sets(texts: list[bytes], words: int, block_bytes: int = 4_000_000):
    """For each text in turn, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words gives its whole sequence as one shingle; a text without words
    gives an empty set.
    """
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < block_bytes):
            size += len(texts[end]) + 1
            end += 1
        block = texts[at:end]
        hashes, starts = word_hashes(np.frombuffer(b" ".join(block), np.uint8))
        text_at = np.cumsum([0] + [len(t) + 1 for t in block])
        cuts = np.searchsorted(starts, text_at)
        runs = hashes[: max(0, len(hashes) - words + 1)].copy()
        for k in range(1, words):
            runs = mix(runs) + hashes[k : k + len(runs)]
        runs = mix(runs)
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if hi - lo >= words:
                s = np.sort(runs[lo : hi - words + 1])
                yield s[np.concatenate(([True], s[1:] != s[:-1]))]
            elif hi > lo:
                short = hashes[lo : lo + 1]
                for k in range(lo + 1, hi):
                    short = mix(short) + hashes[k : k + 1]
                yield mix(short + np.uint64(hi - lo))
            else:
                yield np.zeros(0, np.uint64)
        at = end
