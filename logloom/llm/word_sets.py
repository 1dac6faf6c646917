"""Hash the words of one text, and compare sets of word shingles, with numpy.

Words are runs of bytes other than ``\\t \\n \\v \\f \\r`` and space, with A-Z
in lower case.  A word's hash is the difference of two running sums over the
text, so that the cost is a few array operations per text.
"""

from __future__ import annotations

import numpy as np

#: Words in a shingle, unless another width is asked for.
SHINGLE = 4
#: Values in a signature.  Two sets with a fifth of their union apart differ in 6 or 7 on average.
SIGNATURE = 32

_rng = np.random.default_rng(20_240_229)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_FACTORS = _rng.integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) | np.uint64(1)
_STEP = 0x5851F42D4C957F2D
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64, and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << (n - 1).bit_length()
        steps = np.array([[_STEP], [pow(_STEP, -1, 1 << 64)]], np.uint64).repeat(size, 1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(data: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each run of bytes that ``space``, one flag per byte value, does not mark."""
    gap = np.ones(len(data) + 2, np.int8)
    gap[1:-1] = space[data]
    edges = np.flatnonzero(np.diff(gap))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:-1], out=sums[1:])
    return starts, ends, mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order."""
    return hashed_words(np.frombuffer((text or "").encode(), np.uint8))[2]


def shingle_set(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text if it has fewer words."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mixed(runs + words[i:len(words) - width + 1 + i])
    return np.unique(runs)


def signature(found: np.ndarray) -> np.ndarray:
    """SIGNATURE values of 16 bits; two sets agree in each with their Jaccard similarity's chance."""
    least = np.full(SIGNATURE, ~np.uint64(0))
    for i in range(0, len(found), 1 << 14):
        part = found[i:i + (1 << 14)]
        least = np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1))
    return (mixed(least) & np.uint64(0xFFFF)).astype(np.uint16)
