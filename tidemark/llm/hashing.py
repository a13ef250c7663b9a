"""64-bit hashes of byte spans and word shingles, computed for a whole text at once with numpy.

A text's prefix hashes are one running sum; the hash of any span is a difference of two of them,
brought to a common power.  Equal spans have equal hashes wherever they stand, in every process.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: One random 64-bit value per byte value.
_BYTES = np.random.RandomState(7).randint(0, 2**32, (2, 256), dtype=np.uint64)
_BYTES = (_BYTES[0] << np.uint64(32)) | _BYTES[1]
#: Words hashed at a time; longer texts go block by block, so memory does not follow the text.
BLOCK_WORDS = 1 << 18


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, x, np.uint64) for x in (_BASE, _INVERSE))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of data[start[i]:end[i]] for every i."""
    up, down = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash of each `width`-byte window, by its start; empty if the data is shorter."""
    start = np.arange(max(0, len(data) - width + 1))
    return span_hashes(data, start, start + width)


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hash of each run of `width` words, by its first word; of all words if there are fewer."""
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    out = []
    for at in range(0, len(words) - width + 1, BLOCK_WORDS):
        data = b" ".join(words[at:at + BLOCK_WORDS + width - 1])
        gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        first = np.concatenate(([0], gaps + 1))
        last = np.append(gaps, len(data))
        out.append(span_hashes(data, first[:len(first) - width + 1], last[width - 1:]))
    return np.concatenate(out)
