"""Hashed word shingles of whole texts, computed over Arrow batches with numpy.

Words are maximal runs of bytes other than space and 0x09-0x0D, with A-Z
lower-cased.  A text's set holds the hashes of its distinct shingles of
``width`` consecutive words; a text of fewer words has one shingle, its whole
word sequence.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillroll.llm.arrow_text import slices, text_bytes

BLOCK_BYTES = 1 << 20
_random = np.random.default_rng(20250101)
_BYTE_CODE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_BASE, _STEP = (_random.integers(1, 1 << 63, 2, dtype=np.uint64) | np.uint64(5))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _block_words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of ``data``; no word goes across a position in ``edges``."""
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = edges[edges < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    # Positions of word characters among themselves, then within their word.
    begin = (np.cumsum(inside) - 1)[starts]
    chars = _BYTE_CODE[data[inside]]
    lengths = np.diff(np.append(begin, len(chars)))
    place = np.arange(len(chars)) - np.repeat(begin, lengths)
    hashed = np.add.reduceat(chars * _powers(_BASE, int(lengths.max()))[place], begin)
    return mix(hashed), starts


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of joined texts in order, and the offsets of each text's words.

    Works in blocks of about ``BLOCK_BYTES`` cut at white space, so memory
    beyond the result follows the longest word, not the longest text.
    """
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[end: end + 4096]])
            if len(spaces):
                end += int(spaces[0])
                break
            end = min(end + 4096, len(data))
        inner = offsets[np.searchsorted(offsets, at): np.searchsorted(offsets, end)] - at
        h, s = _block_words(data[at:end], inner)
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles."""
    data, offsets = text_bytes(column)
    factors = _powers(_STEP, width + 1)
    # A last term for the number of words tells short texts from shingles.
    length = factors[width:] * np.arange(width + 1, dtype=np.uint64)
    for lo, hi in slices(offsets, 4 * BLOCK_BYTES):
        part = offsets[lo: hi + 1]
        words, ends = word_hashes(data[part[0]: part[-1]], part - part[0])
        n = max(0, len(words) - width + 1)
        joined = np.full(n, length[width], np.uint64)
        for k in range(width):
            joined += words[k: k + n] * factors[k]
        joined = mix(joined)
        for a, b in zip(ends[:-1], ends[1:]):
            if b - a >= width:
                own = np.sort(joined[a: b - width + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                parts = np.append(words[a:b] * factors[: b - a], length[b - a])
                yield mix(parts.sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.empty(0, np.uint64)
