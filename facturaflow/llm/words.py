"""Hashes of the words, and of runs of words, of many texts at once.

A word is a run of letters and digits; case does not matter. In scripts that are written
without spaces between words, such as Chinese, Japanese and Thai, each character is a word.
Characters outside ASCII count as letters unless they are among ``GAPS``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from facturaflow.llm.frames import raw

_rng = np.random.default_rng(5)
_BYTE = _rng.integers(1, 1 << 63, 256, np.uint64)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Code points, first and last, of spaces and punctuation: general, CJK, vertical, small and full-width.
GAPS = ((0x2000, 0x206F), (0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0xFE10, 0xFE1F),
        (0xFE30, 0xFE6F), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))
#: Code points of scripts without spaces: Thai and Lao, Myanmar, Khmer, kana and bopomofo, Han, half-width kana.
SINGLE = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x312F), (0x3400, 0x4DBF),
          (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of ``data`` (UTF-8) in characters of ``GAPS``, and those where single characters begin or have ended."""
    at = np.flatnonzero(data >= 0xE0)
    padded = np.append(data, np.zeros(4, np.uint8))
    byte = [padded[at + i].astype(np.int64) & 63 for i in range(4)]
    long = data[at] >= 0xF0
    code = np.where(long, (byte[0] & 7) << 18 | byte[1] << 12 | byte[2] << 6 | byte[3],
                    (byte[0] & 15) << 12 | byte[1] << 6 | byte[2])
    among = lambda ranges: np.logical_or.reduce([(code >= a) & (code <= b) for a, b in ranges])
    gaps, single = at[among(GAPS)], among(SINGLE)
    return (gaps[:, None] + np.arange(3)).ravel(), np.append(at[single], at[single] + 3 + long[single])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and where each text's words begin (one entry more than texts)."""
    data, offsets = raw(pc.utf8_lower(texts))
    letters, cuts = _IN_WORD[data], None
    if len(data) and data.max() >= 0xE0:
        gaps, cuts = wide_characters(data)
        letters[gaps] = False
    inside = np.flatnonzero(letters)
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # a word begins after a gap, and at the start of a text
    begins = np.ones(len(inside), bool)
    begins[1:] = inside[1:] != inside[:-1] + 1
    if cuts is not None:
        cut = np.zeros(len(data) + 1, bool)
        cut[cuts] = True
        begins |= cut[inside]
    firsts = np.searchsorted(inside, offsets[:-1])
    begins[firsts[(firsts < len(inside))]] = True
    starts = np.flatnonzero(begins)
    place = np.arange(len(inside)) - np.repeat(starts, np.diff(starts, append=len(inside)))
    # odd factors that depend on the place in the word
    factor = mix(place.astype(np.uint64) + _STEP) | np.uint64(1) if place.max() > 255 else \
        _FACTORS[place]
    hashes = mix(np.add.reduceat(_BYTE[data[inside]] * factor, starts))
    return hashes, np.searchsorted(inside[starts], offsets)


_FACTORS = mix(np.arange(256, dtype=np.uint64) + _STEP) | np.uint64(1)


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and where each text's runs begin.

    A text of fewer words is one run of all its words; one without words has none.
    """
    words, begins = word_hashes(texts)
    counts = np.diff(begins)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(begins[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    last = np.repeat(begins[1:], runs)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        word = np.where(at < last, words[np.minimum(at, len(words) - 1)], 0) if len(words) else 0
        out = mix(out * _STEP + word)
    return out, offsets
