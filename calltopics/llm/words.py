"""Hashes of words and word sequences, computed with numpy over UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import re

import numpy as np

_SPACES = np.array([9, 10, 11, 12, 13, 32])
_NEXT_SPACE = re.compile(rb"[\x20\x09-\x0d]")
# Texts are hashed in pieces of about this many bytes, so that the numpy
# temporaries stay small for texts of any length.
_PIECE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_EXACT[_SPACES] = 0
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_IS_SPACE = _EXACT == 0


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_SHORT_POWERS = _powers(1 << 12)


def _hash_piece(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    space = _IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64)
    first = starts[0]
    spans = np.diff(starts, append=len(data))
    place = np.arange(first, len(data)) - np.repeat(starts, spans)
    longest = int(spans.max())
    powers = _SHORT_POWERS if longest <= len(_SHORT_POWERS) else _powers(longest)
    return mix(np.add.reduceat(table[data[first:]] * powers[place], starts - first))


def word_hashes(text: bytes | None, fold: bool = True) -> np.ndarray:
    """One hash for each word of ``text`` in order; ``fold`` lower-cases A-Z."""
    if not text:
        return np.empty(0, np.uint64)
    table = _FOLDED if fold else _EXACT
    data, parts, start = np.frombuffer(text, np.uint8), [], 0
    while start < len(text):
        cut = _NEXT_SPACE.search(text, start + _PIECE)
        end = cut.start() if cut else len(text)
        parts.append(_hash_piece(data[start:end], table))
        start = end
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def sequence_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of ``k`` words; a shorter text is one run."""
    n = min(k, len(words))
    if n == 0:
        return words
    out = np.zeros(len(words) - n + 1, np.uint64)
    for j in range(n):
        out = out * _WORD_STEP + words[j : len(words) - n + 1 + j]
    return mix(out + np.uint64(n))


def shingle_set(text: bytes | None, k: int) -> np.ndarray:
    """The distinct ``k``-word shingles of ``text``, as sorted hashes."""
    return np.unique(sequence_hashes(word_hashes(text), k))
