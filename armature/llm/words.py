"""Words of a text as arrays of 64-bit hashes, computed with numpy.

A word is a run of letters and digits; case does not count. Hashing whole
texts as arrays keeps the per-word cost at a few nanoseconds, and a text is
read in slices, so memory stays bounded for texts of any length.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np

SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.cache
def code_point_table(kind: Callable[[str], bool]) -> np.ndarray:
    """For each code point, what a test such as ``str.isalpha`` says of it.

    No letter or digit is assigned above U+32FFF, so those stay false.
    """
    table = np.zeros(0x110000, bool)
    table[:0x33000] = [kind(chr(c)) for c in range(0x33000)]
    return table


@functools.cache
def _powers(base: int) -> np.ndarray:
    out = np.full(SLICE + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def code_points(text: str):
    """Slices of the lower-case text as code points, cut between words.

    A single word longer than a slice (a million characters) is cut too.
    """
    text = text.lower()
    start = 0
    while start < len(text):
        end = min(start + SLICE, len(text))
        if end < len(text):
            gap = max(text.rfind(" ", start, end), text.rfind("\n", start, end))
            end = gap + 1 if gap > start else end
        yield np.frombuffer(text[start:end].encode("utf-32-le", "surrogatepass"), np.uint32)
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word, in text order (empty for a missing text)."""
    found = []
    for codes in code_points(text or ""):
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = code_point_table(str.isalnum)[codes]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE)[: len(codes)], out=sums[1:])
        found.append(mixed((sums[ends] - sums[starts]) * _powers(_INVERSE)[starts]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words; of the whole text if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    h = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        h = h * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    return mixed(h)
