"""Anchors: places of a text that are chosen by the text around them alone.

The anchor of a string of ``length`` bytes is its gram with the smallest hash, the first
of equals, so equal strings have the same anchor at the same offset.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PART = 1 << 20


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(2 * _PART, _BASE), np.full(2 * _PART, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Well-mixed hash of every ``gram`` consecutive bytes; at most 2 * _PART bytes at once."""
    up, down = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    found = (sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(29)
    return found


def anchors(text: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(places, hashes, first, last) of the anchor grams of a text; none if it is shorter than ``length``.

    The strings that start from ``first`` to ``last`` have this anchor; every string has one.
    """
    data, span = np.frombuffer(text, np.uint8), length - gram + 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)]
    for start in range(0, max(0, len(data) - length + 1), _PART):
        hashes = gram_hashes(data[start : start + _PART + length - 1], gram)
        least, at, reach = hashes, np.arange(len(hashes)), 1
        while reach < span:
            step = min(reach, span - reach)
            at = np.where(least[step:] < least[:-step], at[step:], at[:-step])
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.concatenate([first[1:], [len(at)]]) - 1
        found.append((at[first] + start, hashes[at[first]], first + start, last + start))
    places, hashes, first, last = map(np.concatenate, zip(*found, strict=True))
    return places, hashes, first, last
