"""Words of a text as numpy arrays: where they lie and 64-bit hashes of them.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes depend on a word's bytes alone, so they agree
between tasks, machines and runs.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xFF51AFD7ED558CCD)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(29))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte offsets of the words of ``data``."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word given by its bounds."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    inside = ~_IS_SPACE[raw] if len(raw := np.frombuffer(data, np.uint8)) else raw
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, np.uint64))
    return _mix(np.add.reduceat(_BYTE_VALUES[raw[inside]] * powers[place], firsts))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive values, by run start.

    Runs are put together from runs of 1, 2, 4, ... values, so a window costs
    a few array operations whatever its size.
    """
    count = len(values) - size + 1
    if count <= 0:
        return values[:0]
    out, done, part, width = None, 0, values, 1
    while True:
        if size & width:
            piece = part[done : done + count]
            out = piece if out is None else _mix(out * _STEP + piece)
            done += width
        if done == size:
            return _mix(out + np.uint64(size))
        part = _mix(part[:-width] * _STEP + part[width:])
        width *= 2
