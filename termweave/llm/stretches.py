"""Cut bytes into stretches that fall alike wherever the same bytes stand.

Every string of ``length`` bytes has an anchor: the short gram inside it with
the smallest hash. Neighbouring strings mostly share their anchor, and a
stretch is a run of string starts with one anchor. Equal strings have equal
anchors at equal distances, wherever they occur, so comparing strings by their
anchors loses no match.
"""

from __future__ import annotations

import numpy as np

GRAM = 48
BLOCK = 1 << 20  # string starts handled at a time

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept per worker."""
    if len(_POWERS[0]) < n:
        size = max(n, 1 << 16)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of the bytes between each start and end; equal bytes have
    equal hashes wherever they stand."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes at every position."""
    return span_hashes(data, slice(0, len(data) - gram + 1), slice(gram, None))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string start, number of starts and anchor hash of each stretch."""
    found = []
    for low in range(0, len(data) - length + 1, BLOCK):
        block = data[low : low + BLOCK + length - 1]
        hashes = gram_hashes(block)
        places = np.arange(len(hashes), dtype=np.uint64)
        # The position in the low bits makes the leftmost of equal hashes win.
        least = _sliding_min((hashes & ~np.uint64((1 << 21) - 1)) | places, length - GRAM + 1)
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        anchors = hashes[(least[first] & np.uint64((1 << 21) - 1)).astype(np.int64)]
        found.append((first + low, np.diff(first, append=len(least)), anchors.view(np.int64)))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
