"""Hashes of a text's words and word sequences, computed on whole arrays of bytes."""

from __future__ import annotations

from functools import cache

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
# Everything between letters and digits counts as white space; bytes of other alphabets stay.
_KEPT = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(128, 256))
CLEAN = bytes(i if i in _KEPT else 32 for i in range(256))
# Bytes hashed at once, which bounds the memory for very long texts.
BLOCK = 1 << 20


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, FACTOR, np.uint64)
    down = np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of a text, ignoring case and ASCII punctuation."""
    data = (text or "").lower().encode().translate(CLEAN)
    found, at = [], 0
    while at < len(data):
        end = len(data) if len(data) - at <= BLOCK else data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        found.append(_block(np.frombuffer(data, np.uint8, end - at, at)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _block(data: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(data != 32, prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    size = 1 << max(12, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, given the words' hashes."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + words[i: i + count]
    return mix(total)
