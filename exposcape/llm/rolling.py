"""Rabin-Karp fingerprints of words and word sequences, taken from prefix polynomials.

A sequence's fingerprint is the difference of two prefix sums of ``value * BASE**position``,
shifted back to position zero, all modulo 2**64. Every step is one numpy operation over a
whole buffer of text, so no word becomes a Python object. Equal sequences have equal
fingerprints; where a collision would matter, callers compare texts or take two fingerprints.
"""

from __future__ import annotations

import re

import numpy as np

#: An odd number, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: An odd value for each byte.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes hashed at once; bounds memory, as every byte needs some fifty bytes of working space.
BLOCK_BYTES = 1 << 20


class Powers:
    """``BASE**i`` and ``BASE**-i`` modulo 2**64, kept for the longest buffer met so far."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            steps = np.array([[BASE], [INVERSE]], dtype=np.uint64).repeat(size + 1, axis=1)
            steps[:, 0] = 1
            cls.up, cls.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return cls.up, cls.down


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefixes(values: np.ndarray) -> np.ndarray:
    """Sums of ``value * BASE**position`` over all prefixes, the empty one first."""
    return np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values * Powers.of(len(values))[0][: len(values)], dtype=np.uint64)))


def words(data: bytes, blank: re.Pattern[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, fingerprints)`` of the runs of bytes that ``blank``, a pattern of one byte, leaves."""
    is_blank = np.array([bool(blank.match(bytes([b]))) for b in range(256)])
    found, begin = [(np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),)], 0
    while begin < len(data):
        cut = blank.search(data, begin + BLOCK_BYTES)
        end = cut.start() if cut else len(data)
        part = np.frombuffer(data, dtype=np.uint8, count=end - begin, offset=begin)
        edges = np.flatnonzero(np.diff(~is_blank[part], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = prefixes(BYTE_VALUES[part])
        found.append((starts + begin, ends + begin, mixed((sums[ends] - sums[starts]) * Powers.of(len(part))[1][starts])))
        begin = end
    starts, ends, prints = map(np.concatenate, zip(*found, strict=True))
    return starts, ends, prints


def sequences(prints: np.ndarray, count: int) -> np.ndarray:
    """The fingerprint of every ``count`` consecutive words; empty if there are fewer."""
    if len(prints) < count:
        return np.zeros(0, dtype=np.uint64)
    sums = prefixes(prints)
    return mixed((sums[count:] - sums[:-count]) * Powers.of(len(prints))[1][: len(prints) - count + 1] + np.uint64(count))
