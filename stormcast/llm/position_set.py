"""Compressed sets of text positions that find their k-th member quickly."""

from __future__ import annotations

import numpy as np

BITMAP_BYTES = 8192
"""A bitmap over the 65,536 positions of one container."""


class Positions:
    """Members listed one by one: smallest where they are sparse."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class Runs:
    """Stretches of consecutive members, each by its start."""

    def __init__(self, low: np.ndarray, firsts: np.ndarray):
        self.before, self.starts = firsts, low[firsts].astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


class Bitmap:
    """One bit per position, and the members before each word of 64 bits: smallest where they are dense."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(8 * BITMAP_BYTES, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        bits = int(self.words[word])
        for _ in range(k - int(self.before[word])):
            bits &= bits - 1
        return 64 * word + (bits & -bits).bit_length() - 1


def container(low: np.ndarray) -> Positions | Runs | Bitmap:
    """The smallest container for ascending positions below 65,536."""
    firsts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(firsts) < min(2 * len(low), BITMAP_BYTES):
        return Runs(low, firsts)
    return Positions(low) if 2 * len(low) <= BITMAP_BYTES else Bitmap(low)


class PositionSet:
    """A set of positions, built from an ascending array without repeats.

    Positions with the same upper bits share a container. ``before`` holds how many
    members lie before each container, so that a search there and one inside the
    container find any member by its rank.
    """

    def __init__(self, positions: np.ndarray):
        upper = positions >> 16
        starts = np.flatnonzero(np.diff(upper, prepend=-1))
        self.size, self.before, self.upper = len(positions), starts, upper[starts]
        self.containers = [container(part & 0xFFFF) for part in np.split(positions, starts[1:])] if len(positions) else []

    def __len__(self) -> int:
        return self.size

    def select(self, k: int) -> int:
        """The member with ``k`` members before it."""
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return (int(self.upper[at]) << 16) + self.containers[at].select(k - int(self.before[at]))
