"""Compact integer sequences that are searched with numpy where they lie."""

from __future__ import annotations

import numpy as np

from tripmart.llm.common import mapped


class PackedInts:
    """Integers below 2**56, each in as many bits as the largest one needs."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.width = int(values.max()).bit_length() if self.n else 0
        places, packed = np.arange(self.width), []
        for at in range(0, self.n, 1 << 16):  # a multiple of eight values fills whole bytes
            bits = values[at:at + (1 << 16), None] >> places & 1
            packed.append(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"))
        self.packed = np.concatenate([*packed, np.zeros(16, np.uint8)])

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state | {"packed": mapped(state["packed"])}

    def get(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.width
        words = np.ndarray(len(self.packed) - 7, "<u8", self.packed, strides=(1,))
        return ((words[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def find(self, wanted: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each value between its own ``first`` and ``end``, where values rise, or -1."""
        low, high = first.copy(), end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            mid = (low[open_] + high[open_]) >> 1
            less = self.get(mid) < wanted[open_]
            low[open_] = np.where(less, mid + 1, low[open_])
            high[open_] = np.where(less, high[open_], mid)
            open_ = open_[low[open_] < high[open_]]
        found = np.full(len(wanted), -1, np.int64)
        inside = np.flatnonzero(low < end)
        hit = inside[self.get(low[inside]) == wanted[inside]]
        found[hit] = low[hit]
        return found


class EliasFano:
    """A sequence of integers that never falls, in about two bits each beside their lower halves.

    The upper parts are written in unary: a one for each value, after as many
    zeros as its upper part. The place of the i-th one therefore gives the i-th
    upper part.
    """

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.shift = max(0, (top // max(1, n)).bit_length() - 1)
        self.low = PackedInts(values & ((1 << self.shift) - 1))
        ones = (values >> self.shift) + np.arange(n)
        bits = np.zeros((int(ones[-1]) // 64 + 1 if n else 1) * 64, np.uint8)
        bits[ones] = 1
        self.high = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.r_[0, np.bitwise_count(self.high).cumsum(dtype=np.int64)]  # ones before each 64 bits

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state | {k: mapped(state[k]) for k in ("high", "before")}

    def get(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, "right") - 1
        bits, left, place = self.high[word], at - self.before[word], word * 64
        for step in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            above = left >= ones
            left, place = left - ones * above, place + step * above
            bits = np.where(above, bits >> np.uint64(step), bits)
        return (place - at << self.shift) | self.low.get(at)
