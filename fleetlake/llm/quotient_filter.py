"""Exact, compact counters of packed word-id n-grams: counting quotient filters.

Up to three word ids are packed into one 128-bit key. An invertible permutation spreads
the keys evenly, so a sorted filter needs no hash function that could confuse two of
them: the leading bits of a key (its quotient) follow from the place where it is stored,
the rest (its remainder) is stored in full. Filters that cover the same range of keys
merge like sorted lists.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fleetlake.llm.common import mix

ID_BITS = 42
_LOW = np.uint64((1 << 22) - 1)
_ID = np.uint64((1 << ID_BITS) - 1)
_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03), np.uint64(0x8CB92BA72F3D8DD7)


def pack(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three ids of up to 42 bits (0: no word) as the two halves of a permuted 128-bit key."""
    high = first << np.uint64(20) | second >> np.uint64(22)
    low = (second & _LOW) << np.uint64(ID_BITS) | third
    low = low ^ mix(high + _A)
    high = high ^ mix(low + _B)
    return high, low ^ mix(high + _C)


def unpack(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids behind permuted keys."""
    low = low ^ mix(high + _C)
    high = high ^ mix(low + _B)
    low = low ^ mix(high + _A)
    return high >> np.uint64(20), (high & np.uint64((1 << 20) - 1)) << np.uint64(22) | low >> np.uint64(ID_BITS), low & _ID


@dataclass
class CountingFilter:
    """Distinct keys in ascending order with their counts."""

    high: np.ndarray
    low: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> CountingFilter:
        """Add up the counts (default: 1 each) of equal keys."""
        counts = np.ones(len(high), np.int64) if counts is None else counts
        if not len(high):
            return cls(high, low, counts)
        order = np.argsort(high, kind="stable")
        h, l = high[order], low[order]
        if ((h[1:] == h[:-1]) & (l[1:] != l[:-1])).any():  # different keys with equal first halves
            order = np.lexsort((low, high))
            h, l = high[order], low[order]
        first = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (l[1:] != l[:-1]))))
        return cls(h[first], l[first], np.add.reduceat(counts[order], first))

    @classmethod
    def merge(cls, filters: list[CountingFilter]) -> CountingFilter:
        return cls.of(*(np.concatenate([getattr(f, name) for f in filters]) for name in ("high", "low", "counts")))

    def split(self, bits: int, skip: int = 0) -> list[tuple[int, CountingFilter]]:
        """Parts by the ``bits`` key bits after the first ``skip``, which all keys share."""
        digit = (self.high << np.uint64(skip)) >> np.uint64(64 - bits)
        cuts = np.searchsorted(digit, np.arange((1 << bits) + 1, dtype=np.uint64))
        return [(d, CountingFilter(self.high[a:b], self.low[a:b], self.counts[a:b]))
                for d, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]

    def to_bytes(self, skip: int = 0) -> bytes:
        """Pack the filter; the first ``skip`` bits, which all keys share, are left out.

        Every quotient is a run of ones, one per key, closed by a zero. Remainders take
        whole bytes. Counts take one byte each; larger ones follow at the end.
        """
        n = len(self.high)
        bits = max(1, n.bit_length())
        rest = self.high << np.uint64(skip)
        quotient = (rest >> np.uint64(64 - bits)).astype(np.int64)
        runs = np.zeros(n + (1 << bits), bool)
        runs[quotient + np.arange(n)] = True
        width = -(-(64 - skip - bits) // 8)
        remainder = (rest << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width]
        large = self.counts >= 255
        return b"".join([np.array([n], "<u8").tobytes(), np.packbits(runs).tobytes(), remainder.tobytes(), self.low.astype("<u8").tobytes(),
                         np.where(large, 255, self.counts).astype(np.uint8).tobytes(), self.counts[large].astype("<i8").tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes, prefix: int = 0, skip: int = 0) -> CountingFilter:
        """Read a filter whose keys all begin with ``prefix``, a number of ``skip`` bits."""
        n = int(np.frombuffer(data, "<u8", 1)[0])
        bits = max(1, n.bit_length())
        at = 8

        def take(kind, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        runs = np.unpackbits(take(np.uint8, -(-(n + (1 << bits)) // 8)), count=n + (1 << bits))
        quotient = (np.flatnonzero(runs) - np.arange(n)).astype(np.uint64)
        width = -(-(64 - skip - bits) // 8)
        remainder = np.zeros((n, 8), np.uint8)
        remainder[:, :width] = take(np.uint8, n * width).reshape(n, width)
        rest = quotient << np.uint64(64 - bits) | remainder.reshape(-1).view(">u8").astype(np.uint64) >> np.uint64(bits)
        high = rest >> np.uint64(skip) | np.uint64(prefix << (64 - skip) if skip else 0)
        low = take("<u8", n).astype(np.uint64)
        counts = take(np.uint8, n).astype(np.int64)
        large = np.flatnonzero(counts == 255)
        counts[large] = take("<i8", len(large))
        return cls(high, low, counts)
