"""Lossless compact counters for triples of ids: a counting quotient filter.

Ids have ``bits`` bits, at most 32. The bits of a triple are permuted, so that they
look random but can be turned back. The upper third is the quotient, the rest the
remainder. A filter is sorted by both. It stores remainders in full, quotients only
as steps from one entry to the next, and counts in a byte unless they are larger.
With a million ids, an entry takes 7 bytes, and no two triples share one. Since
quotients are spread evenly, a range of them is a fair share of all entries,
whatever the data.
"""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio
_INVERSE = pow(_ODD, -1, 1 << 64)

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]  # quotients, remainders, counts


def _upper(x: np.ndarray, bits: int) -> np.ndarray:
    return x * np.uint64(_ODD) >> np.uint64(64 - bits)


def permute(first: np.ndarray, second: np.ndarray, third: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotients and remainders of triples."""
    size, mask = np.uint64(bits), np.uint64((1 << 2 * bits) - 1)
    low = second.astype(np.uint64) << size | third
    high = first ^ _upper(low, bits)
    low = (low ^ high) * np.uint64(_ODD) & mask
    low = (low ^ low >> size) * np.uint64(_ODD) & mask
    return (high ^ _upper(low, bits)).astype(np.uint32), low


def restore(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The triples of quotients and remainders."""
    size, mask = np.uint64(bits), np.uint64((1 << 2 * bits) - 1)
    high = high ^ _upper(low, bits)
    low = low * np.uint64(_INVERSE) & mask
    low = (low ^ low >> size) * np.uint64(_INVERSE) & mask ^ high
    return high ^ _upper(low, bits), low >> size, low & np.uint64((1 << bits) - 1)


def combine(high: np.ndarray, low: np.ndarray, bits: int, counts: np.ndarray | None = None) -> Entries:
    """Sort entries and add up the counts (1 each unless given) of equal ones."""
    if not len(high):
        return high, low, np.zeros(0, np.int64)
    left_out = max(0, 3 * bits - 64)
    key = high.astype(np.uint64) << np.uint64(2 * bits - left_out) | low >> np.uint64(left_out)
    order = np.argsort(key)
    key, high, low = key[order], high[order], low[order]
    if left_out and np.any((key[1:] == key[:-1]) & (low[1:] != low[:-1])):
        # Different triples hardly ever differ in the bits alone that the key leaves out.
        again = np.lexsort((low, high))
        order, high, low = order[again], high[again], low[again]
    starts = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])]))
    if counts is None:
        sums = np.diff(np.append(starts, len(high)))
    else:
        sums = np.add.reduceat(counts[order], starts)
    return high[starts], low[starts], sums


def pack(entries: Entries, bits: int) -> bytes:
    """The filter of sorted entries, at least one."""
    high, low, counts = entries
    steps = np.diff(high)
    width = np.min_scalar_type(steps.max(initial=0))
    large = counts[counts > 254].astype("<i8")
    head = np.array([len(high), width.itemsize, len(large), high[0], -(-bits // 4)], "<u4")
    remainders = low.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : head[4]]
    small = np.minimum(counts, 255).astype(np.uint8)
    return b"".join(x.tobytes() for x in (head, large, remainders, steps.astype(width), small))


def unpack(data: bytes) -> Entries:
    n, width, many, first, size = (int(x) for x in np.frombuffer(data, "<u4", 5))
    large = np.frombuffer(data, "<i8", many, 20)
    at = 20 + 8 * many
    low = np.zeros((n, 8), np.uint8)
    low[:, :size] = np.frombuffer(data, np.uint8, n * size, at).reshape(n, size)
    steps = np.frombuffer(data, f"<u{width}", n - 1, at + size * n)
    counts = np.frombuffer(data, np.uint8, n, at + size * n + width * (n - 1)).astype(np.int64)
    counts[counts == 255] = large
    high = np.cumsum(np.concatenate([[first], steps.astype(np.uint32)]), dtype=np.uint32)
    return high, low.view("<u8").ravel(), counts


def merge(filters: list[bytes], bits: int) -> Entries:
    """One set of entries from many filters. Neighbours are merged first, so that entries are added up early."""

    def together(parts: list[Entries]) -> Entries:
        high, low, counts = (np.concatenate(columns) for columns in zip(*parts))
        return combine(high, low, bits, counts)

    merged: list[Entries] = []
    for data in filters:
        merged.append(unpack(data))
        while len(merged) > 1 and len(merged[-1][0]) * 2 > len(merged[-2][0]):
            merged[-2:] = [together(merged[-2:])]
    return together(merged)


def split(entries: Entries, bits: int, ranges: int) -> list[tuple[int, bytes]]:
    """Filters of equal ranges of quotients, without those that would be empty."""
    edges = np.array([-(-(i << bits) // ranges) for i in range(1, ranges)], np.uint32)
    cuts = np.concatenate([[0], np.searchsorted(entries[0], edges), [len(entries[0])]]).astype(int).tolist()
    return [(i, pack(tuple(x[a:b] for x in entries), bits)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
