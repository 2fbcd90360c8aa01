"""Arithmetic on bit-sliced integers (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

Slice i of a column of integers is the bitmap of the rows whose bit i is set, packed 64 rows to a word. The first
axis of an array counts slices from the least significant, and the last counts words. Numbers are in two's
complement, so sums and products are exact as long as the final result fits the number of slices.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WORD = np.dtype("<u8")


def pack(flags: np.ndarray) -> np.ndarray:
    """Bitmaps of the flags along the last axis."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view(WORD)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Slice integers whose last axis counts rows, with as few slices as hold them and their sign."""
    width = int(np.abs(values).max(initial=0)).bit_length() + 1
    return np.stack([pack((values >> bit & 1).astype(bool)) for bit in range(width)])


def resized(slices: np.ndarray, width: int) -> np.ndarray:
    """The same numbers modulo 2 ** width: the sign slice is repeated, or high slices are dropped."""
    return slices[np.minimum(np.arange(width), len(slices) - 1)]


def add_all(terms: Iterable[np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of sliced numbers. Carries are saved while terms come in, and ripple upward only once."""
    total, carries, differing, both = (np.zeros(shape, WORD) for _ in range(4))
    for term in terms:
        np.bitwise_xor(total, carries, out=differing)
        np.bitwise_and(total, carries, out=both)
        np.bitwise_xor(differing, term, out=total)
        differing &= term
        np.bitwise_or(both[:-1], differing[:-1], out=carries[1:])
    rippling = np.zeros(shape[1:], WORD)
    for bits, saved in zip(total, carries):
        half = bits ^ saved
        bits[:], rippling = half ^ rippling, bits & saved | half & rippling
    return total


def multiples(slices: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One sliced column times each of the factors, by shifting and adding; the middle axis counts the factors."""
    width, words = slices.shape
    negated = add_all(
        [~slices, resized(to_slices(np.ones(64 * words, np.int64)), width)],
        slices.shape,
    )
    signed = np.where(factors[:, None] < 0, negated[:, None], slices[:, None])

    def shifted(bit: int) -> np.ndarray:
        term = np.zeros_like(signed)
        having = np.abs(factors) >> bit & 1 == 1
        term[bit:, having] = signed[: width - bit, having]
        return term

    return add_all(
        map(shifted, range(min(width, int(np.abs(factors).max()).bit_length()))),
        signed.shape,
    )


def highest(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The (column, row) positions of the k highest eligible rows in each of several sliced columns.

    From the most significant slice downward, rows are either surely among the highest, still tied with the k-th,
    or out. Those that are tied after the last slice are exactly equal, and the first of them fill what is left.
    """
    sure, tied = np.zeros_like(eligible), eligible
    for bits in [~scores[-1], *scores[-2::-1]]:
        ahead = sure | tied & bits
        too_many = _count(ahead)[:, None] > k
        sure = np.where(too_many, sure, ahead)
        tied = tied & np.where(too_many, bits, ~bits)
    chosen = sure | _first_rows(tied, k - _count(sure))
    column, word = np.nonzero(chosen)
    place, bit = np.nonzero(_unpack(chosen[column, word]))
    return column[place], word[place] * 64 + bit


def values_at(slices: np.ndarray, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Single numbers, clamped to 64 bits."""
    kind = np.int64 if len(slices) <= 64 else object
    limits = np.iinfo(np.int64)
    bits = (slices[:, columns, rows // 64] >> (rows % 64).astype(WORD) & 1).astype(kind)
    bits[-1] *= -1
    values = (bits << np.arange(len(slices)).astype(kind)[:, None]).sum(axis=0)
    return values.clip(limits.min, limits.max).astype(np.int64)


def _first_rows(bitmaps: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Each bitmap cut down to its first ``wanted`` rows."""
    counts = np.bitwise_count(bitmaps).astype(np.int64)
    room = wanted[:, None] - (counts.cumsum(axis=1) - counts)
    reached = (room > 0) & (counts > 0)
    flags = _unpack(bitmaps[reached])
    first = np.zeros_like(bitmaps)
    first[reached] = pack(flags & (flags.cumsum(axis=1) <= room[reached][:, None]))[
        :, 0
    ]
    return first


def _count(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


def _unpack(words: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits(words.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .astype(bool)
    )
