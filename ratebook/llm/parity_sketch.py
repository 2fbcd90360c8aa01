"""Parity sketches of sets (Mitzenmacher, Pagh and Pham, WWW 2014) and the similarity bounds derived from them.

Each element is XORed into one sketch cell, selected by its hash. Shared elements cancel, so the Hamming distance
between two sketches (the number of differing cells) is at most the size d of the sets' symmetric difference.
By the pigeonhole principle, the sketches match in at least one of their first d + 1 cells under any common ordering.

One-bit cells are the cheapest to compare. For join keys, each cell is a 64-bit word that takes the element's full
hash, because single bits would match by chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from ratebook.llm.shingles import HASH_DTYPE, mix64

# The document and size band a sketch word belongs to, and how many of that sketch's words the join can skip.
OWNER_DTYPE = np.dtype([("doc_id", "<i8"), ("band", "<i4"), ("spare", "<i4")])

# Size band b holds sets with up to _FIRST_BAND * 2 ** b elements.
_FIRST_BAND = 128


def build_bit_sketches(sets: Sequence[np.ndarray], num_words: int) -> np.ndarray:
    """Return one row of ``num_words`` words per set of hashes, with 64 one-bit cells per word."""
    return _xor_into_words(sets, num_words, lambda elements: 1 << (elements & 63))


def build_word_sketches(sets: Sequence[np.ndarray], num_words: int) -> np.ndarray:
    """Return one row of ``num_words`` words per set of hashes, with one 64-bit cell per word."""
    return _xor_into_words(sets, num_words, lambda elements: elements)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)


@dataclass(frozen=True)
class JaccardBound:
    """Integer bounds on set size and symmetric difference implied by a minimum Jaccard similarity."""

    threshold: Fraction

    def allows(self, difference_size: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def largest_partner(self, size: np.ndarray | int) -> np.ndarray | int:
        return size * self.threshold.denominator // self.threshold.numerator

    def largest_difference(self, size: np.ndarray | int) -> np.ndarray | int:
        return self.largest_partner(size) - size


def generate_join_keys(
    doc_ids: np.ndarray, sets: Sequence[np.ndarray], bound: JaccardBound
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the join keys and their ``OWNER_DTYPE`` records for each size band.

    A key is the hash of a sketch word, its band and its position. Two sets are joined in the band of the larger one,
    so each set is sketched for every band up to that of its largest possible match. Zero words match almost anything,
    so they are ordered last and omitted unless needed.
    """
    sizes = np.array([len(members) for members in sets], np.int64)
    band, lower_bound = 0, 0
    while (reaches_band := bound.largest_partner(sizes) > lower_bound).any():
        upper_bound = _FIRST_BAND << band
        if len(rows := np.flatnonzero(reaches_band & (sizes <= upper_bound))):
            num_words = max(16, math.ceil(1.5 * bound.largest_difference(upper_bound)))
            sketches = build_word_sketches([sets[row] for row in rows], num_words)
            is_nonzero = sketches != 0
            spare_counts = (
                is_nonzero.sum(axis=1) - bound.largest_difference(sizes[rows]) - 1
            )
            owner_indices, positions = np.nonzero(
                is_nonzero | ((~is_nonzero).cumsum(axis=1) <= -spare_counts[:, None])
            )
            owners = np.rec.fromarrays(
                [doc_ids[rows], np.full(len(rows), band), np.maximum(spare_counts, 0)],
                dtype=OWNER_DTYPE,
            )
            position_hashes = mix64((positions * 64 + band + 1).astype(HASH_DTYPE))
            yield mix64(
                sketches[owner_indices, positions] ^ position_hashes
            ), np.asarray(owners).take(owner_indices)
        band, lower_bound = band + 1, upper_bound


def _xor_into_words(
    sets: Sequence[np.ndarray],
    num_words: int,
    to_bits: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    elements = np.concatenate(sets)
    row_offsets = np.repeat(
        np.arange(len(sets)) * num_words, [len(members) for members in sets]
    )
    flat_sketches = np.zeros(len(sets) * num_words, HASH_DTYPE)
    np.bitwise_xor.at(
        flat_sketches,
        row_offsets + ((elements >> 6) % num_words).astype(np.int64),
        to_bits(elements),
    )
    return flat_sketches.reshape(len(sets), num_words)
