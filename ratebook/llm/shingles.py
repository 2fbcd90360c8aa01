"""Convert texts to sets of hashed word n-grams (shingles)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratebook.llm.batches import lengths_to_offsets, find_run_starts, split_words

HASH_DTYPE = np.dtype("<u8")
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer words produces a single shingle of all its words. A text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_counts = np.bincount(words.owners, minlength=len(texts))

    # Zero-pad between texts so that a short text still forms a complete shingle.
    padding = shingle_size - 1
    padded_hashes = np.zeros(len(words.codes) + padding * (len(texts) + 1), HASH_DTYPE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        HASH_DTYPE,
        len(vocabulary_bytes),
    )
    padded_hashes[np.arange(len(words.codes)) + padding * words.owners] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(len(padded_hashes) - padding, HASH_DTYPE)
    for offset in range(shingle_size):
        hashes *= _ODD_MULTIPLIER
        hashes += padded_hashes[offset : offset + len(hashes)]
    hashes = mix64(hashes)

    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - padding, 1), 0)
    sorted_hashes = (
        np.sort(hashes[start : start + size])
        for start, size in zip(
            lengths_to_offsets(word_counts + padding), shingle_counts
        )
    )
    return [values[find_run_starts(values)] for values in sorted_hashes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit words."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
