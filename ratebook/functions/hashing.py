"""Row hashes and group fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return F.xxhash64(
        F.lit(seed), *(part for name in columns for part in (F.isnull(name), name))
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a group into its row count (``size``) and an order-independent 128-bit digest.

    Sums are partially aggregated before the shuffle, so groups of any size can be compared without collecting them.
    """
    digests = (
        F.sum(row_hash(columns, seed).cast("decimal(28, 0)")).alias(f"digest{seed}")
        for seed in (1, 2)
    )
    return F.struct(F.count("*").alias("size"), *digests)
