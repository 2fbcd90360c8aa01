"""Link near-duplicate documents without pairwise comparisons.

The center of a large neighborhood is the set of shingles present in a majority of its sets. If two sets are missing m1
and m2 of the center's c shingles and have e1 and e2 extra shingles, their intersection is at least c - m1 - m2 and
their union at most c + e1 + e2. At threshold t, all sets with 2 (m + t e) <= (1 - t) c are therefore pairwise similar.
They form a clique, so their link counts follow from its size. A poor center only shrinks the clique and leaves more
pairs to verify.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import derive_columns
from ratebook.llm.parity_sketch import JaccardBound
from ratebook.llm.shingles import build_shingle_sets
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.scratch import materialize

# Below this size, verifying a neighborhood's pairs is cheaper than scanning the texts again.
_LARGE_NEIGHBORHOOD_SIZE = 64
# Approximate number of sets sampled by hash from each neighborhood to compute its center.
_CENTER_SAMPLE_SIZE = 32


def find_cliques(
    texts: DataFrame, neighborhoods: DataFrame, shingle_words: int, bound: JaccardBound
) -> Lookup:
    """Return each clique member's ``doc_id``, ``root`` (the clique's minimum id) and in-clique ``links`` count.

    ``neighborhoods`` has columns ``anchor``, ``doc_id`` and ``copies`` (the number of documents with that shingle
    set). Each set belongs to at most one clique.
    """
    large_neighborhoods = (
        neighborhoods.groupBy("anchor")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") >= _LARGE_NEIGHBORHOOD_SIZE)
    )
    first_neighborhood = F.min(F.struct("anchor", "sets", "copies")).alias("first")
    assignments = (
        join_lookup(neighborhoods, large_neighborhoods, ["anchor"])
        .groupBy("doc_id")
        .agg(first_neighborhood)
    )
    candidates = Lookup(assignments.select("doc_id", "first.*"))
    if not candidates.count:
        return candidates.narrowed(
            "doc_id", F.col("anchor").alias("root"), F.col("copies").alias("links")
        )

    def hash_shingles(values: pa.Array) -> dict:
        return {
            "shingles": [
                hashes.view(np.int64)
                for hashes in build_shingle_sets(values, shingle_words)
            ]
        }

    joined = join_lookup(texts, candidates, ["doc_id"])
    sets = materialize(
        derive_columns(
            joined,
            "text",
            candidates.rows.columns,
            "shingles ARRAY<BIGINT>",
            hash_shingles,
        )
    )
    members = materialize(
        _filter_near_center(sets, bound).select("anchor", "doc_id", "copies").distinct()
    )
    cliques = members.groupBy("anchor").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("size")
    )
    link_counts = join_lookup(members, cliques, ["anchor"]).withColumn(
        "links", F.col("size") - F.col("copies")
    )
    return Lookup(
        link_counts.filter(F.col("links") > 0).select("doc_id", "root", "links")
    )


def _filter_near_center(sets: DataFrame, bound: JaccardBound) -> DataFrame:
    numerator, denominator = bound.threshold.as_integer_ratio()
    set_size, center_size = (
        F.size(name).cast("long") for name in ("shingles", "center")
    )
    overlap = F.size(F.array_intersect("shingles", "center")).cast("long")
    # Integer form of the inequality in the module docstring, with m = center_size - overlap and e = set_size - overlap.
    is_near = (denominator + numerator) * (
        2 * overlap - center_size
    ) >= 2 * numerator * set_size
    return join_lookup(sets, _compute_centers(sets), ["anchor"]).filter(is_near)


def _compute_centers(sets: DataFrame) -> DataFrame:
    """Compute the ``center`` for each ``anchor``. Its size is less than twice the mean size of the sampled sets."""
    sample = sets.filter(F.pmod(F.xxhash64("doc_id"), "sets") < _CENTER_SAMPLE_SIZE)
    sample_sizes = sample.groupBy("anchor").agg(F.count("*").alias("voters"))
    frequencies = (
        sample.select("anchor", F.explode("shingles").alias("shingle"))
        .groupBy("anchor", "shingle")
        .count()
    )
    majority_shingles = frequencies.join(sample_sizes, "anchor").filter(
        2 * F.col("count") > F.col("voters")
    )
    return majority_shingles.groupBy("anchor").agg(
        F.collect_list("shingle").alias("center")
    )
