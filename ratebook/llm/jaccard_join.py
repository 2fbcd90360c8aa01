"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Shuffle the join keys (sketch words) and drop those that occur in only one set. Most sets have too many unique keys
   to match any other set and are pruned here.
3. Join the remaining sets on their rarest keys, using as few as the pigeonhole principle allows (prefix filtering).
   This prevents passages shared by many documents from generating candidate pairs.
4. Group all keys with the same minimum document id into one neighborhood, so each set is shuffled once per
   neighborhood instead of once per key. In large neighborhoods, sets near the center are verified only against the
   center and form a clique.
5. Split each neighborhood into blocks. Each pair of blocks forms a tile of bounded size, unless both belong to the
   neighborhood's clique.
6. Within each tile, prune pairs by Hamming distance and verify the rest on the full sets. Pairs are never materialized
   as rows: a tile returns per-set link counts and a spanning forest, which is used to find connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.batches import derive_columns, lengths_to_offsets, text_or_empty
from ratebook.llm.cliques import find_cliques
from ratebook.llm.parity_sketch import (
    JaccardBound,
    build_bit_sketches,
    hamming_distances,
    generate_join_keys,
)
from ratebook.llm.shared_keys import find_shared_keys
from ratebook.llm.shingles import HASH_DTYPE, build_shingle_sets
from ratebook.operators.components import connected_components
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.operators.partitioning import repartition_by_keys
from ratebook.scratch import materialize

# Overhead in shingles added to each set when sizing blocks, so the budget also limits the number of pairs per tile.
_SET_OVERHEAD = 1000
_FILTER_BITS_PER_SHINGLE = 4


def jaccard_components(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    shingles_per_task: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``doc_id`` and ``text``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. The result is
    exact apart from collisions of the 64-bit shingle hashes. ``component_id`` is the minimum id in the connected
    component. ``shingles_per_task`` limits per-task memory and never affects the result. Exact duplicates add no cost,
    and near-duplicates within half of the allowed difference cost one comparison each. Less similar near-duplicates
    are compared with every other version of the text, with the work distributed across all tasks.

    Text that is null or has no words has no shingles and no links. A row with a null id has no links and a null
    component. Rows that share an id must be duplicates; each produces an output row and counts as a link for the
    others. Empty input returns no rows, and extra columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    bound = JaccardBound(Fraction(threshold).limit_denominator(10_000))
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )

    members = _group_identical_sets(texts, shingle_words)
    unique_sets = (
        members.where(F.col("doc_id") == F.col("leader"))
        .select("doc_id", "n_shingles", "copies")
        .distinct()
    )
    duplicate_ids = members.where(F.col("doc_id") != F.col("leader")).select("doc_id")
    deduped_texts = join_lookup(
        texts.where(F.isnotnull("doc_id")), duplicate_ids, ["doc_id"], "left_anti"
    )

    def generate_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return generate_join_keys(
            batch["doc_id"].to_numpy(),
            build_shingle_sets(batch["text"], shingle_words),
            bound,
        )

    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    neighborhoods = _merge_neighborhoods(
        _build_neighborhoods(
            find_shared_keys(
                deduped_texts, generate_keys, total_shingles, shingles_per_task
            )
        )
    )
    candidates = materialize(neighborhoods.join(unique_sets, "doc_id"))
    cliques = find_cliques(texts, candidates, shingle_words, bound)
    texts_with_blocks = join_lookup(
        texts, _assign_blocks(candidates, cliques, shingles_per_task), ["doc_id"]
    )
    return _assign_component_ids(
        members,
        materialize(_link_tiles(texts_with_blocks, shingle_words, bound)).unionByName(
            cliques.rows
        ),
    )


def _group_identical_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row with ``n_shingles`` and its set's representative id (``leader``) and row count (``copies``)."""

    def compute_digests(values: pa.Array) -> dict:
        sets = build_shingle_sets(values, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ]
        return {"n_shingles": [len(hashes) for hashes in sets], "digest": digests}

    hashed = materialize(
        derive_columns(
            texts,
            "text",
            ["doc_id"],
            "n_shingles BIGINT, digest BINARY",
            compute_digests,
        )
    )
    linkable = hashed.withColumn(
        "digest", F.when(F.isnotnull("doc_id"), F.col("digest"))
    )
    groups = (
        linkable.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies"))
    )
    members = join_lookup(
        linkable, groups.where(F.col("copies") > 1), ["digest"], "left"
    ).drop("digest")
    return materialize(
        members.fillna({"copies": 1}).withColumn(
            "leader", F.coalesce("leader", "doc_id")
        )
    )


def _build_neighborhoods(shared_keys: DataFrame) -> DataFrame:
    """Return (``anchor``, ``doc_id``) pairs such that any two similar sets share an anchor."""
    keys_by_sketch = shared_keys.groupBy("doc_id", "band", "spare").agg(
        F.collect_set("key").alias("keys")
    )
    candidates = materialize(keys_by_sketch.where(F.size("keys") > F.col("spare")))
    postings = candidates.select(
        "doc_id", "band", "spare", F.explode("keys").alias("key")
    )
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("anchor")
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("holders"), "key"
    )
    return materialize(
        postings.join(
            materialize(key_stats.where(F.col("holders") > 1)).hint("merge"), "key"
        )
        .withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") > F.col("spare"))
        .select("anchor", "doc_id")
        .distinct()
    )


def _merge_neighborhoods(neighborhoods: DataFrame) -> DataFrame:
    """Reassign each neighborhood to the minimum anchor of any of its sets. No candidate pair is lost.

    Without this step, a near-duplicate would be shuffled again for every small edit it shares with a few others. Only
    one pass is made, so chains of loosely related documents do not collapse into one huge neighborhood.
    """
    min_anchor = F.min("anchor").over(Window.partitionBy("doc_id"))
    targets = (
        neighborhoods.withColumn("first", min_anchor)
        .groupBy("anchor")
        .agg(F.min("first").alias("target"))
    )
    merged = join_lookup(neighborhoods, targets, ["anchor"])
    return materialize(
        merged.select(F.col("target").alias("anchor"), "doc_id").distinct()
    )


def _assign_blocks(
    neighborhoods: DataFrame, cliques: Lookup, shingles_per_task: int
) -> DataFrame:
    """Return ``copies``, ``clique`` and block assignments (``seats``) for each set with pairs left to verify.

    Each assignment gives the set's ``block`` in one neighborhood, which is compared with blocks 0 to ``meets`` - 1.
    Blocks of the neighborhood's largest clique are numbered last and compared only with blocks outside that clique.
    A set that is in no clique is treated as a singleton clique.
    """

    def count_blocks(condition: Column) -> Column:
        total_size = F.zeroifnull(
            F.sum(F.when(condition, F.col("n_shingles") + _SET_OVERHEAD))
        )
        return F.least(F.ceil(total_size / shingles_per_task), F.count_if(condition))

    with_roots = join_lookup(
        neighborhoods, cliques.narrowed("doc_id", "root"), ["doc_id"], "left"
    )
    clique_sizes = (
        with_roots.where(F.isnotnull("root")).groupBy("anchor", "root").count()
    )
    largest_cliques = clique_sizes.groupBy("anchor").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest")
    )
    members = join_lookup(with_roots, largest_cliques, ["anchor"], "left")

    in_largest = F.isnotnull("root") & F.col("root").eqNullSafe(F.col("largest"))
    count_aggs = (
        F.count("*").alias("sets"),
        count_blocks(~in_largest).alias("outer"),
        count_blocks(in_largest).alias("inner"),
    )
    doc_hash = F.xxhash64("doc_id")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block_counts = (
        members.groupBy("anchor")
        .agg(*count_aggs)
        .where((F.col("sets") > 1) & (n_outer > 0))
    )
    block = F.when(in_largest, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    assignment = F.struct(
        "anchor",
        block.alias("block"),
        F.when(in_largest, n_outer).otherwise(n_outer + n_inner).alias("meets"),
    )
    doc_aggs = F.max("copies").alias("copies"), F.coalesce(
        F.max("root"), "doc_id"
    ).alias("clique")
    return (
        join_lookup(members, block_counts, ["anchor"])
        .groupBy("doc_id")
        .agg(*doc_aggs, F.collect_set(assignment).alias("seats"))
    )


def _link_tiles(
    seated: DataFrame, shingle_words: int, bound: JaccardBound
) -> DataFrame:
    """Return ``doc_id``, spanning tree ``root`` and linked document count (``links``) per tile and linked set."""

    def hash_shingles(values: pa.Array) -> dict:
        return {
            "shingles": [
                hashes.tobytes() for hashes in build_shingle_sets(values, shingle_words)
            ]
        }

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, low_block, high_block = key
        return _verify_tile_pairs(tile, bound, low_block == high_block)

    tiles = (
        derive_columns(
            seated,
            "text",
            ["doc_id", "copies", "clique", "seats"],
            "shingles BINARY",
            hash_shingles,
        )
        .select("*", F.inline("seats"))
        .withColumn(
            "earlier",
            F.filter(F.col("seats.anchor"), lambda anchor: anchor < F.col("anchor")),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("seats", "meets", "other")
    )
    grouped = repartition_by_keys(tiles, "anchor", "low", "high").groupBy(
        "anchor", "low", "high"
    )
    return grouped.applyInArrow(verify_tile, "doc_id BIGINT, root BIGINT, links BIGINT")


def _verify_tile_pairs(
    tile: pa.Table, bound: JaccardBound, within_block: bool
) -> pa.Table:
    """Verify a tile's candidate pairs. Skip pairs that share a clique or a smaller anchor to avoid double counting."""
    ids, unique_indices = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    tile = tile.take(unique_indices)
    blocks, copies, cliques = (
        tile[name].to_numpy() for name in ("block", "copies", "clique")
    )
    sets = [np.frombuffer(blob, HASH_DTYPE) for blob in tile["shingles"].to_pylist()]
    shingle_counter = _IntersectionCounter(sets)
    earlier_anchor_counter = _IntersectionCounter(tile["earlier"].to_numpy())
    sizes = shingle_counter.sizes
    sketches = build_bit_sketches(
        sets, math.ceil(sizes.mean() * _FILTER_BITS_PER_SHINGLE / 64)
    )

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for row in range(len(ids) - 1):
        candidates = row + 1 + np.flatnonzero(cliques[row + 1 :] != cliques[row])
        candidates = (
            candidates
            if within_block
            else candidates[blocks[candidates] != blocks[row]]
        )
        candidates = candidates[
            bound.allows(
                hamming_distances(sketches[row], sketches[candidates]),
                sizes[row] + sizes[candidates],
            )
        ]
        candidates = candidates[earlier_anchor_counter.shared(row, candidates) == 0]
        size_sums = sizes[row] + sizes[candidates]
        if len(
            candidates := candidates[
                bound.allows(
                    size_sums - 2 * shingle_counter.shared(row, candidates), size_sums
                )
            ]
        ):
            link_counts[row] += copies[candidates].sum()
            link_counts[candidates] += copies[row]
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[roots[candidates]] = True
            roots[merge_mask[roots]] = roots[row]
    return pa.table({"doc_id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


class _IntersectionCounter:
    """Compute exact intersection sizes by building a membership mask for one set and probing it with the others."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        codes, uniques = pd.factorize(np.concatenate(sets))
        self.sets = [
            codes[start:end] for start, end in pairwise(lengths_to_offsets(self.sizes))
        ]
        self.marked = np.zeros(len(uniques), bool)

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        if not (len(other_rows) and self.sizes[row]):
            return np.zeros(len(other_rows), np.int64)
        self.marked[self.sets[row]] = True
        cumulative_hits = lengths_to_offsets(
            self.marked[np.concatenate([self.sets[i] for i in other_rows.tolist()])]
        )
        self.marked[self.sets[row]] = False
        return np.diff(cumulative_hits[lengths_to_offsets(self.sizes[other_rows])])


def _assign_component_ids(members: DataFrame, edges: DataFrame) -> DataFrame:
    labels = materialize(
        connected_components(
            edges.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
        )
    )
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    degrees = edges.groupBy(F.col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    leader_stats = (
        join_lookup(labels, min_ids, ["component"])
        .join(degrees, "node")
        .withColumnRenamed("node", "leader")
    )
    return join_lookup(
        members, leader_stats.drop("component"), ["leader"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "leader").alias("component_id"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
