"""Find identical and similar sets without an all-pairs comparison.

The similarity join is exact. It uses prefix and positional filtering (Xiao, Wang, Lin and Yu, WWW 2008):
with each set's elements ordered by ascending frequency, two similar sets must share a prefix element.
Frequent elements sort last and so generate no candidate pairs, but still count during verification. Sets
are stored as one row per element, so they can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.hashing import fingerprint, row_hash
from ratebook.operators.joins import Lookup, join_lookup, join_partners
from ratebook.scratch import materialize

# Elements are ordered by coarse frequency class to bound the size of each set's window partition.
_CLASSES_PER_DOUBLING = 8
_TIE_BREAKERS = 32


def group_identical_sets(
    members: DataFrame, name_col: str, element_cols: Sequence[str]
) -> DataFrame:
    """Group identical sets. ``members`` must have exactly one row per set name and element.

    Returns each set's name and ``size``, plus its group's minimum name (``first``) and number of sets (``copies``).
    """
    fingerprints = materialize(
        members.groupBy(name_col).agg(fingerprint(element_cols).alias("content"))
    )
    groups = fingerprints.groupBy("content").agg(
        F.min(name_col).alias("first"), F.count("*").alias("copies")
    )
    return join_lookup(fingerprints, groups, ["content"]).select(
        name_col, "content.size", "first", "copies"
    )


def find_similar_sets(
    df: DataFrame, name_col: str, element_cols: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least ``threshold``. Elements must not be null.

    Returns ``a``, ``b`` (with a < b), ``size_a``, ``size_b``, ``shared`` and ``jaccard``. Identical sets are
    deduplicated for the search and expanded again in the result.
    """
    members = materialize(
        df.select(F.col(name_col).alias("name"), *element_cols).distinct()
    )
    sets = Lookup(
        group_identical_sets(members, "name", element_cols).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    is_representative = F.col("name") == F.col("first")
    deduplicated = (
        join_lookup(members, sets, ["name"])
        .filter(is_representative)
        .select("id", "size", *element_cols)
    )

    frequencies = deduplicated.groupBy(*element_cols).count().filter(F.col("count") > 1)
    frequency_class = F.floor(
        F.log2("count") * _CLASSES_PER_DOUBLING
    ) * _TIE_BREAKERS + F.pmod(row_hash(element_cols), _TIE_BREAKERS)
    shared_members = Lookup(
        join_lookup(
            deduplicated,
            frequencies.select(*element_cols, frequency_class.alias("class")),
            element_cols,
        )
    )

    overlaps = _count_overlaps(
        _generate_candidate_pairs(shared_members.rows, element_cols, threshold),
        shared_members,
        element_cols,
    )
    similar_pairs = overlaps.filter(
        _meets_threshold(F.col("shared"), F.col("size_a") + F.col("size_b"), threshold)
    )
    duplicate_groups = sets.rows.filter(is_representative & (F.col("copies") > 1))
    pairs = similar_pairs.union(
        duplicate_groups.select("id", "id", "size", "size", "size")
    )
    return _expand_to_name_pairs(pairs, sets.rows)


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether ``overlap`` shared elements meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _generate_candidate_pairs(
    shared_members: DataFrame, element_cols: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Generate the pairs that pass the prefix and positional filters; ``a`` is the smaller set."""
    suffix_window = Window.partitionBy("id").orderBy(F.desc("class"))
    classes = (
        shared_members.groupBy("id", "size", "class")
        .count()
        .withColumn("left", F.sum("count").over(suffix_window))
    )
    prefix_classes = classes.filter(
        F.col("left") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    prefixes = materialize(
        shared_members.join(prefix_classes, ["id", "size", "class"]).select(
            "id", "size", "left", *element_cols
        )
    )

    larger = prefixes.toDF("b", "size_b", "left_b", *element_cols)
    in_index_prefix = _meets_threshold(F.col("left"), F.col("size") * 2, threshold)
    smaller = prefixes.filter(in_index_prefix).toDF(
        "a", "size_a", "left_a", *element_cols
    )
    is_ordered = (F.col("size_a") < F.col("size_b")) | (
        (F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b"))
    )
    can_meet_threshold = _meets_threshold(
        F.least("left_a", "left_b"), F.col("size_a") + F.col("size_b"), threshold
    )
    candidates = join_partners(larger, smaller, element_cols).filter(
        is_ordered & can_meet_threshold
    )
    return candidates.select("a", "b", "size_a", "size_b").distinct()


def _count_overlaps(
    candidates: DataFrame, shared_members: Lookup, element_cols: Sequence[str]
) -> DataFrame:
    """Compute each candidate pair's intersection size by looking up the smaller set's elements in the larger set."""
    smaller_members = join_partners(
        candidates.withColumn("id", F.col("a")), shared_members, ["id"]
    )
    intersection = join_lookup(
        smaller_members.withColumn("id", F.col("b")),
        shared_members,
        ["id", *element_cols],
        "left_semi",
    )
    return intersection.groupBy("a", "b", "size_a", "size_b").agg(
        F.count("*").alias("shared")
    )


def _expand_to_name_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representative ids into all corresponding pairs of set names."""
    representative_ids = sets.filter(F.col("name") == F.col("first")).select(
        "first", "id"
    )
    names = Lookup(
        sets.select("first", F.struct("name", "size").alias("set"))
        .join(representative_ids, "first")
        .drop("first")
    )
    with_name_a = join_partners(
        pairs.withColumn("id", F.col("a")), names, ["id"]
    ).withColumnRenamed("set", "one")
    name_pairs = join_partners(with_name_a.withColumn("id", F.col("b")), names, ["id"])
    a = F.least("one", "set")
    b = F.greatest("one", "set")
    return name_pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("one") < F.col("set"))
    ).select(
        a["name"].alias("a"),
        b["name"].alias("b"),
        a["size"].alias("size_a"),
        b["size"].alias("size_b"),
        "shared",
        (F.col("shared") / (a["size"] + b["size"] - F.col("shared"))).alias("jaccard"),
    )
