from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebook.llm import jaccard_join
from ratebook.llm.cliques import find_cliques
from ratebook.llm.jaccard_join import jaccard_components
from ratebook.llm.parity_sketch import (
    JaccardBound,
    build_bit_sketches,
    hamming_distances,
    generate_join_keys,
    build_word_sketches,
)
from ratebook.llm.shingles import HASH_DTYPE
from tests.llm.support import mutate_text, generate_text, get_shingles
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    create_df,
    settings,
    tuples,
)

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
# Small integers are worst-case hashes: they collide in a few sketch buckets and cancel out.
HASH_SETS = st.sets(st.integers(0, 200) | st.integers(0, 2**64 - 1), max_size=160)


def brute_force_jaccard_join(
    rows: list[tuple], threshold: Fraction, shingle_size: int
) -> list[tuple]:
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    labels, degrees = [doc_id for doc_id, _ in rows], [0] * len(rows)
    for a, b in combinations(
        [i for i, label in enumerate(labels) if label is not None and shingle_sets[i]],
        2,
    ):
        if len(shingle_sets[a] & shingle_sets[b]) * (1 + threshold) >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        ):
            degrees[a], degrees[b], merged_labels = (
                degrees[a] + 1,
                degrees[b] + 1,
                (labels[a], labels[b]),
            )
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (row[0], len(shingles), label, degree)
        for row, shingles, label, degree in zip(rows, shingle_sets, labels, degrees)
    ]


def build_corpus() -> list[tuple]:
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a b c d",
        "A  b\tc d",
        "a b c d e",
        "a b c d e f",
    ]
    texts += [generate_text(1)] * 30 + [
        mutate_text(generate_text(1), seed, seed % 7) for seed in range(80)
    ]
    texts += [
        f"{generate_text(2, 80)} {generate_text(100 + seed, 5 + 2 * seed)}"
        for seed in range(40)
    ]
    # Two partially connected clusters of near-duplicates, including some exact duplicates.
    base_texts = generate_text(6, 150), mutate_text(generate_text(6, 150), 999, 3)
    texts += [
        mutate_text(text, seed % 90, 1 + seed % 2)
        for text in base_texts
        for seed in range(100)
    ]
    texts += [generate_text(3, 20_000), mutate_text(generate_text(3, 20_000), 1, 400)]
    # A chain where only adjacent texts match, and pairs exactly at and just below the threshold across size bands.
    words = generate_text(4, 2000).split()
    texts += [" ".join(words[start : start + 104]) for start in range(0, 400, 10)]
    texts += [
        " ".join(generate_text(5 + n, 2000).split()[: size + 4])
        for n in (1, 32, 40, 70)
        for size in (4 * n, 3 * n)
    ]
    texts += [
        " ".join(generate_text(205 + n, 2000).split()[: size + 4])
        for n in (2, 32, 40, 70)
        for size in (4 * n, 3 * n - 1)
    ]
    random.Random(7).shuffle(texts)
    rows = [(3 * i - 100, text) for i, text in enumerate(texts)]
    return [*rows, *rows[:20], (None, generate_text(1))]


@given(HASH_SETS, HASH_SETS, HASH_SETS)
def test_sketches_bound_symmetric_difference_and_similar_sets_share_join_key(
    common, left, right
):
    a = common | set(sorted(left)[: len(common) // 5])
    b = common | set(sorted(right)[: len(common) // 5])
    hash_arrays = [np.array(sorted(hashes), HASH_DTYPE) for hashes in (a, b)]
    bit_sketches = build_bit_sketches(hash_arrays, 2)
    word_sketches = build_word_sketches(hash_arrays, 8)
    assert (
        hamming_distances(bit_sketches[0], bit_sketches)[1]
        <= len(a ^ b)
        >= (word_sketches[0] != word_sketches[1]).sum()
    )
    if a and 4 * len(a & b) >= 3 * len(a | b):
        join_keys, key_docs = map(
            np.concatenate,
            zip(
                *generate_join_keys(
                    np.arange(2), hash_arrays, JaccardBound(Fraction(3, 4))
                )
            ),
        )
        assert set(join_keys[key_docs["doc_id"] == 0]) & set(
            join_keys[key_docs["doc_id"] == 1]
        )


@pytest.mark.parametrize(
    ("threshold", "length", "task_shingles", "session"),
    [
        (
            Fraction(3, 4),
            5,
            2_500,
            {**CLUSTER_LIKE_SETTINGS, "spark.ratebook.rowsPerTask": "40"},
        ),
        (Fraction(2, 5), 2, 10**6, {}),
    ],
)
def test_components_match_brute_force(spark, threshold, length, task_shingles, session):
    rows = build_corpus()
    df = (
        create_df(spark, TEXTS_SCHEMA, rows)
        .withColumns({"leader": F.lit(0), "n_shingles": F.lit(0)})
        .repartition(3)
    )
    with settings(spark, session):
        assert_same_rows(
            jaccard_components(df, float(threshold), length, task_shingles),
            brute_force_jaccard_join(rows, threshold, length),
        )


def test_clique_contains_exactly_the_guaranteed_matches(spark):
    words = [f"w{i}" for i in range(80)]
    # Two sets are exactly at the threshold when each drops 10 different words, or each adds 13.3.
    clique_members = [words[:i] + words[i + 1 :] for i in range(70)] + [
        words[10:],
        words[:-10],
        words + [*"abcdefghijklm"],
    ]
    rows = list(
        enumerate(
            map(" ".join, [*clique_members, words[11:], words + [*"abcdefghijklmn"]])
        )
    )
    texts_df = create_df(spark, TEXTS_SCHEMA, rows)
    neighborhood_df = texts_df.select(
        "doc_id", F.lit(0).alias("anchor"), F.lit(2).alias("copies")
    )
    cliques = find_cliques(texts_df, neighborhood_df, 1, JaccardBound(Fraction(3, 4)))
    assert_same_rows(
        cliques.rows,
        [
            (doc_id, 0, 2 * len(clique_members) - 2)
            for doc_id in range(len(clique_members))
        ],
    )


def test_links_all_near_duplicates_without_pairwise_comparison(spark):
    words = generate_text(7, 200).split()
    num_docs = 5000
    texts = (
        " ".join([*words[: i % 200], f"own{i}", *words[i % 200 + 1 :]])
        for i in range(num_docs)
    )
    with patch.object(
        jaccard_join, "_link_tiles", wraps=jaccard_join._link_tiles
    ) as link_tiles_spy:
        result = jaccard_components(create_df(spark, TEXTS_SCHEMA, enumerate(texts)))
    assert tuples(result.groupBy("component_id", "n_links").count()) == [
        (0, num_docs - 1, num_docs)
    ]
    assert link_tiles_spy.call_args.args[0].isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(create_df(spark, TEXTS_SCHEMA, []), 0)
