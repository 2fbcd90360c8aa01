"""Tests comparing the generic operators with brute-force results on random data with a hot key."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import median_low

import numpy as np
import pytest

from ratebook.operators.components import label_linked_components
from ratebook.operators.effects import fit_ridge_row_effects
from ratebook.operators.joins import join_partners
from ratebook.operators.quantiles import exact_quantiles, skew_aware_medians
from ratebook.operators.similarity import find_similar_sets
from tests.support import assert_same_rows, create_df, tuples


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def test_weighted_quantiles_match_brute_force(spark, chance):
    values = [
        0.0,
        5e-324,
        1.0,
        2.0,
        1e300,
        *(100 + cents / 100 for cents in range(400)),
    ]
    keys = ["hot"] * 30 + [None, *map(str, range(60))]
    rows = [
        (
            chance.choice(keys),
            chance.choice(chance.choice([values, values[:5]])),
            chance.randint(1, 3),
        )
        for _ in range(900)
    ]
    quantiles = {
        "least": Fraction(0),
        "p14": Fraction(7, 50),
        "median": Fraction(1, 2),
        "greatest": Fraction(1),
    }

    groups = defaultdict(list)
    for key, value, weight in rows:
        groups[key] += [value] * weight
    expected = [
        (
            key,
            len(group),
            *(
                sorted(group)[max(math.ceil(q * len(group)), 1) - 1]
                for q in quantiles.values()
            ),
        )
        for key, group in groups.items()
    ]
    df = create_df(spark, "key STRING, value DOUBLE, weight BIGINT", rows)
    assert tuples(
        exact_quantiles(df, ["key"], "value", quantiles, weight="weight")
    ) == tuples(expected)


def test_medians_of_small_and_large_groups(spark, chance, routes):
    rows = [
        (
            chance.choice(["hot"] * 40 + [None, *map(str, range(80))]),
            float(chance.randint(1, 30)),
        )
        for _ in range(400)
    ]
    groups = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    medians = skew_aware_medians(
        create_df(spark, "key STRING, value DOUBLE", rows), ["key"], "value", "median"
    )
    assert_same_rows(
        medians,
        [(key, len(values), median_low(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_partners_matches_builtin_join(spark, chance, routes, how):
    keys = [0] * 5 + [None, *range(1, 12)]
    left_df = create_df(
        spark,
        "key INT, fact INT",
        [(chance.choice(keys), chance.randint(0, 3)) for _ in range(80)],
    )
    right_df = create_df(
        spark,
        "key INT, partner INT",
        [(chance.choice(keys[:-3]), chance.choice([None, 1, 2])) for _ in range(40)],
    )
    assert_same_rows(
        join_partners(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


def test_connected_components_handle_long_chains_and_large_stars(spark, chance, routes):
    nodes = [f"n{i}" for i in chance.sample(range(1_000), 130)]
    chain = nodes[:60]
    star = nodes[60:125]
    isolated = nodes[125:]
    rows = [
        (node, f"link{i + offset}") for i, node in enumerate(chain) for offset in (0, 1)
    ]
    rows += (
        [(node, "hub") for node in star * 2]
        + [(node, None) for node in isolated + chain[:2]]
        + [(isolated[0], "own")]
    )

    components = defaultdict(set)
    labeled = tuples(
        label_linked_components(
            create_df(spark, "node STRING, link STRING", rows), "node", "link"
        )
    )
    for node, component in labeled:
        components[component].add(node)
    assert len(labeled) == len(nodes)
    assert sorted(map(sorted, components.values())) == sorted(
        [sorted(chain), sorted(star), *([node] for node in isolated)]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_sets_match_brute_force_jaccard(spark, chance, routes, threshold):
    base_sets = [
        set(chance.sample(range(1, 60), chance.randint(0, 14))) | {0} for _ in range(15)
    ]
    sets = {
        f"s{i}": {
            element
            for element in chance.choice(base_sets)
            if element == 0 or chance.random() < 0.9
        }
        for i in range(70)
    }
    expected = [
        (
            a,
            b,
            len(sets[a]),
            len(sets[b]),
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert {1.0, float(threshold)} <= {pair[-1] for pair in expected}
    df = create_df(
        spark,
        "set STRING, element INT",
        [(name, element) for name in sets for element in sets[name]] * 2,
    )
    assert_same_rows(find_similar_sets(df, "set", ["element"], threshold), expected)


def test_ridge_effects_match_direct_solution_within_tolerance(spark, chance):
    # Rows overlap only with their neighbors, which makes an iterative solver converge slowly.
    observations = [
        (row, row + offset, row / 3 + chance.gauss(0, 1))
        for row in range(25)
        for offset in range(chance.randint(1, 6))
    ]
    design_matrix = np.zeros((len(observations) + 25, 25 + 31))
    for i, (row, column, _) in enumerate(observations):
        design_matrix[i, [row, 25 + column]] = 1
    design_matrix[len(observations) :, :25] = np.eye(25)
    direct_solution = np.linalg.lstsq(
        design_matrix, [y for *_, y in observations] + [0] * 25
    )[0]

    fitted = tuples(
        fit_ridge_row_effects(
            create_df(spark, "r INT, c INT, y DOUBLE", observations),
            "r",
            ["c"],
            tolerance=1e-3,
        )
    )
    assert len(fitted) == 25
    assert max(abs(effect - direct_solution[row]) for row, _, effect in fitted) <= 1e-3
