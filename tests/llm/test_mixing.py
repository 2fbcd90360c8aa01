from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratebook.llm.mixing import (
    sample_documents,
    fit_sampling_probabilities,
    minhash_topic,
    split_on_whitespace,
)
from tests.llm.support import (
    collect_sorted,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support import create_df, collect_records

PROFILES_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, topic INT, n_tokens BIGINT"
)
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1, "absent": 5},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": 0.0,
}


def shares(rows, key, weight_fn) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[key]] += weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items() if total}


def test_sample_matches_target_marginals_with_correlated_dimensions(spark, routes):
    rng, rows = random.Random(4), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 2, 1])[0]
        lang = rng.choices(["en", "de"], [3, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice([0, 1, lang == "de"]) + 0,
                rng.randint(1, 100),
            )
        )
    df = create_df(spark, PROFILES_SCHEMA, rows).withColumns(
        {"weight": F.lit(0), "probability": F.lit(-1)}
    )
    strata_df = fit_sampling_probabilities(df, TARGETS, token_share=0.3)
    sample_df = sample_documents(df, strata_df)
    strata = collect_records(strata_df)
    sampled_rows = collect_records(sample_df)

    expected_shares = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25},
        "lang": TARGETS["lang"],
        "topic": {0: 0.5, 1: 0.5},
    }
    for key, target in expected_shares.items():
        assert shares(
            strata, key, lambda stratum: stratum["cell_tokens"] * stratum["probability"]
        ) == pytest.approx(target, abs=1e-3)
        assert shares(sampled_rows, key, lambda row: row["n_tokens"]) == pytest.approx(
            target, abs=0.02
        )
    assert sum(row["n_tokens"] for row in sampled_rows) == pytest.approx(
        0.3 * sum(row[4] for row in rows), rel=0.03
    )
    assert not any(
        operator in get_executed_plan(sample_df)
        for operator in ("Python", "Pandas", "MapInArrow")
    )


def test_fully_samples_rare_stratum_and_handles_edge_case_rows(spark):
    rows = [(doc_id, "web", "en", 0, 10) for doc_id in range(100)] * 2 + [
        (100, "rare", "en", 0, 10)
    ]
    rows += [
        (101, "none", "en", 0, None),
        (102, "none", "en", 0, -5),
        (None, None, None, None, None),
    ]
    df = create_df(spark, PROFILES_SCHEMA, rows)
    strata_df = fit_sampling_probabilities(df, {"source": 0.0})
    probabilities = {
        stratum["source"]: stratum["probability"]
        for stratum in collect_records(strata_df)
    }
    assert probabilities == pytest.approx(
        {"web": 2010 / 4 / 2000, "rare": 1, "none": 0, None: 0}
    )
    sample_counts = Counter(
        row["doc_id"] for row in collect_records(sample_documents(df, strata_df))
    )
    assert sample_counts.pop(100) == 1 and set(sample_counts.values()) == {2}
    assert sample_counts.keys() | {100} == {
        row["doc_id"]
        for row in collect_records(sample_documents(df.repartition(5), strata_df))
    }


def test_empty_table(spark):
    df = create_df(spark, PROFILES_SCHEMA, [])
    assert sample_documents(df, fit_sampling_probabilities(df, TARGETS)).count() == 0


def test_word_counts_and_topics_for_edge_case_texts(spark):
    long_text = generate_text(1, 200_000)
    df = create_documents_df(
        spark,
        [None, "", " a\u00a0b\x0bc ", long_text, " ".join(reversed(long_text.split()))],
    )
    rows = collect_sorted(
        df.select(
            "doc_id",
            F.size(split_on_whitespace("text")).alias("n"),
            minhash_topic(split_on_whitespace("text")).alias("t"),
        )
    )
    assert [row["n"] for row in rows] == [0, 0, 2, 200_000, 200_000]
    assert [row["t"] for row in rows[:3]] == [None] * 3 and rows[3]["t"] == rows[4][
        "t"
    ] is not None
