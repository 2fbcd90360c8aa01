from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.llm import queries
from ratebook.llm.quality import evaluate_quality
from ratebook.llm.robust_covariance import fit_mcd
from ratebook.llm.text_statistics import text_statistics
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_sorted,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import get_dataset_path, create_df, collect_records, stored


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark):
    rng, fragments = random.Random(5), [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<|",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [None, "", "a a a", "a a a a", generate_text(1, 300_000) * 2]
    rows = collect_sorted(text_statistics(create_documents_df(spark, texts)))
    assert [tuple(row.values())[1:6] for row in rows] == list(map(plain_counts, texts))


def test_mcd_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(6)
    center = [50, -20]
    covariance = np.array([[400, 320], [320, 400]])
    contaminated = np.vstack(
        [
            rng.multivariate_normal(center, covariance, 4000),
            rng.normal([130, -100], 5, (2000, 2)),
        ]
    )
    clean = rng.multivariate_normal(center, covariance, 6000)
    groups = [contaminated, clean, clean[:5], np.ones((50, 2))]
    rows = [
        (group, point)
        for group, points in enumerate(groups)
        for point in points.tolist()
    ]
    estimates = {
        row["group"]: row
        for row in collect_records(
            fit_mcd(create_df(spark, "group BIGINT, point ARRAY<DOUBLE>", rows), 2).rows
        )
    }

    def get_covariance(group: int) -> np.ndarray:
        whitening = np.reshape(estimates[group]["whitening"], (2, 2))
        return np.linalg.inv(whitening.T @ whitening)

    assert estimates.keys() == {0, 1, 3}
    assert estimates[0]["center"] == pytest.approx(center, abs=1.5)
    assert get_covariance(0)[0, 1] / get_covariance(0)[0, 0] == pytest.approx(
        0.8, abs=0.05
    )
    assert get_covariance(1) == pytest.approx(covariance, rel=0.15)
    assert get_covariance(3) == pytest.approx(np.eye(2))


def test_detects_outliers_per_group(spark):
    def generate_piped_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " | ")

    cases = [
        (generate_text(seed, 60 + 9 * seed), "en", "web", True) for seed in range(90)
    ]
    cases += [(generate_piped_text(seed), None, None, True) for seed in range(40)]
    cases += [
        (generate_text(1, 100_000), "en", "web", True),
        (generate_piped_text(50), "en", "web", False),
        (generate_text(51).upper(), "en", "web", False),
        (generate_text(52), None, None, False),
        (generate_text(53), "en", "small source", True),
        (generate_piped_text(54), "en", "small source", False),
        (generate_piped_text(55), "rare language", "web", True),
        *(
            (text, "en", "web", False)
            for text in (None, "", generate_text(56, 49), "again and " * 50)
        ),
    ]
    rows = [(doc_id, *case[:3], None) for doc_id, case in enumerate(cases)]
    df = create_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[-1], (None, *rows[0][1:])])
    result = evaluate_quality(
        df.withColumns({"kept": F.lit("?"), "group": F.lit(1), "n_words": F.lit(0)})
    )
    assert [row["kept"] for row in collect_sorted(result)] == [
        *(case[3] for case in cases),
        False,
        True,
    ]


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [])).count() == 0


def test_quality_verdicts_query_agrees_with_held_out_labels(spark):
    predictions = {
        row["doc_id"]: row
        for row in collect_records(
            queries.quality_verdicts(spark, get_dataset_path("sf0.01"))
        )
    }
    labeled_predictions = [
        (predictions[label["doc_id"]], label["quality"])
        for label in stored(get_dataset_path("sf0.01"), "labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for row, quality in labeled_predictions
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
