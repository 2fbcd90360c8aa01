"""Tests for secret detection and redaction. All keys and passwords are fake."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebook.llm import queries
from ratebook.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    mask_spans,
    redact_secrets,
    window_entropies,
)
from tests.llm.support import (
    collect_sorted,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support import get_dataset_path, stored

FAKE_API_KEY = "q8Zr2LxT0vNw7KbYs4HdM9cJe1Uf"
FRAGMENTS = ["Token", "api_KEY", "passwd", "to\u212aen", "=", ":", " ", '"', "'", "é😀"]
FRAGMENTS += ["AKIA", "A1B2C3D4", "0a1b2c3d4e5f", "x"]


def known_shapes(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.text("abcde", max_size=40), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(text, width):
    windows = [
        Counter(text[start : start + width]) for start in range(len(text) - width + 1)
    ]
    expected = [
        -sum(n / width * math.log2(n / width) for n in window.values())
        for window in windows
    ]
    assert list(window_entropies(text, width)) == pytest.approx(expected, abs=1e-9)


def test_known_secret_patterns_match_regex_reference():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(2000)]
    actual = [
        [span[:3] for span in spans]
        for spans in SecretScanner(classes=()).scan(pa.array(texts))
    ]
    assert actual == list(map(known_shapes, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "spell",
    [base64.b64encode, base64.urlsafe_b64encode, base64.b32encode, base64.b16encode],
)
def test_entropy_scan_has_high_recall_on_random_keys(spell):
    keys = [spell(random.Random(seed).randbytes(30)).decode() for seed in range(300)]
    detected = [
        any(
            span[1:3] == (4, 4 + len(key))
            for span in SecretScanner().spans(f"use {key} now")
        )
        for key in keys
    ]
    assert sum(detected) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "usr/lib/python3/quick_brown-fox/jumps",
        "31415926535897932384626",
        f"{FAKE_API_KEY}EXAMPLE",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert SecretScanner(allow_list=()).spans(harmless)
    assert not SecretScanner().spans(harmless)


def test_masking_keeps_labels_and_merges_overlaps():
    text = f'a token = "{"0a1b2c3d4e5f" * 3}" and {FAKE_API_KEY}.'
    assert mask_spans(text, SecretScanner().spans(text), "#") == 'a token = "#" and #.'


def test_finds_and_redacts_secrets_in_edge_case_rows(spark):
    long_text = generate_text(1, 500_000)
    df = create_documents_df(
        spark,
        [
            None,
            "",
            f"😀 {FAKE_API_KEY}",
            f"{long_text} {FAKE_API_KEY}",
            "Ab1" * 100_000,
        ],
    )
    df = df.withColumn("SPANS", F.lit(1))
    result = find_secrets(df.union(df), keep=["doc_id", "SPANS"])
    starts = [
        [span["start"] for span in row["spans"]] for row in collect_sorted(result)
    ]
    assert starts[::2] == starts[1::2] == [[], [], [2], [len(long_text) + 1], []]
    assert result.columns == [
        "doc_id",
        "spans",
    ] and "Exchange" not in get_executed_plan(result)
    redacted = [row["text"] for row in collect_sorted(redact_secrets(df))]
    assert redacted[:4] == [None, "", "😀 [SECRET]", f"{long_text} [SECRET]"]
    assert find_secrets(df.limit(0)).count() == 0


def test_secret_findings_query_matches_regex_reference(spark):
    texts = {
        row["doc_id"]: row["text"]
        for row in stored(get_dataset_path("sf0.01"), "documents")
    }
    rows = collect_sorted(queries.secret_findings(spark, get_dataset_path("sf0.01")))
    assert len(rows) == len(texts)
    for row in rows:
        expected = [
            ":".join(map(str, span)) for span in known_shapes(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)
        assert set(expected) <= set(row["spans"].split(",")) and bool(expected) == bool(
            row["spans"]
        )
