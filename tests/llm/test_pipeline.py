from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, mutate_text, generate_text
from tests.support import create_arrow_table, collect_records

# Fake credential, for testing only.
PASSWORD = "password=n0tARealOne"


def run_corpus_pipeline(spark, folder, rows) -> list[dict]:
    pq.write_table(
        create_arrow_table(f"{DOCUMENTS_SCHEMA}, kept STRING, rows INT", rows),
        folder / "documents.parquet",
    )
    return collect_records(corpus_pipeline.run(spark, str(folder)))


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch: pytest.MonkeyPatch):
    texts = [generate_text(seed, 80 + seed) for seed in range(100)] + [
        f"{generate_text(100)} {PASSWORD}",
        generate_text(101, 30_000),
    ]
    texts += [
        generate_text(0, 80),
        mutate_text(generate_text(50, 130), 1, 1),
        None,
        "",
        "spam " * 90,
        generate_text(102).replace(" ", "### "),
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "en", "source": "web" if n % 4 else None}
        for n, text in enumerate(texts)
    ]
    stage_inputs = []

    def capture_input(stage):
        def run_stage(spark, docs_df, sf_dir):
            stage_inputs.append(
                collect_records(docs_df.orderBy(F.asc_nulls_last("doc_id")))
            )
            return stage(spark, docs_df, sf_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = run_corpus_pipeline(
        spark, tmp_path, [*rows, rows[5], {"text": generate_text(103)}]
    )
    _, filtered, deduplicated, redacted, sampled = stage_inputs
    assert [row["doc_id"] for row in filtered] == sorted([*range(104), 5])
    assert [row["doc_id"] for row in deduplicated] == list(range(102))
    assert [row["text"] for row in redacted] == [
        text.replace(PASSWORD, "password=[SECRET]") for text in texts[:102]
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in redacted)
    assert all(
        tuple(stage_rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS
        for stage_rows in stage_inputs[1:]
    )
    assert 10 < len(sampled) < 102 and all(row in redacted for row in sampled)
    assert sorted(row["doc_id"] for row in encoded) == [
        row["doc_id"] for row in sampled
    ]
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in encoded)


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert run_corpus_pipeline(spark, tmp_path, []) == []
