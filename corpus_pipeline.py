"""Prepare raw documents for training: filter, deduplicate, redact secrets, sample and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last return the ``documents`` schema and ignore extra columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.bpe import encode_documents
from ratebook.llm.jaccard_join import jaccard_components
from ratebook.llm.quality import evaluate_quality
from ratebook.llm.queries import load_default_codec, sample_training_mix, table
from ratebook.llm.secret_scan import redact_secrets
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.scratch import new_scratch_path
from ratebook.sources.storage import literal

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules (including null or empty text) or have a null ``doc_id``."""
    return _exclude_documents(docs, evaluate_quality(docs).filter(~F.col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each near-duplicate cluster and remove exact duplicate rows.

    Documents with no words are never treated as near-duplicates. Rows with a null ``doc_id`` are dropped.
    """
    canonical_docs = _exclude_documents(
        docs, jaccard_components(docs).filter(F.col("doc_id") != F.col("component_id"))
    )
    duplicate_ids = Lookup(docs.groupBy("doc_id").count().filter(F.col("count") > 1))
    if not duplicate_ids.count:
        return canonical_docs
    unique_docs, duplicate_docs = (
        join_lookup(canonical_docs, duplicate_ids, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.union(duplicate_docs.distinct())


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are preserved, and null text stays null."""
    return redact_secrets(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mix. Duplicate rows are kept or dropped together; null IDs are dropped."""
    return join_lookup(
        docs.select(*DOCUMENT_COLUMNS),
        sample_training_mix(docs).select("doc_id"),
        ["doc_id"],
        "left_semi",
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs (none for null text) and the SHA-256 hash of the decoded text."""
    encoded = encode_documents(
        docs, load_default_codec(), keep=["doc_id", "lang", "source"], with_decoded=True
    )
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory and reading it back."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(literal(f"{scratch_dir}/{name}"))
    return docs


def _exclude_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    docs_with_id = docs.select(*DOCUMENT_COLUMNS).filter(F.isnotnull("doc_id"))
    return join_lookup(docs_with_id, dropped.select("doc_id"), ["doc_id"], "left_anti")
