"""Queries that run the operators with production settings on a corpus stored as ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import mixing, top_k
from ratebook.llm.batches import arrow_schema, rows_to_batches, iter_rows
from ratebook.llm.bpe import BytePairCodec, encode_documents
from ratebook.llm.chat import InstructTemplate, format_conversations
from ratebook.llm.html_extraction import extract_main_text
from ratebook.llm.jaccard_join import jaccard_components
from ratebook.llm.quality import evaluate_quality
from ratebook.llm.secret_scan import SECRET_PATTERNS, find_secrets
from ratebook.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from ratebook.scratch import materialize
from ratebook.sources.storage import build_child_uri, literal

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)
# Exponents applied to the natural proportions: large sources and topics are downsampled more than large languages.
MIX_TARGETS = {"source": 0.5, "topic": 0.5, "lang": 0.7}
MIX_TOKEN_SHARE = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_STRIDE = 20
NUM_NEIGHBORS = 20

_CHAT_DIGESTS_SCHEMA = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        literal(build_child_uri(str(data_dir), f"{name}.parquet"))
    )


def load_default_codec(folder: str | None = None) -> BytePairCodec:
    """Load the production tokenizer from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairCodec.from_file(
        build_child_uri(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per known secret pattern, a digest of those matches' spans, and all spans."""

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the words in its URL."""
    return classify_urls(table(spark, data_dir, "pages"), SITE_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th vector, excluding self-matches."""
    vectors_df = top_k.quantise(table(spark, data_dir, "embeddings"))
    return top_k.search(
        top_k.build_index(vectors_df),
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        NUM_NEIGHBORS,
    )


NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS levels
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, CAST(list_dot_product(query.levels, other.levels) AS BIGINT) AS score
    FROM quantised AS query JOIN quantised AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled for the training mix."""
    return sample_training_mix(table(spark, data_dir, "documents"))


def sample_training_mix(documents: DataFrame) -> DataFrame:
    """Return the ``doc_id``, stratum, ``n_tokens`` and ``probability`` of each sampled document.

    Token counts are approximated by word counts.
    """
    words_df = documents.select(
        "doc_id", "source", "lang", mixing.split_on_whitespace("text").alias("words")
    )
    profile_columns = {
        "topic": mixing.minhash_topic("words"),
        "n_tokens": F.size("words").cast("long"),
    }
    profiles_df = materialize(words_df.withColumns(profile_columns).drop("words"))
    return mixing.sample_documents(
        profiles_df,
        mixing.fit_sampling_probabilities(profiles_df, MIX_TARGETS, MIX_TOKEN_SHARE),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality flags, and outlier distance for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = evaluate_quality(table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard_components(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        table(spark, data_dir, "documents"),
        load_default_codec(),
        packed=True,
        with_decoded=True,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and compute digests of the turns and the text under the loss mask.

    The digests match those of the input as long as no text crosses a turn boundary. Hashing is order-dependent, so
    conversations split into multiple parts are shuffled to one task and streamed in order. Single-part conversations
    are hashed without an extra shuffle.
    """
    template = InstructTemplate()
    schema = arrow_schema(_CHAT_DIGESTS_SCHEMA)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches, "text"), itemgetter("conv_id"))
        rows = (
            dict(
                zip(
                    schema.names,
                    (conv_id, *_compute_round_trip_digests(parts, template)),
                )
            )
            for conv_id, parts in conversations
        )
        return rows_to_batches(rows, schema, "turns_sha256")

    parts_df = format_conversations(turns, template)
    is_single_part = F.col("n_turns") == F.col("total_turns")
    multipart_df = (
        parts_df.filter(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turns_before")
    )
    return (
        parts_df.filter(is_single_part)
        .mapInArrow(compute_digests, _CHAT_DIGESTS_SCHEMA)
        .union(multipart_df.mapInArrow(compute_digests, _CHAT_DIGESTS_SCHEMA))
    )


CHAT_DIGESTS_SQL = """
WITH filled AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS turns,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss
    FROM filled GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM joined
"""


def _compute_round_trip_digests(
    parts: Iterable[dict], template: InstructTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in template.read_turns(part["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            content = template.escaping.unescape(
                part["text"][span["start"] : span["end"]]
            )
            loss_hash.update(content.encode())
            loss_chars += len(content)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
