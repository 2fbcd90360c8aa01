"""Extract the main content of web pages using per-host wrapper induction."""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import derive_columns, text_or_empty
from ratebook.llm.html_tree import parse_html
from ratebook.llm.wrappers import WrapperRules, extract_main_texts
from ratebook.operators.joins import join_lookup
from ratebook.operators.partitioning import repartition_by_keys

# Overhead added to each page when sizing cohorts, so the byte budget also limits the number of pages per cohort.
_PAGE_OVERHEAD_BYTES = 16 << 10


def extract_main_text(
    pages: DataFrame, rules: WrapperRules = WrapperRules(), cohort_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Text blocks are in document order, separated by blank lines. Each host's pages are hash-partitioned into cohorts of
    about ``cohort_bytes``, and a wrapper is induced from all pages in each cohort. This spreads large hosts across many
    tasks and makes the result independent of the input partitioning. Pages are compressed and shuffled once.

    Null or empty HTML yields an empty string. A page with no host, or the only page of its host, is extracted using
    its own markup alone. Duplicate rows each produce an output row and do not cause their text to be classified as
    boilerplate. Empty input returns no rows, and extra columns are ignored.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), "://([^/?#]*)", 1))
    pages = pages.select(
        "page_id", "url", text_or_empty("html").alias("html"), host.alias("host")
    )
    n_cohorts = F.ceil(
        F.sum(F.octet_length("html") + _PAGE_OVERHEAD_BYTES) / cohort_bytes
    )
    large_hosts = (
        pages.groupBy("host")
        .agg(n_cohorts.alias("cohorts"))
        .filter(F.col("cohorts") > 1)
    )

    def compress_html(htmls: pa.Array) -> dict:
        compressor = zstandard.ZstdCompressor()
        return {"packed": [compressor.compress(html.as_buffer()) for html in htmls]}

    def extract_cohort(table: pa.Table) -> pa.Table:
        table = table.sort_by([("page_id", "ascending"), ("packed", "ascending")])
        bodies = [
            parse_html(zstandard.decompress(blob).decode()).body
            for blob in table["packed"].to_pylist()
        ]
        return table.select(["page_id", "url"]).append_column(
            "text", pa.array(extract_main_texts(bodies, rules), pa.string())
        )

    compressed = derive_columns(
        pages, "html", ["page_id", "url", "host"], "packed BINARY", compress_html
    )
    page_hash = F.xxhash64("page_id", "packed")
    cohort = F.when(F.col("host") == "", page_hash).otherwise(
        F.pmod(page_hash, F.coalesce("cohorts", F.lit(1)))
    )
    salted = join_lookup(compressed, large_hosts, ["host"], "left").select(
        *compressed.columns, cohort.alias("cohort")
    )
    schema = pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return (
        repartition_by_keys(salted, "host", "cohort")
        .groupBy("host", "cohort")
        .applyInArrow(extract_cohort, schema)
    )
