"""Tests for claim repricing when many networks list the same providers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.analytics.claims import reprice_claims
from ratebook.operators import joins
from tests.support import assert_same_rows, counting_pairings, create_df, settings


def test_repricing_avoids_join_fan_out_when_networks_share_providers(spark):
    # Synthetic data: 20 networks list the same 10 providers and price one of the 8 codes each provider has billed.
    npis = [str(1_000_000_000 + n) for n in range(10)]
    claims = [(n, npis[n // 8], "CPT", str(n % 8), None, 5.0) for n in range(80)]
    sources = [
        f"2024-05-01_ENTITY_TYPE_NETWORK-{n}_{n}B_in-network-rates.json"
        for n in range(20)
    ]
    providers = [("t", "ein", npis, 1, source) for source in sources[1:]] + [
        ("t", "ein", npis, None, sources[0])
    ]
    rate_fields = {
        "provider_reference": 1,
        "billing_code_type": "CPT",
        "billing_code": "0",
    }
    rates = [
        {"source": source, "negotiated_rate": rate, **rate_fields}
        for source in sources
        for rate in (2.0, 2.0, 10.0, 30.0)
    ]
    inputs = {
        schemas.CLAIMS: claims,
        schemas.RATES: rates,
        schemas.PROVIDERS: providers,
    }
    with counting_pairings("ratebook.analytics.claims") as join_row_counts:
        repriced_df = reprice_claims(
            *(create_df(spark, *schema_and_rows) for schema_and_rows in inputs.items())
        )

    expected = [(sources[0], 80, 0, 0.0, 0.0, None)] + [
        (source, 80, 10, 50.0, 100.0, 2.0) for source in sources[1:]
    ]
    assert_same_rows(repriced_df.drop("network"), expected)
    assert max(join_row_counts) < len(claims) * len(sources) / 2


def test_deduplication_partition_count_scales_with_join_output(spark):
    with settings(spark, {"spark.ratebook.rowsPerTask": "10"}):
        deduplicated_df = joins.deduplicate_join_output(
            spark.range(1500).select((F.col("id") % 500).alias("id"))
        )
    assert deduplicated_df.rdd.getNumPartitions() >= 150
    assert_same_rows(deduplicated_df, [(n,) for n in range(500)])
