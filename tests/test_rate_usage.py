"""Tests for the unused-rate forecast against hand-computed results and held-out claims."""

from __future__ import annotations

import math
from datetime import date

from ratebook import schemas
from ratebook.analytics.rate_usage import forecast_unused_rates
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import read_tables
from tests.support import (
    assert_same_rows,
    counting_pairings,
    get_dataset_path,
    create_df,
    run_sql,
)

NEW_YEAR = date(2024, 1, 1)


def test_claim_counts_and_probabilities_for_small_network(spark, routes):
    # Synthetic providers: the first two share a specialty, the second has an additional one, and the third has none.
    npi_1 = "1000000001"
    npi_2 = "1000000002"
    npi_3 = "1000000003"
    specialties = [
        (npi_1, "eyes"),
        (npi_1, "eyes"),
        (npi_2, "eyes"),
        (npi_2, "ears"),
        (npi_3, None),
    ]
    recent_date = date(2023, 12, 31)
    billed_services = [
        (npi_1, "A", recent_date),
        (npi_2, "B", recent_date),
        (npi_2, "B", recent_date),
        (npi_3, "B", recent_date),
    ]
    billed_services += [
        (npi_1, "B", NEW_YEAR),
        (npi_1, "B", None),
        (None, "A", recent_date),
        (npi_1, None, recent_date),
    ]
    claims = [
        (claim_id, npi, "CPT", code, service_date, 1.0)
        for claim_id, (npi, code, service_date) in enumerate(billed_services)
    ]
    provider_groups = [(1, [npi_1, npi_1, None]), (1, [npi_1]), (2, [npi_3])]
    providers = [
        ("t", "ein", npis, group_id, "s") for group_id, npis in provider_groups
    ]
    rate_keys = [
        (1, "A"),
        (1, "A"),
        (1, "B"),
        (2, "A"),
        (2, "B"),
        (None, "A"),
        (1, None),
    ]
    rates = [
        {
            "source": "s",
            "provider_reference": group_id,
            "billing_code_type": "CPT",
            "billing_code": code,
        }
        for group_id, code in rate_keys
    ]
    inputs = {
        schemas.RATES: rates,
        schemas.PROVIDERS: providers,
        schemas.CLAIMS: claims,
        schemas.SPECIALTIES: specialties,
    }
    forecast = forecast_unused_rates(
        *(create_df(spark, *schema_and_rows) for schema_and_rows in inputs.items()),
        NEW_YEAR,
        6,
        6,
    )

    # Six months earlier, none of the five services had any claim history, and three of them then went unused.
    cold_start_probability = (3 + 2) / (5 + 2)
    assert_same_rows(
        forecast.drop("source", "billing_code_type"),
        [
            (1, "A", 2, 1, 0.5, math.exp(-0.75)),
            (1, "B", 1, 0, 0.5, math.exp(-0.25)),
            (2, "A", 1, 0, 0.0, cold_start_probability),
            (2, "B", 1, 1, 1.0, math.exp(-1)),
            (None, "A", 1, 0, 0.0, cold_start_probability),
        ],
    )


def test_probabilities_are_calibrated_on_held_out_claims(spark):
    data_dir = get_dataset_path("sf0.01")
    inputs = read_tables(
        spark, data_dir, "stored_rates", "stored_providers", "claims", "npi_specialties"
    )
    forecast = (
        forecast_unused_rates(*inputs, NEW_YEAR, history_months=6).toArrow().to_pandas()
    )
    actual_usage_sql = f"""
        SELECT DISTINCT source, provider_group_id AS provider_reference, {sql.CODE}, 1 AS used
        FROM (SELECT *, unnest(npi_lst) AS npi FROM stored_providers) JOIN claims USING (npi)
        WHERE service_date >= '{NEW_YEAR}' AND provider_group_id IS NOT NULL AND {sql.IS_NPI}"""
    labeled_forecast = forecast.merge(
        run_sql(data_dir, actual_usage_sql).to_pandas(), how="left"
    )
    actual_usage = labeled_forecast.used.fillna(0)
    predicted_usage = 1 - labeled_forecast.unused_chance

    assert predicted_usage.between(0, 1).all()
    errors_by_bin = (
        (predicted_usage - actual_usage).groupby(predicted_usage // 0.1).sum()
    )
    assert errors_by_bin.abs().sum() / len(actual_usage) < 0.02
    assert ((predicted_usage - actual_usage) ** 2).mean() < 0.6 * actual_usage.var()


def test_provider_group_shared_across_files_is_joined_to_claims_once(spark):
    # Synthetic data: twenty files list the same thirty providers, each of whom has billed both codes.
    npis = [str(1_000_000_000 + i) for i in range(30)]
    claims = [
        (i, npis[i // 2], "CPT", "AB"[i % 2], date(2023, 12, 31), 1.0)
        for i in range(60)
    ]
    providers = [("t", "ein", npis, file_id, str(file_id)) for file_id in range(20)] + [
        ("t", "ein", npis, 0, None)
    ]
    rates = [
        {
            "source": source,
            "provider_reference": group_id,
            "billing_code_type": "CPT",
            "billing_code": "A",
        }
        for *_, group_id, source in providers
    ]
    inputs = {
        schemas.RATES: rates,
        schemas.PROVIDERS: providers,
        schemas.CLAIMS: claims,
        schemas.SPECIALTIES: [],
    }
    with counting_pairings("ratebook.analytics.rate_usage") as join_row_counts:
        forecast = forecast_unused_rates(
            *(create_df(spark, *schema_and_rows) for schema_and_rows in inputs.items()),
            NEW_YEAR,
            6,
            6,
        )

    assert join_row_counts == [len(claims)]
    expected = [(str(file_id), 30, 30.0) for file_id in range(20)] + [(None, 0, 0.0)]
    assert_same_rows(forecast.select("source", "own_claims", "peer_claims"), expected)
