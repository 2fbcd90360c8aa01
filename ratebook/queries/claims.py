"""Reports that evaluate a dataset's networks against its claims data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratebook.analytics import claims
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import read_tables

ACTIVE_SINCE = date(2024, 1, 1)


def reprice_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice all claims at each network's latest rates and report covered claim counts and total cost."""
    return claims.reprice_claims(
        *read_tables(spark, data_dir, "claims", "stored_rates", "stored_providers")
    )


REPRICE_CLAIMS_SQL = f"""
    WITH latest AS (
        SELECT network, source
        FROM (SELECT DISTINCT source, {sql.network("source")} AS network, {sql.file_date("source")} AS file_date
              FROM stored_rates)
        WHERE network IS NOT NULL AND file_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY network ORDER BY file_date DESC, source DESC) = 1),
    usable AS (
        SELECT * FROM claims WHERE {sql.IS_NPI} AND {sql.HAS_CODE} AND isfinite(paid_amount) AND paid_amount > 0),
    members AS (SELECT source, provider_group_id AS provider_reference, unnest(npi_lst) AS npi FROM stored_providers),
    prices AS (
        SELECT source, npi, {sql.CODE}, {sql.exact_quantile("negotiated_rate")} AS price
        FROM (SELECT DISTINCT source, npi, {sql.CODE}, negotiated_rate
              FROM ({sql.DOLLAR_ROWS}) JOIN latest USING (source) JOIN members USING (source, provider_reference)
              WHERE negotiated_rate > 1 AND negotiated_rate < 999999)
        GROUP BY ALL),
    covered AS (
        SELECT * FROM (SELECT DISTINCT source, npi FROM members) JOIN usable USING (npi)
        LEFT JOIN prices USING (source, npi, {sql.CODE}))
    SELECT network, source, count(claim_id) AS in_network_claims, count(price) AS priced_claims,
           coalesce(sum(paid_amount) FILTER (price IS NOT NULL), 0) AS paid_total,
           coalesce(sum(price), 0) AS repriced_total, repriced_total / nullif(paid_total, 0) AS price_ratio
    FROM latest LEFT JOIN covered USING (source) GROUP BY network, source"""


def network_specialty_coverage(
    spark: SparkSession, data_dir: str, active_since: date = ACTIVE_SINCE
) -> DataFrame:
    """Count each network's providers by specialty, and how many have claims on or after ``active_since``."""
    inputs = read_tables(
        spark, data_dir, "stored_providers", "npi_specialties", "claims"
    )
    return claims.network_specialty_coverage(*inputs, active_since)


NETWORK_SPECIALTY_COVERAGE_SQL = f"""
    WITH newest AS (
        SELECT * FROM ({sql.PUBLISHED_PROVIDERS}) WHERE network IS NOT NULL
        QUALIFY file_date = max(file_date) OVER (PARTITION BY network)),
    register AS (
        SELECT DISTINCT npi, specialty, npi IN (SELECT npi FROM claims WHERE service_date >= '{ACTIVE_SINCE}') AS active
        FROM npi_specialties WHERE {sql.IS_NPI} AND specialty IS NOT NULL),
    markets AS (SELECT specialty, count(*) FILTER (active) AS market FROM register GROUP BY specialty),
    rosters AS (SELECT * FROM (SELECT DISTINCT network, unnest(npi_lst) AS npi FROM newest) JOIN register USING (npi))
    SELECT network, specialty, file_date, count(npi) AS listed_npis, count(*) FILTER (active) AS active_npis,
           active_npis / nullif(market, 0) AS market_share
    FROM (SELECT * FROM (SELECT DISTINCT network, file_date FROM newest), markets)
    LEFT JOIN rosters USING (network, specialty)
    GROUP BY network, specialty, file_date, market"""
