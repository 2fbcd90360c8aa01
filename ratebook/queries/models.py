"""Queries that fit models to a dataset's prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.analytics import ghost_rates, models, provider_prices, rate_usage
from ratebook.operators.prices import compute_tin_prices
from ratebook.queries.dataset import table, read_tables

FIRST_PREDICTED_MONTH = date(2024, 4, 1)
FIRST_FORECAST_MONTH = date(2024, 7, 1)


def adjusted_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tax entity's price level, adjusted for service mix."""
    return provider_prices.adjusted_price_levels(
        *read_tables(spark, data_dir, "stored_rates", "stored_providers")
    )


def predict_allowed_amount(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_PREDICTED_MONTH
) -> DataFrame:
    """Train on months before ``cutoff`` and predict out-of-network allowed amounts for the remaining months."""
    return models.predict_allowed_amount(
        table(spark, data_dir, "stored_amounts"), cutoff
    )


def estimate_negotiated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices for a holdout set of about 10%: rows whose TIN and billing code end in the same character."""
    prices = compute_tin_prices(
        *read_tables(spark, data_dir, "stored_rates", "stored_providers")
    )
    is_holdout = F.right("tin_value", F.lit(1)) == F.right("billing_code", F.lit(1))
    return models.evaluate_price_estimates(prices, is_holdout)


def cluster_provider_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tax entities into three price tiers."""
    price_index = provider_prices.provider_price_index(
        *read_tables(spark, data_dir, "stored_rates", "stored_providers")
    )
    return models.cluster_price_tiers(price_index)


def detect_ghost_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each provider group's priced services by how unlikely the group is to perform them."""
    return ghost_rates.score_ghost_rates(
        *read_tables(
            spark, data_dir, "stored_rates", "stored_providers", "stored_amounts"
        )
    )


def forecast_unused_rates(
    spark: SparkSession, data_dir: str, as_of: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Predict the calibrated probability of no claims in the next six months per provider group and priced service."""
    inputs = read_tables(
        spark, data_dir, "stored_rates", "stored_providers", "claims", "npi_specialties"
    )
    return rate_usage.forecast_unused_rates(*inputs, as_of)
