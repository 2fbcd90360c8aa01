"""Provider-level prices and market comparisons."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.effects import fit_ridge_row_effects
from ratebook.operators.in_network import (
    flatten_in_network_rates,
    flatten_provider_references,
)
from ratebook.operators.joins import Lookup, join_groups, join_lookup, join_partners
from ratebook.operators.prices import (
    rename_provider_join_keys,
    filter_dollar_rates,
    is_in_dollars,
    compute_tin_prices,
    explode_npis,
    with_network_and_file_date,
)
from ratebook.operators.quantiles import MEDIAN, exact_quantiles, skew_aware_medians
from ratebook.operators.toc import filter_by_employer, get_listed_sources
from ratebook.schemas import BILLING_CODE_KEY, PROVIDER_GROUP
from ratebook.scratch import materialize
from ratebook.sources.documents import read_in_network


def extract_code_rates(files: DataFrame, codes: Sequence[tuple[str, str]]) -> DataFrame:
    """Each NPI's range of prices for the given (type, code) pairs, straight from in-network files.

    Other items are dropped as soon as their piece is parsed, and never expanded or stored.
    """

    def is_requested_code(item: Column) -> Column:
        requested_codes = F.lit([list(code) for code in codes]).cast(
            "array<array<string>>"
        )
        return F.array_contains(
            requested_codes, F.array(*(item[name] for name in BILLING_CODE_KEY))
        )

    projection = {
        "in_network": F.filter("in_network", is_requested_code),
        "provider_references": F.col("provider_references"),
    }
    documents = read_in_network(files, projection)
    parts = documents.parts()
    rates = flatten_in_network_rates(parts, documents.fans_out).filter(
        (F.col("negotiated_rate") > 0) & is_in_dollars()
    )
    prices = rates.select(
        *PROVIDER_GROUP, *BILLING_CODE_KEY, "negotiated_rate"
    ).distinct()
    provider_groups = rename_provider_join_keys(flatten_provider_references(parts))
    npis = provider_groups.select(
        *PROVIDER_GROUP, "tin_value", F.explode("npi_lst").alias("npi")
    ).distinct()
    return (
        join_partners(prices, npis, PROVIDER_GROUP)
        .groupBy("source", *BILLING_CODE_KEY, "tin_value", "npi")
        .agg(
            F.min("negotiated_rate").alias("min_rate"),
            F.max("negotiated_rate").alias("max_rate"),
            F.count_distinct("negotiated_rate").alias("distinct_rates"),
        )
    )


def employer_npi_prices(
    toc: DataFrame, rates: DataFrame, providers: DataFrame, employer: str
) -> DataFrame:
    """Return the rate range per NPI and code from the latest loaded file of each of the employer's networks."""
    listed_files = get_listed_sources(filter_by_employer(toc, employer), [])
    loaded_files = with_network_and_file_date(listed_files).join(
        rates.select("source").distinct(), "source", "left_semi"
    )
    latest_files = Lookup(
        loaded_files.groupBy("network").agg(
            F.max(F.struct("file_date", "source"))["source"].alias("source")
        )
    )

    rate_ranges = (
        join_lookup(filter_dollar_rates(rates), latest_files, ["source"], "left_semi")
        .groupBy(*PROVIDER_GROUP, *BILLING_CODE_KEY)
        .agg(
            F.min("negotiated_rate").alias("low"),
            F.max("negotiated_rate").alias("high"),
        )
    )
    provider_groups = rename_provider_join_keys(
        join_lookup(providers, latest_files, ["source"], "left_semi")
    )
    npis = explode_npis(provider_groups).select(*PROVIDER_GROUP, "npi").distinct()
    return (
        join_partners(rate_ranges, npis, PROVIDER_GROUP)
        .groupBy("npi", *BILLING_CODE_KEY)
        .agg(
            F.min("low").alias("min_rate"),
            F.max("high").alias("max_rate"),
            F.count_distinct("source").alias("source_count"),
        )
    )


def cheapest_providers_per_code(
    rates: DataFrame, providers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` TINs with the lowest median rate for each code and billing class.

    Spark pushes down the rank limit, so each task shuffles only its top rows per group.
    """
    service_keys = [*BILLING_CODE_KEY, "billing_class"]
    prices = materialize(compute_tin_prices(rates, providers, "billing_class"))
    rank = F.row_number().over(
        Window.partitionBy(*service_keys).orderBy("price", "tin_value")
    )
    cheapest_tins = prices.withColumn("price_rank", rank).filter(
        F.col("price_rank") <= top_n
    )
    tin_counts = prices.groupBy(*service_keys).agg(F.count("*").alias("tin_count"))
    ranking = join_groups(cheapest_tins, tin_counts, service_keys).withColumnsRenamed(
        {"price": "median_rate", "rows": "rate_rows"}
    )
    return ranking.select(
        *service_keys,
        "price_rank",
        "tin_value",
        "median_rate",
        "rate_rows",
        "tin_count",
    )


def provider_price_index(
    rates: DataFrame, providers: DataFrame, min_codes: int = 5
) -> DataFrame:
    """Compute the median price-to-market ratio and share above market for TINs with at least ``min_codes`` priced codes."""
    prices = materialize(compute_tin_prices(rates, providers).drop("rows"))
    market_medians = exact_quantiles(
        prices, BILLING_CODE_KEY, "price", {"market": MEDIAN}
    ).drop("rows")
    price_ratios = join_lookup(prices, market_medians, BILLING_CODE_KEY).withColumn(
        "ratio", F.col("price") / F.col("market")
    )
    price_index = skew_aware_medians(
        price_ratios, ["tin_value"], "ratio", "price_index"
    )
    above_market_counts = price_ratios.groupBy("tin_value").agg(
        F.count_if(F.col("price") > F.col("market")).alias("above")
    )
    return (
        price_index.filter(F.col("rows") >= min_codes)
        .join(above_market_counts, "tin_value")
        .withColumn("share_above", F.col("above") / F.col("rows"))
        .select(
            "tin_value", F.col("rows").alias("code_count"), "price_index", "share_above"
        )
    )


def adjusted_price_levels(
    rates: DataFrame, providers: DataFrame, relative_error: float = 0.009
) -> DataFrame:
    """Estimate each TIN's price level (market = 1) by jointly fitting TIN and code effects.

    Unlike a simple index, this is not biased by codes that only expensive providers offer. Estimates for
    TINs with few prices are shrunk toward 1.
    """
    log_prices = materialize(
        compute_tin_prices(rates, providers).select(
            "tin_value", *BILLING_CODE_KEY, F.log("price").alias("y")
        )
    )
    effects = fit_ridge_row_effects(
        log_prices, "tin_value", BILLING_CODE_KEY, tolerance=math.log1p(relative_error)
    )
    return effects.select(
        "tin_value",
        F.col("cells").alias("code_count"),
        F.exp("effect").alias("price_level"),
    )
