"""Claims repricing and specialty coverage reports for provider networks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.identifiers import is_npi
from ratebook.operators.joins import (
    Lookup,
    deduplicate_join_output,
    join_lookup,
    join_partners,
)
from ratebook.operators.prices import (
    PROVIDER_GROUP_KEY,
    rekey_by_file_id,
    filter_dollar_rates,
    has_code,
    is_positive,
    explode_npis,
    with_network_and_file_date,
)
from ratebook.operators.quantiles import skew_aware_medians
from ratebook.operators.rosters import Rosters
from ratebook.schemas import BILLING_CODE_KEY
from ratebook.scratch import materialize

# Rates at or beyond these bounds are placeholder values for a required field.
FILLER_BELOW, FILLER_ABOVE = 1, 999_999


def reprice_claims(
    claims: DataFrame, rates: DataFrame, providers: DataFrame
) -> DataFrame:
    """Reprice claims against each network's latest file, returning claim counts and paid versus repriced totals.

    A claim's price is the median of the file's distinct rates for its provider and code. Totals cover priced claims only.
    Claims are pre-aggregated by provider and code, and only those pairs are priced, so rates never fan out to all their
    providers. Pairs are joined once per roster, however many files list it. Pairs and files use numeric surrogate keys.
    """
    valid_claims = claims.filter(
        is_npi(F.col("npi")) & has_code() & is_positive("paid_amount")
    )
    claim_aggs = F.count("*").alias("claims"), F.sum("paid_amount").alias("paid")
    services = Lookup(
        valid_claims.groupBy("npi", *BILLING_CODE_KEY)
        .agg(*claim_aggs)
        .withColumn("service_id", F.monotonically_increasing_id())
    )
    npi_claim_counts = services.rows.groupBy("npi").agg(
        F.sum("claims").alias("all_claims")
    )

    latest_source = F.max(F.struct("file_date", "source"))["source"].alias("source")
    networks = (
        with_network_and_file_date(materialize(rates.select("source").distinct()))
        .groupBy("network")
        .agg(latest_source)
    )
    latest_files = Lookup(
        networks.withColumn("file_id", F.monotonically_increasing_id())
    )
    rosters = Rosters(providers, latest_files)
    roster_npis = Lookup(
        join_lookup(deduplicate_join_output(rosters.members), npi_claim_counts, ["npi"])
    )
    file_npis = join_partners(
        rosters.groups.rows.select("file_id", "roster").distinct(),
        roster_npis,
        ["roster"],
    )
    npis_by_file = deduplicate_join_output(file_npis.drop("roster")).groupBy("file_id")

    is_valid_rate = (F.col("negotiated_rate") > FILLER_BELOW) & (
        F.col("negotiated_rate") < FILLER_ABOVE
    )
    latest_rates = rekey_by_file_id(
        filter_dollar_rates(rates).filter(is_valid_rate),
        latest_files,
        *BILLING_CODE_KEY,
        "negotiated_rate",
    )
    roster_rates = deduplicate_join_output(
        join_lookup(latest_rates, rosters.groups, PROVIDER_GROUP_KEY).drop(
            "provider_reference"
        )
    )
    billed_services = join_partners(
        roster_npis.rows,
        services.narrowed("npi", *BILLING_CODE_KEY, "service_id"),
        ["npi"],
    )
    service_keys = ["file_id", "service_id"]
    matched_rates = join_partners(
        roster_rates,
        billed_services.select("roster", *BILLING_CODE_KEY, "service_id"),
        ["roster", *BILLING_CODE_KEY],
    )
    distinct_rates = deduplicate_join_output(
        matched_rates.select(*service_keys, "negotiated_rate")
    )
    medians = skew_aware_medians(
        materialize(distinct_rates), service_keys, "negotiated_rate", "price"
    )
    prices = join_lookup(medians, services, ["service_id"])
    totals = prices.groupBy("file_id").agg(
        F.sum("claims").alias("priced_claims"),
        F.sum("paid").alias("paid_total"),
        F.sum(F.col("claims") * F.col("price")).alias("repriced_total"),
    )
    metric_columns = ["in_network_claims", *totals.columns[1:]]
    return (
        latest_files.rows.join(
            npis_by_file.agg(F.sum("all_claims").alias("in_network_claims")),
            "file_id",
            "left",
        )
        .join(totals, "file_id", "left")
        .select(
            "network",
            "source",
            *metric_columns,
            (F.col("repriced_total") / F.col("paid_total")).alias("price_ratio"),
        )
        .fillna(0, metric_columns)
    )


def network_specialty_coverage(
    providers: DataFrame, specialties: DataFrame, claims: DataFrame, active_since: date
) -> DataFrame:
    """Report listed providers, active providers and their market share by specialty for each network's latest roster.

    Returns every network-specialty pair so that coverage gaps are visible. Assumes specialties have low cardinality.
    """
    active_npis = (
        claims.filter(F.col("service_date") >= active_since)
        .select("npi", F.lit(True).alias("active"))
        .distinct()
    )
    npi_specialties = (
        specialties.filter(is_npi(F.col("npi")) & F.isnotnull("specialty"))
        .select("npi", "specialty")
        .distinct()
    )
    specialty_lookup = Lookup(npi_specialties.join(active_npis, "npi", "left"))
    market_sizes = specialty_lookup.rows.groupBy("specialty").agg(
        F.count("active").alias("market")
    )

    sources = with_network_and_file_date(providers.select("source").distinct())
    latest_dates = Lookup(
        sources.groupBy("network").agg(F.max("file_date").alias("file_date"))
    )
    latest_providers = join_lookup(
        providers,
        join_lookup(sources, latest_dates, latest_dates.rows.columns),
        ["source"],
    )
    rosters = join_lookup(
        explode_npis(latest_providers).select("network", "npi").distinct(),
        specialty_lookup,
        ["npi"],
    )
    npi_counts = rosters.groupBy("network", "specialty").agg(
        F.count("*").alias("listed_npis"), F.count("active").alias("active_npis")
    )

    all_markets = market_sizes.agg(
        F.collect_list(F.struct(*market_sizes.columns))
    ).scalar()
    network_specialties = latest_dates.rows.withColumn("markets", all_markets).select(
        *latest_dates.rows.columns, F.inline("markets")
    )
    coverage = network_specialties.join(
        npi_counts, ["network", "specialty"], "left"
    ).fillna(0, ["listed_npis", "active_npis"])
    return coverage.withColumn(
        "market_share", F.try_divide("active_npis", "market")
    ).drop("market")
