"""Network membership reports and entity resolution for providers and employers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.identifiers import is_npi, is_usable_tin
from ratebook.functions.names import file_date, file_network
from ratebook.operators.components import label_linked_components
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.operators.prices import explode_npis, with_network_and_file_date
from ratebook.operators.similarity import find_similar_sets
from ratebook.operators.snapshots import Snapshots
from ratebook.operators.toc import get_listed_sources
from ratebook.scratch import materialize

# HyperLogLog sketches with 2^13 registers take about 4 KB at most and have a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13


def npi_directory(providers: DataFrame, amounts: DataFrame) -> DataFrame:
    """Summarize each NPI's TINs, networks, first and last listing dates, and out-of-network files."""
    network_providers = providers.withColumns(
        {"network": file_network("source"), "file_date": file_date("source")}
    )
    network_stats = (
        explode_npis(network_providers)
        .groupBy("npi")
        .agg(
            F.count_distinct("network").alias("network_count"),
            F.min("file_date").alias("first_listed"),
            F.max("file_date").alias("last_listed"),
        )
    )
    tin_stats = (
        explode_npis(providers.filter(is_usable_tin(F.col("tin_value"))))
        .groupBy("npi", "tin_value")
        .agg(F.count_distinct("source").alias("sources"))
        .groupBy("npi")
        .agg(
            F.count("*").alias("tin_count"),
            F.min(F.struct(-F.col("sources"), "tin_value"))["tin_value"].alias(
                "main_tin"
            ),
        )
    )
    out_of_network_counts = (
        explode_npis(amounts)
        .groupBy("npi")
        .agg(F.count_distinct("fn").alias("out_of_network_files"))
    )
    return (
        network_stats.join(tin_stats, "npi", "left")
        .join(out_of_network_counts, "npi", "full")
        .select(
            "npi",
            "tin_count",
            "main_tin",
            "network_count",
            "first_listed",
            "last_listed",
            "out_of_network_files",
        )
        .fillna(0)
    )


def network_provider_churn(providers: DataFrame) -> DataFrame:
    """Count the NPIs added, removed and retained since the network's previous file, by network and file date."""
    listings = explode_npis(with_network_and_file_date(providers)).select(
        "network", "file_date", "npi", F.lit(True).alias("listed")
    )
    snapshot_dates = with_network_and_file_date(providers.select("source").distinct())
    snapshots = Snapshots(
        listings.distinct(),
        snapshot_dates,
        series=["network"],
        date="file_date",
        item=["npi"],
    )
    churn_counts = (
        snapshots.steps("listed")
        .groupBy("network", "file_date")
        .agg(
            F.count_if(F.isnull("old")).alias("npis_joined"),
            F.count_if(F.isnull("new")).alias("npis_left"),
            F.count_if(F.col("old") & F.col("new")).alias("npis_stayed"),
        )
    )
    comparison_dates = snapshots.calendar.rows.filter(
        F.isnotnull("previous_date")
    ).drop("next_date")
    return comparison_dates.join(churn_counts, ["network", "file_date"], "left").fillna(
        0
    )


def network_overlap(
    providers: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all network pairs whose latest TIN sets have a Jaccard similarity of at least ``threshold``."""
    sources = with_network_and_file_date(providers.select("source").distinct())
    latest_dates = sources.groupBy("network").agg(F.max("file_date").alias("file_date"))
    latest_providers = join_lookup(
        providers, sources.join(latest_dates, ["network", "file_date"]), ["source"]
    )
    pairs = find_similar_sets(
        latest_providers.filter(is_usable_tin(F.col("tin_value"))),
        "network",
        ["tin_value"],
        threshold,
    )
    return pairs.toDF(
        "network_a", "network_b", "tins_a", "tins_b", "shared_tins", "jaccard"
    )


def approx_employer_provider_counts(toc: DataFrame, providers: DataFrame) -> DataFrame:
    """Count loaded files and estimate the distinct NPIs across them, by employer and date.

    Builds one HyperLogLog sketch per file and merges the sketches, so a national network's providers are not
    duplicated for every employer that lists it.
    """
    npis = providers.select("source", F.explode_outer("npi_lst").alias("npi"))
    sketches = npis.groupBy("source").agg(
        F.hll_sketch_agg(
            F.when(is_npi(F.col("npi")), F.col("npi")), _HLL_LG_CONFIG_K
        ).alias("sketch")
    )
    listed_files = get_listed_sources(
        toc.filter(F.isnotnull("employer")), ["employer", "date"]
    )
    return (
        join_lookup(listed_files, sketches, ["source"])
        .groupBy("employer", "date")
        .agg(
            F.count("*").alias("source_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("npi_estimate"),
        )
    )


def provider_organizations(providers: DataFrame) -> DataFrame:
    """Group TINs into connected components by shared NPIs; the minimum TIN identifies each ``organization``."""
    valid_providers = providers.filter(is_usable_tin(F.col("tin_value")))
    exploded_npis = valid_providers.select(
        "tin_value", F.explode_outer("npi_lst").alias("npi")
    )
    tin_npi_pairs = materialize(
        exploded_npis.withColumn(
            "npi", F.when(is_npi(F.col("npi")), F.col("npi"))
        ).distinct()
    )
    tin_components = Lookup(label_linked_components(tin_npi_pairs, "tin_value", "npi"))

    # All TINs of an NPI belong to one organization, so assign each NPI to its minimum TIN to avoid double counting.
    min_tin_by_npi = (
        tin_npi_pairs.filter(F.isnotnull("npi"))
        .groupBy("npi")
        .agg(F.min("tin_value").alias("tin_value"))
    )
    organizations = (
        tin_components.rows.join(
            min_tin_by_npi.groupBy("tin_value").count(), "tin_value", "left"
        )
        .groupBy("component")
        .agg(
            F.min("tin_value").alias("organization"),
            F.count("*").alias("organization_tins"),
            F.zeroifnull(F.sum("count")).alias("organization_npis"),
        )
    )
    return join_lookup(tin_components.rows, organizations, ["component"]).drop(
        "component"
    )


def resolve_employers(toc: DataFrame) -> DataFrame:
    """Group employer names into connected components by shared plan IDs and attach each group's latest name."""
    by_plan = toc.filter(F.isnotnull("employer")).groupBy(
        "employer", F.nullif("plan_id", F.lit("")).alias("plan_id")
    )
    plans = materialize(by_plan.agg(F.max("date").alias("date")))
    latest_dates = plans.groupBy("employer").agg(F.max("date").alias("date"))
    employers = materialize(
        label_linked_components(plans, "employer", "plan_id").join(
            latest_dates, "employer"
        )
    )
    employer_groups = employers.groupBy("component").agg(
        F.min("employer").alias("employer_group"),
        F.count("*").alias("group_size"),
        F.max(F.struct("date", "employer"))["employer"].alias("latest_name"),
    )
    return join_lookup(employers, employer_groups, ["component"]).drop(
        "component", "date"
    )
