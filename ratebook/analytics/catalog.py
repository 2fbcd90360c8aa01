"""Reports on the insurer's published files and their load coverage in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.names import file_date, file_employer, file_kind, file_network
from ratebook.functions.urls import location_kind, query_param, url_file_name
from ratebook.operators.joins import join_lookup
from ratebook.operators.ledger import get_completed_sources
from ratebook.operators.manifests import get_latest_manifests
from ratebook.operators.selection import (
    get_distinct_locations,
    filter_in_network_files,
    filter_in_network_urls,
    filter_price_file_urls,
    with_file_names,
)
from ratebook.operators.snapshots import Snapshots
from ratebook.operators.toc import (
    filter_allowed_amount_entries,
    get_listed_sources,
    latest_plan_agg,
    select_plan_metadata,
)
from ratebook.schemas import PLAN_COLUMNS
from ratebook.scratch import materialize

PLAN = ["employer", "plan_id", "plan_name"]


def price_file_catalog(toc: DataFrame) -> DataFrame:
    """Return each distinct location with its file names, kind, usage counts and a flag for local name collisions."""
    by_location = toc.filter(F.isnotnull("location")).groupBy("location")
    usage_counts = by_location.agg(
        F.count("*").alias("toc_rows"), F.count_distinct("employer").alias("employers")
    )
    locations = materialize(with_file_names(usage_counts))
    has_name_conflict = F.min("remote_name") != F.max("remote_name")
    conflicts = locations.groupBy("file_name").agg(
        has_name_conflict.alias("name_conflict")
    )
    return join_lookup(locations, conflicts, ["file_name"]).select(
        "location",
        query_param("location", "fd").alias("folder"),
        "remote_name",
        "file_name",
        F.col("source").alias("file_key"),
        location_kind(F.col("location")).alias("kind"),
        "toc_rows",
        "employers",
        "name_conflict",
    )


def download_backlog(
    toc: DataFrame, landed_files: DataFrame, processed_sources: DataFrame
) -> DataFrame:
    """Count listed files, pending downloads and pending files with an empty local copy, by kind and publication folder."""
    locations = with_file_names(filter_price_file_urls(get_distinct_locations(toc)))
    files = (
        locations.select(
            "kind", query_param("location", "fd").alias("folder"), "file_name", "source"
        )
        .distinct()
        .join(landed_files.select("file_name", "size_bytes"), "file_name", "left")
        .join(
            processed_sources.select("source", F.lit(True).alias("held")).distinct(),
            "source",
            "left",
        )
    )
    is_pending = F.isnull("held") & (F.zeroifnull("size_bytes") <= 0)
    return files.groupBy("kind", "folder").agg(
        F.count("*").alias("listed_files"),
        F.count_if(is_pending).alias("pending_files"),
        F.count_if(is_pending & F.isnotnull("size_bytes")).alias("empty_files"),
    )


def landing_inventory(landed_files: DataFrame) -> DataFrame:
    """Summarize landed file counts and sizes by kind and publication date, using only the file listing."""
    groups = landed_files.groupBy(
        file_kind(F.col("file_name")).alias("kind"),
        file_date("file_name").alias("file_date"),
    )
    return groups.agg(
        F.count("*").alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min(F.struct(-F.col("size_bytes"), "file_name"))["file_name"].alias(
            "largest_file"
        ),
        F.max("modified_at").alias("last_modified"),
    )


def manifest_changes(manifest_lines: DataFrame) -> DataFrame:
    """Compare the two latest manifests, returning each employer's URL counts and status (added, dropped or kept)."""
    latest_manifests = materialize(get_latest_manifests(manifest_lines, 2))
    flagged_manifests = latest_manifests.withColumn(
        "is_latest", F.col("stamp") == latest_manifests.agg(F.max("stamp")).scalar()
    )
    urls = (
        manifest_lines.join(F.broadcast(flagged_manifests), "manifest_path")
        .select("is_latest", "line")
        .distinct()
    )
    employers = urls.groupBy(
        file_employer(url_file_name("line")).alias("employer")
    ).agg(
        F.count_if(~F.col("is_latest")).alias("urls_before"),
        F.count_if("is_latest").alias("urls_now"),
    )
    change_type = (
        F.when(F.col("urls_before") == 0, "added")
        .when(F.col("urls_now") == 0, "dropped")
        .otherwise("kept")
    )
    return employers.filter(F.isnotnull("employer")).withColumn("change", change_type)


def plan_attribution(toc: DataFrame) -> DataFrame:
    """Return the plan assigned to each allowed-amount file on load, and how many plans and employers share the file."""
    return (
        select_plan_metadata(filter_allowed_amount_entries(toc))
        .groupBy("fn")
        .agg(
            *(latest_plan_agg()[name].alias(name) for name in PLAN_COLUMNS),
            F.count_distinct("plan_id").alias("plan_ids"),
            F.count_distinct("employer").alias("employers"),
        )
    )


def employer_load_coverage(
    toc: DataFrame, ledger: DataFrame, rates: DataFrame
) -> DataFrame:
    """Per employer and date: its in-network files, the loaded ones and their rows, and the next one to load."""
    listed_files = filter_in_network_files(
        get_listed_sources(toc.filter(F.isnotnull("employer")), ["employer", "date"])
    )
    loaded_files = (
        get_completed_sources(ledger)
        .join(rates.groupBy("source").count(), "source", "left")
        .fillna({"count": 0})
    )
    return (
        join_lookup(listed_files, loaded_files, ["source"], "left")
        .groupBy("employer", "date")
        .agg(
            F.count("*").alias("listed_files"),
            F.count("count").alias("completed_files"),
            F.zeroifnull(F.sum("count")).alias("rate_rows"),
            F.min(F.when(F.isnull("count"), F.col("source"))).alias("next_file"),
        )
    )


def plan_network_changes(toc: DataFrame) -> DataFrame:
    """Return the networks added to or removed from each plan between its consecutive table-of-contents snapshots."""
    toc_entries = filter_in_network_urls(toc).filter(
        F.isnotnull("employer") & F.isnotnull("date")
    )
    networks = get_listed_sources(toc_entries, [*PLAN, "date"]).select(
        *PLAN, "date", file_network("source").alias("network")
    )
    plan_networks = materialize(
        networks.filter(F.isnotnull("network"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    transitions = Snapshots(
        plan_networks, plan_networks, series=PLAN, date="date", item=["network"]
    ).steps("listed")
    change_type = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed")
    return transitions.select(
        *PLAN, "date", "network", "previous_date", change_type.alias("change")
    ).filter(F.isnotnull("change"))
