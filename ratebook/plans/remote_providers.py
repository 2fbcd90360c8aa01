"""Loading the in-network files whose provider groups lie in other files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.elements import has_inline_rate
from ratebook.functions.names import IN_NETWORK
from ratebook.operators.in_network import (
    flatten_provider_groups,
    negotiated_rates,
    explode_price_provider_pairs,
)
from ratebook.operators.joins import Lookup, join_lookup, join_partners
from ratebook.operators.ledger import bad_files, get_unfinished_files
from ratebook.plans.loads import write_load
from ratebook.plans.warehouse import Warehouse
from ratebook.scratch import materialize
from ratebook.sources.documents import (
    MISSING,
    OK,
    UNSUPPORTED,
    read_in_network,
    read_provider_groups,
)
from ratebook.sources.hosts import DocumentSource, fetch_documents

# Status of a valid provider group file with no groups array, e.g. because it only references another file.
NO_GROUPS = "no_groups"

_REFERENCE_COLUMNS = ["file_name", "source", "provider_group_id", "location"]


def resolve_remote_provider_references(
    files: DataFrame, document_source: DocumentSource, warehouse: Warehouse
) -> DataFrame:
    """Fetch each provider group file referenced by unfinished files once, and load the files that fully resolve.

    Unresolved locations and files that remain unsupported are recorded as rejects and retried on the next run.
    Returns the loaded provider rows with their remote ``location``, if any, and the count (``rate_rows``)
    and maximum (``max_rate``) of the rates that reference them.
    """
    parts = read_in_network(get_unfinished_files(files, warehouse.ledger.read())).parts(
        with_unsupported=True
    )
    is_remote = F.isnull("provider_groups") & (
        F.schema_of_variant("location") == "STRING"
    )
    references = parts.select(
        "file_name", "source", F.inline("provider_references")
    ).withColumn("location", F.when(is_remote, F.col("location").cast("string")))
    pending_refs = materialize(
        references.filter(F.isnull("provider_groups")).select(*_REFERENCE_COLUMNS)
    )
    groups, locations = _fetch_groups(
        pending_refs.select("location").dropna().distinct(), document_source
    )
    file_statuses = materialize(
        _get_file_statuses(
            join_lookup(pending_refs, locations, ["location"], "left"), parts
        )
    )
    unresolved = bad_files(locations.rows.withColumnRenamed("location", "file_name"))
    warehouse.reject(
        "resolve_remote_provider_references", unresolved.union(bad_files(file_statuses))
    )

    resolved_files = Lookup(
        file_statuses.filter(F.col("status") == OK).select("file_name")
    )
    parts, references, pending_refs = (
        join_lookup(df, resolved_files, ["file_name"], "left_semi")
        for df in (parts, references, pending_refs)
    )
    providers = flatten_provider_groups(references, *_REFERENCE_COLUMNS).unionByName(
        join_partners(pending_refs, groups, ["location"])
    )
    rates = explode_price_provider_pairs(negotiated_rates(parts), fans_out=True)
    rates_by_group = rates.groupBy(
        "file_name", F.col("provider_reference").alias("provider_group_id")
    )
    rate_stats = Lookup(
        rates_by_group.agg(
            F.count("*").alias("rate_rows"), F.max("negotiated_rate").alias("max_rate")
        )
    )

    outcomes = (
        file_statuses.join(
            rate_stats.rows.groupBy("file_name").agg(
                F.sum("rate_rows").alias("price_rows")
            ),
            "file_name",
            "left",
        )
        .join(
            providers.groupBy("file_name").agg(F.count("*").alias("provider_rows")),
            "file_name",
            "left",
        )
        .fillna(0)
    )
    outputs = {warehouse.providers: providers, warehouse.rates: rates}
    write_load(materialize(outcomes), IN_NETWORK, outputs, "source", warehouse.ledger)
    enriched = join_lookup(
        providers, rate_stats, ["file_name", "provider_group_id"], "left"
    ).fillna({"rate_rows": 0})
    return enriched.select(
        *_REFERENCE_COLUMNS[1:],
        "tin_type",
        "tin_value",
        "npi_lst",
        "rate_rows",
        "max_rate",
    )


def _fetch_groups(
    locations: DataFrame, document_source: DocumentSource
) -> tuple[DataFrame, Lookup]:
    """Fetch the locations, and return their provider rows and a lookup of each location's ``status``."""
    documents = read_provider_groups(
        fetch_documents(locations.toDF("url"), document_source)
    )
    status = F.when(F.col("has_list") == 0, NO_GROUPS).otherwise(F.col("status"))
    statuses = documents.files.select(
        F.col("file_name").alias("location"), status.alias("status")
    )
    groups = flatten_provider_groups(
        documents.parts().withColumnRenamed("file_name", "location"), "location"
    )
    return groups, Lookup(
        locations.join(statuses, "location", "left").fillna({"status": MISSING})
    )


def _get_file_statuses(pending_refs: DataFrame, parts: DataFrame) -> DataFrame:
    """Return a ``status`` per file with remote references: OK if all references resolve and it has no inline rates."""
    all_resolved = F.every(F.col("status").eqNullSafe(OK)).alias("resolved")
    ref_stats = pending_refs.groupBy("file_name", "source").agg(
        all_resolved, F.count("location").alias("links")
    )
    inline_counts = parts.groupBy("file_name").agg(
        F.count_if(F.exists("in_network", has_inline_rate)).alias("inline")
    )
    status = (
        F.when(F.col("resolved") & (F.col("inline") == 0), OK)
        .otherwise(UNSUPPORTED)
        .alias("status")
    )
    return (
        ref_stats.filter(F.col("links") > 0)
        .join(inline_counts, "file_name")
        .select("file_name", "source", status)
    )
