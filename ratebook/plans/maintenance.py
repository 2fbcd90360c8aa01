"""Maintenance jobs for previously loaded data. Each writes a new version of its table atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.fields import field_or_default, list_length
from ratebook.functions.identifiers import is_npi, repair_tin
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.operators.toc import get_latest_plan_per_file
from ratebook.plans.warehouse import Warehouse
from ratebook.schemas import PLAN_COLUMNS


def backfill_plan_metadata(warehouse: Warehouse) -> DataFrame:
    """Backfill plan columns for allowed amounts loaded before their file was listed in a table of contents.

    Returns one row per file that had rows without plan metadata, with their count and the matching plan, if any.
    """
    amounts = warehouse.amounts.read()
    is_missing_plan = F.coalesce(*PLAN_COLUMNS).isNull()
    plans = get_latest_plan_per_file(warehouse.toc.read()).select(
        "fn", F.struct(*PLAN_COLUMNS).alias("plan")
    )
    missing_plan_counts = (
        amounts.filter(is_missing_plan)
        .groupBy("fn")
        .agg(F.count("*").alias("bare_rows"))
    )
    plan_lookup = Lookup(missing_plan_counts.join(plans, "fn", "left"))

    updates = {
        name: F.when(is_missing_plan, F.col("plan")[name]).otherwise(F.col(name))
        for name in PLAN_COLUMNS
    }
    warehouse.amounts.replace(
        join_lookup(amounts, plan_lookup, ["fn"], "left").withColumns(updates)
    )
    return plan_lookup.rows.select(
        "fn", "bare_rows", F.isnotnull("plan").alias("matched"), "plan.*"
    )


def deduplicate_rates(warehouse: Warehouse) -> DataFrame:
    """Publish the deduplicated rate table, with each row's occurrence count in ``copies``."""
    rates = warehouse.rates.read()
    return warehouse.publish(
        "distinct_rates",
        rates.groupBy(*rates.columns).agg(F.count("*").alias("copies")),
    )


def repair_provider_identifiers(warehouse: Warehouse) -> DataFrame:
    """Publish the provider table with normalized identifiers; rows without a valid TIN are also quarantined."""
    repaired = warehouse.publish(
        "repaired_providers", repair_identifiers(warehouse.providers.read())
    )
    warehouse.publish("quarantined_providers", repaired.filter(F.isnull("tin_value")))
    return repaired


def repair_identifiers(providers: DataFrame) -> DataFrame:
    """Normalize each provider row's TIN, drop malformed NPIs, and deduplicate and sort the remaining NPIs."""
    tin_type = F.lower(F.trim("tin_type"))
    npis = field_or_default(
        F.sort_array(F.array_distinct(F.filter("npi_lst", is_npi))), []
    )
    return providers.withColumn("npis", npis).select(
        "source",
        "provider_group_id",
        F.col("tin_value").alias("raw_tin"),
        tin_type.alias("tin_type"),
        repair_tin(F.col("tin_value"), tin_type).alias("tin_value"),
        F.col("npis").alias("npi_lst"),
        (list_length("npi_lst") - list_length("npis")).alias("dropped_npis"),
    )
