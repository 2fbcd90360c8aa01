"""Tables derived from the loaded rates: current prices, price history, and rates by tax entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import Lookup, join_lookup, join_partners
from ratebook.operators.prices import (
    PRICE_KEY,
    MonthlyPrices,
    rename_provider_join_keys,
)
from ratebook.plans.warehouse import Warehouse
from ratebook.schemas import BILLING_CODE_KEY, PROVIDER_GROUP
from ratebook.sources.tables import FolderTable

CURRENT_RATES_SCHEMA = """
    network STRING, tin_value STRING, billing_code_type STRING, billing_code STRING,
    negotiated_rate DOUBLE, as_of DATE, first_seen DATE, is_current BOOLEAN"""


def upsert_current_rates(
    rates: DataFrame, providers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert one or more monthly loads into the current rates table, and return the table.

    Each key keeps its most recent price, so loads are idempotent and may arrive out of order. ``is_current``
    flags keys present in their network's latest file. Only the partitions of the incoming networks are rewritten.
    """
    table = FolderTable(
        warehouse.spark,
        warehouse.path("current_rates"),
        CURRENT_RATES_SCHEMA,
        file_key="network",
    )
    loads = MonthlyPrices(rates, providers)
    load_dates = loads.named(loads.snapshots.calendar.rows).select(
        "network", "file_date"
    )
    networks = Lookup(load_dates.select("network").distinct())
    existing = table.read_files(networks)
    incoming = loads.snapshots.rows.groupBy("network_id", *PRICE_KEY).agg(
        F.max_by("negotiated_rate", "file_date").alias("new_rate"),
        F.max("file_date").alias("last_date"),
        F.min("file_date").alias("first_date"),
    )
    as_of = F.greatest("as_of", "last_date")
    latest_rate = F.least(
        F.when(F.col("as_of") == as_of, F.col("negotiated_rate")),
        F.when(F.col("last_date") == as_of, F.col("new_rate")),
    )
    merged = existing.join(
        loads.named(incoming), ["network", *PRICE_KEY], "full"
    ).withColumns(
        {
            "negotiated_rate": latest_rate,
            "as_of": as_of,
            "first_seen": F.least("first_seen", "first_date"),
        }
    )

    latest_dates = (
        existing.select("network", "as_of")
        .union(load_dates)
        .groupBy("network")
        .agg(F.max("as_of").alias("latest"))
    )
    flagged = join_lookup(merged, latest_dates, ["network"]).withColumn(
        "is_current", F.col("as_of") == F.col("latest")
    )
    table.replace_files(flagged, networks)
    return table.read()


def build_rate_history(warehouse: Warehouse) -> DataFrame:
    """Publish the price history per network, TIN and billing code, with each price's validity period."""
    prices = MonthlyPrices(warehouse.rates.read(), warehouse.providers.read())
    return warehouse.publish(
        "rate_history", prices.named(prices.snapshots.periods("negotiated_rate"))
    )


def build_rates_by_provider(warehouse: Warehouse) -> DataFrame:
    """Publish every rate once per tax entity in its provider group, or once with nulls if the group is unmatched."""
    npis = rename_provider_join_keys(warehouse.providers.read()).withColumn(
        "npi", F.explode_outer("npi_lst")
    )
    tax_entities = npis.groupBy(*PROVIDER_GROUP, "tin_type", "tin_value").agg(
        F.count_distinct("npi").alias("npi_count")
    )
    rate_columns = [
        *BILLING_CODE_KEY,
        "billing_class",
        "service_code",
        "billing_code_modifier",
        "negotiated_type",
        "negotiated_rate",
    ]
    resolved = join_partners(
        warehouse.rates.read().select(*PROVIDER_GROUP, *rate_columns),
        tax_entities,
        PROVIDER_GROUP,
        "left",
    )
    return warehouse.publish(
        "rates_by_provider", resolved.select(*tax_entities.columns, *rate_columns)
    )
