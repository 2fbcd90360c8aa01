"""Shared filters and joins for price analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.identifiers import is_npi, is_usable_tin
from ratebook.functions.names import file_date, file_network
from ratebook.operators.joins import Lookup, join_lookup, join_partners
from ratebook.operators.quantiles import MEDIAN, exact_quantiles, sort_based_medians
from ratebook.operators.snapshots import Snapshots
from ratebook.schemas import BILLING_CODE_KEY, PROVIDER_GROUP
from ratebook.scratch import materialize
from ratebook.session import ROWS_PER_TASK

# The negotiated type whose rate is a percentage of the billed charge, not a dollar amount.
PERCENTAGE = "percentage"

PRICE_KEY = ["tin_value", *BILLING_CODE_KEY]
PROVIDER_GROUP_KEY = ["file_id", "provider_reference"]


def has_code() -> Column:
    return F.isnotnull("billing_code_type") & F.isnotnull("billing_code")


def is_in_dollars() -> Column:
    return ~F.col("negotiated_type").eqNullSafe(PERCENTAGE)


def is_positive(column: str) -> Column:
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def is_valid_dollar_rate() -> Column:
    """Check that a rate has a billing code and is a finite, positive dollar amount."""
    return has_code() & is_positive("negotiated_rate") & is_in_dollars()


def filter_dollar_rates(rates: DataFrame) -> DataFrame:
    return rates.filter(is_valid_dollar_rate())


def filter_paid_amounts(amounts: DataFrame) -> DataFrame:
    """Keep out-of-network rows with a billing code and finite, positive billed and allowed amounts."""
    return amounts.filter(
        has_code() & is_positive("billed_charge") & is_positive("allowed_amount")
    )


def with_network_and_file_date(df: DataFrame) -> DataFrame:
    """Add ``network`` and ``file_date``, parsed from ``source``, and drop rows where either is null."""
    parsed = df.withColumns(
        {"network": file_network("source"), "file_date": file_date("source")}
    )
    return parsed.filter(F.isnotnull("network") & F.isnotnull("file_date"))


def explode_npis(df: DataFrame) -> DataFrame:
    """Explode ``npi_lst`` into an ``npi`` column, keeping only ten-digit values."""
    return df.withColumn("npi", F.explode("npi_lst")).filter(is_npi(F.col("npi")))


def rename_provider_join_keys(providers: DataFrame) -> DataFrame:
    """Rename the provider table's join keys to match the rate table."""
    return providers.withColumnRenamed("provider_group_id", "provider_reference")


def get_group_tins(providers: DataFrame) -> DataFrame:
    """Return the distinct usable TINs of each provider group."""
    return (
        _filter_usable_tins(providers).select(*PROVIDER_GROUP, "tin_value").distinct()
    )


def compute_tin_prices(
    rates: DataFrame, providers: DataFrame, *extra_keys: str
) -> DataFrame:
    """Compute the median dollar rate (``price``) and rate count (``rows``) per TIN, billing code and ``extra_keys``.

    Identical rates within a provider group are pre-aggregated, so each is joined to the group's TINs only once.
    Skewed TINs, which could exceed the per-task row limit for one code, are detected up front from the join inputs.
    """
    files = Lookup(_assign_file_ids(providers))
    tins = Lookup(get_tins_by_file_id(providers, files))
    dollar_rates = rekey_by_file_id(
        filter_dollar_rates(rates),
        files,
        *BILLING_CODE_KEY,
        *extra_keys,
        "negotiated_rate",
    )
    rate_counts = Lookup(
        dollar_rates.groupBy(*dollar_rates.columns).agg(F.count("*").alias("weight"))
    )
    keys = [*PRICE_KEY, *extra_keys]

    def compute_medians_by_sort(tin_subset: DataFrame | Lookup) -> DataFrame:
        with_tins = join_partners(rate_counts.rows, tin_subset, PROVIDER_GROUP_KEY)
        return sort_based_medians(with_tins, keys, "negotiated_rate", "price", "weight")

    max_rows = ROWS_PER_TASK.of(rates.sparkSession)
    if (
        rate_counts.count <= max_rows
        or not (
            skewed_keys := _find_skewed_tins(rate_counts.rows, tins.rows, max_rows)
        ).count
    ):
        return compute_medians_by_sort(tins)
    skewed_tins, other_tins = (
        join_lookup(tins.rows, skewed_keys, ["tin_value"], how)
        for how in ("left_semi", "left_anti")
    )
    skewed_rates = join_partners(rate_counts.rows, skewed_tins, PROVIDER_GROUP_KEY)
    return exact_quantiles(
        skewed_rates, keys, "negotiated_rate", {"price": MEDIAN}, "weight"
    ).unionByName(compute_medians_by_sort(other_tins))


class MonthlyPrices:
    """The lowest ``negotiated_rate`` per network, file date, TIN and billing code, exposed as :attr:`snapshots`.

    Provider group ids change between months, so prices are tracked by TIN. A network has a snapshot for each date
    with at least one price. Networks are keyed by ``network_id``; use :meth:`named` to restore their names.
    """

    def __init__(self, rates: DataFrame, providers: DataFrame):
        dated_files = materialize(
            with_network_and_file_date(_assign_file_ids(providers))
        )
        self._files = Lookup(
            dated_files.withColumn(
                "network_id", F.min("file_id").over(Window.partitionBy("network"))
            )
        )
        tins = Lookup(get_tins_by_file_id(providers, self._files))
        snapshot_key = ["network_id", "file_date"]
        dollar_rates = rekey_by_file_id(
            filter_dollar_rates(rates),
            self._files,
            *snapshot_key,
            *BILLING_CODE_KEY,
            "negotiated_rate",
        )

        by_tin = join_partners(dollar_rates, tins, PROVIDER_GROUP_KEY).groupBy(
            *snapshot_key, *PRICE_KEY
        )
        prices = by_tin.agg(F.min("negotiated_rate").alias("negotiated_rate"))
        dates = join_lookup(
            dollar_rates.select(*PROVIDER_GROUP_KEY, *snapshot_key).distinct(),
            tins,
            PROVIDER_GROUP_KEY,
        )
        self.snapshots = Snapshots(
            prices, dates, series=["network_id"], date="file_date", item=PRICE_KEY
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``network_id`` with ``network`` as the first column."""
        networks = self._files.narrowed(F.col("file_id").alias("network_id"), "network")
        return join_lookup(df, networks, ["network_id"]).select(
            "network", *df.drop("network_id").columns
        )


class PricedServices:
    """The rate count (``rate_rows``) per provider group and billing code, exposed as :attr:`rows`.

    Sources are keyed by the ``file_id`` assigned in :attr:`files`; use :meth:`named` to restore their names.
    """

    def __init__(self, rates: DataFrame):
        self.files = Lookup(_assign_file_ids(rates))
        coded_rates = join_lookup(
            rates.filter(has_code()), self.files, ["source"], nulls_match=True
        )
        self.rows = coded_rates.groupBy(*PROVIDER_GROUP_KEY, *BILLING_CODE_KEY).agg(
            F.count("*").alias("rate_rows")
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``file_id`` with ``source`` as the first column."""
        return join_lookup(df, self.files, ["file_id"]).select(
            "source", *df.drop("file_id").columns
        )


def _find_skewed_tins(rate_counts: DataFrame, tins: DataFrame, max_rows: int) -> Lookup:
    """Find TINs that could exceed ``max_rows`` for one code, by summing their groups' largest per-code row counts."""
    code_counts = rate_counts.groupBy(*PROVIDER_GROUP_KEY, *BILLING_CODE_KEY).count()
    max_counts = code_counts.groupBy(*PROVIDER_GROUP_KEY).agg(
        F.max("count").alias("most")
    )
    upper_bounds = (
        tins.join(max_counts, PROVIDER_GROUP_KEY)
        .groupBy("tin_value")
        .agg(F.sum("most").alias("bound"))
    )
    return Lookup(upper_bounds.filter(F.col("bound") > max_rows).select("tin_value"))


def _assign_file_ids(df: DataFrame) -> DataFrame:
    """Assign a surrogate ``file_id`` to each source. Callers must materialize the result to keep the ids stable.

    The id replaces the file key, which is several times the size of the rest of a price row.
    """
    return (
        df.select("source")
        .distinct()
        .withColumn("file_id", F.monotonically_increasing_id())
    )


def rekey_by_file_id(df: DataFrame, files: Lookup, *columns: str) -> DataFrame:
    return join_lookup(df, files, ["source"]).select(*PROVIDER_GROUP_KEY, *columns)


def get_tins_by_file_id(providers: DataFrame, files: Lookup) -> DataFrame:
    return rekey_by_file_id(
        _filter_usable_tins(providers), files, "tin_value"
    ).distinct()


def _filter_usable_tins(providers: DataFrame) -> DataFrame:
    return rename_provider_join_keys(providers).filter(
        is_usable_tin(F.col("tin_value"))
    )
