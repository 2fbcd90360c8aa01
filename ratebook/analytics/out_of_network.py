"""Reports on out-of-network billed charges and allowed amounts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.identifiers import is_usable_tin
from ratebook.functions.names import file_date
from ratebook.operators.joins import Lookup, join_groups, join_lookup, join_partners
from ratebook.operators.prices import filter_dollar_rates, filter_paid_amounts
from ratebook.operators.quantiles import MEDIAN, exact_quantiles
from ratebook.operators.toc import get_listed_sources
from ratebook.schemas import BILLING_CODE_KEY
from ratebook.scratch import materialize

_AMOUNT_COLUMNS = ["allowed_amount", "billed_charge"]


def allowed_amount_statistics(amounts: DataFrame) -> DataFrame:
    """Compute billed and allowed quantiles and the overall allowed-to-billed ratio by code and reporting entity."""
    keys = [*BILLING_CODE_KEY, "reporting_entity_name"]
    payments = filter_paid_amounts(amounts)
    quantile_levels = {"median": MEDIAN, "p80": Fraction(4, 5)}
    quantiles = (
        exact_quantiles(
            payments.unpivot(keys, _AMOUNT_COLUMNS, "measure", "amount"),
            [*keys, "measure"],
            "amount",
            quantile_levels,
        )
        .groupBy(*keys)
        .agg(
            _pivot_measure("allowed_amount", "median").alias("median_allowed"),
            _pivot_measure("billed_charge", "median").alias("median_billed"),
            _pivot_measure("billed_charge", "p80").alias("p80_billed"),
        )
    )
    totals = payments.groupBy(*keys).agg(
        F.count("*").alias("payment_rows"),
        F.count_distinct(
            F.when(is_usable_tin(F.col("tin_value")), F.col("tin_value"))
        ).alias("tin_count"),
        (F.sum("allowed_amount") / F.sum("billed_charge")).alias("allowed_share"),
    )
    return join_groups(totals, quantiles, keys).select(
        *keys,
        "payment_rows",
        "tin_count",
        "median_allowed",
        "median_billed",
        "p80_billed",
        "allowed_share",
    )


def in_versus_out_of_network(rates: DataFrame, amounts: DataFrame) -> DataFrame:
    """Compare median negotiated, allowed and billed amounts for each code and billing class in either input."""
    keys = [*BILLING_CODE_KEY, "billing_class"]
    negotiated_rates = filter_dollar_rates(rates).unpivot(
        keys, ["negotiated_rate"], "measure", "amount"
    )
    combined_amounts = negotiated_rates.unionByName(
        filter_paid_amounts(amounts).unpivot(keys, _AMOUNT_COLUMNS, "measure", "amount")
    )
    return (
        exact_quantiles(
            combined_amounts, [*keys, "measure"], "amount", {"median": MEDIAN}
        )
        .groupBy(*keys)
        .agg(
            F.zeroifnull(_pivot_measure("negotiated_rate", "rows")).alias("rate_rows"),
            F.zeroifnull(_pivot_measure("allowed_amount", "rows")).alias(
                "payment_rows"
            ),
            _pivot_measure("negotiated_rate", "median").alias("median_negotiated"),
            _pivot_measure("allowed_amount", "median").alias("median_allowed"),
            _pivot_measure("billed_charge", "median").alias("median_billed"),
        )
        .withColumn(
            "allowed_to_negotiated",
            F.col("median_allowed") / F.col("median_negotiated"),
        )
    )


def balance_billing_exposure(amounts: DataFrame) -> DataFrame:
    """Summarize charges in excess of the allowed amount, which members may owe, by employer, plan and month."""
    excess_charge = F.greatest(
        F.col("billed_charge") - F.col("allowed_amount"), F.lit(0.0)
    )
    return (
        filter_paid_amounts(amounts)
        .groupBy(
            "employer", "plan_id", F.trunc("last_updated_on", "month").alias("month")
        )
        .agg(
            F.count("*").alias("payment_rows"),
            F.count_if(excess_charge > 0).alias("rows_with_gap"),
            F.sum("billed_charge").alias("billed_total"),
            F.sum(excess_charge).alias("gap_total"),
            F.max(excess_charge).alias("largest_gap"),
        )
    )


def contracted_providers_paid_out_of_network(
    amounts: DataFrame, toc: DataFrame, providers: DataFrame
) -> DataFrame:
    """Find TINs paid as out-of-network in a month when the same employer's network files listed them.

    ``contracts`` counts those files. Payments are pre-aggregated so join fan-out cannot inflate the totals. To limit
    skew, each aggregate is then joined to either its employer's files or its TIN's files, whichever set is smaller.
    """
    employer_month_keys = ["employer", "file_date"]
    payments = (
        filter_paid_amounts(amounts)
        .filter(is_usable_tin(F.col("tin_value")))
        .groupBy("employer", file_date("fn").alias("file_date"), "tin_value")
        .agg(
            F.count("*").alias("payment_rows"),
            F.sum("billed_charge").alias("billed_total"),
            F.sum("allowed_amount").alias("allowed_total"),
        )
    )
    employer_sources = Lookup(
        get_listed_sources(
            toc.withColumnRenamed("date", "file_date"), employer_month_keys
        )
    )
    tin_sources = Lookup(providers.select("tin_value", "source").distinct())

    payments_with_counts = join_lookup(
        payments,
        employer_sources.rows.groupBy(*employer_month_keys).agg(
            F.count("*").alias("employer_files")
        ),
        employer_month_keys,
    )
    tin_file_counts = tin_sources.rows.groupBy("tin_value").agg(
        F.count("*").alias("tin_files")
    )
    payments_with_counts = materialize(
        join_lookup(payments_with_counts, tin_file_counts, ["tin_value"])
    )
    should_join_by_employer = F.col("employer_files") <= F.col("tin_files")
    employer_candidates = join_partners(
        payments_with_counts.filter(should_join_by_employer),
        employer_sources,
        employer_month_keys,
    )
    tin_candidates = join_partners(
        payments_with_counts.filter(~should_join_by_employer),
        tin_sources,
        ["tin_value"],
    )
    contracts = join_lookup(
        employer_candidates, tin_sources, ["tin_value", "source"], "left_semi"
    ).unionByName(
        join_lookup(
            tin_candidates,
            employer_sources,
            [*employer_month_keys, "source"],
            "left_semi",
        )
    )
    payment_aggs = [
        F.max(name).alias(name)
        for name in ("payment_rows", "billed_total", "allowed_total")
    ]
    return contracts.groupBy(*employer_month_keys, "tin_value").agg(
        F.count("*").alias("contracts"), *payment_aggs
    )


def _pivot_measure(measure: str, column: str) -> Column:
    """Return an aggregate expression that selects ``column`` for ``measure`` from a group with one row per measure."""
    return F.max(F.when(F.col("measure") == measure, F.col(column)))
