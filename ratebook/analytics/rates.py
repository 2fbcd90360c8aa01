"""Negotiated rate analytics by service, place of service, plan and month."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.fields import dashed_date, split_codes
from ratebook.functions.names import file_date
from ratebook.operators.joins import join_groups, join_lookup
from ratebook.operators.prices import (
    PRICE_KEY,
    MonthlyPrices,
    filter_dollar_rates,
    has_code,
    is_valid_dollar_rate,
    is_in_dollars,
)
from ratebook.operators.quantiles import MEDIAN, exact_quantiles
from ratebook.operators.similarity import find_similar_sets
from ratebook.operators.toc import get_listed_sources
from ratebook.schemas import BILLING_CODE_KEY, PROVIDER_GROUP
from ratebook.scratch import materialize
from ratebook.sources.files import union_batches

SERVICE_KEYS = [*BILLING_CODE_KEY, "billing_class"]
# The place-of-service code of a physician's office.
OFFICE_PLACE_OF_SERVICE = "11"
# Sentinel date for rates that never expire.
OPEN_ENDED_DATE = "9999-12-31"


def rate_statistics_by_code(rates: DataFrame) -> DataFrame:
    """Compute exact summary statistics of dollar rates per billing code and billing class."""
    prices = filter_dollar_rates(rates)
    quantiles = {
        "min_rate": Fraction(0),
        "p25_rate": Fraction(1, 4),
        "median_rate": MEDIAN,
        "p75_rate": Fraction(3, 4),
        "max_rate": Fraction(1),
    }
    totals = prices.groupBy(*SERVICE_KEYS).agg(
        F.count_distinct("source").alias("source_count"),
        F.avg("negotiated_rate").alias("mean_rate"),
    )
    statistics = join_groups(
        exact_quantiles(prices, SERVICE_KEYS, "negotiated_rate", quantiles),
        totals,
        SERVICE_KEYS,
    )
    return statistics.select(
        *SERVICE_KEYS,
        F.col("rows").alias("rate_rows"),
        "source_count",
        *quantiles,
        "mean_rate",
    )


def approx_rate_percentiles(rates: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p10, p50 and p90 per billing code and file date, with relative rank error at most 1/``accuracy``."""
    by_month = filter_dollar_rates(rates).groupBy(
        *BILLING_CODE_KEY, file_date("source").alias("file_date")
    )
    quantiles = {"p10_rate": 0.1, "p50_rate": 0.5, "p90_rate": 0.9}
    estimates = F.percentile_approx(
        "negotiated_rate", list(quantiles.values()), accuracy
    )
    percentile_cols = (estimates[i].alias(name) for i, name in enumerate(quantiles))
    return by_month.agg(F.count("*").alias("rate_rows"), *percentile_cols)


def rate_outliers(
    rates: DataFrame, factor: float = 8.0, min_rows: int = 20
) -> DataFrame:
    """Return dollar rates more than ``factor`` times above or below their service's median.

    Services with fewer than ``min_rows`` rates are skipped.
    """
    prices = filter_dollar_rates(rates).select(
        *PROVIDER_GROUP, *SERVICE_KEYS, "negotiated_rate"
    )
    medians = exact_quantiles(
        prices, SERVICE_KEYS, "negotiated_rate", {"median_rate": MEDIAN}
    )
    with_median = join_lookup(
        prices,
        medians.filter(F.col("rows") >= min_rows).drop("rows"),
        SERVICE_KEYS,
        nulls_match=True,
    )
    rate = F.col("negotiated_rate")
    median = F.col("median_rate")
    direction = F.when(rate > median * factor, "high").when(
        rate < median / factor, "low"
    )
    return with_median.withColumn("direction", direction).filter(
        F.isnotnull("direction")
    )


def frequent_price_points(rates: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Return finite dollar amounts with a frequency of at least 1/``inverse_support``, including zero and negatives.

    Amounts are in whole cents and highly repetitive, so with map-side aggregation exact counts cost no more than a
    sketch.
    """
    finite_rates = rates.filter(
        is_in_dollars() & (F.abs("negotiated_rate") < float("inf"))
    )
    counts = materialize(
        finite_rates.groupBy("negotiated_rate").agg(
            F.count("*").alias("estimated_rows")
        )
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(
        F.col("estimated_rows") * inverse_support >= F.col("total_rows")
    )


def rates_by_place_of_service(rates: DataFrame) -> DataFrame:
    """Compute the median dollar rate per billing code and place of service, and its ratio to the office median."""
    counts = (
        filter_dollar_rates(rates)
        .groupBy(*BILLING_CODE_KEY, "service_code", "negotiated_rate")
        .count()
    )
    exploded = counts.withColumn(
        "place", F.explode_outer(split_codes("service_code"))
    ).fillna({"place": ""})
    medians = materialize(
        exact_quantiles(
            exploded,
            [*BILLING_CODE_KEY, "place"],
            "negotiated_rate",
            {"median_rate": MEDIAN},
            weight="count",
        )
    )
    office_rates = medians.filter(F.col("place") == OFFICE_PLACE_OF_SERVICE).select(
        *BILLING_CODE_KEY, F.col("median_rate").alias("office_rate")
    )
    return join_lookup(medians, office_rates, BILLING_CODE_KEY, "left").select(
        *BILLING_CODE_KEY,
        "place",
        F.col("rows").alias("rate_rows"),
        "median_rate",
        (F.col("median_rate") / F.col("office_rate")).alias("ratio_to_office"),
    )


def rate_expirations(rates: DataFrame, expiry_window_days: int = 90) -> DataFrame:
    """Count each dated file's rates by expiration status as of publication, and find its next expiration date."""
    counts = rates.groupBy("source", "expiration_date").count()
    with_dates = counts.withColumns(
        {"file_date": file_date("source"), "expiry": dashed_date("expiration_date")}
    )
    days_to_expiry = F.datediff("expiry", "file_date")
    conditions = {
        "unreadable": F.isnull("expiry"),
        "open_ended": F.col("expiry") == F.lit(OPEN_ENDED_DATE).cast("date"),
        "expired": days_to_expiry < 0,
        "expiring": days_to_expiry <= expiry_window_days,
        "later": F.lit(True),
    }
    with_state = with_dates.withColumn(
        "state",
        F.coalesce(
            *(F.when(condition, state) for state, condition in conditions.items())
        ),
    )
    file_stats = with_state.groupBy("source").agg(
        F.max("file_date").alias("file_date"),
        *(
            F.sum(F.when(F.col("state") == state, F.col("count")).otherwise(0)).alias(
                state
            )
            for state in conditions
        ),
        F.min(F.when(F.col("state").isin("expiring", "later"), F.col("expiry"))).alias(
            "next_expiry"
        ),
    )
    return file_stats.filter(F.isnotnull("file_date"))


def monthly_rate_changes(rates: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the prices that were added, removed, raised or lowered between a network's consecutive files."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(new > old, "raised")
        .otherwise("lowered")
    )
    prices = MonthlyPrices(rates, providers)
    changes = prices.named(
        prices.snapshots.steps("negotiated_rate").filter(~old.eqNullSafe(new))
    )
    change_cols = (
        old.alias("old_rate"),
        new.alias("new_rate"),
        change_type.alias("change"),
    )
    return changes.select(
        "network", "file_date", *PRICE_KEY, "previous_date", *change_cols
    )


def billing_code_dictionary(rates: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return each code's most frequent name and description across both price tables, and its row count in each."""
    text_cols = [
        F.nullif(F.trim(field), F.lit("")).alias(field)
        for field in ("name", "description")
    ]
    combined = union_batches(
        rates.select(*BILLING_CODE_KEY, *text_cols, F.lit(True).alias("is_rate")),
        amounts.select(*BILLING_CODE_KEY, *text_cols, F.lit(False).alias("is_rate")),
    )
    text_counts = (
        combined.filter(has_code())
        .groupBy(*BILLING_CODE_KEY, "name", "description")
        .agg(F.count("*").alias("rows"), F.count_if("is_rate").alias("rates"))
        .unpivot(
            [*BILLING_CODE_KEY, "rows", "rates"],
            ["name", "description"],
            "field",
            "text",
        )
        .groupBy(*BILLING_CODE_KEY, "field", "text")
        .agg(F.sum("rows").alias("rows"), F.sum("rates").alias("rates"))
    )
    is_name = F.col("field") == "name"
    sort_key = F.when(F.isnotnull("text"), F.struct(-F.col("rows"), "text"))
    return text_counts.groupBy(*BILLING_CODE_KEY).agg(
        F.min(F.when(is_name, sort_key))["text"].alias("name"),
        F.min(F.when(~is_name, sort_key))["text"].alias("description"),
        F.count(F.when(is_name, F.col("text"))).alias("name_variants"),
        F.sum(F.when(is_name, F.col("rates"))).alias("rate_rows"),
        F.sum(F.when(is_name, F.col("rows") - F.col("rates"))).alias("amount_rows"),
    )


def rate_summary_cube(rates: DataFrame) -> DataFrame:
    """Compute row counts, file counts and the geometric mean price over a four-dimensional cube.

    ``rolled_up`` is the grouping ID, with one bit set per aggregated dimension. Rates are pre-aggregated to one row
    per file and cell, so the input to the cube's 16x expansion is small.
    """
    dimensions = [
        "reporting_entity_name",
        "billing_code_type",
        "billing_class",
        "negotiated_type",
    ]
    log_rate = F.when(is_valid_dollar_rate(), F.log("negotiated_rate"))
    pre_aggregated = rates.groupBy(*dimensions, "source").agg(
        F.count("*").alias("rows"),
        F.count(log_rate).alias("priced"),
        F.sum(log_rate).alias("log_total"),
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("rate_rows"),
        F.count_distinct("source").alias("source_count"),
        F.sum("priced").alias("dollar_rows"),
        F.exp(F.try_divide(F.sum("log_total"), F.sum("priced"))).alias("typical_rate"),
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "rate_rows",
        "source_count",
        "dollar_rows",
        "typical_rate",
    )


def plan_price_index(toc: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute a price index per plan and date: the geometric mean ratio of its dollar rates to their codes' medians.

    Rates are pre-aggregated per file before the join because many plans share the same file.
    """
    prices = filter_dollar_rates(rates).select(
        "source", *BILLING_CODE_KEY, "negotiated_rate"
    )
    market_medians = exact_quantiles(
        prices, BILLING_CODE_KEY, "negotiated_rate", {"median": MEDIAN}
    ).drop("rows")
    file_totals = (
        join_lookup(prices, market_medians, BILLING_CODE_KEY)
        .groupBy("source")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.log("negotiated_rate") - F.log("median")).alias("log_total"),
        )
    )
    plan_keys = ["employer", "plan_id", "plan_name", "date"]
    return (
        join_lookup(get_listed_sources(toc, plan_keys), file_totals, ["source"])
        .groupBy(*plan_keys)
        .agg(
            F.count("*").alias("source_count"),
            F.sum("rows").alias("rate_rows"),
            F.exp(F.sum("log_total") / F.sum("rows")).alias("price_index"),
        )
    )


def similar_rate_files(
    rates: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all file pairs whose (code, rate) sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(
        filter_dollar_rates(rates),
        "source",
        [*BILLING_CODE_KEY, "negotiated_rate"],
        threshold,
    )
    return pairs.select("a", "b", "shared", "jaccard").toDF(
        "source_a", "source_b", "shared_prices", "similarity"
    )
