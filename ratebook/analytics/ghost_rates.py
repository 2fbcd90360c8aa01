"""Detect ghost rates: contracted prices for services that the providers never perform.

Contracts often attach a whole fee schedule to every provider, so a dentist gets a price for heart
surgery. Out-of-network billing history is the only evidence of which services providers actually perform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.identifiers import is_usable_tin
from ratebook.operators.joins import Lookup, join_lookup, join_partners
from ratebook.operators.prices import (
    PROVIDER_GROUP_KEY,
    PricedServices,
    has_code,
    get_tins_by_file_id,
    explode_npis,
)
from ratebook.schemas import BILLING_CODE_KEY, PROVIDER_GROUP
from ratebook.scratch import materialize

# Code sets are ordered by specialty, so a code's prefix identifies its family.
CODE_FAMILY_PREFIX_LENGTH = 2
_FAMILY_KEYS = ["billing_code_type", "family"]
# Keep chunks small so the codes of a group with very many TINs can still be distributed across tasks.
_CODES_PER_ROW = 32


def score_ghost_rates(
    rates: DataFrame,
    providers: DataFrame,
    amounts: DataFrame,
    services_per_npi: float = 50.0,
    market_weight: float = 2.0,
) -> DataFrame:
    """Compute ``ghost_score`` per file, provider group and code. Higher means the service is less likely performed.

    Each NPI is assumed to perform ``services_per_npi`` services. A TIN's distribution over code families comes from
    its billed codes, smoothed toward the market distribution with ``market_weight`` as the pseudocount.
    Within a family, each code is weighted by the number of TINs that bill it. This gives the expected number of
    providers in the group who perform the service, and the score is the Poisson probability of zero. The score ranks
    rates, but it depends on these assumptions and is not a calibrated probability.

    ``evidence`` is billed_service (score 0), billed_related, billed_unrelated, no_bills, or no_providers
    for a group without any TIN (score 1).
    """
    family = F.substring("billing_code", 1, CODE_FAMILY_PREFIX_LENGTH).alias("family")
    valid_bills = amounts.filter(has_code() & is_usable_tin(F.col("tin_value")))
    billed_codes = materialize(
        valid_bills.select("tin_value", *BILLING_CODE_KEY, family).distinct()
    )
    market_shares = Lookup(
        _compute_market_shares(
            rates.filter(has_code()).select(*BILLING_CODE_KEY, family).distinct(),
            billed_codes,
        )
    )
    code_ids = market_shares.narrowed(*BILLING_CODE_KEY, "code_id", "family_id")

    services = PricedServices(rates)
    code_chunks = _chunk_group_codes(
        join_lookup(services.rows, code_ids, BILLING_CODE_KEY)
    )
    tin_chunks = join_partners(
        code_chunks,
        get_tins_by_file_id(providers, services.files),
        PROVIDER_GROUP_KEY,
        "left",
    )
    billing_summary = _summarize_billing_by_tin(
        providers, join_lookup(billed_codes, code_ids, BILLING_CODE_KEY)
    )
    tin_codes = join_lookup(tin_chunks, billing_summary, ["tin_value"], "left").select(
        "*", F.inline("schedule")
    )

    # A code's shares are the same for all TINs, so apply them after aggregation.
    npi_count = F.when(F.isnotnull("tin_value"), F.coalesce("npis", F.lit(1)))
    services_per_code = (
        npi_count * services_per_npi / (F.zeroifnull("codes") + market_weight)
    )
    group_totals = tin_codes.groupBy(*PROVIDER_GROUP_KEY, "code_id", "rate_rows").agg(
        F.sum(services_per_code).alias("work"),
        F.sum(services_per_code * F.col("family_codes")[F.col("family_id")]).alias(
            "related_work"
        ),
        F.bool_or(F.array_contains("billed_codes", F.col("code_id"))).alias("billed"),
    )
    expected_from_history = F.zeroifnull("related_work") * F.col("share_of_family")
    expected_providers = expected_from_history + market_weight * F.zeroifnull(
        "work"
    ) * F.col("share_of_market")
    evidence = (
        F.when(F.col("billed"), "billed_service")
        .when(F.isnotnull("related_work"), "billed_related")
        .when(F.isnotnull("billed"), "billed_unrelated")
        .when(F.isnotnull("work"), "no_bills")
        .otherwise("no_providers")
    )
    score = F.when(F.col("billed"), 0.0).otherwise(F.exp(-expected_providers))
    totals_with_shares = join_lookup(group_totals, market_shares, ["code_id"])
    return services.named(
        totals_with_shares.select(
            *services.rows.columns,
            evidence.alias("evidence"),
            score.alias("ghost_score"),
        )
    )


def filter_ghost_rates(
    rates: DataFrame, scores: DataFrame, max_score: float
) -> DataFrame:
    """Keep rates with a score of at most ``max_score``. No threshold suits all insurers; tune it on a labeled sample."""
    plausible_services = scores.filter(F.col("ghost_score") <= max_score).select(
        *PROVIDER_GROUP, *BILLING_CODE_KEY
    )
    return join_lookup(
        rates, plausible_services, plausible_services.columns, "left_semi"
    ).select(*rates.columns)


def _chunk_group_codes(services: DataFrame) -> DataFrame:
    """Chunk each provider group's codes into small arrays so TIN joins process one row per chunk instead of per code."""
    row_number = F.row_number().over(
        Window.partitionBy(*PROVIDER_GROUP_KEY).orderBy("code_id")
    )
    chunks = services.withColumn("part", F.ceil(row_number / _CODES_PER_ROW)).groupBy(
        *PROVIDER_GROUP_KEY, "part"
    )
    return chunks.agg(
        F.collect_list(F.struct("code_id", "family_id", "rate_rows")).alias("schedule")
    ).drop("part")


def _summarize_billing_by_tin(
    providers: DataFrame, billed_codes: DataFrame
) -> DataFrame:
    """Return each TIN's NPI count, billed codes, and total and per-family code counts, with nulls for missing data."""
    npi_counts = (
        explode_npis(providers)
        .groupBy("tin_value")
        .agg(F.count_distinct("npi").alias("npis"))
    )
    family_codes = billed_codes.groupBy("tin_value", "family_id").agg(
        F.collect_list("code_id").alias("ids")
    )
    billing_summary = family_codes.groupBy("tin_value").agg(
        F.flatten(F.collect_list("ids")).alias("billed_codes"),
        F.sum(F.array_size("ids")).alias("codes"),
        F.map_from_entries(
            F.collect_list(F.struct("family_id", F.array_size("ids")))
        ).alias("family_codes"),
    )
    return npi_counts.join(billing_summary, "tin_value", "full")


def _compute_market_shares(
    priced_codes: DataFrame, billed_codes: DataFrame
) -> DataFrame:
    """Return each code's surrogate keys, family share and market share. Priced codes get a pseudocount of 0.5 TINs."""
    weighted_codes = priced_codes.withColumn("weight", F.lit(0.5)).union(
        billed_codes.select(*priced_codes.columns, F.lit(1.0))
    )
    code_weights = weighted_codes.groupBy(*BILLING_CODE_KEY, "family").agg(
        F.sum("weight").alias("weight")
    )
    codes = materialize(
        code_weights.withColumn("code_id", F.monotonically_increasing_id())
    )
    families = codes.groupBy(*_FAMILY_KEYS).agg(
        F.sum("weight").alias("family_weight"), F.min("code_id").alias("family_id")
    )
    return codes.join(families, _FAMILY_KEYS).select(
        *BILLING_CODE_KEY,
        "code_id",
        "family_id",
        (F.col("weight") / F.col("family_weight")).alias("share_of_family"),
        (F.col("weight") / codes.agg(F.sum("weight")).scalar()).alias(
            "share_of_market"
        ),
    )
