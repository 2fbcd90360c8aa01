"""Calibrated probability that a negotiated rate goes unused, estimated from claims and provider specialties.

The forecast uses two predictors: the provider group's own claims for the code, and claims for the code by providers
with the same specialties. It is calibrated by backtesting on the most recent period and counting the observed
outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.identifiers import is_npi
from ratebook.operators.joins import Lookup, join_lookup, join_partners
from ratebook.operators.prices import PROVIDER_GROUP_KEY, PricedServices, has_code
from ratebook.operators.rosters import Rosters
from ratebook.schemas import BILLING_CODE_KEY
from ratebook.scratch import materialize

_SERVICE_KEYS = ["roster", *BILLING_CODE_KEY]
# The backtest predicts from "past" claims and is scored against "outcome"; the forecast uses "recent" claims.
_HISTORY_PERIODS = ("past", "recent")
_PERIODS = (*_HISTORY_PERIODS, "outcome")
# Pseudo-count: in each calibration bucket, the Poisson probability of zero claims is weighted as this many services.
_PRIOR_SERVICES = 2


def forecast_unused_rates(
    rates: DataFrame,
    providers: DataFrame,
    claims: DataFrame,
    specialties: DataFrame,
    as_of: date,
    history_months: int = 12,
    horizon_months: int = 6,
) -> DataFrame:
    """Estimate the probability that a rate goes unused, per file, provider group and billing code.

    ``unused_chance`` is the probability that no group member bills the code in the ``horizon_months`` from ``as_of``.
    ``own_claims`` counts the members' claims for the code in the ``history_months`` before that date, and
    ``peer_claims`` is the expected count if each member billed the code mix of its specialties.

    Claims should cover the ``history_months + horizon_months`` before ``as_of``; later and undated claims are ignored.
    The probability applies to a claims dataset of this size and does not imply that the service is never performed.
    Providers without a specialty are grouped into a separate specialty.
    """
    if min(history_months, horizon_months) < 1:
        raise ValueError("The history and the horizon must each be a month or longer.")
    claim_counts = Lookup(
        _count_claims_by_period(claims, as_of, history_months, horizon_months)
    )
    services = PricedServices(rates)
    rosters = Rosters(providers, services.files)
    shares = Lookup(_compute_specialty_shares(claim_counts.rows, specialties))
    members = materialize(
        join_lookup(rosters.members, shares, ["npi"], "left_semi").distinct()
    )

    # Give groups without providers an empty roster per file to avoid skew on a single join key.
    roster_id = F.coalesce("roster", -1 - F.col("file_id"))
    with_roster = join_lookup(
        services.rows, rosters.groups, PROVIDER_GROUP_KEY, "left"
    ).withColumn("roster", roster_id)
    own_claims = _sum_period_counts(
        join_partners(members, claim_counts, ["npi"]), *_SERVICE_KEYS
    )
    with_own_claims = with_roster.join(own_claims, _SERVICE_KEYS, "left").fillna(
        0, _PERIODS
    )
    features = materialize(
        _with_peer_claims(with_own_claims, members, claim_counts.rows, shares).drop(
            "roster"
        )
    )

    def bucket_features(period: str) -> DataFrame:
        log_counts = {"own_band": F.log2(period), "peer_band": F.log2(f"peer_{period}")}
        return features.withColumns(
            {name: F.floor(log_count) for name, log_count in log_counts.items()}
        )

    counts = F.count("*").alias("observed"), F.count_if(F.col("outcome") == 0).alias(
        "unused"
    )
    backtest = bucket_features("past").groupBy("own_band", "peer_band").agg(*counts)
    prior = F.exp(
        -(F.col("recent") + F.col("peer_recent")) / 2 * horizon_months / history_months
    )
    probability = (F.zeroifnull("unused") + _PRIOR_SERVICES * prior) / (
        F.zeroifnull("observed") + _PRIOR_SERVICES
    )
    forecast = join_lookup(
        bucket_features("recent"),
        backtest,
        ["own_band", "peer_band"],
        "left",
        nulls_match=True,
    ).select(
        *services.rows.columns,
        F.col("recent").alias("own_claims"),
        F.col("peer_recent").alias("peer_claims"),
        probability.alias("unused_chance"),
    )
    return services.named(forecast)


def _count_claims_by_period(
    claims: DataFrame, as_of: date, history: int, horizon: int
) -> DataFrame:
    """Count the claims in each period, per NPI and billing code."""

    def in_month_range(start_month: int, end_month: int) -> Column:
        start_date, end_date = (
            F.add_months(F.lit(as_of), months) for months in (start_month, end_month)
        )
        return (F.col("service_date") >= start_date) & (
            F.col("service_date") < end_date
        )

    period_filters = (
        in_month_range(-history - horizon, -horizon),
        in_month_range(-history, 0),
        in_month_range(-horizon, 0),
    )
    valid_claims = claims.filter(
        is_npi(F.col("npi")) & has_code() & in_month_range(-history - horizon, 0)
    )
    return valid_claims.groupBy("npi", *BILLING_CODE_KEY).agg(
        *(
            F.count_if(in_period).alias(name)
            for name, in_period in zip(_PERIODS, period_filters)
        )
    )


def _compute_specialty_shares(
    claim_counts: DataFrame, specialties: DataFrame
) -> DataFrame:
    """Return one row per billing NPI and specialty, with ``share`` split equally across the NPI's specialties."""
    specialties_by_npi = specialties.groupBy("npi").agg(
        F.collect_set("specialty").alias("names")
    )
    billing_npis = (
        claim_counts.select("npi").distinct().join(specialties_by_npi, "npi", "left")
    )
    share = 1 / F.greatest(F.array_size("names"), F.lit(1))
    return billing_npis.select(
        "npi", share.alias("share"), F.explode_outer("names").alias("specialty")
    ).fillna("")


def _with_peer_claims(
    services: DataFrame, members: DataFrame, claim_counts: DataFrame, shares: Lookup
) -> DataFrame:
    """Add the claim count expected from the group's specialties for each history period.

    Specialties have low cardinality, so they are collected per group and per code to avoid exploding service rows.
    """
    weighted_counts = materialize(
        join_lookup(claim_counts, shares, ["npi"]).withColumns(
            {name: F.col(name) * F.col("share") for name in _PERIODS}
        )
    )
    totals = _sum_period_counts(weighted_counts, "specialty").select(
        "specialty", F.struct(*_HISTORY_PERIODS).alias("total")
    )
    fractions = F.struct(
        *(
            F.zeroifnull(F.try_divide(name, f"total.{name}")).alias(name)
            for name in _HISTORY_PERIODS
        )
    )
    code_mixes = (
        _sum_period_counts(weighted_counts, "specialty", *BILLING_CODE_KEY)
        .join(totals, "specialty")
        .groupBy(*BILLING_CODE_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("specialty", fractions))).alias(
                "mix"
            )
        )
    )
    roster_volumes = (
        _sum_period_counts(
            join_lookup(
                members,
                _sum_period_counts(weighted_counts, "npi", "specialty"),
                ["npi"],
            ),
            "roster",
            "specialty",
        )
        .groupBy("roster")
        .agg(F.collect_list(F.struct("specialty", *_HISTORY_PERIODS)).alias("volumes"))
    )
    # Round so that floating-point summation order does not affect bucket assignment.
    expected_claims_sql = "round(aggregate(volumes, 0D, (sum, one) -> sum + one.{0} * coalesce(mix[one.specialty].{0}, 0)), 9)"
    # The mix map is much larger than a service row, so join it last to keep it out of later shuffles.
    joined = join_lookup(
        join_lookup(services, roster_volumes, ["roster"], "left"),
        code_mixes,
        BILLING_CODE_KEY,
        "left",
    )
    peer_cols = {
        f"peer_{name}": F.zeroifnull(F.expr(expected_claims_sql.format(name)))
        for name in _HISTORY_PERIODS
    }
    return joined.withColumns(peer_cols).drop("mix", "volumes")


def _sum_period_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _PERIODS))
