"""Tests for approximate queries and models: error bounds and accuracy on held-out rows."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.analytics import ghost_rates
from ratebook.analytics.models import (
    evaluate_price_estimates,
    predict_allowed_amount,
    cluster_price_tiers,
)
from ratebook.operators.prices import get_group_tins
from ratebook.quality.tables import sample_rates_for_audit
from ratebook.queries import models, prices, providers
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import table, read_tables
from ratebook.schemas import BILLING_CODE_KEY, PROVIDER_GROUP
from tests.support import (
    assert_same_rows,
    counting_pairings,
    get_dataset_path,
    create_df,
    collect_records,
    run_sql,
    tuples,
)

CUTOFF_DATE = date(2024, 4, 1)


@pytest.fixture(params=["usual", "odd"])
def data_dir(request, odd_dir) -> str:
    return get_dataset_path("sf0.01") if request.param == "usual" else odd_dir


def load_tin_prices(data_dir: str) -> pd.DataFrame:
    tin_prices = run_sql(data_dir, sql.TIN_PRICES).to_pandas()
    return tin_prices.assign(
        code=tin_prices.billing_code_type + "|" + tin_prices.billing_code,
        y=np.log(tin_prices.price),
    )


def test_approximate_percentile_rank_error_is_within_two_percent(spark, data_dir):
    statement = f"""
        SELECT {sql.CODE}, {sql.file_date("source")}, list(negotiated_rate) FROM ({sql.DOLLAR_ROWS}) GROUP BY ALL"""
    groups = {row[:3]: np.array(row[3]) for row in tuples(run_sql(data_dir, statement))}
    result = tuples(prices.approx_rate_percentiles(spark, data_dir))
    assert {row[:4] for row in result} == {
        (*key, len(rates)) for key, rates in groups.items()
    }
    for row in result:
        rates, estimates = groups[row[:3]], list(row[4:])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in rates
            assert (rates < estimate).mean() <= quantile + 0.02 and (
                rates <= estimate
            ).mean() >= quantile - 0.02


def test_provider_counts_are_within_five_percent(spark, data_dir):
    statement = f"""
        SELECT employer, date, count(DISTINCT source), count(DISTINCT npi) FILTER ({sql.IS_NPI})
        FROM (SELECT DISTINCT employer, date, source FROM ({sql.LISTINGS}) WHERE employer IS NOT NULL)
        JOIN (SELECT source, unnest(list_append(npi_lst, '')) AS npi FROM stored_providers) USING (source)
        GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in tuples(run_sql(data_dir, statement))}
    estimates = {
        row[:3]: row[3]
        for row in tuples(providers.approx_employer_provider_counts(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.05)


def test_audit_sample_is_deterministic_and_unbiased(spark, data_dir):
    rates = table(spark, data_dir, "stored_rates")
    sample = sample_rates_for_audit(rates, 10)
    assert_same_rows(
        sample_rates_for_audit(rates.union(rates).repartition(5, "billing_code"), 10),
        sample,
    )
    assert sample.drop("source_rows").exceptAll(rates.distinct()).isEmpty()

    sample_pdf = sample.toPandas()
    population = rates.distinct().toPandas()
    sizes = population.groupby("source").size()
    assert sample_pdf.groupby("source").size().equals(sizes.clip(upper=10))
    assert (sample_pdf.source_rows == sample_pdf.source.map(sizes)).all()
    for condition in (
        "negotiated_rate > 100",
        "billing_code == '90417'",
        "billing_class == 'professional'",
    ):
        expected = (
            population.eval(condition).groupby(population.source).mean()
            * sizes.clip(upper=10)
        ).sum()
        assert abs(sample_pdf.eval(condition).sum() - expected) <= 2 * np.sqrt(
            len(sample_pdf)
        )


def test_adjusted_price_levels_are_within_one_percent_of_exact_fit(spark, data_dir):
    tin_prices = load_tin_prices(data_dir)
    has_price = pd.crosstab(tin_prices.tin_value, tin_prices.code)
    incidence = has_price.to_numpy(float)
    normal_matrix = (
        np.diag(incidence.sum(axis=1) + 1)
        - (incidence / incidence.sum(axis=0)) @ incidence.T
    )
    residual_sums = (
        (tin_prices.y - tin_prices.groupby("code").y.transform("mean"))
        .groupby(tin_prices.tin_value)
        .sum()
    )
    exact = dict(
        zip(
            has_price.index,
            np.exp(np.linalg.solve(normal_matrix, residual_sums[has_price.index])),
        )
    )

    result = tuples(models.adjusted_price_levels(spark, data_dir))
    assert {tin: level for tin, _, level in result} == pytest.approx(exact, rel=0.01)
    assert {tin: code_count for tin, code_count, _ in result} == has_price.sum(
        axis=1
    ).to_dict()


def test_predicted_amounts_outperform_fixed_ratio_baseline(spark):
    data_dir = get_dataset_path("sf0.01")
    statement = f"SELECT *, {sql.file_date('fn')} < '{CUTOFF_DATE}' AS early FROM ({sql.PAID_ROWS})"
    bills = run_sql(data_dir, statement).to_pandas()
    log_ratios = np.log(bills.allowed_amount / bills.billed_charge).groupby(bills.early)
    baseline_errors = (
        log_ratios.get_group(False) - log_ratios.get_group(True).mean()
    ).abs()

    result = models.predict_allowed_amount(spark, data_dir).toPandas()
    assert len(result) == len(baseline_errors)
    assert (
        np.log(result.predicted_amount / result.allowed_amount).abs().mean()
        <= 0.7 * baseline_errors.mean()
    )


def test_predictions_have_no_target_leakage(spark, odd_dir):
    amounts = table(spark, odd_dir, "stored_amounts")
    is_holdout = F.col("fn").rlike("^2024-0?[4-9]")
    perturbed = amounts.withColumn(
        "allowed_amount", F.col("allowed_amount") * F.when(is_holdout, 7).otherwise(1)
    )
    predictions = [
        predict_allowed_amount(df, CUTOFF_DATE).drop("allowed_amount")
        for df in (amounts, perturbed)
    ]
    assert_same_rows(*predictions)
    assert all(
        0 < row["predicted_amount"] < np.inf for row in collect_records(predictions[0])
    )


@pytest.mark.parametrize(
    "training, low, high",
    [([], None, None), ([50.0], 100, 100), ([40.0, 60.0], 70, 130)],
)
def test_predictions_with_few_or_no_training_rows(spark, training, low, high):
    bill = {"billing_code_type": "CPT", "billing_code": "1", "billed_charge": 100.0}
    rows = [
        {**bill, "fn": "2024-03-01_a", "allowed_amount": allowed}
        for allowed in training
    ]
    rows += [
        {**bill, "fn": name, "billed_charge": 200.0, "allowed_amount": 1.0}
        for name in ("2024-04-01_a", "undated")
    ]
    [(predicted,)] = tuples(
        predict_allowed_amount(
            create_df(spark, schemas.AMOUNTS, rows), CUTOFF_DATE
        ).select("predicted_amount")
    )
    assert predicted is None if low is None else low <= round(predicted, 6) <= high


def test_estimated_rates_outperform_code_median_baseline(spark):
    data_dir = get_dataset_path("sf0.1")
    tin_prices = load_tin_prices(data_dir)
    is_holdout = tin_prices.tin_value.str[-1] == tin_prices.billing_code.str[-1]
    training = tin_prices[~is_holdout]

    result = (
        models.estimate_negotiated_rates(spark, data_dir)
        .toPandas()
        .merge(tin_prices[is_holdout], how="outer")
    )
    assert (result.actual_rate == result.price).all() and (
        result.estimated_rate > 0
    ).all()
    support = np.minimum(
        result.tin_value.map(training.tin_value.value_counts()),
        result.code.map(training.code.value_counts()),
    )
    eval_set = result[support >= 5]
    error = np.log(eval_set.estimated_rate / eval_set.price).abs().median()
    baseline_error = (
        (eval_set.code.map(training.groupby("code").y.median()) - eval_set.y)
        .abs()
        .median()
    )
    assert error <= min(0.2, 0.7 * baseline_error)


def test_estimates_use_only_training_prices(spark):
    def collect_estimates(holdout_condition: str) -> list[tuple]:
        rows = [
            ("t", "CPT", "known", 10.0),
            ("new", "CPT", "known", 999.0),
            ("t", "CPT", "new", 999.0),
        ]
        tin_prices = create_df(
            spark,
            "tin_value STRING, billing_code_type STRING, billing_code STRING, price DOUBLE",
            rows,
        )
        return tuples(
            evaluate_price_estimates(tin_prices, F.expr(holdout_condition)).select(
                F.round("estimated_rate", 6)
            )
        )

    assert collect_estimates("price = 999") == [(10.0,)] * 2
    assert collect_estimates("true") == [(None,)] * 3


def test_price_tiers_are_a_k_means_solution(spark, data_dir):
    tiers = models.cluster_provider_pricing(spark, data_dir).toPandas()
    price_index = run_sql(data_dir, prices.PROVIDER_PRICE_INDEX_SQL).drop_columns(
        "code_count"
    )
    assert_same_rows(tiers[price_index.column_names].to_dict("records"), price_index)

    points = np.column_stack([np.log(tiers.price_index), tiers.share_above])
    centers = tiers.groupby("tier")[["center_level", "center_share"]].first()
    assert (
        list(centers.index) == [1, 2, 3]
        and centers.center_level.is_monotonic_increasing
    )
    distances = ((points[:, None] - centers.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == tiers.tier).all()
    assert (
        np.abs(
            pd.DataFrame(points).groupby(tiers.tier).mean().to_numpy()
            - centers.to_numpy()
        ).max()
        <= 0.01
    )
    assert (
        distances.min(axis=1).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize(
    "levels, expected",
    [
        ([], []),
        ([2.0] * 3, [1] * 3),
        ([3.0, 0.5], [2, 1]),
        ([1.0] * 7 + [1.001, 9.0], [1] * 7 + [2, 3]),
    ],
)
def test_tier_count_is_limited_by_distinct_points(spark, levels, expected):
    rows = [(str(number), level, 0.5) for number, level in enumerate(levels)]
    tiers = cluster_price_tiers(
        create_df(
            spark, "tin_value STRING, price_index DOUBLE, share_above DOUBLE", rows
        )
    )
    assert [tier for _, tier in tuples(tiers.select("tin_value", "tier"))] == expected


def test_ghost_scores_reflect_provider_billing_history(spark, routes):
    # Synthetic specialties: TIN n bills five of the ten codes in family n % 6, but has rates for all sixty codes.
    codes = [f"{family}0{number}" for family in range(6) for number in range(10)]
    bills = [
        (tin, f"{tin % 6}0{(tin // 6 + offset) % 10}")
        for tin in range(60)
        for offset in range(5)
    ]
    amounts = [
        {"tin_value": str(tin), "billing_code_type": "CPT", "billing_code": code}
        for tin, code in bills
    ]
    group_members = [
        {"source": "s", "provider_group_id": tin, "tin_value": str(tin)}
        for tin in range(61)
    ]
    rates = create_df(
        spark,
        schemas.RATES,
        [
            {
                "source": "s",
                "provider_reference": tin,
                "billing_code_type": "CPT",
                "billing_code": code,
            }
            for tin in range(62)
            for code in codes
        ],
    )
    scores = ghost_rates.score_ghost_rates(
        rates,
        create_df(spark, schemas.PROVIDERS, group_members),
        create_df(spark, schemas.AMOUNTS, amounts),
        services_per_npi=10,
    )

    scores_by_evidence = scores.toPandas().groupby("evidence").ghost_score
    order = [
        "billed_service",
        "billed_related",
        "no_bills",
        "billed_unrelated",
        "no_providers",
    ]
    assert list(scores_by_evidence.size()[order]) == [300, 300, 60, 3_000, 60]
    assert (
        scores_by_evidence.max()[order[:-1]].to_numpy()
        < scores_by_evidence.min()[order[1:]].to_numpy()
    ).all()
    assert ghost_rates.filter_ghost_rates(rates, scores, max_score=0.9).count() == 660


def test_services_billed_in_holdout_period_get_lower_ghost_scores(spark):
    rates, group_members, amounts = read_tables(
        spark,
        get_dataset_path("sf0.01"),
        "stored_rates",
        "stored_providers",
        "stored_amounts",
    )
    is_holdout = F.col("fn") >= "2024-04"
    scores = ghost_rates.score_ghost_rates(
        rates, group_members, amounts.where(~is_holdout)
    )
    holdout_services = (
        amounts.where(is_holdout)
        .join(get_group_tins(group_members), "tin_value")
        .select(*PROVIDER_GROUP, *BILLING_CODE_KEY)
        .distinct()
    )

    candidates = scores.where(~F.col("evidence").isin("billed_service", "no_providers"))
    labeled = candidates.join(
        holdout_services.withColumn("real", F.lit(1)), holdout_services.columns, "left"
    ).toPandas()
    assert labeled.ghost_score.rank(pct=True)[labeled.real == 1].mean() < 0.3


def test_every_rate_with_billing_code_gets_one_ghost_score(spark, odd_dir):
    scores = models.detect_ghost_rates(spark, odd_dir)
    statement = f"""
        SELECT source, provider_reference, {sql.CODE}, count(*) AS rate_rows
        FROM stored_rates WHERE {sql.HAS_CODE} GROUP BY ALL"""
    valid_scores = scores.where(F.col("ghost_score").between(0, 1))
    assert_same_rows(
        valid_scores.select(
            "source", "provider_reference", *BILLING_CODE_KEY, "rate_rows"
        ),
        run_sql(odd_dir, statement),
    )


def test_fee_schedule_codes_are_batched_when_joined_to_tins(spark, routes):
    # Synthetic data: 100 codes in one family and three TINs, one of which has billed the first code.
    codes = [
        {"billing_code_type": "CPT", "billing_code": f"10{number:03}"}
        for number in range(100)
    ]
    rates = [{"source": "s", "provider_reference": 1, **code} for code in codes]
    group_members = [
        {"source": "s", "provider_group_id": 1, "tin_value": tin} for tin in "abc"
    ]
    inputs = {
        schemas.RATES: rates,
        schemas.PROVIDERS: group_members,
        schemas.AMOUNTS: [{"tin_value": "a", **codes[0]}],
    }
    with counting_pairings("ratebook.analytics.ghost_rates") as pair_counts:
        scores = ghost_rates.score_ghost_rates(
            *(create_df(spark, *schema_and_rows) for schema_and_rows in inputs.items())
        )

    assert max(pair_counts) < len(codes)
    unbilled_score = float(np.exp(-3 * 50 * 0.5 / 51))
    expected = [("10000", "billed_service", 0.0)]
    expected += [
        (code["billing_code"], "billed_related", unbilled_score) for code in codes[1:]
    ]
    assert_same_rows(scores.select("billing_code", "evidence", "ghost_score"), expected)
