"""Models trained on the price tables. All work in log space because price differences are multiplicative."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.names import file_date
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.operators.prices import PRICE_KEY, filter_paid_amounts
from ratebook.operators.quantiles import MEDIAN, exact_quantiles
from ratebook.schemas import BILLING_CODE_KEY
from ratebook.scratch import materialize

_BILL_COLUMNS = [
    "fn",
    "reporting_entity_name",
    "tin_value",
    *BILLING_CODE_KEY,
    "billing_class",
    "billed_charge",
    "allowed_amount",
]
_BILL_GROUP_KEYS = {
    "entity": ["reporting_entity_name"],
    "tin": ["tin_value"],
    "code": BILLING_CODE_KEY,
}
# Pseudocounts, in bills, that shrink each group's mean toward the global mean.
_SMOOTHING_WEIGHTS = {"entity": 5.0, "tin": 2.0, "code": 0.5}
# Clip log-price residuals at this magnitude to limit the influence of placeholder rates.
_RESIDUAL_LIMIT = 0.5
_MAX_LOG_AMOUNT = 700.0
_CLUSTERING_ATTEMPTS = 10


def predict_allowed_amount(amounts: DataFrame, cutoff: date) -> DataFrame:
    """Train on bills published before ``cutoff`` and return a ``predicted_amount`` for those on or after it.

    Regresses the log allowed-to-billed ratio on its smoothed means by reporting entity, provider and
    billing code, and on how far the billed charge deviates from the mean for that code.
    """
    bills = filter_paid_amounts(amounts).select(
        *_BILL_COLUMNS,
        file_date("fn").alias("file_date"),
        F.log("billed_charge").alias("billed"),
    )
    log_ratio = F.log("allowed_amount") - F.col("billed")
    training_bills = materialize(
        bills.filter(F.col("file_date") < cutoff)
        .distinct()
        .withColumn("share", log_ratio)
    )
    scoring_bills = bills.filter(F.col("file_date") >= cutoff)
    mean_log_ratio, stddev_log_ratio = training_bills.agg(
        F.avg("share"), F.stddev_pop("share")
    ).first()
    if not stddev_log_ratio:
        prediction = _safe_exp(F.col("billed") + F.lit(mean_log_ratio))
        return scoring_bills.select(
            *_BILL_COLUMNS, prediction.alias("predicted_amount")
        )

    training_bills = training_bills.withColumn("share", F.col("share") - mean_log_ratio)
    training_with_stats = training_bills
    for group, keys in _BILL_GROUP_KEYS.items():
        stats_struct = F.struct(
            F.count("*").alias("bills"),
            F.sum("share").alias("share"),
            F.sum("billed").alias("billed"),
        )
        group_stats = Lookup(
            training_bills.groupBy(*keys).agg(stats_struct.alias(group))
        )
        training_with_stats, scoring_bills = (
            join_lookup(df, group_stats, keys, "left", nulls_match=True)
            for df in (training_with_stats, scoring_bills)
        )

    training_data = training_with_stats.select(
        array_to_vector(F.array(*_build_bill_features(own_weight=1))).alias("features"),
        "share",
    )
    model = LinearRegression(labelCol="share", regParam=1e-4, solver="normal").fit(
        training_data
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(
            model.coefficients, _build_bill_features(own_weight=0)
        )
    )
    prediction = _safe_exp(
        sum(terms, F.col("billed") + mean_log_ratio + model.intercept)
    )
    return scoring_bills.withColumn("share", F.lit(0.0)).select(
        *_BILL_COLUMNS, prediction.alias("predicted_amount")
    )


def _safe_exp(log_value: Column) -> Column:
    """Exponentiate a log value, clipping it first so the result is finite and positive even for extreme inputs."""
    return F.exp(_clip(log_value, _MAX_LOG_AMOUNT))


def _clip(value: Column, limit: float) -> Column:
    return F.when(
        value.isNotNull(), F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
    )


def _build_bill_features(own_weight: int) -> list[Column]:
    """Build features from group aggregates. Training uses ``own_weight=1`` (leave-one-out) to avoid target leakage."""

    def peer_count(group: str) -> Column:
        return F.zeroifnull(F.col(group)["bills"]) - own_weight

    def peer_sum(group: str, column: str) -> Column:
        return F.zeroifnull(F.col(group)[column]) - own_weight * F.col(column)

    def smoothed_mean(group: str, total: Column) -> Column:
        return total / (peer_count(group) + _SMOOTHING_WEIGHTS[group])

    charge_deviation_sum = peer_sum("code", "billed") - peer_count("code") * F.col(
        "billed"
    )
    return [
        *(smoothed_mean(group, peer_sum(group, "share")) for group in _BILL_GROUP_KEYS),
        smoothed_mean("code", charge_deviation_sum),
    ]


def estimate_prices(
    known_prices: DataFrame, targets: DataFrame, num_iterations: int = 2
) -> DataFrame:
    """Add an ``estimated_rate`` for each TIN and code in ``targets``, fitted on ``price`` in ``known_prices``.

    The estimate is the code's median price times a TIN factor and a code factor, which are fitted
    alternately to the residuals. ``known_prices`` is scanned repeatedly and should be materialized.
    """
    medians = Lookup(
        exact_quantiles(
            known_prices, BILLING_CODE_KEY, "price", {"median": MEDIAN}
        ).drop("rows")
    )
    fallback_log_price = F.lit(
        medians.rows.agg(F.avg(F.log("median"))).first()[0]
    ).cast("double")
    baseline = F.coalesce(F.log("median"), fallback_log_price)
    fitted, estimated = (
        join_lookup(df, medians, BILLING_CODE_KEY, "left").withColumn("fit", baseline)
        for df in (known_prices, targets)
    )

    residual = _clip(F.log("price") - F.col("fit"), _RESIDUAL_LIMIT)
    for keys in [["tin_value"], BILLING_CODE_KEY] * num_iterations:
        updates = Lookup(
            fitted.groupBy(*keys).agg(
                (F.sum(residual) / (F.count("*") + 1)).alias("step")
            )
        )
        fitted, estimated = (
            _apply_fit_step(df, updates, keys) for df in (fitted, estimated)
        )
    return estimated.select(
        *targets.columns, _safe_exp(F.col("fit")).alias("estimated_rate")
    )


def _apply_fit_step(df: DataFrame, updates: Lookup, keys: Sequence[str]) -> DataFrame:
    return (
        join_lookup(df, updates, keys, "left")
        .withColumn("fit", F.col("fit") + F.zeroifnull("step"))
        .drop("step")
    )


def evaluate_price_estimates(prices: DataFrame, is_holdout: Column) -> DataFrame:
    """Estimate the holdout prices from the remaining rows and return each estimate with its ``actual_rate``."""
    prices = materialize(prices)
    holdout_prices = prices.filter(is_holdout).select(
        *PRICE_KEY, F.col("price").alias("actual_rate")
    )
    return estimate_prices(prices.filter(~is_holdout), holdout_prices)


def cluster_price_tiers(
    price_index: DataFrame, num_tiers: int = 3, seed: int = 1
) -> DataFrame:
    """Cluster a provider price index into tiers with k-means; ``tier`` 1 is the cheapest.

    Each TIN's features are (ln price_index, share_above). ``center_level`` and ``center_share`` give its tier's centroid.
    """
    points = materialize(
        price_index.select("tin_value", "price_index", "share_above")
    ).withColumn(
        "features", array_to_vector(F.array(F.log("price_index"), "share_above"))
    )
    tier = F.lit(None).cast(
        "struct<tier: int, center_level: double, center_share: double>"
    )
    num_clusters = (
        points.select("price_index", "share_above").distinct().limit(num_tiers).count()
    )
    if num_clusters:
        model, centers = _fit_kmeans(points, num_clusters, seed)
        points = model.transform(points)
        for tier_number, cluster_id in enumerate(
            sorted(centers, key=centers.get), start=1
        ):
            fields = zip(
                ("tier", "center_level", "center_share"),
                (tier_number, *centers[cluster_id]),
            )
            tier_struct = F.struct(
                *(F.lit(value).alias(name) for name, value in fields)
            )
            tier = F.when(F.col("prediction") == cluster_id, tier_struct).otherwise(
                tier
            )
    return points.withColumn("found", tier).select(
        "tin_value", "price_index", "share_above", "found.*"
    )


def _fit_kmeans(
    points: DataFrame, num_clusters: int, seed: int
) -> tuple[KMeansModel, dict[int, list[float]]]:
    """Return a fitted model and its non-empty cluster centers, retrying with a new seed if too few are found."""
    for attempt in range(_CLUSTERING_ATTEMPTS):
        model = KMeans(
            k=max(num_clusters, 2), seed=seed + attempt, maxIter=200, tol=2e-3
        ).fit(points)
        clusters = enumerate(zip(model.clusterCenters(), model.summary.clusterSizes))
        centers = {
            cluster_id: center.tolist()
            for cluster_id, (center, size) in clusters
            if size
        }
        if len(centers) == num_clusters:
            break
    return model, centers
