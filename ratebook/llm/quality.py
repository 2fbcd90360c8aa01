"""Quality filtering that rejects documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.hashing import row_hash
from ratebook.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from ratebook.llm.text_statistics import STATISTIC_COLUMNS, text_statistics
from ratebook.operators.joins import join_lookup
from ratebook.scratch import materialize

# Maps each variance-stabilized statistic to its minimum scale. Without this floor, a single "&" would give an
# infinite distance in a source where most documents have none.
FEATURES = {
    "ln(n_words)": 1.5,
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_shouted_words / n_words))": 0.1,
    "asin(sqrt(n_letterless_words / n_words))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


@dataclass(frozen=True)
class QualityRules:
    """Fixed length and repetition thresholds, plus outlier detection settings for documents that pass them.

    ``support`` is the fraction of a group assumed to be inliers, and ``false_alarms`` is the false positive rate for
    a normally distributed group. A group needs at least ``min_group`` documents to get its own estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    false_alarms: float = 1e-6
    min_group: int = 30


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's text statistics, ``base_failed``, ``distance`` and ``kept``.

    Expects ``doc_id``, ``text``, ``lang`` and ``source`` columns and ignores any others. Texts that are null, empty,
    too short or too repetitive fail the base rules and get a null distance. The rest are scored against the robust
    estimate for their language and source, falling back to the language-level estimate if that group is too small.
    If the language is also too small, they are kept with a null distance.

    A null language or source forms its own group. Duplicate rows are all counted and get the same result, and empty
    input returns no rows. The text column is read once and never shuffled.
    """
    too_short = F.col("n_words") < max(1, rules.min_words)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    feature_vector = F.array(
        *(F.expr(feature) / min_scale for feature, min_scale in FEATURES.items())
    )
    stats_df = (
        materialize(text_statistics(documents, keep=["doc_id", "lang", "source"]))
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("point", F.when(~F.col("base_failed"), feature_vector))
    )

    lang_source_key = row_hash(["lang", "source"], seed=1)
    lang_key = row_hash(["lang"], seed=2)
    points_df = stats_df.filter(~F.col("base_failed")).withColumn(
        "group", F.explode(F.array(lang_source_key, lang_key))
    )
    estimates = fit_mcd(points_df, len(FEATURES), rules.support, rules.min_group)

    fitted_groups = estimates.narrowed("group", F.col("group").alias("fitted"))
    keyed_df = join_lookup(
        stats_df.withColumn("group", lang_source_key), fitted_groups, ["group"], "left"
    )
    with_estimates_df = join_lookup(
        keyed_df.withColumn("group", F.coalesce("fitted", lang_key)),
        estimates,
        ["group"],
        "left",
    )
    distance = F.sqrt(
        squared_mahalanobis_distance(
            [f"point[{axis}]" for axis in range(len(FEATURES))]
        )
    )
    max_distance = chi_square_quantile(1 - rules.false_alarms, len(FEATURES)) ** 0.5
    scored_df = with_estimates_df.select(
        "doc_id",
        "lang",
        "source",
        *STATISTIC_COLUMNS,
        "base_failed",
        distance.alias("distance"),
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.zeroifnull("distance") <= max_distance)
    )
