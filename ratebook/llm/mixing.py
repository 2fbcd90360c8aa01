"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of dimension values. Iterative proportional fitting (Deming and
Stephan, 1940) rescales the cell weights one dimension at a time until they converge. Each weight, capped at 1, is the
sampling probability for that cell's documents. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.hashing import row_hash
from ratebook.operators.joins import Lookup, join_groups, join_lookup

# Either the relative share of each value, or an exponent for the observed shares (1 = unchanged, 0 = uniform).
Target = Mapping[object, float] | float

_WHITESPACE = " \t\n\x0b\x0c\r"
# Cap the weights, which would otherwise grow without bound for values whose target is infeasible.
_MAX_WEIGHT = 1e9


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{_WHITESPACE}]+"), 0
    )


def minhash_topic(words: Column | str, n_topics: int = 8, min_bytes: int = 6) -> Column:
    """Derive a proxy topic label from the MinHash of words at least ``min_bytes`` long, or null if there are none.

    The more of these words two texts share, the more likely they are to get the same label.
    """
    minhash = F.array_min(
        F.transform(
            words,
            lambda word: F.when(F.octet_length(word) >= min_bytes, F.xxhash64(word)),
        )
    )
    return F.pmod(minhash, F.lit(n_topics)).cast("int")


def fit_sampling_probabilities(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    token_count_column: str = "n_tokens",
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> DataFrame:
    """Return one row per cell with the ``targets`` columns, ``cell_tokens`` and the fitted ``probability``.

    In expectation, a sample contains ``token_share`` of all tokens, distributed according to the targets. Sampling is
    without replacement, so a value with too few tokens for its target is included in full. If targets conflict, the
    last one takes precedence. Fitting stops when an iteration changes the expected sample by a fraction less than
    ``tolerance``, or with a warning after ``max_iterations``.

    Null is treated as a regular value. Values missing from a mapping have share 0, and the share of a value with no
    tokens is redistributed to the others. Null and negative token counts are treated as 0. Cells with no tokens have
    probability 0.
    """
    keys = [f"key_{index}" for index in range(len(targets))]
    token_counts = documents.select(
        *targets, F.greatest(token_count_column, F.lit(0))
    ).toDF(*keys, "tokens")
    cell_totals = token_counts.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    cells = Lookup(
        cell_totals.withColumn(
            "weight", F.when(F.col("tokens") > 0, float(token_share)).otherwise(0.0)
        )
    )
    target_marginals = {
        key: _target_tokens(cells.rows, key, target, token_share)
        for key, target in zip(keys, targets.values())
    }

    for _ in range(max_iterations):
        rescaled = cells.rows.withColumn("before", _expected_sampled_tokens())
        for key, target_marginal in target_marginals.items():
            rescaled = _rescale_weights(rescaled, key, target_marginal, cells.small)
        cells = Lookup(rescaled)
        relative_change = F.try_divide(
            F.sum(F.abs(_expected_sampled_tokens() - F.col("before"))), F.sum("before")
        )
        if (cells.rows.agg(relative_change).first()[0] or 0) < tolerance:
            break
    else:
        warnings.warn(
            f"The mixing weights still moved after {max_iterations} sweeps.",
            stacklevel=2,
        )
    return cells.rows.select(*keys, "tokens", _sampling_probability()).toDF(
        *targets, "cell_tokens", "probability"
    )


def sample_documents(
    documents: DataFrame, cells: DataFrame, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Sample documents using the output of :func:`fit_sampling_probabilities` and add a ``probability`` column.

    Sampling hashes the id and seed, so it is deterministic across reruns and task retries, and rows with the same id
    and cell are kept or dropped together. All columns are preserved, but an existing ``probability`` is replaced.
    """
    keys = [
        name for name in cells.columns if name not in ("cell_tokens", "probability")
    ]
    uniform = F.shiftrightunsigned(row_hash([id_column], seed), 11) / float(1 << 53)
    joined = join_lookup(
        documents.drop("probability"),
        cells.select(*keys, "probability"),
        keys,
        nulls_match=True,
    )
    return joined.filter(uniform < F.col("probability"))


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _expected_sampled_tokens() -> Column:
    return F.col("tokens") * _sampling_probability()


def _target_tokens(
    cells: DataFrame, key: str, target: Target, token_share: float
) -> Column:
    """Return an aggregate expression for the target token count of each group when cells are grouped by ``key``."""
    available_tokens = F.sum("tokens")
    if isinstance(target, Mapping):
        explicit_shares = (
            F.when(F.col(key).eqNullSafe(value), float(share))
            for value, share in target.items()
        )
        share = F.when(available_tokens > 0, F.coalesce(*explicit_shares, F.lit(0.0)))
    else:
        share = F.when(available_tokens > 0, F.pow(available_tokens, float(target)))
    marginals = cells.groupBy(key).agg(
        available_tokens.alias("available"), share.alias("share")
    )
    tokens_per_share = (
        marginals.agg(F.try_divide(F.sum("available"), F.sum("share"))).first()[0]
        or 0.0
    )
    return share * (tokens_per_share * token_share)


def _rescale_weights(
    cells: DataFrame, key: str, target_marginal: Column, use_broadcast: bool
) -> DataFrame:
    factors = cells.groupBy(key).agg(
        F.zeroifnull(
            F.try_divide(target_marginal, F.sum(_expected_sampled_tokens()))
        ).alias("factor")
    )
    joined = join_groups(
        cells, F.broadcast(factors) if use_broadcast else factors, [key]
    )
    return joined.withColumn(
        "weight", F.least(F.col("weight") * F.col("factor"), F.lit(_MAX_WEIGHT))
    ).drop("factor")
