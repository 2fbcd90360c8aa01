"""Classify pages by URL, using explicit site rules first and falling back to a weighted vocabulary.

A single Aho-Corasick pass finds all vocabulary terms in a URL, regardless of vocabulary size. Terms only match
on word boundaries, which avoids false positives such as ``essex`` and ``alphabets``.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import derive_columns, named, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match flags an adult, gambling, drug-selling or malicious site.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are suspicious only in combination, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "bets",
            "betting",
            "escort",
            "jackpot",
            "nude",
            "pills",
            "poker",
            "slots",
            "spam",
        ),
        1.5,
    ),
    **dict.fromkeys(
        (
            "ads",
            "adult",
            "bet",
            "crack",
            "dating",
            "loans",
            "replica",
            "sex",
            "track",
            "webcam",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("bonus", "buy", "cheap", "click", "farm", "free", "girls", "hot", "win"), 0.5
    ),
}


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it has any strict term, or at least ``min_soft_terms`` distinct soft terms whose total weight
    reaches ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


_HITS_SCHEMA = "strict_hits INT, soft_hits INT, soft_terms INT, soft_weight DOUBLE, terms ARRAY<STRING>"
_HIT_COLUMNS = ("strict_hits", "soft_hits", "soft_terms", "soft_weight", "terms")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = Vocabulary(),
    url_column: str = "url",
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``host``, ``path``, the matched ``rule``, the ``verdict`` and term match statistics.

    The longest matching rule wins, with ties going to the first. If no rule matches, the vocabulary is applied to the
    full URL, percent-decoded and lowercased. The host is everything between ``://`` and the path, including any port.

    Produces one row per input row, without a shuffle. A URL that is null or lacks ``://`` has an empty host and path.
    Output columns overwrite ``keep`` columns of the same name.
    """
    extract_args = text_or_empty(url_column), "://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(*extract_args, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    meets_soft_thresholds = (F.col("soft_terms") >= vocabulary.min_soft_terms) & (
        F.col("soft_weight") >= vocabulary.min_soft_weight
    )
    term_verdict = F.when(
        (F.col("strict_hits") > 0) | meets_soft_thresholds, BLOCK
    ).otherwise(ALLOW)
    rule = _match_longest_rule(rules, F.col("host"), F.col("path"))

    output_columns = ["host", "path", "rule", "verdict", *_HIT_COLUMNS]
    return (
        derive_columns(
            pages,
            url_column,
            list(dict.fromkeys([*keep, url_column])),
            _HITS_SCHEMA,
            _TermCounter(vocabulary),
        )
        .withColumns({"host": host, "path": F.regexp_extract(*extract_args, 2)})
        .withColumns(
            {
                "rule": F.concat(rule.host, rule.path),
                "verdict": F.coalesce(rule.verdict, term_verdict),
            }
        )
        .select(
            *(named(name) for name in keep if name.lower() not in output_columns),
            *output_columns,
        )
    )


def _match_longest_rule(
    rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: SiteRule) -> Column:
        rule_host = rule.host.lower()
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                *(F.lit(value).alias(name) for name, value in rule._asdict().items())
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    null_rule = F.lit(None).cast("STRUCT<verdict: STRING, host: STRING, path: STRING>")
    return F.coalesce(*map(match_rule, longest_first), null_rule)


class _TermCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.strict = {term.lower() for term in vocabulary.strict}
        self.soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}
        self.automaton = ahocorasick.Automaton()
        for term in [*self.strict, *self.soft]:
            self.automaton.add_word(term, term)
        self.automaton.make_automaton()

    def __call__(self, urls: pa.Array) -> dict:
        hits_per_url = [self._hits(unquote(url).lower()) for url in urls.to_pylist()]
        soft_terms_per_url = [
            [term for term in hits if term in self.soft] for hits in hits_per_url
        ]
        return {
            "strict_hits": [
                sum(count for term, count in hits.items() if term in self.strict)
                for hits in hits_per_url
            ],
            "soft_hits": [
                sum(hits[term] for term in terms)
                for hits, terms in zip(hits_per_url, soft_terms_per_url)
            ],
            "soft_terms": [len(terms) for terms in soft_terms_per_url],
            "soft_weight": [
                sum(self.soft[term] for term in terms) for terms in soft_terms_per_url
            ],
            "terms": [sorted(hits) for hits in hits_per_url],
        }

    def _hits(self, url: str) -> Counter:
        """Count the occurrences of each term that are not directly preceded or followed by a letter."""
        padded = f" {url} "
        matches = (
            self.automaton.iter(padded, 1, len(url) + 1) if len(self.automaton) else ()
        )
        return Counter(
            term
            for end, term in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        )
