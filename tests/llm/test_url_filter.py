"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ratebook.llm.queries import SITE_RULES
from ratebook.llm.url_filter import SOFT_TERMS, STRICT_TERMS, Vocabulary, classify_urls
from tests.llm.support import collect_sorted, get_executed_plan
from tests.support import create_df


def create_urls_df(spark, urls):
    return create_df(spark, "page_id BIGINT, url STRING", enumerate(urls))


def test_site_rules_take_precedence_over_vocabulary(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://casino.notexample.org/es/": (
            "casino.notexample.org",
            "/es/",
            "org/",
            "allow",
        ),
        "http://casino.org": ("casino.org", "", None, "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "a://com/de/\nb://c": ("com", "/de/\nb://c", "com/de/", "block"),
        "http://essex.example.net/alphabets": (
            "essex.example.net",
            "/alphabets",
            None,
            "allow",
        ),
        "http://example.net/pills/pills": (
            "example.net",
            "/pills/pills",
            None,
            "allow",
        ),
        "http://example.net/free-click": ("example.net", "/free-click", None, "allow"),
        "http://cheap-pills.example.net/": (
            "cheap-pills.example.net",
            "/",
            None,
            "block",
        ),
        "http://example.net?q=%43ASINO24": ("example.net", "", None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = classify_urls(create_urls_df(spark, cases), SITE_RULES)
    assert [
        tuple(row.values())[1:5] for row in collect_sorted(result, "page_id")
    ] == list(cases.values())
    assert "Exchange" not in get_executed_plan(result)


def test_term_hits_match_regex_tokenization(spark):
    rng = random.Random(2)
    fragments = [*STRICT_TERMS[-4:], *SOFT_TERMS, *"x-./7_é" * 6]
    urls = [
        "".join(rng.choices(fragments, k=length))
        for length in [*range(20)] * 50 + [100_000]
    ]
    for url, row in zip(
        urls,
        collect_sorted(classify_urls(create_urls_df(spark, urls)), "page_id"),
        strict=True,
    ):
        words = re.findall(r"[^\W\d_]+", url)
        strict_hits = [word for word in words if word in STRICT_TERMS]
        soft_hits = [word for word in words if word in SOFT_TERMS]
        assert (row["strict_hits"], row["soft_hits"], row["soft_terms"]) == (
            len(strict_hits),
            len(soft_hits),
            len(set(soft_hits)),
        )
        should_block = (
            strict_hits
            or len(set(soft_hits)) >= 2
            and sum(map(SOFT_TERMS.get, set(soft_hits))) >= 2
        )
        assert row["verdict"] == ("block" if should_block else "allow")


def test_handles_duplicate_rows_column_name_collisions_and_empty_vocabulary(spark):
    df = create_urls_df(spark, ["http://casino.example/"]).withColumns(
        {"Verdict": F.lit(1), "terms": F.lit(2), "a.b": F.lit(3)}
    )
    result = classify_urls(df.union(df), vocabulary=Vocabulary((), {}), keep=df.columns)
    assert [
        (row["verdict"], row["terms"], row["a.b"])
        for row in collect_sorted(result, "page_id")
    ] == [("allow", [], 3)] * 2
    assert classify_urls(df.limit(0)).count() == 0
