"""Edge-case tests for the column expressions."""

from __future__ import annotations

from datetime import date
from urllib.parse import parse_qs, quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebook.functions import fields, identifiers, names, urls
from ratebook.functions.hashing import row_hash
from tests.support import create_df


def apply(spark, column_fn, texts) -> list:
    df = create_df(spark, "text STRING", [(text,) for text in texts])
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def parse_json_ids(text):
    return F.from_json(text, "array<variant>")


def parse_json_strings(text):
    return F.from_json(text, "array<string>")


CASES = {
    "url_file_name": (
        urls.url_file_name,
        {"https://h/a/b.json?x=1": "b.json", "https://h/b.json?x=1/2": "2", "": ""},
    ),
    "file_date": (
        names.file_date,
        {
            "2024-05-01_A": date(2024, 5, 1),
            "2024-5-1_A": date(2024, 5, 1),
            "20240501": date(2024, 5, 1),
            **dict.fromkeys(
                [
                    "latest_A",
                    "2024-02-30_A",
                    "2024_A",
                    "2024-05_A",
                    " 2024-05-01",
                    "2024-05-01\n_A",
                ]
            ),
            **dict.fromkeys(
                ["_2024-05-01", "2024-05-01T_A", "202405011", "0000-01-01", None]
            ),
        },
    ),
    "file_employer": (
        names.file_employer,
        {"2024-05-01_BIG_CO_index.json": "BIG", "a_": "", "index.json": None},
    ),
    "file_network": (
        names.file_network,
        {"2024-05-01_A_B.json": "A_B.json", "_A": "A", "a_": "", "a": None},
    ),
    "file_stem": (
        names.file_stem,
        {"d.x/a.json.gz": "a.json", "d.x/a": "a", ".a": ".a", "a.": "a.", ".a.b": ".a"},
    ),
    "ascii_name": (names.ascii_name, {"CAFÉ–x": "CAFx", "\U0001f3e5~": "~"}),
    "query_param": (
        lambda url: urls.query_param(url, "fn"),
        {
            "?fn=a%20b+c": "a b c",
            "?fn=&fn=b&fn=c": "b",
            "?fn=100%_x%": "100%_x%",
            "?xfn=a&fn=b=?c#d": "b=?c",
            "?fn=%C3%89%FF": "É�",
            **dict.fromkeys(["?fd=1", "/a&fn=b", "#?fn=a", None]),
        },
    ),
    "file_key": (
        urls.file_key,
        {
            "https://h/dl?fd=1&fn=a%20b.json.gz&x=1": "a b.json",
            "https://h/d/a%20É.json.gz": "a%20.json",
            "?fn=..%2Fa.gz": "a",
        },
    ),
    "direct_url_always": (
        lambda url: urls.direct_url(url, "https://s/", "k=1", always=True),
        {"?fd=d&fn=a+b": "https://s/d/a%20b?k=1", "?fn=a": "?fn=a", "?fd=d": "?fd=d"},
    ),
    "direct_url_if_needed": (
        lambda url: urls.direct_url(url, "https://s", "", always=False),
        {
            "?fd=d&fn=a": "?fd=d&fn=a",
            "?fd=d&fn=%C3%89": "https://s/d/%C3%89",
            "?fn=É": "?fn=É",
        },
    ),
    "truncate_npis": (
        lambda text: identifiers.truncate_npis(parse_json_ids(text)),
        {
            '[1234567890.0, "123456789012", 123.0, null]': [
                "1234567890",
                "1234567890",
                "123",
            ],
            None: [],
        },
    ),
    "clean_npis": (
        lambda text: identifiers.clean_npis(parse_json_ids(text)),
        {
            '[1.23456789E9, "123.0", "1E3", 12.7, -0.5, null]': [
                "1234567890",
                "123.0",
                "1E3",
                "12",
                "0",
                None,
            ],
            "[1e20, 123456789012345678901]": [
                "100000000000000000000",
                "123456789012345678901",
            ],
            None: [],
        },
    ),
    "clean_tin": (
        lambda text: identifiers.clean_tin(F.parse_json(text)),
        {
            "12345678.0": "12345678",
            '"012.0"': "012",
            '"12.00"': "12.00",
            '"1.0.0"': "1.0",
            "null": None,
            None: None,
        },
    ),
    "repair_ein": (
        lambda tin: identifiers.repair_tin(tin, F.lit("ein")),
        {
            "01-2345678 ": "012345678",
            "1234567.0": "001234567",
            "123456": None,
            "1234567890": None,
            "None": None,
        },
    ),
    "check_digit": (
        identifiers.has_valid_check_digit,
        {
            "1234567893": True,
            "1234567890": False,
            "123456789": None,
            "1234567893\n": None,
            None: None,
        },
    ),
    "first_or_null": (
        lambda text: fields.first_or_null(parse_json_strings(text)),
        {'["b", "a"]': "b", "[]": None, None: None},
    ),
    "join_codes": (
        lambda text: fields.join_codes(parse_json_strings(text)),
        {'["22", null, 11]': "22;11", "[]": "", None: ""},
    ),
    "dashed_date": (
        fields.dashed_date,
        {"2024-5-1": date(2024, 5, 1), "2024-02-30": None, "20240501": None, "": None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_edge_cases(spark, name):
    column_fn, expected = CASES[name]
    assert dict(zip(expected, apply(spark, column_fn, expected))) == expected


@settings(max_examples=10)
@given(
    st.lists(
        st.text(
            st.sampled_from("%+*~ ?=/:&#2FA") | st.characters(codec="utf-8"), min_size=1
        ),
        min_size=20,
    )
)
def test_url_encoding_and_decoding_match_urllib(spark, texts):
    assert apply(spark, urls.percent_encode, texts) == [
        quote(text, safe=urls.URL_SAFE_CHARS) for text in texts
    ]
    queries = [f"fn={quote(text, safe='+')}" for text in texts]
    decoded = apply(
        spark,
        lambda query: urls.query_param(F.concat(F.lit("?"), query), "fn"),
        queries,
    )
    assert decoded == [parse_qs(query)["fn"][0] for query in queries]


def test_row_hash_distinguishes_null_positions(spark):
    df = create_df(
        spark, "a STRING, b STRING", [("x", None), (None, "x"), ("x", ""), (None, None)]
    )
    assert df.select(row_hash(["a", "b"])).distinct().count() == 4
