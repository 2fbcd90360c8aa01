"""Conformance tests using synthetic documents that deliberately violate each rule of the published schemas."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

from ratebook.functions.names import ALLOWED_AMOUNTS, IN_NETWORK, TOC
from ratebook.operators.json_values import flatten_json_values, read_root_values
from ratebook.quality.conformance import validate_published_schemas
from ratebook.queries import quality
from ratebook.queries.dataset import TABLE_SCHEMAS
from tests import brute_force, samples
from tests.samples import (
    make_provider_group,
    make_in_network_document,
    item,
    price,
    make_rate,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_records,
    stored,
)

RATE_PATH = "in_network[].negotiated_rates[]"
PRICE_PATH = f"{RATE_PATH}.negotiated_prices[]"
GROUP_PATH = "provider_references[].provider_groups[]"


def test_each_violation_is_reported_once_and_valid_files_pass(spark, routes):
    toc = samples.make_toc_document([11], ["http://insecure.example/a"])
    toc["reporting_structure"].append({"reporting_plans": []})
    prices = [
        price("12.5"),
        price(0),
        price(-1, expiration_date="2024-02-30"),
        price(1, billing_class="professional"),
    ]
    in_network = make_in_network_document(
        item(
            "1",
            make_rate([1, 1], *prices),
            {
                "negotiated_prices": [
                    price(1, negotiated_type="Negotiated", service_code=["1"])
                ]
            },
        ),
        {
            **item("2", make_rate([1], price(1))),
            "name": None,
            "unlisted": [{"is": "allowed"}],
        },
        groups={1: [make_provider_group(12345678, 123, "1234567893")]},
    )
    del in_network["version"]
    amounts = samples.make_allowed_amounts_document(1, 2)
    del amounts["out_of_network"][0]["allowed_amounts"][0]["tin"]["type"]
    documents = {
        TOC: {
            "valid": samples.make_toc_document(
                ["1"], ["https://h.example/a"], "https://h.example/b"
            ),
            "broken": toc,
        },
        IN_NETWORK: {
            "valid": samples.make_simple_in_network_document(*range(1, 30)),
            "broken": in_network,
            "cut": json.dumps(in_network)[:-1],
        },
        ALLOWED_AMOUNTS: {
            "valid": samples.make_allowed_amounts_document(*range(1, 30)),
            "broken": amounts,
            "cut": "[]",
        },
    }
    dfs_by_kind = {
        kind: create_df(
            spark,
            "file_name STRING, body STRING",
            [
                (name, body if name == "cut" else json.dumps(body))
                for name, body in bodies.items()
            ],
        )
        for kind, bodies in documents.items()
    }

    findings_by_file = {
        (TOC, "broken"): [
            ("reporting_structure[].reporting_plans[].plan_id", "wrong_type", 1, "11"),
            (
                "reporting_structure[].in_network_files[].location",
                "bad_value",
                1,
                "http://insecure.example/a",
            ),
            ("reporting_structure[].reporting_plans", "empty_list", 1, None),
            ("reporting_structure[]", "missing_alternative", 1, None),
        ],
        (IN_NETWORK, "broken"): [
            ("version", "missing_key", 1, None),
            ("in_network[].name", "wrong_type", 1, "null"),
            (RATE_PATH, "missing_alternative", 1, None),
            (f"{RATE_PATH}.provider_references", "repeated_element", 1, None),
            (f"{PRICE_PATH}.negotiated_rate", "wrong_type", 1, "12.5"),
            (f"{PRICE_PATH}.negotiated_rate", "not_positive", 2, "-1"),
            (f"{PRICE_PATH}.expiration_date", "bad_value", 1, "2024-02-30"),
            (f"{PRICE_PATH}.negotiated_type", "bad_value", 1, "Negotiated"),
            (f"{PRICE_PATH}.service_code", "missing_key", 1, None),
            (f"{PRICE_PATH}.service_code[]", "bad_value", 1, "1"),
            (f"{GROUP_PATH}.npi[]", "bad_value", 1, "123"),
            (f"{GROUP_PATH}.npi[]", "wrong_type", 1, "1234567893"),
            (f"{GROUP_PATH}.tin.value", "wrong_type", 1, "12345678"),
        ],
        (ALLOWED_AMOUNTS, "broken"): [
            ("out_of_network[].allowed_amounts[].tin.type", "missing_key", 1, None)
        ],
        (IN_NETWORK, "cut"): [("", "not_a_json_object", 1, None)],
        (ALLOWED_AMOUNTS, "cut"): [("", "not_a_json_object", 1, None)],
    }
    expected = [
        (*file_key, *finding)
        for file_key, findings in findings_by_file.items()
        for finding in findings
    ]
    assert_same_rows(validate_published_schemas(dfs_by_kind), expected)


def test_files_rejected_as_malformed_have_matching_violations(spark, odd_dir):
    findings = collect_records(quality.validate_published_schemas(spark, odd_dir))
    # The loader rejects this file's provider reference 1.0, but JSON Schema treats it as a valid integer.
    exempt_file_name = "2024-06-01_FLOAT_in-network-rates.json"
    for file in stored(odd_dir, "in_network_documents"):
        violations = {
            finding["violation"]
            for finding in findings
            if finding["file_name"] == file["file_name"]
        }
        if brute_force.parse_document(file["body"]) is None:
            assert violations == {"not_a_json_object"}
        elif (
            brute_force.read(file["body"], IN_NETWORK)[0] == "bad_document"
            and file["file_name"] != exempt_file_name
        ):
            assert "wrong_type" in violations
        else:
            assert "not_a_json_object" not in violations


def test_validates_gzipped_in_network_files(spark, tmp_path):
    compressed = samples.gzip_document(samples.make_simple_in_network_document(1, -2))
    landing_files = {
        "free_in-network-rates.json.gz": compressed,
        "cut_in-network-rates.json.gz": compressed[:-9],
    }
    rows_by_table = {
        "landing_files": [
            {"file_name": name, "content": content}
            for name, content in landing_files.items()
        ]
    }
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            tmp_path / f"{name}.parquet",
        )
    findings_df = quality.validate_published_schemas(spark, str(tmp_path))
    assert_same_rows(
        findings_df.select("file_name", "violation"),
        zip(landing_files, ["not_positive", "bad_gzip"]),
    )


def test_flattening_runs_no_python_udfs_after_shuffle(spark, capsys):
    flatten_json_values(
        read_root_values(
            {TOC: create_df(spark, "file_name STRING, content BINARY", [("a", b"")])}
        ),
        3,
    ).explain()
    post_shuffle_plan = capsys.readouterr().out.partition("Exchange")[0]
    assert post_shuffle_plan.count("Generate") == 3 and not re.search(
        "Python|Arrow", post_shuffle_plan
    )
