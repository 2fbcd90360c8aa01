"""Tests for reading and flattening files on disk against hand-computed rows. All files are synthetic."""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator
from datetime import date

import pytest

from ratebook import schemas
from ratebook.operators.allowed_amounts import (
    attach_plan_metadata,
    flatten_allowed_amounts,
)
from ratebook.operators.in_network import (
    flatten_in_network_rates,
    flatten_inline_rates,
    flatten_provider_references,
)
from ratebook.operators.manifests import get_manifest_urls, read_latest_manifests
from ratebook.operators.toc import flatten_toc, get_latest_plan_per_file
from ratebook.plans.loads import split_in_network_documents
from ratebook.quality.census import json_field_census
from ratebook.quality.conformance import validate_published_schemas
from ratebook.queries import cleaning, loads
from ratebook.sources import json_cuts
from ratebook.sources.documents import read_allowed_amounts, read_in_network, read_toc
from ratebook.sources.files import list_files
from tests import brute_force, samples
from tests.samples import (
    make_provider_group,
    make_in_network_document,
    item,
    location,
    gzip_document,
    price,
    make_rate,
    write_files,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_records,
    settings,
    stored,
    tuples,
)


def test_list_files_includes_empty_and_underscore_files_but_skips_hidden_files_and_directories(
    spark, tmp_path
):
    write_files(
        tmp_path, {"_a.gz": b"1", "b %+[1].gz": b"", ".c.gz": b"1", "D.GZ": b"1"}
    )
    write_files(tmp_path / "inner.gz", {"e.gz": b"1"})
    listing = list_files(spark, tmp_path.as_uri(), "*.gz")
    write_files(tmp_path, {"late.gz": b"1"})
    assert tuples(listing.select("file_name", "size_bytes")) == [
        ("_a.gz", 1),
        ("b %+[1].gz", 0),
    ]
    assert list_files(spark, str(tmp_path / "absent")).isEmpty()


def test_latest_manifest_is_selected_by_file_name_date(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "z_2024-04-01.txt": "old",
            "a_2024-05-01.txt": "tied",
            "b_2024-05-01": "u\r\n\n  \nu\n v",
        },
    )
    assert tuples(
        get_manifest_urls(read_latest_manifests(spark, str(tmp_path), 2))
    ) == [(" v",), ("u",), ("u",)]
    write_files(tmp_path, {"a_2024-06-01.txt": ""})
    assert get_manifest_urls(read_latest_manifests(spark, str(tmp_path), 2)).isEmpty()


def test_flattens_table_of_contents(spark, tmp_path, routes):
    document = samples.make_toc_document(["011", "022"], ["n"], "a")
    del document["reporting_entity_type"]
    document["reporting_structure"] += [
        {"reporting_plans": [{"plan_name": "Bronze"}], "allowed_amount_file": {}},
        {"reporting_plans": [{"plan_name": "No files"}], "allowed_amount_file": None},
    ]
    folder = write_files(
        tmp_path, {"2024-05-01_ACME-AIR_index.json": json.dumps(document, indent=8)}
    )
    result = flatten_toc(read_toc(list_files(spark, folder)).parts())

    metadata = (
        "2024-05-01_ACME-AIR_index.json",
        date(2024, 5, 1),
        "ACME-AIR",
        "Example Health",
        "",
    )
    files = ("in-network file", "n"), ("allowed amount file", "a")
    expected = [
        (*metadata, f"Plan {plan}", plan, "EIN", "group", *file)
        for plan in ("011", "022")
        for file in files
    ]
    assert_same_rows(
        result, [*expected, (*metadata, "Bronze", None, None, None, None, None)]
    )


@pytest.mark.parametrize(
    "name", ["A_in-network-rates.json", "A_in-network-rates.json.gz"]
)
def test_flattens_in_network_file(spark, tmp_path, routes, name):
    detailed_price = price(
        80.5,
        service_code=["22", "11"],
        billing_code_modifier=["25"],
        additional_information="note",
    )
    document = make_in_network_document(
        item(
            "00100",
            make_rate([1, 2], detailed_price, price(120)),
            make_rate([], price(1.0)),
        ),
        groups={
            1: [
                make_provider_group("01-2345678", 1111111111, 2222222222.0),
                make_provider_group(987654321),
            ],
            2: [make_provider_group(3.0, "333333333399")],
        },
    )
    documents = read_in_network(
        list_files(
            spark, write_files(tmp_path, {name: dict(reversed(document.items()))})
        )
    )

    source = "A_in-network-rates.json"
    assert tuples(
        documents.files.select("source", "status", "price_rows", "provider_rows")
    ) == [(source, "ok", 4, 3)]
    assert_same_rows(
        flatten_provider_references(documents.parts()),
        [
            ("01-2345678", "ein", ["1111111111", "2222222222"], 1, source),
            ("987654321", "ein", [], 1, source),
            ("3", "ein", ["3333333333"], 2, source),
        ],
    )
    service = "institutional", "00100", "Visit", "A visit", "CPT", "2024"
    assert_same_rows(
        flatten_in_network_rates(documents.parts()),
        [
            (
                "ffs",
                service_codes,
                *service,
                modifier,
                "negotiated",
                amount,
                "9999-12-31",
                note,
                reference,
            )
            + ("Example Health", "Insurer", source)
            for service_codes, modifier, amount, note in [
                ("22;11", "25", 80.5, "note"),
                ("", "", 120.0, None),
            ]
            for reference in (1, 2)
        ],
    )


def test_flattens_allowed_amount_file(spark, tmp_path, routes):
    providers = [
        {"billed_charge": 100.0, "npi": [1111111111.0, "333333333399"]},
        {"billed_charge": 110},
    ]
    amounts = [
        {
            "tin": {"value": 123456789.0},
            "service_code": ["22", "11"],
            "payments": [{"allowed_amount": 60.25, "providers": providers}],
        },
        {
            "tin": {"value": "012345678.0"},
            "payments": [
                {"allowed_amount": 70, "providers": [{"npi": [2]}]},
                {"providers": []},
            ],
        },
    ]
    document = {
        "out_of_network": [{"allowed_amounts": amounts}, {"name": "Unused"}],
        "last_updated_on": "2024-5-1",
    }
    folder = write_files(
        tmp_path,
        {"CAF_allowed-amounts.json.gz": gzip_document(json.dumps(document, indent=4))},
    )
    listing = {
        "filename": "f",
        "description": "allowed amount file",
        "location": location("CAFÉ_allowed-amounts.json.gz"),
    }
    toc = create_df(
        spark,
        schemas.TOC,
        [{**listing, "plan_id": plan} for plan in ("011", "022", None)],
    )

    flattened = flatten_allowed_amounts(
        read_allowed_amounts(list_files(spark, folder)).parts(), "Insurer"
    )
    result = attach_plan_metadata(flattened, get_latest_plan_per_file(toc))
    assert_same_rows(
        result.select(
            "npi",
            "tin_value",
            "billed_charge",
            "allowed_amount",
            "service_code",
            "npi_lst",
            "service_code_lst",
        ),
        [
            (
                "1111111111",
                "123456789",
                100.0,
                60.25,
                "22",
                ["1111111111", "333333333399"],
                ["22", "11"],
            ),
            (None, "123456789", 110.0, 60.25, "22", [], ["22", "11"]),
            ("2", "012345678", None, 70.0, None, ["2"], []),
        ],
    )
    metadata = result.select("parent", "fn", "last_updated_on", "plan_id").distinct()
    assert tuples(metadata) == [
        ("Insurer", "CAF_allowed-amounts.json", date(2024, 5, 1), "022")
    ]


def test_corrupt_files_are_fully_excluded_without_affecting_valid_files(
    spark, tmp_path, routes
):
    # The corruption cases are synthetic.
    items = [item(str(code), make_rate([1], price(code))) for code in range(20)]
    text = json.dumps(make_in_network_document(*items))
    files = {
        "ok.gz": gzip_document(text),
        "ok-two-members.gz": gzip_document(text[:999]) + gzip_document(text[999:]),
        "ok-served-with-gzip-encoding.json": gzip_document(text),
        "ok-byte-order-mark.json": codecs.BOM_UTF8 + text.encode(),
        "ok-padded.json": " " * 3_000 + text + "\n" * 3_000,
        "bad_gzip-empty.gz": b"",
        "bad_gzip-error-page.gz": b"<html>Forbidden</html>",
        "bad_gzip-truncated.gz": gzip_document(text)[:-20],
        "bad_gzip-checksum.gz": gzip_document(text)[:-8] + bytes(8),
        "bad_gzip-checksum-of-no-json.gz": gzip_document("x" * 3_000)[:-8] + bytes(8),
        "bad_document-nothing.gz": gzip_document(""),
        "bad_document-cut-off.gz": gzip_document(text[:-2]),
        "bad_document-list.json": f"[{text}]",
        "bad_document-single-quotes.json": text.replace('"19"', "'19'"),
        "bad_document-quoted-amount.json": make_in_network_document(
            *items, item("x", make_rate([1], price("12.5")))
        ),
        "bad_document-not-a-number.json": make_in_network_document(
            *items, item("x", make_rate([1], price(float("nan"))))
        ),
        "bad_document-object-for-list.json": make_in_network_document(
            *items, {"negotiated_rates": {}}
        ),
        "unsupported-inline.json": make_in_network_document(
            *items, item("x", {"provider_groups": [make_provider_group("1")]})
        ),
        "unsupported-remote.json": {
            **make_in_network_document(*items),
            "provider_references": [{"location": "https://h"}],
        },
    }
    documents = read_in_network(list_files(spark, write_files(tmp_path, files)))

    expected = {name: name.split("-")[0].split(".")[0] for name in files}
    assert dict(tuples(documents.files.select("file_name", "status"))) == expected
    rows_per_file = (
        flatten_in_network_rates(documents.parts()).groupBy("source").count()
    )
    assert [count for _, count in tuples(rows_per_file)] == [20] * 5


def generate_type_mutations(
    value: object, path: str = ""
) -> Iterator[tuple[str, object, object]]:
    """Yield ``(path, replacement, mutated copy)`` for each JSON type substituted at each position in ``value``."""
    keys = (
        value
        if isinstance(value, dict)
        else range(len(value)) if isinstance(value, list) else []
    )
    for key in keys:
        child_path = (
            f"{path}[]" if isinstance(key, int) else f"{path}.{key}".lstrip(".")
        )
        direct_mutations = [
            (child_path, replacement, replacement)
            for replacement in ({}, [], "", "1", 1, 1.5, True, None)
        ]
        for mutated_path, replacement, mutated in [
            *direct_mutations,
            *generate_type_mutations(value[key], child_path),
        ]:
            result = value.copy()
            result[key] = mutated
            yield mutated_path, replacement, result


@pytest.mark.parametrize(
    "kind, read, document",
    [
        (
            "in_network",
            read_in_network,
            make_in_network_document(
                item("1", make_rate([1], price(1, service_code=["11"])))
            ),
        ),
        (
            "allowed_amounts",
            read_allowed_amounts,
            samples.make_allowed_amounts_document(1),
        ),
    ],
    ids=["in_network", "allowed_amounts"],
)
def test_type_mismatch_at_any_path_is_rejected(spark, kind, read, document):
    def is_delegated_to_spark(path: str, replacement: object) -> bool:
        accepts_string = str in brute_force.LEAF_TYPES[kind].get(path, ())
        return accepts_string or (replacement is None and path.endswith("[]"))

    variants = {
        f"{path} = {replacement!r}": mutated
        for path, replacement, mutated in generate_type_mutations(document)
        if not is_delegated_to_spark(path, replacement)
    }
    bodies = [(name, json.dumps(mutated)) for name, mutated in variants.items()]
    statuses = read(
        create_df(spark, "file_name STRING, body STRING", bodies)
    ).files.select("file_name", "status")
    assert dict(tuples(statuses)) == {
        name: brute_force.status(mutated, kind) for name, mutated in variants.items()
    }


def test_document_truncated_at_any_offset_is_rejected(spark):
    inline_rate = {"provider_groups": [make_provider_group("1", 2.5)]}
    text = json.dumps(
        make_in_network_document(
            item("1", make_rate([1], price(1.5, service_code=["11"])), inline_rate)
        )
    )
    files = create_df(
        spark,
        "file_name STRING, body STRING",
        [(str(end), text[:end]) for end in range(len(text))],
    )
    assert tuples(read_in_network(files).files.groupBy("status").count()) == [
        ("bad_document", len(text))
    ]


def test_unsplittable_file_is_reported_before_exhausting_memory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_cuts, "LARGEST_PIECE_BYTES", 10_000)
    large_item = item("1", *(make_rate([1], price(number)) for number in range(500)))
    files = {
        "divisible.gz": make_in_network_document(large_item),
        "solid.gz": {"in_network": large_item},
    }
    with settings(spark, {"spark.ratebook.pieceBytes": "1000"}):
        outcomes = read_in_network(
            list_files(spark, write_files(tmp_path, files))
        ).files
    assert tuples(outcomes.select("status", "price_rows")) == [
        ("ok", 500),
        ("uncuttable", None),
    ]


def test_results_are_independent_of_chunk_size(spark, tmp_path, monkeypatch):
    numbers = range(1, 80)
    inline_rate = {
        "provider_groups": [make_provider_group(str(number)) for number in numbers],
        "negotiated_prices": [price(1), price(2)],
    }
    amounts = samples.make_allowed_amounts_document(*numbers)
    amounts["out_of_network"][0]["allowed_amounts"][0]["service_code"] = ["11", "22"]
    amounts["out_of_network"][0]["allowed_amounts"][0]["payments"][0][
        "providers"
    ] *= 200
    groups = {
        1: [make_provider_group(str(number), 1234567893) for number in range(200)]
    }
    documents = {
        "toc": samples.make_toc_document(
            list(map(str, numbers)), map(str, numbers), "amounts"
        ),
        "in_network": make_in_network_document(
            item("1", make_rate([*range(900), 0], *map(price, numbers))), groups=groups
        ),
        "allowed_amounts": amounts,
        "inline": make_in_network_document(item("1", inline_rate)),
    }
    files = {
        kind: list_files(spark, write_files(tmp_path / kind, {"a.gz": document}))
        for kind, document in documents.items()
    }
    inline_files = files.pop("inline")

    def collect_results() -> list:
        results = [
            flatten_toc(read_toc(files["toc"]).parts()),
            flatten_provider_references(
                parts := read_in_network(files["in_network"]).parts()
            ),
            flatten_in_network_rates(parts).select(
                "negotiated_rate", "provider_reference", "billing_code"
            ),
            flatten_inline_rates(
                read_in_network(inline_files).parts(with_unsupported=True)
            ),
            flatten_allowed_amounts(
                read_allowed_amounts(files["allowed_amounts"]).parts(), "Example"
            ),
            json_field_census(files),
            validate_published_schemas(files),
        ]
        return list(map(tuples, results))

    baseline = collect_results()
    monkeypatch.setattr(json_cuts, "LARGEST_PIECE_BYTES", 4_000)
    with settings(spark, {"spark.ratebook.pieceBytes": "1000"}):
        assert collect_results() == baseline and all(baseline)


def test_split_rejects_oversized_record_and_keeps_remaining_records(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(json_cuts, "LARGEST_PIECE_BYTES", 10_000)
    document = make_in_network_document(
        item("small"),
        item("large", make_rate([1], *map(price, range(500)))),
        item("last"),
    )
    write_files(warehouse.unzipped_folder, {"a.json": document})
    with settings(spark, {"spark.ratebook.pieceBytes": "1000"}):
        split_records = split_in_network_documents(
            warehouse.unzipped_files(), warehouse
        )
    assert_same_rows(
        split_records.select("position", "billing_code"),
        [(0, None), (0, "small"), (2, "last")],
    )
    assert tuples(warehouse.rejects.read().select("file_name", "reason")) == [
        ("a.json#in_network[1]", "record_too_large")
    ]


def test_split_records_preserve_document_contents(spark, odd_dir, routes):
    split_records = sorted(
        collect_records(loads.split_in_network_documents(spark, odd_dir)),
        key=lambda record: record["position"],
    )
    for file in stored(odd_dir, "in_network_documents"):
        document = brute_force.parse_document(file["body"])
        status = brute_force.status(document, "in_network")
        rebuilt = {} if status == "bad_document" else dict(document)
        for section, id_field, children_field in [
            ("provider_references", "provider_group_id", "provider_groups"),
            ("in_network", "billing_code", "negotiated_rates"),
        ]:
            section_records = [
                record
                for record in split_records
                if (record["source"], record["section"]) == (file["file_name"], section)
            ]
            assert [
                (
                    record["position"],
                    record[id_field],
                    record["children"],
                    record["reporting_entity_name"],
                )
                for record in section_records
            ] == [
                (
                    position,
                    entry.get(id_field),
                    len(entry.get(children_field) or []),
                    document.get("reporting_entity_name"),
                )
                for position, entry in enumerate(rebuilt.get(section, []))
            ]
            rebuilt[section] = [
                json.loads(record["record"]) for record in section_records
            ]
        if status == "ok":
            assert brute_force.rate_rows("", rebuilt) == brute_force.rate_rows(
                "", document
            )
            assert brute_force.provider_rows("", rebuilt) == brute_force.provider_rows(
                "", document
            )


@pytest.mark.parametrize(
    "query, column, rule",
    [
        (
            cleaning.truncate_npis,
            "npi_lst",
            lambda npis: ";".join(
                brute_force.id_text(npi)[:10] for npi in npis if npi is not None
            ),
        ),
        (
            cleaning.clean_npis,
            "npi_lst",
            lambda npis: brute_force.join_non_null(
                list(map(brute_force.id_text, npis))
            ),
        ),
        (
            cleaning.tin_fields,
            "tin_value",
            lambda tin: brute_force.id_text(tin.get("value")),
        ),
        (
            cleaning.clean_tin,
            "tin_value",
            lambda tin: (text := brute_force.id_text(tin.get("value")))
            and text.removesuffix(".0"),
        ),
    ],
)
def test_stored_identifiers_are_derived_from_published_values(
    spark, odd_dir, query, column, rule
):
    rows = collect_records(query(spark, odd_dir))
    assert rows and [row[column] for row in rows] == [
        rule(json.loads(row["published"] or "{}")) for row in rows
    ]
