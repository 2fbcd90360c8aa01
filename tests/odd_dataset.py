"""A small dataset with injected nulls, duplicates and edge cases. All added rows, even corrupt ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq

from ratebook.queries.dataset import TABLE_SCHEMAS
from tests import samples
from tests.samples import (
    make_provider_group,
    make_in_network_document,
    item,
    location,
    gzip_document,
    price,
    make_rate,
)
from tests.support import create_arrow_table, stored

NOW = datetime(2024, 6, 30, 23, 59, 59, 999_999, timezone.utc)

# Columns excluded from null injection, and tables that may contain duplicate rows.
NON_NULL_COLUMNS = {
    "stored_toc": {"filename"},
    "stored_providers": {"source"},
    "stored_rates": {"billing_code_modifier", "service_code", "source"},
    "stored_amounts": {"fn", "parent"},
    "npi_specialties": {"npi"},
    "claims": {"claim_id"},
}
TABLES_ALLOWING_DUPLICATES = {
    *NON_NULL_COLUMNS,
    "manifest_lines",
    "ingest_ledger",
    "provider_group_files",
} - {"claims"}

SOURCES = [
    "2024-02-01_ODD_in-network-rates.json",
    "20240301_ODD_in-network-rates.json",
    "2024-3-1_ODD_in-network-rates.json",
    "2024-04-01_ODD_in-network-rates.json",
    "2024-05-01_ODD_in-network-rates.json",
    "2024-05-01_TWIN_in-network-rates.json",
    "2024-02-30_ODD_in-network-rates.json",
    "latest_ODD_in-network-rates.json",
    "2024-05-01",
]
TINS = [
    "12-3456789",
    " 1234567.0",
    "1234567890",
    "",
    "None",
    None,
    "123456789\n",
    "￿",
    "\U0001f3e5",
]
NPI_LISTS = [
    None,
    [],
    [None],
    ["1234567893", "1234567893", "1234567890"],
    ["1234567893\n", "١٢٣٤٥٦٧٨٩٣", "0"],
]
AMOUNTS = [
    float("nan"),
    float("inf"),
    -float("inf"),
    0.0,
    -1.0,
    1e-9,
    100.0,
    100.0,
    100.5,
    101.0,
    1e15,
]
LOCATIONS = [
    *(location(f"{source}.gz") for source in SOURCES),
    location("100%_a+b%2Bc_in-network-rates.json.gz"),
    location("d%2Fe%3Ff~*_in-network-rates.json.gz#part"),
    location("CAF%C3%89_allowed-amounts.json.gz"),
    location("CAFÈ_allowed-amounts.json.gz"),
    location("ÜBER_allowed-amounts.json.gz", folder="a+b"),
    location("2024-05-01_ZIP_in-network-rates.json.gz"),
    location("2024-05-01_ZIP_in-network-rates.json.zip"),
    location("2024-05-01_ZIP_in-network-rates.json.gzip"),
    location("x_allowed-amounts.json.gz_in-network-rates.json.gz"),
    location("ELSEWHERE.json", folder="a_in-network-rates.json.gz"),
    "https://payer.example/FOLDER_in-network-rates.json.gz/",
    "https://payer.example/dl?xfn=no&fn=&fn=LATE_allowed-amounts.json.gz&fn=never",
    "https://payer.example/a&fn=b/PATH_in-network-rates.json.gz?next=/c",
    "",
]


def write_edge_case_dataset(source_dir: str, folder: Path) -> str:
    """Write each table as a directory of two Parquet part files."""
    chance = random.Random(7)
    for name, schema in TABLE_SCHEMAS.items():
        base_rows = stored(source_dir, name)
        rows = (
            [_inject_nulls(row, NON_NULL_COLUMNS[name], chance) for row in base_rows]
            if name in NON_NULL_COLUMNS
            else list(base_rows)
        )
        rows += [
            base_rows[0] | overrides
            for overrides in EDGE_CASE_ROW_BUILDERS[name](chance)
        ]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += chance.sample(rows, len(rows) // 10)
        chance.shuffle(rows)
        (folder / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                create_arrow_table(schema, rows[part::2]),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


def _inject_nulls(row: dict, non_null_columns: set[str], chance: random.Random) -> dict:
    return {
        name: None if name not in non_null_columns and chance.random() < 0.03 else value
        for name, value in row.items()
    }


def _build_toc_bodies() -> dict[str, str | None]:
    base_toc = samples.make_toc_document(["011", 22], LOCATIONS, LOCATIONS[11])
    sparse_structures = [
        {"reporting_plans": [{}], "allowed_amount_file": {}},
        {"in_network_files": [{}]},
        {},
    ]
    return {
        "https://payer.example/a/2024-6-1_ODD_CO_index.json": json.dumps(base_toc),
        "https://payer.example/b/2024-6-1_ODD_CO_index.json?v=2": json.dumps(
            {"reporting_structure": sparse_structures}
        ),
        "https://payer.example/2024-05-01_EMPTIED_index.json": "{}",
        "https://payer.example/index.json": json.dumps(base_toc, indent=4),
        "https://payer.example/20240601_LIST_index.json": json.dumps([base_toc]),
        "https://payer.example/20240601_CUT_index.json": json.dumps(base_toc)[:-2],
        "https://payer.example/20240601_TEXT_index.json": '{"reporting_structure": [{"allowed_amount_file": ""}]}',
        "https://payer.example/20240601_NULL_index.json": None,
    }


def _build_in_network_bodies() -> dict[str, str]:
    groups = {
        1: [make_provider_group(12345678.0, 1.234567893e9, "123456789399", None), {}],
        2**40: [make_provider_group("12.0")],
        3: [],
    }
    edge_case_item = item(
        "90417",
        make_rate([1, 1, 9, 2**40], price(5, service_code=[11, None, ""]), price(None)),
        make_rate([], price(1)),
    )
    edge_case_item["description"] = 'ends in \\", holds ]}, and [{ and \\'
    large_item = item("90417", *(make_rate([1, 3], price(i + 0.5)) for i in range(40)))
    base_document = make_in_network_document(
        edge_case_item, large_item, {}, edge_case_item, groups=groups
    )
    inline_groups_rate = {
        "provider_groups": [make_provider_group(1.5, 7), {}],
        "negotiated_prices": [price(3), {}],
    }
    documents = {
        "2024-06-01_ODD": base_document,
        "2024-06-01_REVERSED": dict(reversed(base_document.items())),
        "2024-04-01_ODD": {},
        "2024-06-01_INLINE": make_in_network_document(
            large_item, item("1", inline_groups_rate, {"provider_groups": "elsewhere"})
        ),
        "2024-06-01_REMOTE": {
            **base_document,
            "provider_references": [{"provider_group_id": 1, "provider_groups": None}],
        },
        "2024-05-01_ODD": make_in_network_document(
            large_item, item("1", make_rate([1], price("12.5")))
        ),
        "2024-06-01_FLOAT": make_in_network_document(
            large_item, item("1", make_rate([1.0], price(1)))
        ),
        "2024-06-01_DEEP": {
            **base_document,
            "notes": [True, {"a.b": json.loads("[" * 25 + "null" + "]" * 25)}],
        },
    }
    bodies = {name: json.dumps(document) for name, document in documents.items()}
    bodies |= {
        "2024-06-01_CUT": json.dumps(base_document)[:-1],
        "2024-06-01_EMPTY": "",
        "undated": json.dumps(base_document, indent=2),
    }
    return {f"{name}_in-network-rates.json": body for name, body in bodies.items()}


GROUP_BODIES = {
    "wide": json.dumps(
        {"provider_groups": [make_provider_group(tin, 1234567893) for tin in range(40)]}
    ),
    "empty": '{"provider_groups": []}',
    "onward": '{"location": "wide"}',
    "object": '{"provider_groups": {}}',
}


def _build_linked_bodies() -> dict[str, str]:
    urls_by_document = {
        "2024-06-01_ODD": ["wide", "wide", "empty"],
        "ONWARD": ["wide", "onward"],
        "NUMBER": ["wide", 5],
    }
    urls_by_document |= {"OBJECT": ["object"], "DEAD": ["Wide"]}
    inline_reference = {
        "provider_group_id": 2,
        "provider_groups": [make_provider_group("7")],
        "location": "dead",
    }
    base_document = make_in_network_document(
        item("1", make_rate([1, 1, 3], price(5), price(None)))
    )
    return {
        f"{name}_in-network-rates.json": json.dumps(
            {
                **base_document,
                "provider_references": [
                    inline_reference,
                    *({"provider_group_id": 1, "location": url} for url in urls),
                ],
            }
        )
        for name, urls in urls_by_document.items()
    }


def _build_landed_contents() -> dict[str, bytes]:
    document = samples.make_allowed_amounts_document(*range(30))
    document["out_of_network"][0]["allowed_amounts"] += [
        {
            "tin": {"value": "12.0.0"},
            "service_code": [None, "11"],
            "payments": [{"providers": [{"npi": [None, 1.5]}, {}]}],
        }
    ]
    text = json.dumps(document)
    compressed = gzip_document(document)
    return {
        "CAF_allowed-amounts.json.gz": b"",
        "LATE_allowed-amounts.json.gz": gzip_document(text[:100])
        + gzip_document(text[100:]),
        "_DATE_allowed-amounts.json.gz": gzip_document(
            {**document, "last_updated_on": "2024-05-01 "}
        ),
        "SUM_allowed-amounts.json.gz": compressed[:-8] + bytes(8),
        "SHORT_allowed-amounts.json.gz": compressed[:-3],
        "MAGIC_allowed-amounts.json.gz": compressed[:2],
        "BYTE_allowed-amounts.json.gz": compressed[:1],
        "TAIL_allowed-amounts.json.gz": compressed + b"tail",
        "PLAIN_allowed-amounts.json.gz": text.encode(),
        "ELSEWHERE.json": gzip_document(samples.make_simple_in_network_document(5)),
        "NULL_allowed-amounts.json.gz": gzip_document("null"),
        "2024-05-01_ZIP_in-network-rates.json.gz": gzip_document(
            samples.make_simple_in_network_document(1, 2, 3)
        ),
        "2024-05-01_ZIP_in-network-rates.json.zip": b"PK\x03\x04",
        "2024-05-01_ZIP_in-network-rates.json.gzip": gzip_document(
            samples.make_simple_in_network_document(4)
        ),
    }


def _build_rate_rows(chance: random.Random) -> list[dict]:
    rows = [
        {
            "source": chance.choice(SOURCES[:5] + SOURCES[6:]),
            "provider_reference": chance.choice([1, 2, 3, 99, None]),
            "billing_code_type": "CPT",
            "billing_code": chance.choice(["90417", "", *"12345"]),
            "billing_class": chance.choice([None, "", "professional"]),
            "negotiated_type": chance.choice(
                [None, "negotiated", "percentage", "Percentage"]
            ),
            "negotiated_rate": chance.choice(AMOUNTS),
            "service_code": chance.choice(["", ";", "11", "22;11", "11;;22;11", " 11"]),
            "name": chance.choice([None, "  ", " a ", "a", "\tb"]),
            "expiration_date": chance.choice(
                ["2024-5-30", "2024-05-31", " 2024-05-31", "2024-05-31\n", "2024"]
            ),
        }
        for _ in range(900)
    ]
    return rows + [
        row | {"source": SOURCES[5]} for row in rows if row["source"] == SOURCES[4]
    ]


EDGE_CASE_ROW_BUILDERS = {
    "linked_documents": lambda _: [
        {"file_name": name, "body": body}
        for name, body in _build_linked_bodies().items()
    ],
    "provider_group_files": lambda _: [
        {"url": url, "http_status": 200, "body": body}
        for url, body in GROUP_BODIES.items()
    ],
    "npi_specialties": lambda _: [
        {"npi": npi, "specialty": specialty}
        for npi, specialty in [
            ("1234567893", "Odd"),
            ("1234567893", ""),
            ("1234567890", "Idle"),
            ("0", "Nobody's"),
        ]
    ],
    "claims": lambda chance: [
        {
            **rate,
            "claim_id": -i,
            "npi": "1234567893",
            "paid_amount": chance.choice(AMOUNTS),
        }
        for i, rate in enumerate(_build_rate_rows(chance), 1)
    ],
    "manifest_lines": lambda _: [
        {"manifest_path": "index/toc_urls_2024-06-01.txt", "line": line}
        for line in [*_build_toc_bodies(), "  ", "\t", "a_"]
    ],
    "toc_documents": lambda _: [
        {"url": url, "body": body} for url, body in _build_toc_bodies().items()
    ],
    "payer_files": lambda _: [
        {
            "remote_name": "100%_a b+c_in-network-rates.json.gz",
            "http_status": 200,
            "content": gzip_document({}),
        },
        {
            "remote_name": "d/e?f~*_in-network-rates.json.gz",
            "http_status": 200,
            "content": b"<html>",
        },
        {
            "remote_name": "ÜBER_allowed-amounts.json.gz",
            "http_status": 200,
            "content": None,
        },
        {
            "remote_name": f"{SOURCES[0]}.gz",
            "http_status": 206,
            "content": gzip_document({}),
        },
    ],
    "landing_files": lambda _: [
        {
            "file_name": name,
            "content": content,
            "size_bytes": len(content),
            "modified_at": NOW,
        }
        for name, content in _build_landed_contents().items()
    ],
    "in_network_documents": lambda _: [
        {"file_name": name, "body": body}
        for name, body in _build_in_network_bodies().items()
    ],
    "ingest_ledger": lambda _: [
        {
            "entry_id": 10**6 + i,
            "fn": SOURCES[1],
            "status": status,
            "error": error,
            "logged_at": NOW,
        }
        for i, (status, error) in enumerate(
            [("completed", None), ("failed", "disk full"), ("STARTED", None)]
        )
    ],
    "stored_toc": lambda chance: [
        {
            "filename": "2024-05-01_EMPTIED_index.json",
            "employer": chance.choice(["ODD-BRIXOL-AIR", "odd", "", None]),
            "plan_id": chance.choice(["", None, "7"]),
            "date": chance.choice([None, date(2024, 3, 1), date(2024, 5, 1)]),
            "description": chance.choice(["allowed amount file", None]),
            "location": url,
        }
        for url in LOCATIONS * 8
    ],
    "stored_providers": lambda chance: [
        {
            "source": source,
            "provider_group_id": chance.choice([1, 2, 3, 4, None]),
            "tin_value": chance.choice(TINS),
            "tin_type": chance.choice(["ein", " EIN ", "npi", "NPI", "ssn", None]),
            "npi_lst": chance.choice(NPI_LISTS),
        }
        for source in SOURCES * 12
    ],
    "schema_files": lambda chance: [{}],
    "stored_rates": _build_rate_rows,
    "stored_amounts": lambda chance: [
        {
            "fn": chance.choice(
                ["CAF_allowed-amounts.json", "20240301_ODD.json", "2024-5-1_ODD.json"]
            ),
            "tin_value": chance.choice(TINS),
            "npi_lst": chance.choice(NPI_LISTS),
            "billed_charge": chance.choice(AMOUNTS),
            "allowed_amount": chance.choice(AMOUNTS),
            **dict.fromkeys(
                [
                    "plan_id",
                    "plan_id_type",
                    "plan_market_type",
                    "entity_name",
                    "entity_type",
                ]
            ),
            "employer": chance.choice(["odd", None]),
        }
        for _ in range(200)
    ],
}
