"""Builders for small test documents. All names, identifiers and prices are synthetic."""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterable
from pathlib import Path


def gzip_document(document: dict | str) -> bytes:
    return gzip.compress(
        (document if isinstance(document, str) else json.dumps(document)).encode(),
        mtime=0,
    )


def write_files(folder: Path | str, files: dict[str, bytes | str | dict]) -> str:
    """Write bytes and strings unchanged. Serialize dicts as JSON, gzipped if the file name ends in ``.gz``."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        if isinstance(content, dict):
            content = (
                gzip_document(content) if name.endswith(".gz") else json.dumps(content)
            )
        Path(folder, name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def location(name: str, folder: str = "2024-05-01") -> str:
    return f"https://payer.example/dl?fd={folder}&fn={name}"


def make_toc_document(
    plan_ids: list[str],
    in_network_urls: Iterable[str],
    allowed_amounts_url: str | None = None,
) -> dict:
    structure = {
        "reporting_plans": [
            {
                "plan_name": f"Plan {plan_id}",
                "plan_id": plan_id,
                "plan_id_type": "EIN",
                "plan_market_type": "group",
            }
            for plan_id in plan_ids
        ],
        "in_network_files": [
            {"description": "in-network file", "location": url}
            for url in in_network_urls
        ],
    }
    if allowed_amounts_url:
        structure["allowed_amount_file"] = {
            "description": "allowed amount file",
            "location": allowed_amounts_url,
        }
    return {**ENTITY, "reporting_structure": [structure]}


def price(rate: object, **fields) -> dict:
    defaults = {
        "negotiated_type": "negotiated",
        "expiration_date": "9999-12-31",
        "billing_class": "institutional",
    }
    return {**defaults, "negotiated_rate": rate, **fields}


def item(billing_code: str, *rates: dict) -> dict:
    return {
        "negotiation_arrangement": "ffs",
        **make_service(billing_code),
        "negotiated_rates": list(rates),
    }


def make_service(billing_code: str) -> dict:
    return {
        "name": "Visit",
        "billing_code_type": "CPT",
        "billing_code_type_version": "2024",
        "billing_code": billing_code,
        "description": "A visit",
    }


def make_rate(references: list[int], *prices: dict) -> dict:
    return {"provider_references": references, "negotiated_prices": list(prices)}


def make_provider_group(tin: object, *npis: object) -> dict:
    return {"npi": list(npis), "tin": {"type": "ein", "value": tin}}


def make_in_network_document(
    *items: dict, groups: dict[int, list[dict]] | None = None
) -> dict:
    groups = (
        {1: [make_provider_group("012345678", 1234567893)]}
        if groups is None
        else groups
    )
    references = [
        {"provider_group_id": group_id, "provider_groups": members}
        for group_id, members in groups.items()
    ]
    return {
        **ENTITY,
        **PUBLICATION,
        "provider_references": references,
        "in_network": list(items),
    }


def make_simple_in_network_document(*rates: float) -> dict:
    """Build an in-network document that flattens to a single provider row and one rate row per price."""
    return make_in_network_document(item("00100", make_rate([1], *map(price, rates))))


def make_allowed_amounts_document(*allowed_amounts: object) -> dict:
    """Build an allowed-amounts document that flattens to one row per amount."""
    payments = [
        {
            "allowed_amount": amount,
            "providers": [{"billed_charge": 100, "npi": [1234567893]}],
        }
        for amount in allowed_amounts
    ]
    entry = {
        "tin": {"type": "ein", "value": "012345678"},
        "billing_class": "institutional",
        "payments": payments,
    }
    return {
        **ENTITY,
        **PUBLICATION,
        "out_of_network": [{**make_service("00100"), "allowed_amounts": [entry]}],
    }


ENTITY = {"reporting_entity_name": "Example Health", "reporting_entity_type": "Insurer"}
PUBLICATION = {"last_updated_on": "2024-05-01", "version": "1.0.0"}
