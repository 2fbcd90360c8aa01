"""In-memory Python reference implementations for queries that need gzip and so cannot be expressed in SQL."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date
from math import isfinite

from ratebook import schemas
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import INSURER
from ratebook.queries.loads import INGEST_TOC_SQL
from ratebook.queries.steps import EMPLOYER_FILES_SQL
from tests.support import run_sql, stored

GROUPS_PATH = "provider_references[].provider_groups[]"
RATES_PATH = "in_network[].negotiated_rates[]"
PRICES_PATH = f"{RATES_PATH}.negotiated_prices[]"
AMOUNTS_PATH = "out_of_network[].allowed_amounts[]"
PROVIDERS_PATH = f"{AMOUNTS_PATH}.payments[].providers[]"

NUMBER = (int, float)
ID = (str, int, float)
TEXT = (str, int)
LEAF_TYPES = {
    "in_network": {
        "provider_references[].provider_group_id": (int,),
        f"{GROUPS_PATH}.npi[]": ID,
        f"{GROUPS_PATH}.tin.value": ID,
        f"{RATES_PATH}.provider_references[]": (int,),
        f"{PRICES_PATH}.negotiated_rate": NUMBER,
        f"{PRICES_PATH}.service_code[]": TEXT,
        f"{PRICES_PATH}.billing_code_modifier[]": TEXT,
    },
    "allowed_amounts": {
        f"{AMOUNTS_PATH}.tin.value": ID,
        f"{AMOUNTS_PATH}.service_code[]": TEXT,
        f"{AMOUNTS_PATH}.payments[].allowed_amount": NUMBER,
        f"{PROVIDERS_PATH}.billed_charge": NUMBER,
        f"{PROVIDERS_PATH}.npi[]": ID,
    },
}


def unzip(content: bytes) -> bytes | None:
    try:
        return gzip.decompress(content) if content else None
    except (OSError, EOFError, zlib.error):
        return None


def parse_document(text: bytes | str | None) -> dict | None:
    try:
        document = json.loads(text or "")
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def walk(
    value: object, path: str = "", ancestor_fields: dict | None = None
) -> Iterator[tuple[str, object, dict]]:
    """Recursively yield ``(path, value, ancestor_fields)`` for every value nested in ``value``."""
    ancestor_fields = ancestor_fields or {}
    if isinstance(value, dict):
        ancestor_fields = ancestor_fields | value
        children = [
            (f"{path}.{key}" if path else key, child) for key, child in value.items()
        ]
    else:
        children = (
            [(f"{path}[]", child) for child in value] if isinstance(value, list) else []
        )
    for child_path, child in children:
        yield child_path, child, ancestor_fields
        yield from walk(child, child_path, ancestor_fields)


def get_objects_at_path(document: dict, target_path: str) -> list[dict]:
    """Return the objects at ``target_path``, each merged with the fields of its ancestors."""
    return [
        ancestor_fields | value
        for path, value, ancestor_fields in walk(document)
        if path == target_path
    ]


def status(document: dict | None, kind: str) -> str:
    if document is None:
        return "bad_document"
    values = [(path, value) for path, value, _ in walk(document) if value is not None]
    for path, value in values:
        for leaf_path, leaf_types in LEAF_TYPES[kind].items():
            expected_types = {"": leaf_types, "[": (list,), ".": (dict,)}.get(
                leaf_path[len(path) : len(path) + 1]
            )
            if (
                leaf_path.startswith(path)
                and expected_types
                and type(value) not in expected_types
            ):
                return "bad_document"
    required_fields = {
        RATES_PATH: "provider_references",
        "provider_references[]": "provider_groups",
    }
    has_missing_field = kind == "in_network" and any(
        path in required_fields and value.get(required_fields[path]) is None
        for path, value in values
    )
    return "unsupported" if has_missing_field else "ok"


def read(content: bytes | str, kind: str) -> tuple[str, dict]:
    """Return a file's status and parsed document (empty if not loadable). Bytes input is treated as gzip."""
    text = content if isinstance(content, str) else unzip(content)
    file_status = "bad_gzip" if text is None else status(parse_document(text), kind)
    return file_status, parse_document(text) if file_status == "ok" else {}


def id_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else str(int(value))


def join_non_null(values: list | None) -> str:
    return ";".join(str(value) for value in values or [] if value is not None)


def parse_date(text: str | None) -> date | None:
    try:
        return date(
            *map(int, re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII).groups())
        )
    except (AttributeError, TypeError, ValueError):
        return None


def rate_rows(source: str, document: dict) -> list[dict]:
    columns = schemas.columns(schemas.RATES)
    return [
        {name: price.get(name) for name in columns}
        | {
            name: join_non_null(price.get(name))
            for name in ("service_code", "billing_code_modifier")
        }
        | {
            "negotiated_rate": _to_float(price.get("negotiated_rate")),
            "provider_reference": reference,
            "source": source,
        }
        for price in get_objects_at_path(document, PRICES_PATH)
        for reference in price["provider_references"]
    ]


def provider_rows(source: str, document: dict) -> list[tuple]:
    return [
        (
            id_text(_get_tin(group).get("value")),
            _get_tin(group).get("type"),
            join_non_null(
                [id_text(npi)[:10] for npi in group.get("npi") or [] if npi is not None]
            ),
            group.get("provider_group_id"),
            source,
        )
        for group in get_objects_at_path(document, GROUPS_PATH)
    ]


def build_amount_rows(
    file_key: str, document: dict, plans: dict[str, dict]
) -> list[dict]:
    columns = schemas.columns(schemas.AMOUNTS)

    def build_row(provider: dict) -> dict:
        array_fields = {
            name: [id_text(value) for value in provider.get(name) or []]
            for name in ("npi", "service_code")
        }
        tin = id_text(_get_tin(provider).get("value"))
        derived_fields = {
            "parent": INSURER,
            "fn": file_key,
            "tin_type": _get_tin(provider).get("type"),
            "tin_value": tin and tin.removesuffix(".0"),
            "sourcesystem_plan": provider.get("sourceSystem_plan"),
            "last_updated_on": parse_date(provider.get("last_updated_on")),
            **{
                name: _to_float(provider.get(name))
                for name in ("billed_charge", "allowed_amount")
            },
            **{name: next(iter(values), None) for name, values in array_fields.items()},
            **{
                f"{name}_lst": join_non_null(values)
                for name, values in array_fields.items()
            },
        }
        return {
            name: (provider | derived_fields | plans.get(file_key, {})).get(name)
            for name in columns
        }

    return [
        build_row(provider)
        for provider in get_objects_at_path(document, PROVIDERS_PATH)
    ]


def count_rows(document: dict, kind: str) -> tuple[int, int]:
    if kind == "in_network":
        return len(rate_rows("", document)), len(
            get_objects_at_path(document, GROUPS_PATH)
        )
    return len(get_objects_at_path(document, PROVIDERS_PATH)), 0


def _get_tin(record: dict) -> dict:
    return record.get("tin") or {}


def _to_float(value: float | None) -> float | None:
    return None if value is None else float(value)


class Expected:
    """Expected query results. Each public method is named after the query it covers."""

    def __init__(self, data_dir: str):
        self._dir = data_dir
        self._landed = {
            row["file_name"]: row["content"]
            for row in stored(data_dir, "landing_files")
        }
        self._unzipped = {
            row["file_name"]: row["body"]
            for row in stored(data_dir, "in_network_documents")
        }
        self._completed = {
            row["fn"]
            for row in stored(data_dir, "ingest_ledger")
            if row["status"] == "completed"
        }

    def _sql(self, statement: str) -> list[dict]:
        return run_sql(self._dir, statement).to_pylist()

    def _read_landed(self, kind: str) -> list[tuple[str, str, dict]]:
        suffix = (
            "in-network-rates.json.gz"
            if kind == "in_network"
            else "allowed-amounts.json.gz"
        )
        return [
            (name[:-3], *read(content, kind))
            for name, content in self._landed.items()
            if name.endswith(suffix)
        ]

    def unzip_employer_files(self):
        for file in self._sql(EMPLOYER_FILES_SQL):
            text = unzip(self._landed.get(file["file_name"]))
            if text is None:
                yield *file.values(), (
                    "bad_gzip" if file["file_name"] in self._landed else "missing"
                ), None, None
            else:
                yield *file.values(), "unzipped", len(text), hashlib.sha256(
                    text
                ).hexdigest()

    def ingest_employer_rates(self):
        for file in self._sql(EMPLOYER_FILES_SQL):
            yield from rate_rows(
                file["source"],
                read(self._landed.get(file["file_name"], b""), "in_network")[1],
            )

    def ingest_allowed_amounts(self):
        plans = {plan["fn"]: plan for plan in self._sql(sql.FILE_PLANS)}
        for file_key, _, document in self._read_landed("allowed_amounts"):
            yield from build_amount_rows(file_key, document, plans)

    stream_allowed_amount_ingest = ingest_allowed_amounts

    def flatten_allowed_amounts(self):
        return [
            tuple(row.values())[: -len(schemas.PLAN_COLUMNS)]
            for row in self.ingest_allowed_amounts()
        ]

    def archive_allowed_amount_files(self):
        for file_key, file_status, document in self._read_landed("allowed_amounts"):
            yield (
                (
                    file_key,
                    "archived",
                    len(get_objects_at_path(document, PROVIDERS_PATH)),
                )
                if file_status == "ok"
                else (file_key, file_status, None)
            )

    def bad_files(self):
        return [
            (f"{file_key}.gz", file_status)
            for file_key, file_status, _ in self._read_landed("allowed_amounts")
            if file_status != "ok"
        ]

    def completed_files(self):
        file_names = [
            f"{file_key}.gz"
            for file_key, file_status, _ in self._read_landed("allowed_amounts")
            if file_status == "ok"
        ]
        return [(name, len(self._landed[name])) for name in file_names]

    def updated_on(self):
        for file_key, file_status, document in self._read_landed("allowed_amounts"):
            if file_status == "ok":
                yield file_key, document.get("last_updated_on"), parse_date(
                    document.get("last_updated_on")
                )

    def ingest_new_files(self):
        for kind in LEAF_TYPES:
            for file_key, file_status, document in self._read_landed(kind):
                if file_key not in self._completed:
                    yield f"{file_key}.gz", file_status, *(
                        count_rows(document, kind)
                        if file_status == "ok"
                        else (None, None)
                    )

    def union_batches(self):
        for source, _, document in self._read_landed("in_network"):
            yield from provider_rows(source, document)
        for source, body in self._unzipped.items():
            yield from provider_rows(source, read(body, "in_network")[1])

    def resume_allowed_amount_ingest(self):
        actions = {
            file_key: (
                "skipped"
                if file_key in self._completed
                else "loaded" if file_status == "ok" else "rejected"
            )
            for file_key, file_status, _ in self._read_landed("allowed_amounts")
        }
        existing_rows = stored(self._dir, "stored_amounts")
        merged_rows = [
            row
            for row in existing_rows
            if actions.get(row["fn"], "skipped") == "skipped"
        ]
        merged_rows += [
            row
            for row in self.ingest_allowed_amounts()
            if actions[row["fn"]] == "loaded"
        ]
        for file_key in {*actions, *(row["fn"] for row in existing_rows)}:
            rows = [row for row in merged_rows if row["fn"] == file_key]
            total = sum(
                filter(isfinite, (row["allowed_amount"] or 0.0 for row in rows)), 0.0
            )
            yield file_key, actions.get(file_key, "kept"), len(rows), sum(
                row["employer"] is not None for row in rows
            ), total

    def monthly_refresh(self):
        remote_files = {
            row["remote_name"]: row["content"]
            for row in stored(self._dir, "payer_files")
            if row["http_status"] == 200
        }
        for file in self._sql(f"""
                SELECT {sql.LOCATION_KIND} AS kind, {sql.local_name("location")} AS name,
                       {sql.file_key("location")} AS key, count(*) AS toc_rows,
                       list(DISTINCT {sql.remote_name("location")}) AS remote
                FROM ({INGEST_TOC_SQL}) WHERE kind <> 'other' GROUP BY ALL"""):
            remote_content = (
                remote_files.get(file["remote"][0])
                if len(file["remote"]) == 1
                else None
            )
            content = self._unzipped.get(
                file["key"], self._landed.get(file["name"]) or remote_content or None
            )
            if content is None:
                file_status = "conflict" if len(file["remote"]) > 1 else "failed"
                document = {}
            else:
                file_status, document = read(content, file["kind"])
            outcome = {
                "ok": "loaded",
                "bad_gzip": "damaged",
                "bad_document": "damaged",
            }.get(file_status, file_status)
            yield file["kind"], file["name"], outcome, file["toc_rows"], *count_rows(
                document, file["kind"]
            )

    def check_landing_integrity(self):
        for name, content in self._landed.items():
            text = unzip(content)
            if not name.endswith(".gz"):
                continue
            if text is not None:
                yield name, "ok", len(content), len(text)
            else:
                yield name, {b"": "empty", b"\x1f\x8b": "corrupt"}.get(
                    content[:2], "not_gzip"
                ), len(content), None

    def json_field_census(self):
        texts_by_kind = {
            "toc": [row["body"] for row in stored(self._dir, "toc_documents")],
            "in_network": self._unzipped.values(),
            "allowed_amounts": [
                unzip(self._landed[f"{file_key}.gz"])
                for file_key, _, _ in self._read_landed("allowed_amounts")
            ],
        }
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        counts = defaultdict(list)
        for kind, texts in texts_by_kind.items():
            for text in texts:
                field_counts = Counter(
                    (kind, path, json_types.get(type(value), "number"))
                    for path, value, _ in walk(parse_document(text))
                )
                for key, occurrences in field_counts.items():
                    counts[key].append(occurrences)
        return [
            (*key, sum(counts_per_document), len(counts_per_document))
            for key, counts_per_document in counts.items()
        ]
