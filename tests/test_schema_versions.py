"""Compare schema violations with a recursive reference validator, for both whole and chunked documents."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from datetime import date

import pytest

from ratebook.functions.names import IN_NETWORK, FILE_SUFFIXES, TOC
from ratebook.queries import quality
from tests import brute_force
from tests.support import assert_same_rows, get_dataset_path, settings, stored

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
}
FILES_SCHEMA = "file_name STRING, body STRING"


def typed(value: object) -> tuple:
    return JSON_TYPE_NAMES.get(type(value), "null"), value


def is_date(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def find_violations(
    value, schema: dict, root_schema: dict, path: str = ""
) -> Iterator[tuple[str, str]]:
    def is_valid(subschema: dict) -> bool:
        return not any(find_violations(value, subschema, root_schema))

    schema = (
        root_schema["definitions"][schema["$ref"].split("/")[-1]]
        if "$ref" in schema
        else schema
    )
    json_type = typed(value)[0]
    type_names = (
        {json_type, "integer"}
        if json_type == "number" and value % 1 == 0
        else {json_type}
    )
    checks = {
        "type": lambda allowed: type_names
        & set([allowed] if isinstance(allowed, str) else allowed),
        "enum": lambda options: typed(value) in map(typed, options),
        "anyOf": lambda subschemas: any(map(is_valid, subschemas)),
        "minItems": lambda min_items: json_type != "array" or len(value) >= min_items,
        "uniqueItems": lambda _: json_type != "array"
        or all([*map(typed, value)].count(typed(x)) == 1 for x in value),
        "minLength": lambda min_length: json_type != "string"
        or len(value) >= min_length,
        "maxLength": lambda max_length: json_type != "string"
        or len(value) <= max_length,
        "pattern": lambda pattern: json_type != "string"
        or re.search(pattern.replace("$", r"\Z"), value),
        "format": lambda _: json_type != "string" or is_date(value),
        "minimum": lambda minimum: json_type != "number" or value >= minimum,
        "maximum": lambda maximum: json_type != "number" or value <= maximum,
        "exclusiveMinimum": lambda bound: json_type != "number" or value > bound,
    }
    yield from (
        (path, keyword)
        for keyword in checks.keys() & schema.keys()
        if not checks[keyword](schema[keyword])
    )
    if "if" in schema and is_valid(schema["if"]):
        yield from find_violations(value, schema["then"], root_schema, path)
    if json_type == "object":
        yield from (
            (f"{path}.{key}", "required")
            for key in schema.get("required", ())
            if key not in value
        )
        for key in value.keys() & schema.get("properties", {}).keys():
            yield from find_violations(
                value[key], schema["properties"][key], root_schema, f"{path}.{key}"
            )
    for element in value if json_type == "array" else ():
        yield from find_violations(
            element, schema.get("items", {}), root_schema, f"{path}[]"
        )


def build_expected_rows(
    texts: dict[tuple[str, str], str | bytes | None], schemas: dict
) -> list[tuple]:
    """Count the expected violations per schema version, file, path and keyword. A text of None means corrupt gzip."""
    counts = Counter()
    for (kind, file_name), text in texts.items():
        document = brute_force.parse_document(text)
        error = "bad_gzip" if text is None else "not_a_json_object"
        for version, schema in (
            (version, s)
            for (version, schema_kind), s in schemas.items()
            if schema_kind == kind
        ):
            violations = (
                [("", error)]
                if document is None
                else find_violations(document, schema, schema)
            )
            counts.update(
                (version, kind, file_name, path.removeprefix("."), keyword)
                for path, keyword in violations
            )
    return [(*violation, count) for violation, count in counts.items()]


def test_violations_match_reference_for_all_files_and_schema_versions(spark, routes):
    data_dir = get_dataset_path("sf0.001")
    texts = {
        (TOC, row["url"]): row["body"] or ""
        for row in stored(data_dir, "toc_documents")
    }
    texts |= {
        (IN_NETWORK, row["file_name"]): row["body"]
        for row in stored(data_dir, "in_network_documents")
    }
    for kind, suffix in FILE_SUFFIXES.items():
        landing_files = (
            row
            for row in stored(data_dir, "landing_files")
            if row["file_name"].endswith(suffix)
        )
        texts |= {
            (kind, row["file_name"]): brute_force.unzip(row["content"])
            for row in landing_files
        }
    schema_files = stored(data_dir, "schema_files")
    schemas = {
        tuple(re.split("[/.]", row["file_name"])[:2]): json.loads(row["body"])
        for row in schema_files
    }
    assert_same_rows(
        quality.validate_schema_versions(spark, data_dir).drop("example"),
        build_expected_rows(texts, schemas),
    )
