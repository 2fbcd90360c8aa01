"""Validate documents against the regulator's schemas by joining their values to a rule table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.fields import dashed_date
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.operators.json_values import (
    has_duplicates,
    is_split_array,
    flatten_json_values,
    read_root_values,
    scalar_to_string,
)
from ratebook.quality.published_rules import PUBLISHED_RULES
from ratebook.scratch import materialize
from ratebook.sources.files import union_batches

_RULES = [
    (kind, *rule_entry)
    for kind, root in PUBLISHED_RULES.items()
    for rule_entry in root.by_path()
]
_CONDITION_KEYS = sorted({rule.implies[0] for *_, rule in _RULES if rule.implies})
_UNIQUE_ARRAY_PATHS = sorted({path for _, path, _, rule in _RULES if rule.unique})
_NUM_LEVELS = 1 + max(depth for _, _, depth, _ in _RULES)


def validate_published_schemas(files_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Return one row per file, key ``path`` and ``violation``, with its ``occurrences`` and one offending ``example``.

    The violations are missing_key, missing_alternative, wrong_type, bad_value, not_positive, empty_list and
    repeated_element. An unreadable file gets only one finding: bad_gzip, not_a_json_object or uncuttable.
    Additional keys not defined in the schemas are allowed.
    """
    values = flatten_json_values(
        read_root_values(files_by_kind), _NUM_LEVELS, _detail_columns()
    ).select("*", "about.*")
    chunk_values = values.filter(
        F.isnotnull("fault") | (F.col("depth") >= F.col("own_depth"))
    )
    values_with_rules = chunk_values.join(
        F.broadcast(_build_rule_table(values.sparkSession)), ["kind", "path", "depth"]
    )
    validated = values_with_rules.withColumns(
        {"broken_rule": _value_violation(), "missing": _missing_keys()}
    )
    findings = materialize(
        validated.select("kind", "file_name", "fault", F.inline(_collect_findings()))
        .groupBy("kind", "file_name", "path", "violation", "fault", "member")
        .agg(F.count("*").alias("occurrences"), F.min("example").alias("example"))
    )
    # Corrupt gzip also causes a JSON error; min() picks the gzip error because it sorts first alphabetically.
    unreadable = findings.filter(F.isnotnull("fault")).groupBy(
        "kind", "file_name", "path"
    )
    read_errors = Lookup(
        unreadable.agg(F.min("fault").alias("violation"), F.lit(1).alias("occurrences"))
    )
    chunk_findings = findings.filter(F.isnull("member")).drop("fault", "member")
    all_findings = union_batches(
        chunk_findings, _find_duplicates_across_splits(findings)
    )
    return union_batches(
        join_lookup(all_findings, read_errors, ["kind", "file_name"], "left_anti"),
        read_errors.rows,
    )


def _find_duplicates_across_splits(findings: DataFrame) -> DataFrame:
    """Find duplicates in split arrays. No row holds the whole array, so each element is counted as a ``member``."""
    duplicates = findings.filter(F.isnotnull("member") & (F.col("occurrences") > 1))
    array_count = F.count_distinct("member.owner").alias("occurrences")
    return duplicates.groupBy("kind", "file_name", "path", "violation").agg(array_count)


def _detail_columns() -> list[Column]:
    """Return the columns needed to validate a value, without carrying its nested values."""
    json_type = F.col("json_type")
    elements = F.col("elements")
    condition_pairs = (
        F.concat(F.lit(f"{key}="), F.col("fields")[key].cast("string"))
        for key in _CONDITION_KEYS
    )
    return [
        scalar_to_string(F.col("value"), json_type).alias("text"),
        F.map_keys("fields").alias("keys"),
        F.when(json_type == "object", F.array(*condition_pairs)).alias("facts"),
        ((F.array_size(elements) == 0) & ~is_split_array()).alias("is_empty"),
        F.when(F.col("path").isin(_UNIQUE_ARRAY_PATHS), has_duplicates(elements)).alias(
            "has_repeats"
        ),
    ]


def _build_rule_table(spark: SparkSession) -> DataFrame:
    rows = [
        {
            "kind": kind,
            "path": path,
            "depth": depth,
            "expected_type": rule.json_type,
            "pattern": rule.pattern,
            "is_date": rule.is_date,
            "positive": rule.positive,
            "unique": rule.unique,
            "non_empty": rule.non_empty,
            "required": [key for key, child in rule.fields.items() if child.required],
            "any_of": list(rule.any_of) or None,
            "premise": rule.implies and "=".join(rule.implies[:2]),
            "implied": rule.implies and rule.implies[2],
        }
        for kind, path, depth, rule in _RULES
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _value_violation() -> Column:
    """Return the value's first violation, or null if there is none. A type mismatch skips the remaining checks."""
    text = F.col("text")
    # Use literal regex patterns so that Spark compiles each one only once.
    patterns = sorted({rule.pattern for *_, rule in _RULES if rule.pattern})
    matches = F.coalesce(
        *(
            F.when(F.col("pattern") == pattern, text.rlike(rf"^(?:{pattern})\z"))
            for pattern in patterns
        )
    )
    return (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(F.col("json_type") != F.col("expected_type"), "wrong_type")
        .when(~matches | (F.col("is_date") & dashed_date(text).isNull()), "bad_value")
        .when(F.col("positive") & (text.try_cast("double") <= 0), "not_positive")
        .when(F.col("non_empty") & F.col("is_empty"), "empty_list")
        .when(F.col("unique") & F.col("has_repeats"), "repeated_element")
        .when(~F.arrays_overlap("any_of", "keys"), "missing_alternative")
    )


def _missing_keys() -> Column:
    required_with_conditional = F.when(
        F.array_contains("facts", F.col("premise")),
        F.array_append("required", F.col("implied")),
    )
    return F.array_except(F.coalesce(required_with_conditional, "required"), "keys")


def _collect_findings() -> Column:
    def build_finding(
        path: Column, violation: Column, example: Column, member: Column | None = None
    ) -> Column:
        fields = {
            "path": path,
            "violation": violation,
            "example": example,
            "member": F.lit(member),
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def emit_if(condition: Column, finding: Column) -> Column:
        return F.when(condition, F.array(finding)).otherwise(F.array())

    def build_missing_key_finding(key: Column) -> Column:
        return build_finding(
            F.concat_ws(".", F.nullif("path", F.lit("")), key),
            F.lit("missing_key"),
            F.lit(None),
        )

    violated_rule = F.col("broken_rule")
    example = F.coalesce(
        "text", F.when(violated_rule == "wrong_type", F.col("json_type"))
    )
    value_findings = emit_if(
        violated_rule.isNotNull(), build_finding(F.col("path"), violated_rule, example)
    )

    in_split_array = (
        F.isnotnull("owner")
        & (F.col("depth") == F.col("own_depth"))
        & F.isnotnull("text")
    )
    array_path = F.left("path", F.length("path") - len("[]"))
    member_finding = build_finding(
        array_path,
        F.lit("repeated_element"),
        F.lit(None),
        F.struct("owner", "json_type", "text"),
    )
    duplicate_candidates = emit_if(
        in_split_array & array_path.isin(_UNIQUE_ARRAY_PATHS), member_finding
    )
    return F.concat(
        value_findings,
        duplicate_candidates,
        F.coalesce(F.transform("missing", build_missing_key_finding), F.array()),
    )
