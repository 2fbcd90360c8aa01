"""Documents as rows of JSON values, whatever their keys and types.

Each piece is parsed to a VARIANT, which generators then open level by level. No value passes through Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.sources.files import union_batches
from ratebook.sources.pieces import (
    UNSPLITTABLE,
    split_documents,
    is_covered_by_other_chunks,
)

NOT_AN_OBJECT = "not_a_json_object"

# A text this long may fail to parse only because it outgrows a VARIANT.
_MAX_VARIANT_BYTES = 16 << 20

# The row itself, now opened, and then its children. A row that was opened before only passes through.
_SELF_EXPR = "struct(path, depth, value, true AS opened)"
_SELF_AND_CHILDREN_EXPR = f"""inline(if(opened, array({_SELF_EXPR}), coalesce(
    array_prepend(transform(map_entries(try_cast(value AS MAP<STRING, VARIANT>)), field -> struct(
        if(depth = 0, field.key, concat(path, '.', field.key)) AS path, depth + 1 AS depth,
        field.value AS value, false AS opened)), {_SELF_EXPR}),
    array_prepend(transform(try_cast(value AS ARRAY<VARIANT>), element -> struct(
        concat(path, '[]') AS path, depth + 1 AS depth, element AS value, false AS opened)), {_SELF_EXPR}),
    array({_SELF_EXPR}))))"""


def read_root_values(files_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """One unopened ``value`` for each piece of each file, or else the ``fault`` that makes the whole file unreadable.

    Values above a piece's ``own_depth`` only lead to its own; they count in another piece.
    """
    pieces = (
        split_documents(files, each_value_once=True) for files in files_by_kind.values()
    )
    kinds = (
        some.withColumn("kind", F.lit(kind))
        for kind, some in zip(files_by_kind, pieces)
    )
    parsed = union_batches(*kinds).withColumn(
        "value", F.when(F.col("text").rlike(r"^\s*\{"), F.try_parse_json("text"))
    )
    unparsed = F.when(
        F.octet_length("text") > _MAX_VARIANT_BYTES, UNSPLITTABLE
    ).otherwise(NOT_AN_OBJECT)
    return parsed.select(
        "kind",
        "file_name",
        "elsewhere",
        "owner",
        F.zeroifnull("depth").alias("own_depth"),
        F.when(F.isnull("value"), F.coalesce("fault", unparsed)).alias("fault"),
        F.lit("").alias("path"),
        F.lit(0).alias("depth"),
        "value",
    )


def flatten_json_values(
    values: DataFrame, levels: int, details: Sequence[Column] = ()
) -> DataFrame:
    """A row for every value of so many levels, with its ``path``, its ``depth`` and a struct ``about`` it.

    A path joins keys with ``.`` and marks list elements with ``[]``. ``about`` has the ``json_type`` and the
    ``details``, which may use that, the ``value``, an object's ``fields`` and a list's ``elements``. The values of the
    next level stay unopened; only their rows still have a ``value``.

    The levels only divide values. Describing them takes much code, which is therefore in the plan once, at the end.
    """
    carried = values.drop("path", "depth", "value").columns
    rows = values.withColumn("opened", F.lit(False))
    for _ in range(levels):
        rows = rows.selectExpr(*carried, _SELF_AND_CHILDREN_EXPR)
    value, opened = F.col("value"), F.col("opened")
    json_type = json_type_of(value, F.col("fields"), F.col("elements"))
    about = F.when(opened & value.isNotNull(), F.struct("json_type", *details))
    typed = rows.withColumns(cast_to_containers(value)).withColumn(
        "json_type", json_type
    )
    return typed.withColumns({"about": about, "value": F.when(~opened, value)}).select(
        *values.columns, "about"
    )


def cast_to_containers(value: Column) -> dict[str, Column]:
    """The ``fields`` of a VARIANT that is an object, and the ``elements`` of one that is a list; else null."""
    return {
        "fields": value.try_cast("MAP<STRING, VARIANT>"),
        "elements": value.try_cast("ARRAY<VARIANT>"),
    }


def json_type_of(value: Column, fields: Column, elements: Column) -> Column:
    return (
        F.when(fields.isNotNull(), "object")
        .when(elements.isNotNull(), "array")
        .when(F.is_variant_null(value), "null")
        .when(F.schema_of_variant(value) == "STRING", "string")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def scalar_to_string(value: Column, json_type: Column) -> Column:
    """A string, boolean or number as text; null for anything else."""
    as_written = json_type.isin("string", "boolean")
    return F.when(json_type == "number", _number_to_string(value)).when(
        as_written, value.cast("string")
    )


def identity(value: Column) -> Column:
    """A text that equal values share. A number never equals a string."""
    as_json = F.to_json(value)
    stored_type = F.schema_of_variant(value)
    # Writing JSON is slow, and most lists hold only strings or integers.
    return (
        F.when(stored_type == "STRING", F.concat(F.lit('"'), value.cast("string")))
        .when(stored_type == "BIGINT", value.cast("string"))
        .when(as_json.rlike("^[-0-9]"), _number_to_string(value))
        .otherwise(as_json)
    )


def has_duplicates(elements: Column) -> Column:
    size = F.array_size(elements)
    return (size > 1) & (
        F.array_size(F.array_distinct(F.transform(elements, identity))) < size
    )


def is_split_array() -> Column:
    """Whether a row's value is a list whose elements lie in other pieces."""
    return (F.col("depth") == F.col("own_depth") + 1) & is_covered_by_other_chunks(
        F.substring_index("path", ".", -1)
    )


def _number_to_string(value: Column) -> Column:
    # To JSON Schema, 1.0 is an integer.
    whole = value.try_cast("bigint")
    return F.when(whole == value.try_cast("double"), whole.cast("string")).otherwise(
        value.cast("string")
    )
