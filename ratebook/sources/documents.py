"""Readers for the three document types, using explicit schemas.

Validation is all-or-nothing per file: if any chunk is corrupt, the whole file is rejected.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ratebook import schemas
from ratebook.functions import elements
from ratebook.functions.fields import sum_over
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.scratch import StagedDataFrame
from ratebook.session import ROWS_PER_TASK
from ratebook.sources.pieces import (
    BAD_GZIP,
    UNSPLITTABLE,
    split_documents,
    is_covered_by_other_chunks,
)

OK = "ok"
# Valid, but lists providers inline or in another file, so loading it would drop their prices.
UNSUPPORTED = "unsupported"
# Not a single JSON object, or contains a value of the wrong type.
BAD_DOCUMENT = "bad_document"
# Listed, but not found.
MISSING = "missing"

CORRUPT_STATUSES = [BAD_DOCUMENT, BAD_GZIP]

_STATUSES_BY_SEVERITY = [OK, UNSUPPORTED, UNSPLITTABLE, *CORRUPT_STATUSES]
_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class ParsedDocuments:
    """Parsed and staged files, from which any number of tables can be built without rereading the source."""

    _pieces: StagedDataFrame
    _files: Lookup
    _columns: list[str]

    @property
    def files(self) -> DataFrame:
        """One row per file: ``file_name``, ``source``, ``status``, its header fields and row counts."""
        return self._files.rows

    @property
    def fans_out(self) -> bool:
        """Whether any chunk explodes to more rows than one task should write."""
        max_rows = ROWS_PER_TASK.of(self.files.sparkSession)
        return not self.files.filter(F.col("largest_part_rows") > max_rows).isEmpty()

    def parts(self, with_unsupported: bool = False) -> DataFrame:
        """Return one row per chunk of the usable files, each shaped like a small document.

        Each row has ``file_name``, ``source``, the header fields, a slice of the top-level arrays, and
        ``position``, the index of that slice's first element in the file's array. The chunks of an oversized
        element explode to the correct rows; to count its elements, use ``is_covered_by_other_chunks``.
        """
        accepted_statuses = [OK, UNSUPPORTED] if with_unsupported else [OK]
        chunks = self._pieces.rows.drop(
            *(name for name in self.files.columns if name != "file_name")
        )
        joined = join_lookup(chunks, self._files, ["file_name"])
        return joined.filter(F.col("status").isin(accepted_statuses)).select(
            *self._columns
        )

    def discard_parts(self) -> None:
        """Delete the staged chunks. Call this only when DataFrames derived from them are no longer needed."""
        self._pieces.discard()


def read_toc(
    files: DataFrame, keep: Mapping[str, Column] | None = None
) -> ParsedDocuments:
    """Read a file DataFrame of tables of contents. See :func:`read_in_network` for ``keep``."""
    totals = {"toc_rows": sum_over("reporting_structure", elements.plan_file_rows)}
    parsed = _parse_chunks(split_documents(files), schemas.TOC_DOCUMENT)
    # Plans repeated to pair with more in-network files were already paired with the allowed-amount file.
    null_file = F.lit(None).cast("STRUCT<description: STRING, location: STRING>")
    without_allowed_amounts = F.transform(
        "reporting_structure",
        lambda structure: structure.withField("allowed_amount_file", null_file),
    )
    structures = F.when(
        is_covered_by_other_chunks("reporting_plans"), without_allowed_amounts
    ).otherwise(F.col("reporting_structure"))
    return _validate_documents(
        parsed.withColumn("reporting_structure", structures),
        schemas.TOC_DOCUMENT,
        keep,
        totals,
    )


def read_in_network(
    files: DataFrame,
    keep: Mapping[str, Column] | None = None,
    whole_elements: bool = False,
) -> ParsedDocuments:
    """Read a file frame of in-network files.

    ``keep`` names what to retain of each part in place of its top-level lists. Files are still checked
    in full, but a job that needs little of them stores little. Unless ``whole_elements`` is set, an
    oversized list element appears in several parts, each with a share of its children.
    """
    has_inline_providers = F.exists("in_network", elements.has_inline_rate)
    has_remote_providers = F.exists(
        "provider_references", lambda reference: reference["provider_groups"].isNull()
    )
    totals = {
        "price_rows": sum_over("in_network", elements.item_rate_rows),
        "provider_rows": sum_over("provider_references", elements.reference_rows),
    }
    parsed = _parse_chunks(
        split_documents(files, whole_elements), schemas.IN_NETWORK_DOCUMENT
    )
    return _validate_documents(
        parsed,
        schemas.IN_NETWORK_DOCUMENT,
        keep,
        totals,
        has_inline_providers | has_remote_providers,
    )


def read_allowed_amounts(
    files: DataFrame, keep: Mapping[str, Column] | None = None
) -> ParsedDocuments:
    """Read a file DataFrame of allowed-amount files. See :func:`read_in_network` for ``keep``."""
    totals = {
        "price_rows": sum_over("out_of_network", elements.item_amount_rows),
        "provider_rows": F.lit(0),
    }
    parsed = _parse_chunks(split_documents(files), schemas.ALLOWED_AMOUNTS_DOCUMENT)
    return _validate_documents(parsed, schemas.ALLOWED_AMOUNTS_DOCUMENT, keep, totals)


def read_provider_groups(files: DataFrame) -> ParsedDocuments:
    """Read the group files that provider references link to. ``has_list`` is 0 if a file lacks ``provider_groups``."""
    parsed = _parse_chunks(
        split_documents(files, whole_elements=True), schemas.GROUP_DOCUMENT
    )
    return _validate_documents(
        parsed,
        schemas.GROUP_DOCUMENT,
        None,
        {"has_list": F.isnotnull("provider_groups").cast("int")},
    )


def _parse_chunks(chunks: DataFrame, schema: str) -> DataFrame:
    document = F.from_json(
        "text", f"{schema}, {_CORRUPT_RECORD_COLUMN} STRING", _STRICT_JSON_OPTIONS
    )
    return chunks.withColumn("document", document).select("*", "document.*")


def _validate_documents(
    parsed: DataFrame,
    schema: str,
    keep: Mapping[str, Column] | None,
    totals: Mapping[str, Column],
    is_unsupported: Column | bool = False,
) -> ParsedDocuments:
    fields = schemas.parsed(schema).fields
    header_columns = [
        field.name for field in fields if not isinstance(field.dataType, ArrayType)
    ]
    if keep is None:
        keep = {
            field.name: F.col(field.name)
            for field in fields
            if field.name not in header_columns
        }

    chunk_status = (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(F.isnull("document") | F.isnotnull(_CORRUPT_RECORD_COLUMN), BAD_DOCUMENT)
        .when(F.lit(is_unsupported), UNSUPPORTED)
        .otherwise(OK)
    )
    severity = F.array_position(F.lit(_STATUSES_BY_SEVERITY), chunk_status).cast("int")
    derived = {
        "position": F.zeroifnull("position"),
        "severity": severity,
        **totals,
        **keep,
    }
    columns = [column.alias(name) for name, column in derived.items()]
    staged_chunks = StagedDataFrame(
        parsed.select("file_name", "source", "elsewhere", *header_columns, *columns)
    )

    file_status = F.element_at(F.lit(_STATUSES_BY_SEVERITY), F.max("severity"))
    files = staged_chunks.rows.groupBy("file_name", "source").agg(
        file_status.alias("status"),
        *(F.max(name).alias(name) for name in header_columns),
        *(F.when(file_status == OK, F.sum(name)).alias(name) for name in totals),
        F.max(sum(map(F.col, totals))).alias("largest_part_rows"),
    )
    return ParsedDocuments(
        staged_chunks,
        Lookup(files),
        ["source", *header_columns, "file_name", "position", "elsewhere", *keep],
    )
