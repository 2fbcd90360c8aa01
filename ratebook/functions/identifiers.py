"""Normalize and validate provider identifiers. An NPI identifies a provider; a TIN identifies its tax entity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.fields import field_or_default

NPI_LENGTH = 10
# Card-issuer prefix prepended to the NPI when computing the Luhn check digit.
NPI_CHECK_PREFIX = "80840"
# Placeholder values that earlier loads stored for a missing TIN.
TIN_PLACEHOLDERS = ["", "None"]

_DIGITS = "0123456789"
_LUHN_DOUBLED = "0246813579"


def id_text(value: Column) -> Column:
    """Cast a JSON identifier to a string. Strings are unchanged; numbers are truncated to plain integer digits."""
    integer_value = F.coalesce(
        value.try_cast("bigint"), value.try_cast("decimal(38, 0)")
    )
    is_string = F.schema_of_variant(value) == "STRING"
    return F.when(is_string, value.cast("string")).otherwise(
        integer_value.cast("string")
    )


def clean_npis(npis: Column | str) -> Column:
    """Convert an out-of-network payment's NPIs to strings, preserving their full length."""
    return field_or_default(F.transform(npis, id_text), [])


def truncate_npis(npis: Column | str) -> Column:
    """Convert a provider group's NPIs to strings truncated to ten characters, dropping nulls."""
    truncated_npis = F.transform(
        npis, lambda npi: F.substring(id_text(npi), 1, NPI_LENGTH)
    )
    return field_or_default(F.array_compact(truncated_npis), [])


def tin_fields(tin: Column) -> tuple[Column, Column]:
    """Return a provider group's ``tin_value`` and ``tin_type`` columns as published."""
    return id_text(tin["value"]).alias("tin_value"), tin["type"].alias("tin_type")


def clean_tin(value: Column) -> Column:
    """Convert an out-of-network payment's TIN to a string and strip any trailing ``.0``."""
    return _strip_float_suffix(id_text(value))


def repair_tin(tin: Column, tin_type: Column) -> Column:
    """Return the canonical form of a stored TIN, or null if it cannot be repaired."""
    cleaned = _strip_float_suffix(F.translate(tin, " -", ""))
    is_repairable_ein = (tin_type == "ein") & cleaned.rlike(r"^[0-9]{7,9}\z")
    return F.when(is_repairable_ein, F.lpad(cleaned, 9, "0")).when(
        (tin_type == "npi") & is_npi(cleaned), cleaned
    )


def is_usable_tin(tin: Column) -> Column:
    return tin.isNotNull() & ~tin.isin(TIN_PLACEHOLDERS)


def is_well_formed_tin(tin: Column, tin_type: Column) -> Column:
    """Check the TIN format: ten digits for an NPI, otherwise nine with an optional hyphen. Never returns null."""
    matches = F.when(F.lower(tin_type) == "npi", is_npi(tin)).otherwise(
        tin.rlike(r"^[0-9]{2}-?[0-9]{7}\z")
    )
    return F.coalesce(matches, F.lit(False))


def is_npi(text: Column) -> Column:
    """Check whether the string is exactly ten ASCII digits."""
    return text.rlike(rf"^[0-9]{{{NPI_LENGTH}}}\z")


def has_valid_check_digit(npi: Column) -> Column:
    """Return whether an NPI passes the Luhn check, or null if it is not ten digits."""
    digits = [F.lit(digit) for digit in NPI_CHECK_PREFIX]
    digits += [F.substring(npi, i + 1, 1) for i in range(NPI_LENGTH)]
    weighted_digits = (
        F.translate(digit, _DIGITS, _LUHN_DOUBLED) if i % 2 else digit
        for i, digit in enumerate(reversed(digits))
    )
    return F.when(
        is_npi(npi), sum(digit.try_cast("int") for digit in weighted_digits) % 10 == 0
    )


def _strip_float_suffix(text: Column) -> Column:
    return F.regexp_replace(text, r"\.0\z", "")
