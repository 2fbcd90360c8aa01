"""Compute row counts and other properties of a parsed document's elements without exploding them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.fields import field_or_default, list_length, sum_over


def combine_structure_files(
    in_network_files: Column, allowed_amount_file: Column
) -> Column:
    """Combine a reporting structure's files into one array. An empty object counts as a file; null does not."""
    return F.concat(
        field_or_default(in_network_files, []),
        F.array_compact(F.array(allowed_amount_file)),
    )


def get_structure_files(structure: Column) -> Column:
    return combine_structure_files(
        structure["in_network_files"], structure["allowed_amount_file"]
    )


def plan_file_rows(structure: Column) -> Column:
    return list_length(structure["reporting_plans"]) * list_length(
        get_structure_files(structure)
    )


def price_provider_rows(rate: Column) -> Column:
    return list_length(rate["negotiated_prices"]) * list_length(
        rate["provider_references"]
    )


def item_rate_rows(item: Column) -> Column:
    return sum_over(item["negotiated_rates"], price_provider_rows)


def has_inline_rate(item: Column) -> Column:
    return F.exists(
        item["negotiated_rates"], lambda rate: rate["provider_references"].isNull()
    )


def reference_rows(reference: Column) -> Column:
    return list_length(reference["provider_groups"])


def item_amount_rows(item: Column) -> Column:
    return sum_over(
        item["allowed_amounts"],
        lambda amount: sum_over(
            amount["payments"], lambda payment: list_length(payment["providers"])
        ),
    )
