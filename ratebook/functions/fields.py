"""Column helpers for optional fields, arrays and dates in the source documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_SEPARATOR = ";"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, even if later steps filter or join on it.

    The optimizer inlines an expression into every pushed-down filter, but cannot push the filter past a generator.
    """
    return F.explode(F.array(expr))


def field_or_default(field: Column | str, default: str | list) -> Column:
    """Return the field, or ``default`` if it is null or missing from the document."""
    return F.coalesce(field, F.lit(default))


def first_or_null(values: Column | str) -> Column:
    return F.get(values, 0)


def join_codes(codes: Column | str) -> Column:
    """Concatenate the non-null codes in order. A null array gives an empty string."""
    return F.concat_ws(CODE_SEPARATOR, codes)


def split_codes(joined_codes: Column | str) -> Column:
    """Split a string produced by :func:`join_codes` into distinct, non-empty codes."""
    return F.array_distinct(F.array_remove(F.split(joined_codes, CODE_SEPARATOR), ""))


def list_length(values: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0)).cast("bigint")


def sum_over(values: Column | str, count_fn: Callable[[Column], Column]) -> Column:
    """Sum ``count_fn`` over the array's elements, returning 0 for a null array."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(F.aggregate(values, zero, lambda acc, x: acc + count_fn(x)), zero)


def count_where(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    return list_length(F.filter(values, predicate))


def dashed_date(text: Column | str) -> Column:
    """Parse a ``yyyy-M-d`` date, returning null for other formats and invalid dates."""
    return F.regexp_extract(
        text, r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", 0
    ).try_cast("date")
