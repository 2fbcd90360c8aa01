"""Tests for assert_same_rows, the row comparison helper that most other tests depend on."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows


def test_ignores_row_order_and_float_rounding():
    assert_same_rows(
        [("a", 0.1 + 0.2), (None, float("nan"))], [(None, float("nan")), ("a", 0.3)]
    )


@pytest.mark.parametrize(
    "left, right",
    [
        ([("a",), ("a",)], [("a",)]),
        ([("a",), ("a",), ("b",)], [("a",), ("b",), ("b",)]),
        ([("",)], [(None,)]),
        ([(100.0,)], [(100.00001,)]),
        ([("a", 1)], [("a",)]),
        ([{"a": 1}], [{"b": 1}]),
        ([], [("a",)]),
    ],
)
def test_raises_on_mismatched_rows(left, right):
    with pytest.raises(AssertionError):
        assert_same_rows(left, right)
