"""Tests that splitting JSON into chunks preserves its content and neither hides nor introduces parse errors."""

from __future__ import annotations

import io
import json
import math
import tracemalloc
from collections import Counter
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.sources.json_cuts import split_json_object
from ratebook.sources.storage import blocks
from tests.samples import make_in_network_document, item, price, make_rate

TEXTS = st.text(st.sampled_from('"\\,[]{}: aé\n'), max_size=6)
VALUES = st.recursive(
    st.none() | st.integers(-5, 500) | TEXTS,
    lambda children: st.lists(children, max_size=5)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=12,
)
DOCUMENTS = st.dictionaries(TEXTS, VALUES | st.lists(VALUES, max_size=6), max_size=4)
CHUNK_SIZES = st.integers(1, 60)
thorough_settings = settings(max_examples=400)


def split_into_chunks(
    text: bytes, chunk_size: int, whole_elements: bool = True
) -> list[tuple[int | None, bytes]]:
    chunks = split_json_object(
        lambda: blocks(io.BytesIO(text), chunk_size),
        math.inf if whole_elements else chunk_size,
    )
    return [(chunk.position, chunk.text) for chunk in chunks]


def is_valid(text: bytes) -> bool:
    """Return whether the text starts with a valid JSON value, ignoring trailing content as Spark does."""
    try:
        json.JSONDecoder().raw_decode(text.decode())
    except ValueError:
        return False
    return True


@thorough_settings
@given(DOCUMENTS, CHUNK_SIZES, st.sampled_from([None, 2]), st.booleans())
def test_chunks_reassemble_into_original_document(
    document, chunk_size, indent, ensure_ascii
):
    *array_chunks, (skeleton_position, skeleton) = split_into_chunks(
        json.dumps(document, indent=indent, ensure_ascii=ensure_ascii).encode(),
        chunk_size,
    )
    reassembled = json.loads(skeleton)
    for position, chunk in array_chunks:
        [(key, elements)] = json.loads(chunk).items()
        assert position == len(reassembled[key])
        reassembled[key] += elements
    assert skeleton_position is None and reassembled == document


@thorough_settings
@given(
    DOCUMENTS,
    CHUNK_SIZES,
    st.integers(1, 200),
    st.integers(0, 3),
    st.sampled_from(["", *'",[]{}\\']),
    st.booleans(),
)
def test_document_is_valid_iff_all_chunks_are_valid(
    document, chunk_size, offset, num_removed, inserted_text, whole_elements
):
    # Inject synthetic corruption.
    text = json.dumps(document)
    offset = 1 + offset % (len(text) - 1)
    mutated = (text[:offset] + inserted_text + text[offset + num_removed :]).encode()
    assert all(
        is_valid(chunk)
        for _, chunk in split_into_chunks(mutated, chunk_size, whole_elements)
    ) == is_valid(mutated)


def test_extra_commas_remain_invalid_at_any_chunk_size():
    for text in [
        b'{"a": [1, 2, ]}',
        b'{"a": [ , 1]}',
        b'{"a": [1, , 2]}',
        b'{"a": [,]}',
        b'{"a": [1}, "b": [2]}',
    ]:
        for chunk_size in range(1, len(text)):
            assert not all(
                is_valid(chunk) for _, chunk in split_into_chunks(text, chunk_size)
            ), (text, chunk_size)


def test_syntax_errors_in_or_after_oversized_element_are_preserved():
    element = b'{"b": [1, 2, 3, 4, 5, 6], "c": 7}'
    for malformed in [
        element + b"       x",
        element.replace(b"6]", b"6,]"),
        element.replace(b"7", b""),
        element + b"\f",
    ]:
        for chunk_size in range(1, 12):
            assert not all(
                is_valid(chunk)
                for _, chunk in split_into_chunks(
                    b'{"a": [%b]}' % malformed, chunk_size, whole_elements=False
                )
            )


def test_memory_stays_bounded_for_oversized_element():
    block = (json.dumps(make_rate([1], price(1))).encode() + b",") * 200

    def read_blocks():
        yield from [
            b'{"in_network": [{"negotiated_rates": [',
            *[block] * 1_000,
            b'{}], "billing_code": "1"}]}',
        ]

    tracemalloc.start()
    total_chunk_bytes = sum(
        len(chunk.text) for chunk in split_json_object(read_blocks, len(block))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_chunk_bytes > 1_000 * len(block) and peak_bytes < 50 * len(block)


def test_oversized_element_is_split_and_retains_fields():
    rates = [make_rate([i], price(i)) for i in range(300)]
    reordered_item = dict(reversed(item("00100", *rates).items()))
    chunks = split_into_chunks(
        json.dumps(
            make_in_network_document(item("1"), reordered_item, item("2"))
        ).encode(),
        1_000,
        whole_elements=False,
    )

    assert max(len(text) for _, text in chunks) < 3_000
    item_fragments = [
        element
        for _, text in chunks
        for element in json.loads(text).get("in_network", [])
        if element["billing_code"] == "00100"
    ]
    assert [
        rate for fragment in item_fragments for rate in fragment["negotiated_rates"]
    ] == rates


@given(st.integers(0, 40), st.integers(0, 300), st.integers(20, 200))
def test_oversized_rate_yields_each_price_reference_pair_once(
    num_prices, num_references, chunk_size
):
    rate = make_rate(
        list(range(num_references)),
        *({"negotiated_rate": i} for i in range(num_prices)),
    )
    chunks = split_into_chunks(
        json.dumps({"in_network": [{"negotiated_rates": [rate]}]}).encode(),
        chunk_size,
        whole_elements=False,
    )
    rate_fragments = [
        fragment
        for _, text in chunks
        for element in json.loads(text)["in_network"]
        for fragment in element["negotiated_rates"]
    ]
    pairs = (
        pair
        for fragment in rate_fragments
        for pair in product(
            fragment["negotiated_prices"], fragment["provider_references"]
        )
    )
    assert sorted(
        (negotiated_price["negotiated_rate"], reference)
        for negotiated_price, reference in pairs
    ) == list(product(range(num_prices), range(num_references)))
    assert max(len(text) for _, text in chunks) < 3 * chunk_size + 150


@thorough_settings
@given(DOCUMENTS, CHUNK_SIZES)
def test_each_value_once_neither_drops_nor_duplicates_values(document, chunk_size):
    def walk_nodes(value, path=()):
        yield path, type(value) if isinstance(value, dict | list) else value
        if isinstance(value, dict | list):
            for key, child in (
                value.items()
                if isinstance(value, dict)
                else [(0, element) for element in value]
            ):
                yield from walk_nodes(child, (*path, key))

    chunks = split_json_object(
        lambda: blocks(io.BytesIO(json.dumps(document).encode()), chunk_size),
        chunk_size,
        each_value_once=True,
    )
    payload_nodes = (
        node
        for chunk in chunks
        for node in walk_nodes(json.loads(chunk.text))
        if len(node[0]) >= chunk.depth
    )
    assert Counter(payload_nodes) == Counter(walk_nodes(document))
