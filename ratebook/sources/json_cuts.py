"""Split a streamed JSON object into small objects with the same schema.

Nearly all of a price file's data is in a few top-level arrays. Splitting at their element boundaries produces

* *array chunks* such as ``{"in_network":[item, item]}``, and
* one *skeleton*: the document with its top-level arrays emptied, which keeps the header fields.

Oversized elements are split recursively in the same way.

Nothing is parsed here; only brackets, commas and quotes are located. The document is valid JSON if and only if
all its chunks are, which Spark checks when it parses them.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

# A larger chunk would not fit in one Spark row together with its parsed form.
LARGEST_PIECE_BYTES = 1 << 30

# Arrays of scalars that belong to a single row, and arrays of objects that produce one row each.
_VALUE_LISTS = {"npi", "service_code", "billing_code_modifier"}
_ROW_LISTS = {
    "provider_groups",
    "negotiated_prices",
    "providers",
    "reporting_plans",
    "in_network_files",
}
# In each element of these arrays, the first child array is cross joined with the first non-empty one of the rest.
_PAIRINGS = {
    "negotiated_rates": ("negotiated_prices", "provider_references", "provider_groups"),
    "reporting_structure": ("reporting_plans", "in_network_files"),
}

_WHITE_SPACE = b" \t\r\n"
_BRACKET_TO_BRACE = ord("[") ^ ord("{")
_DEPTH_CHANGE = np.array(
    [(byte in b"{[") - (byte in b"}]") for byte in range(256)], np.int32
)
_LIST_OPENING = re.compile(rb'"(?:[^"\\]|\\.)*"\s*:\s*\[\Z', re.DOTALL)


class UnsplittableJsonError(Exception):
    """No split point was found within the size limit, e.g. because corruption hides the structure of a huge file."""


class JsonChunk(NamedTuple):
    """A small document. ``position`` is the index of its first element in a top-level array, or None for the skeleton.

    Values shallower than ``depth`` only wrap the chunk's own values. ``elsewhere`` names the arrays whose elements are
    covered by other chunks and are repeated or omitted here. Chunks of an array within one element share an ``owner``.
    """

    position: int | None
    text: bytes
    depth: int
    elsewhere: tuple[str, ...]
    owner: int | None = None


class _ElementBatch(NamedTuple):
    """Consecutive array elements: their text or, for a single oversized element, its byte range in the stream."""

    content: bytes | range
    position: int
    outline_offset: int
    opening: bytes

    @property
    def key(self) -> str:
        return _parse_key(self.opening)


class _LazyForwardReader:
    """A forward-only reader for an additional pass over a stream, which is opened on first use."""

    def __init__(self, read_blocks: Callable[[], Iterator[bytes]]):
        self._blocks = read_blocks()
        self._block, self._offset = b"", 0

    def read(self, span: range) -> Iterator[bytes]:
        while True:
            yield self._block[
                max(span.start - self._offset, 0) : span.stop - self._offset
            ]
            if self._offset + len(self._block) >= span.stop:
                return
            self._offset += len(self._block)
            self._block = next(self._blocks)


def split_json_object(
    read_blocks: Callable[[], Iterator[bytes]],
    longest_element: float = math.inf,
    each_value_once: bool = False,
) -> Iterator[JsonChunk]:
    """Yield array chunks of about one block each, followed by the skeleton.

    An element that exceeds ``longest_element`` or the row size limit is reread and split instead of buffered.
    Its chunks repeat its fields, so that together they explode to the same rows as the original element. With
    ``each_value_once``, fields are not repeated and the element gets its own skeleton.
    """
    splitter = _ElementSplitter(
        read_blocks, min(longest_element, LARGEST_PIECE_BYTES // 2)
    )
    split_batch = splitter.shares if each_value_once else splitter.copies
    skeleton = bytearray()
    blocks = read_blocks()
    keys = set()
    for batch in _extract_arrays(blocks, skeleton, lambda _: splitter.longest):
        keys.add(batch.key)
        for chunk in split_batch(batch, 2):
            yield chunk._replace(
                position=batch.position, text=_wrap_elements(batch, chunk.text)
            )
    # Drain the stream, since its checksum is only verified at EOF.
    for _ in blocks:
        pass
    yield JsonChunk(None, bytes(skeleton), 0, tuple(sorted(keys)))


def starts_with_json_object(text: bytes) -> bool:
    return re.match(rb"\s*\{", text) is not None


class _ElementSplitter:
    """Splits oversized elements. Each depth has its own passes over the stream, so none has to seek backward."""

    def __init__(
        self, read_blocks: Callable[[], Iterator[bytes]], max_element_bytes: float
    ):
        self.longest = max_element_bytes
        self._passes: dict[tuple, _LazyForwardReader] = defaultdict(
            lambda: _LazyForwardReader(read_blocks)
        )

    def shares(
        self, batch: _ElementBatch, depth: int, owner: int | None = None
    ) -> Iterator[JsonChunk]:
        """Yield chunks of the element's arrays, each wrapped in only its key, followed by the element's skeleton."""
        if isinstance(batch.content, bytes):
            yield JsonChunk(batch.position, batch.content, depth, (), owner)
            return
        skeleton = bytearray()
        blocks = self._passes[depth, "lists"].read(batch.content)
        keys = set()
        for child in _extract_arrays(
            blocks, skeleton, lambda _: self.longest, batch.content.start
        ):
            keys.add(child.key)
            for chunk in self.shares(child, depth + 2, batch.content.start):
                yield chunk._replace(text=_wrap_elements(child, chunk.text))
        yield JsonChunk(
            batch.position,
            b"".join([skeleton, *blocks]),
            depth,
            tuple(sorted(keys)),
            owner,
        )

    def copies(self, batch: _ElementBatch, depth: int) -> Iterator[JsonChunk]:
        """Yield copies of the element, each containing a slice of its arrays."""
        element_copies = (
            [(batch.content, ())]
            if isinstance(batch.content, bytes)
            else self._fillings(batch, depth)
        )
        for index, (text, covered_keys) in enumerate(element_copies):
            yield JsonChunk(
                batch.position,
                text,
                depth,
                (*covered_keys, batch.key) if index else covered_keys,
            )

    def _fillings(
        self, batch: _ElementBatch, depth: int
    ) -> Iterator[tuple[bytes, tuple[str, ...]]]:
        """Yield the text of each copy of the element, with the keys of the arrays covered by other chunks.

        A first pass collects the fields, since they may follow the arrays. The shorter of two paired arrays is buffered.
        """

        def get_size_limit(key: str) -> float | None:
            return (
                None
                if key in _VALUE_LISTS
                else math.inf if key in _ROW_LISTS else self.longest
            )

        def iter_batches(
            pass_name: str, skeleton: bytearray
        ) -> Iterator[_ElementBatch]:
            blocks = self._passes[depth, pass_name].read(batch.content)
            yield from _extract_arrays(
                blocks, skeleton, get_size_limit, batch.content.start
            )
            skeleton += b"".join(blocks)

        fields, sizes = bytearray(), Counter()
        for child in iter_batches("fields", fields):
            sizes[child.key] += len(child.content)
        paired_keys = _get_paired_array_keys(batch.key, sizes)
        shorter_key, longer_key = paired_keys or (None, None)
        if not sizes or (paired_keys and not sizes[longer_key]):
            yield bytes(fields), ()

        buffered_batches = (
            [
                [child]
                for child in iter_batches("held", bytearray())
                if child.key == shorter_key
            ]
            if sizes[shorter_key]
            else [[]]
        )
        covered_keys = ()
        for child in iter_batches("lists", bytearray()):
            if child.key == longer_key:
                for index, buffered in enumerate(buffered_batches):
                    yield _fill_skeleton(fields, child, *buffered), (
                        (*covered_keys, longer_key) if index else covered_keys
                    )
                covered_keys = (shorter_key,)
            elif child.key != shorter_key:
                for chunk in self.copies(child, depth + 2):
                    yield _fill_skeleton(fields, child._replace(content=chunk.text)), (
                        *paired_keys,
                        *chunk.elsewhere,
                    )


def _get_paired_array_keys(key: str, sizes: Counter) -> tuple[str, ...]:
    """Return the keys of the two cross-joined arrays in an element of ``key``, shorter first, or an empty tuple."""
    if key not in _PAIRINGS:
        return ()
    first, *others = _PAIRINGS[key]
    return tuple(
        sorted(
            [first, next(filter(sizes.get, others), others[0])], key=sizes.__getitem__
        )
    )


def _fill_skeleton(skeleton: bytearray, *batches: _ElementBatch) -> bytes:
    text = bytearray(skeleton)
    for batch in sorted(batches, key=lambda batch: -batch.outline_offset):
        text[batch.outline_offset : batch.outline_offset] = batch.content
    return bytes(text)


def _wrap_elements(batch: _ElementBatch, elements: bytes) -> bytes:
    return b"".join([b"{", batch.opening, elements, b"]}"])


def _parse_key(array_prefix: bytes) -> str:
    try:
        return json.loads(array_prefix.rpartition(b":")[0].decode())
    except ValueError:
        return ""


def _extract_arrays(
    blocks: Iterable[bytes],
    skeleton: bytearray,
    get_size_limit: Callable[[str], float | None],
    block_offset: int = 0,
) -> Iterator[_ElementBatch]:
    """Yield the contents of an object's arrays in batches of about one block, appending the rest to ``skeleton``.

    ``get_size_limit`` maps an array's key to the largest element size to buffer, or None to leave it in the skeleton.
    """
    current_array = None
    for block, brackets, commas in _scan_array_delimiters(blocks):
        start = 0
        for end in [*brackets, len(block)]:
            bracket = block[end : end + 1]
            if current_array is None:
                skeleton += block[start:end]
            else:
                array_commas = commas[(commas >= start) & (commas < end)] - start
                yield from current_array.feed(block[start:end], array_commas.tolist())
                if bracket:
                    yield from current_array.close()
            start = end + 1
            if bracket:
                skeleton += bracket
                current_array = None
            if bracket == b"[":
                array_prefix = (
                    bytes(match[0])
                    if (match := _LIST_OPENING.search(skeleton))
                    else bracket
                )
                if (
                    max_element_bytes := get_size_limit(_parse_key(array_prefix))
                ) is not None:
                    current_array = _ArrayBuffer(
                        block_offset + start,
                        len(skeleton),
                        array_prefix,
                        max_element_bytes,
                    )
        block_offset += len(block)
        _check_size(skeleton)


class _ArrayBuffer:
    """State of the array being read. Only the incomplete element is buffered, and only while it is small."""

    def __init__(
        self,
        offset: int,
        skeleton_offset: int,
        array_prefix: bytes,
        longest_element: float,
    ):
        self._outline_offset = skeleton_offset
        self._opening = array_prefix
        self._longest = longest_element
        self._start = self._end = offset
        self._position = 0
        self._held: bytearray | None = bytearray()

    def feed(self, text: bytes, commas: list[int]) -> Iterator[_ElementBatch]:
        """Consume more of the array and yield completed elements. ``commas`` holds the element separator offsets."""
        start = 0
        for ends in [commas[:1], commas[1:]] if self._held is None else [commas]:
            if ends:
                self._hold(text[start : ends[-1]])
                yield self._release(len(ends))
                start = ends[-1] + 1
        self._hold(text[start:])
        if (
            self._held is not None
            and len(self._held) > self._longest
            and starts_with_json_object(self._held)
        ):
            self._held = None

    def close(self) -> Iterator[_ElementBatch]:
        if self._position or self._held is None or self._held.strip(_WHITE_SPACE):
            yield self._release(1)

    def _hold(self, text: bytes) -> None:
        self._end += len(text)
        if self._held is not None:
            self._held += text
            _check_size(self._held)

    def _release(self, elements: int) -> _ElementBatch:
        # If an element is missing next to a comma, keep the comma to preserve the syntax error.
        content = (
            range(self._start, self._end)
            if self._held is None
            else bytes(self._held).strip(_WHITE_SPACE) or b","
        )
        batch = _ElementBatch(
            content, self._position, self._outline_offset, self._opening
        )
        self._start = self._end = self._end + 1
        self._position += elements
        self._held = bytearray()
        return batch


def _check_size(text: bytearray) -> None:
    if len(text) > LARGEST_PIECE_BYTES:
        raise UnsplittableJsonError


def _scan_array_delimiters(
    blocks: Iterable[bytes],
) -> Iterator[tuple[bytes, list[int], np.ndarray]]:
    """Yield each block with the offsets of the brackets and commas of the object's top-level arrays."""
    depth, in_string, in_escape = 0, False, False
    for block in filter(None, blocks):
        data = np.frombuffer(block, np.uint8)
        quotes, in_escape = _find_unescaped_quotes(data, in_escape)
        is_quoted = _compute_prefix_parity(quotes, in_string)
        normalized = data | _BRACKET_TO_BRACE
        offsets = np.flatnonzero(
            ((normalized == ord("{")) | (normalized == ord("}")) | (data == ord(",")))
            & ~is_quoted
        )
        symbols = data[offsets]
        depths = depth + np.cumsum(_DEPTH_CHANGE.take(symbols), dtype=np.int32)

        end_offsets = offsets[depths <= 0]
        in_object = offsets < (end_offsets[0] if len(end_offsets) else len(block))
        is_bracket = ((symbols == ord("[")) & (depths == 2)) | (
            (symbols == ord("]")) & (depths == 1)
        )
        is_comma = (symbols == ord(",")) & (depths == 2)
        yield block, offsets[in_object & is_bracket].tolist(), offsets[
            in_object & is_comma
        ]
        if len(end_offsets):
            return
        depth = depths[-1] if len(depths) else depth
        in_string = is_quoted[-1]


def _find_unescaped_quotes(
    data: np.ndarray, starts_escaped: bool
) -> tuple[np.ndarray, bool]:
    """Return a mask of the bytes that open or close a string, and whether the block ends mid-escape."""
    backslashes = np.flatnonzero(data == ord("\\"))
    if starts_escaped:
        backslashes = np.insert(backslashes, 0, -1)
    # In a run of consecutive backslashes, every other one escapes the next byte.
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-3) > 1, backslashes, -1)
    )
    escaped = backslashes[(backslashes - run_starts) % 2 == 0] + 1
    quotes = data == ord('"')
    quotes[escaped[escaped < len(data)]] = False
    return quotes, len(data) in escaped[-1:]


def _compute_prefix_parity(flags: np.ndarray, starts_odd: bool) -> np.ndarray:
    """Return whether an odd number of flags is set up to each position (prefix XOR), computed 64 bits at a time."""
    words = np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view(
        "<u8"
    )
    for shift in (1, 2, 4, 8, 16, 32):
        words ^= words << np.uint64(shift)
    is_odd = (words >> np.uint64(63)).astype(bool)
    carry_in = np.logical_xor.accumulate(is_odd) ^ is_odd ^ starts_odd
    words = np.where(carry_in, ~words, words)
    return np.unpackbits(
        words.view(np.uint8), count=len(flags), bitorder="little"
    ).view(bool)
