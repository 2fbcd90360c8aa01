"""Detect and redact credentials in text.

Known secret formats are matched with regular expressions. Unknown formats are detected by entropy: a window slides
over every long run of one character class, and the run is reported if the Shannon entropy of any window reaches the
threshold for that class. An allow list then suppresses high-entropy false positives.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import derive_columns, named, text_or_empty


class Span(NamedTuple):
    """A finding's location as end-exclusive code point offsets. A prefix such as ``token=`` ends at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


class SecretPattern(NamedTuple):
    """A regex, valid in Python and RE2, whose ``value`` group is a secret if at least ``shortest`` characters long."""

    kind: str
    pattern: str
    shortest: int


class CharacterClass(NamedTuple):
    """Flags a run of ``alphabet`` if any ``window`` consecutive characters have at least ``bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    bits: float

    @property
    def pattern(self) -> str:
        return f"[{self.alphabet}]{{{self.window},}}"


_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, 6),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"(?P<value>[0-9a-f]{24,})", 24),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, bits=3.0),
    CharacterClass("entropy_base32", "A-Z2-7", window=24, bits=3.8),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, bits=4.1),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^(?>[A-Z]?[a-z]{2,})++[0-9]*$",  # words and camelCase names
    r"^[/_+-]*+((?>[A-Z]?[a-z]+|[A-Z]+)?+[0-9]*+([/_+-]++|$))++$",  # paths, slugs and CONSTANT_NAMES
    r"^sha(256|384|512)-",  # Subresource Integrity hashes
    r"(?i)example|placeholder|changeme|xxxxxx",  # documentation placeholders
    r"(?i)abcdefgh|01234567|12345678",  # sequential letters or digits
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by pattern and entropy.

    The allow list applies only to entropy findings; matches of known patterns are always reported.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans found in each text. A much faster Arrow prefilter skips texts that match no pattern."""
        matches = (
            pc.match_substring_regex(texts, rule.pattern)
            for rule in (*self.shapes, *self.classes)
        )
        candidate_mask = reduce(
            pc.or_, matches, pa.repeat(False, len(texts))
        ).to_pylist()
        return [
            self.spans(texts[row].as_py()) if is_candidate else []
            for row, is_candidate in enumerate(candidate_mask)
        ]

    def spans(self, text: str) -> list[Span]:
        """Return all findings sorted by start, then in ``shapes`` and ``classes`` order. Different kinds may overlap."""
        return sorted(
            [*self._shaped(text), *self._random(text)], key=lambda span: span.start
        )

    def _shaped(self, text: str) -> Iterator[Span]:
        for kind, pattern, min_length in self.shapes:
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match["value"]) >= min_length:
                    yield Span(kind, *match.span(), match.start("value"))

    def _random(self, text: str) -> Iterator[Span]:
        for char_class in self.classes:
            for match in re.finditer(char_class.pattern, text):
                is_high_entropy = any(
                    entropy >= char_class.bits
                    for entropy in window_entropies(match[0], char_class.window)
                )
                if is_high_entropy and not any(
                    re.search(allowed_pattern, match[0])
                    for allowed_pattern in self.allow_list
                ):
                    yield Span(char_class.kind, *match.span(), match.start())


def mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    """Replace each secret value with ``mask``, merging overlapping values into a single replacement."""
    segments, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            segments += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]


def window_entropies(text: str, width: int) -> Iterator[float]:
    """Yield the entropy in bits of each sliding window of ``width`` characters, in constant time per window.

    For character counts c, the entropy is log2(width) - sum(c log2 c) / width, and each step updates only two counts.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, width + 1))]
    counts, total = Counter(), 0.0
    for end, incoming_char in enumerate(text, 1):
        counts[incoming_char] += 1
        total += terms[counts[incoming_char]] - terms[counts[incoming_char] - 1]
        if end >= width:
            yield math.log2(width) - total / width
            outgoing_char = text[end - width]
            total -= terms[counts[outgoing_char]] - terms[counts[outgoing_char] - 1]
            counts[outgoing_char] -= 1


def find_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and a ``spans`` array of findings from the full text, without a shuffle.

    Produces one row per input row, including duplicates and null ids. A null or empty text has no spans.
    If ``keep`` includes a column named ``spans``, it is replaced.
    """
    schema = "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, value_start: BIGINT>>"
    return derive_columns(
        documents,
        text_column,
        keep,
        schema,
        lambda texts: {"spans": scanner.scan(texts)},
    )


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask every secret value in ``text_column``. Nulls, texts without secrets and other columns are unchanged."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, scanner.scan(texts))
        return pa.array(
            (
                mask_spans(original.as_py(), spans, mask)
                for original, spans in texts_with_spans
            ),
            pa.string(),
        )

    return documents.withColumn(
        text_column,
        F.when(named(text_column).isNotNull(), redact(text_or_empty(text_column))),
    )
