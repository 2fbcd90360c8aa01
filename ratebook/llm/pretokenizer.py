"""Pre-tokenize text into words for byte-pair encoding, as configured by a ``tokenizer.json`` file.

Python and the ``tokenizers`` library ship different Unicode versions, so they disagree on the case, category and
composition of newer characters. Models are trained on the library's output, so texts with such characters fall back
to the library for normalization and splitting, which is slower. The BPE merge step is the same for both paths.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from ratebook.llm.batches import lengths_to_offsets

# Word patterns: the byte-level default, which preserves all whitespace, and a common variant that drops it.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NO_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


class Pretokenizer:
    """Extracts added tokens, then normalizes and splits the text between them. Rejects unsupported settings."""

    def __init__(self, spec: dict):
        added_tokens = spec.get("added_tokens") or []
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("Added tokens must be matched literally.")
        self.added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # If whitespace is only a delimiter, texts can be pre-split on it, and the resulting chunks can be
        # normalized and split in bulk as a single newline-joined string.
        pattern = _word_pattern(
            _get_pipeline_steps(spec.get("pre_tokenizer"), "pretokenizers")
        )
        self.takes_chunks = pattern == _NO_WHITESPACE_PATTERN and all(
            token.split() == [token] for token in self.added
        )
        self._word_pattern = regex.compile(pattern + r"|\n" * self.takes_chunks)
        steps = _get_pipeline_steps(spec.get("normalizer"), "normalizers")
        redundant_steps = [_COLLAPSE_SPACES] if self.takes_chunks else []
        self._normalizers = [
            _build_normalizer(step) for step in steps if step not in redundant_steps
        ]
        self._recent_character = _recent_character()
        self._library = _build_split_tokenizer(spec.get("normalizer"), pattern)

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all words in order, with added tokens replaced by their ids, and the word count of each text.

        If ``takes_chunks`` is true, the texts must not contain ASCII whitespace.
        """
        needs_fallback = pc.match_substring_regex(
            texts, self._recent_character
        ).to_numpy(zero_copy_only=False)
        strings = texts.to_numpy(zero_copy_only=False)
        words, counts = self._split_established(np.where(needs_fallback, "", strings))
        if needs_fallback.any():
            insert_offsets = lengths_to_offsets(counts)[:-1][needs_fallback]
            fallback_words, counts[needs_fallback] = _flatten_with_lengths(
                [
                    self._words(text, self._cut_recent)
                    for text in strings[needs_fallback]
                ]
            )
            words = np.insert(
                words, np.repeat(insert_offsets, counts[needs_fallback]), fallback_words
            )
        return words, counts

    def _split_established(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        if not (self.takes_chunks and len(texts)):
            return _flatten_with_lengths(
                [self._words(text, self._cut_established) for text in texts]
            )
        words = np.fromiter(
            self._words("\n".join(texts) + "\n", self._cut_established), object
        )
        is_separator = words == "\n"
        return (
            words[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )

    def _words(
        self, text: str, split_fn: Callable[[str], list[str]]
    ) -> list[str | int]:
        words = []
        for index, part in enumerate(self._added_pattern.split(text)):
            words += [self.added[part]] if index % 2 else split_fn(part)
        return words

    def _cut_established(self, text: str) -> list[str]:
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word_pattern.findall(text)

    def _cut_recent(self, text: str) -> list[str]:
        if (normalizer := self._library.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]


def _flatten_with_lengths(lists: list[list]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), object), np.fromiter(
        map(len, lists), np.int64
    )


@cache
def _recent_character() -> str:
    """Return an RE2 pattern matching any character not assigned in Unicode 3.2's Basic Multilingual Plane.

    Python and ``tokenizers`` agree on all characters assigned there.
    """
    runs = groupby(
        range(0x10000),
        lambda code_point: unicodedata.ucd_3_2_0.category(chr(code_point))
        not in ("Cn", "Cs"),
    )
    assigned_ranges = [
        list(code_points) for is_assigned, code_points in runs if is_assigned
    ]
    return (
        "[^"
        + "".join(
            rf"\x{{{code_points[0]:x}}}-\x{{{code_points[-1]:x}}}"
            for code_points in assigned_ranges
        )
        + "]"
    )


def _build_split_tokenizer(normalizer: dict | None, pattern: str) -> Tokenizer:
    """Build a tokenizer with an empty vocabulary, used only to normalize text and extract matches of ``pattern``."""
    pre_tokenizer = {
        "type": "Split",
        "pattern": {"Regex": pattern},
        "behavior": "Removed",
        "invert": True,
    }
    model = {"type": "BPE", "vocab": {}, "merges": []}
    return Tokenizer.from_str(
        json.dumps(
            {"normalizer": normalizer, "pre_tokenizer": pre_tokenizer, "model": model}
        )
    )


def _get_pipeline_steps(spec: dict | None, steps_key: str) -> list[dict]:
    return [] if spec is None else spec.get(steps_key, [spec])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The library lowercases each character independently, so a sigma at the end of a word must not become final sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    if step == _COLLAPSE_SPACES:
        return partial(re.compile(r"[^\S\x1c-\x1f]+").sub, " ")
    raise ValueError(f"Unsupported normalizer: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
