"""Exact per-document word, character and repetition counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratebook.llm.batches import EncodedWords, derive_columns, split_words

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouted_words",
    "n_letterless_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WHITESPACE = " \t\n\x0b\x0c\r"
_REPEAT_WINDOW = 3


def text_statistics(
    documents: DataFrame, text_column: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and these counts per row, all 0 for null text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words, and their total length in code points
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the document
    - ``n_shouted_words`` and ``n_letterless_words``: all-uppercase words, and words with no letters
    """
    return derive_columns(
        documents,
        text_column,
        keep,
        ", ".join(f"{name} BIGINT" for name in STATISTIC_COLUMNS),
        _compute_statistics,
    )


def _compute_statistics(texts: pa.Array) -> dict:
    words = split_words(texts)

    def sum_per_document(vocabulary_values: pa.Array) -> np.ndarray:
        values = vocabulary_values.to_numpy(zero_copy_only=False)[words.codes]
        return np.bincount(words.owners, values, len(texts)).astype(np.int64)

    lines_per_doc = [
        [line for line in text.split("\n") if line.strip(_WHITESPACE)]
        for text in texts.to_pylist()
    ]
    return {
        "n_words": np.bincount(words.owners, minlength=len(texts)),
        "word_chars": sum_per_document(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_document(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": np.bincount(
            words.owners[_flag_repeated_ngrams(words)], minlength=len(texts)
        ),
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_shouted_words": sum_per_document(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": sum_per_document(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    }


def _flag_repeated_ngrams(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its document.

    N-gram ids start from the document index and are factorized one word at a time, so they cannot collide.
    """
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    ngram_ids = words.owners[starts]
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.codes), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
