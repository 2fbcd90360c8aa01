from __future__ import annotations

import hashlib
import os
import random
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratebook.llm import queries
from ratebook.llm.bpe import BytePairCodec, decode_documents, encode_documents
from ratebook.llm.bpe_merges import MergeTable
from tests.llm.support import (
    collect_sorted,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support import get_dataset_path, create_df, stored

SAMPLE_CHARS = [
    *"aaabeEs'!<|12 \t\n\x00\x1c\x85\u00a0\u2003\u200b\u0301\u0323\ufeffİΣßǅ½漢😀"
]
SAMPLE_CHARS += ["'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "\u1112\u1161"]
# An uppercase letter, a combining mark and a composing pair defined only in newer Unicode versions.
SAMPLE_CHARS += ["\ua7cb", "\u1df6", "\U00011935\U00011930"]


@cache
def both(name: str) -> tuple[BytePairCodec, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return BytePairCodec.from_file(path), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(name):
    (codec, reference_tokenizer), rng = both(name), random.Random(8)
    texts = [
        "".join(rng.choices(SAMPLE_CHARS, k=rng.randrange(25))) for _ in range(3000)
    ]
    texts += [
        "a" * 50_001,
        generate_text(1, 1000).replace(" ", ""),
        "ΟΔΟΣ ΟΔΟΣ.",
        "".join(map(chr, range(0x530))),
    ]
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert list(codec.decode(ids)) == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unicode_normalization_and_character_classes_match_tokenizers_library(name):
    codec, reference_tokenizer = both(name)
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        " ".join(f"a{chr(cp)}\u0323!" for cp in code_points[i : i + 8])
        for i in range(0, len(code_points), 8)
    ]
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    comparisons = zip(texts, codec.encode(pa.array(texts)).to_pylist(), expected)
    assert [text for text, ids, encoding in comparisons if ids != encoding.ids] == []


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 4), st.integers(0, 4)), st.integers(0, 7), max_size=12
    ),
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=12), max_size=6),
)
def test_merge_table_matches_sequential_merges(merges, words):
    ranks = {pair: rank for rank, pair in enumerate(merges)}

    def merge_sequentially(word: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in merges
        ]:
            i = min(candidates)[1]
            word = [*word[:i], merges[word[i], word[i + 1]], *word[i + 2 :]]
        return word

    merge_table = MergeTable([(*pair, merged_id) for pair, merged_id in merges.items()])
    tokens, lengths = merge_table.apply(
        np.array(sum(words, []), int), np.array(list(map(len, words)), int)
    )
    assert tokens.tolist() == sum(
        map(merge_sequentially, words), []
    ) and lengths.tolist() == [len(merge_sequentially(word)) for word in words]


def test_round_trips_edge_case_rows(spark):
    codec = both("byte_bpe_50k.json")[0]
    texts = [None, "", " ", "é😀 <|endoftext|>\n", generate_text(2, 200_000)]
    df = create_documents_df(spark, texts).withColumn("n_tokens", F.lit("?"))
    result = decode_documents(
        encode_documents(df.union(df), codec, keep=["doc_id", "n_tokens"]), codec
    )
    assert [row["decoded"] for row in collect_sorted(result)] == [
        text or "" for text in texts for _ in range(2)
    ]
    assert "Exchange" not in get_executed_plan(result)
    assert encode_documents(df.limit(0), codec).count() == 0
    invalid_ids_df = create_df(
        spark,
        "doc_id INT, token_ids ARRAY<INT>",
        [(1, None), (2, [None, 0, -1, 10**6, 0])],
    )
    assert [
        row["decoded"]
        for row in collect_sorted(decode_documents(invalid_ids_df, codec))
    ] == ["", "!!"]


def test_token_digests_query_matches_tokenizers_library(spark):
    reference_tokenizer = both(queries.TOKENIZER_FILE)[1]
    expected = []
    for row in sorted(
        stored(get_dataset_path("sf0.001"), "documents"), key=lambda row: row["doc_id"]
    ):
        ids = reference_tokenizer.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert [
        tuple(row.values())
        for row in collect_sorted(
            queries.token_digests(spark, get_dataset_path("sf0.001"))
        )
    ] == expected
