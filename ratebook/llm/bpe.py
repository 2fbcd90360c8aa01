"""Byte-level BPE encoding and decoding using a vocabulary from a ``tokenizer.json`` file.

Words are deduplicated within each batch slice and merged together in vectorized numpy passes. The token ids of each
text are then gathered from the per-word results. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import derive_columns, named, lengths_to_offsets, split_words
from ratebook.llm.bpe_merges import MergeTable
from ratebook.llm.pretokenizer import Pretokenizer
from ratebook.sources.storage import open_file

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 and up, in order.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SLICE_BYTES = 4 << 20


class BytePairCodec:
    """BPE codec that matches the ``tokenizers`` library when special tokens are neither added nor skipped.

    Truncation, padding and post-processing are ignored.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        decoder_type = (spec.get("decoder") or {}).get("type")
        unsupported = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            model["type"] != "BPE"
            or unsupported
            or decoder_type not in (None, "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _build_byte_alphabet()
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pretokenizer = Pretokenizer(spec)
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_bytes = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_bytes = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )

        # Without a decoder, tokens are emitted as their raw vocabulary strings, separated by spaces.
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_to_bytes = (
            (lambda token: bytes(map(char_to_byte.get, token)))
            if decoder_type
            else str.encode
        )
        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode()
            for token, token_id in self._pretokenizer.added.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder_type else b" "

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        with open_file(path) as stream:
            return cls(json.loads(stream.read()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._pretokenizer.takes_chunks:
            return self._encode_each(texts)
        chunks = split_words(texts)
        chunk_counts = np.bincount(chunks.owners, minlength=len(texts))
        return _gather_lists(
            self._encode_each(chunks.vocabulary), chunks.codes, chunk_counts
        )

    def decode(self, id_lists: pa.ListArray) -> Iterator[str]:
        """Decode each id list to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._separator
        )
        return (text.as_py().decode(errors="replace") for text in joined)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        added_ids = list(self._pretokenizer.added.values())
        words, word_counts = self._pretokenizer.split(texts)
        word_to_index = {
            word: index
            for index, word in enumerate(dict.fromkeys(chain(added_ids, words)))
        }

        word_bytes = [
            word.encode() for word in islice(word_to_index, len(added_ids), None)
        ]
        lengths = np.fromiter(map(len, word_bytes), np.int64, len(word_bytes))
        flat_bytes = np.frombuffer(b"".join(word_bytes), np.uint8)
        last_indices = lengths.cumsum() - 1
        symbols = self._inner_bytes[flat_bytes]
        symbols[last_indices] = self._final_bytes[flat_bytes[last_indices]]
        tokens, lengths = self._merges.apply(symbols, lengths)

        added_id_lists = pa.array(
            [[token_id] for token_id in added_ids], pa.list_(pa.int32())
        )
        id_lists = pa.concat_arrays(
            [
                added_id_lists,
                pa.ListArray.from_arrays(lengths_to_offsets(lengths), tokens),
            ]
        )
        return _gather_lists(
            id_lists,
            np.fromiter(map(word_to_index.get, words), np.int64, len(words)),
            word_counts,
        )


def encode_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document in full and return the ``keep`` columns plus ``n_tokens`` and ``token_ids``.

    If ``packed`` is set, the ids are serialized as little-endian uint32 bytes, the format trainers read, not a list.
    If ``with_decoded`` is set, the ids are also decoded into a ``decoded`` column in the same pass.

    Returns one row per input row. Null or empty text has no tokens, and a special token's string in the text is
    encoded as that token. Output columns replace ``keep`` columns of the same name.
    """

    def encode_batch(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        columns = {
            "n_tokens": pc.list_value_length(ids).cast("int64"),
            "token_ids": _pack_token_ids(ids) if packed else ids,
        }
        return columns | (
            {"decoded": pa.array(codec.decode(ids), pa.string())}
            if with_decoded
            else {}
        )

    schema = (
        f"n_tokens BIGINT, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"
        + ", decoded STRING" * with_decoded
    )
    return derive_columns(
        documents, text_column, keep, schema, encode_batch, _SLICE_BYTES
    )


def decode_documents(
    encoded: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token id lists, adding or replacing the ``decoded`` column. A null list decodes to an empty string."""

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(codec.decode(id_lists), pa.string())

    return encoded.withColumn("decoded", decode_batch(named(ids_column)))


def _build_byte_alphabet() -> list[str]:
    non_printable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _gather_lists(
    lists: pa.ListArray, indices: np.ndarray, group_sizes: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate them in consecutive groups of ``group_sizes``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(lengths_to_offsets(group_sizes)), gathered.values
    )


def _pack_token_ids(id_lists: pa.ListArray) -> list[bytes]:
    ids = id_lists.values.to_numpy().astype("<u4")
    return [
        ids[start:end].tobytes()
        for start, end in pairwise(id_lists.offsets.to_pylist())
    ]
