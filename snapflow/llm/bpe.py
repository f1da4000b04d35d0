"""Byte-level BPE encoding and decoding of text columns, using a vocabulary in the ``tokenizers`` JSON format."""

from __future__ import annotations

import hashlib
import json
import re
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snapflow.llm.arrays import (
    to_text_array,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    text_bytes,
)
from snapflow.llm.bpe_trie import MergeTable, Trie, TrieWalker
from snapflow.llm.bpe_words import find_word_starts
from snapflow.llm.columns import sliced_udf, with_streamed_fields

# Bytes that map to their own code point in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Target bytes of text per slice. All words in a slice share one trie.
_SLICE_BYTES = 2**22


class Vocabulary:
    """Tokens, merges and special tokens from a vocabulary file. Rejects settings that would change the encoding."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text("utf-8"))
        _check_supported(config)
        escaped = [byte for byte in range(256) if byte not in _PRINTABLE]
        byte_map = {chr(byte): byte for byte in _PRINTABLE} | {
            chr(256 + i): byte for i, byte in enumerate(escaped)
        }
        vocab = config["model"]["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        self.tokens = [b""] * (
            max(chain(vocab.values(), self.special_ids.values())) + 1
        )
        for text, token_id in (vocab | self.special_ids).items():
            self.tokens[token_id] = (
                bytes(map(byte_map.get, text))
                if byte_map.keys() >= set(text)
                else text.encode()
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        ranks = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            max(ranks.get(left, -1), ranks.get(right, -1)) > rank
            for rank, (left, right, _) in enumerate(merges)
        ):
            raise ValueError("A merge comes before one that makes its parts")
        self.merge_table = MergeTable(
            self.tokens, [vocab[char] for char in byte_map], merges
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False, digest: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    No tokens are added and there is no truncation or padding; special token strings in the text map to their ids.
    Null or empty text yields no ids. Duplicate rows are encoded independently, and empty input yields empty output.
    No shuffle is required. In the same pass, ``decode`` adds the output column of :func:`decode_tokens`, and ``digest``
    adds ``ids_sha256``: the checksum of the ids in token file format (little-endian unsigned 32-bit integers).
    """
    encoder = _Encoder(vocabulary)
    derived_columns = {"decoded": _Decoder(vocabulary).decode} if decode else {}
    derived_columns |= {"ids_sha256": _hash_token_ids} if digest else {}

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return to_struct_array(
            token_ids=ids, **{name: func(ids) for name, func in derived_columns.items()}
        )

    return_type = ", ".join(
        ["token_ids ARRAY<INT>", *(f"{name} STRING" for name in derived_columns)]
    )
    return with_streamed_fields(docs, "text", encode_slice, return_type, _SLICE_BYTES)


def decode_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into ``decoded``, replacing any existing column of that name.

    A null or empty array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return docs.withColumn(
        "decoded", sliced_udf(_Decoder(vocabulary).decode, "STRING")("token_ids")
    )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        data, offsets = text_bytes(
            self._tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        texts = to_text_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(token_ids).fill_null(0).to_numpy()
                )
            ],
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


class _Encoder:
    """Encodes each distinct word in a slice once, then assembles each text's token ids from the results."""

    def __init__(self, vocabulary: Vocabulary):
        self._walker = TrieWalker(vocabulary.merge_table)
        self._special_ids = {
            text.encode(): token_id for text, token_id in vocabulary.special_ids.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = text_bytes(texts)
        specials = [
            match
            for span in pairwise(text_offsets)
            for match in self._special.finditer(memoryview(data), *span)
        ]
        special_spans = np.int64([match.span() for match in specials]).reshape(-1, 2)
        is_word_start = find_word_starts(data, np.append(text_offsets, special_spans))
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)

        words = to_text_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._walker.encode(Trie.of(words.dictionary))
        # Give each special token occurrence its own dictionary entry, after the word entries.
        indices = words.indices.to_numpy().copy()
        indices[np.searchsorted(word_offsets, special_spans[:, 0])] = len(
            words.dictionary
        ) + np.arange(len(specials))
        ids = np.append(
            ids, np.int32([self._special_ids[match[0]] for match in specials])
        )
        id_offsets = np.append(
            id_offsets, id_offsets[-1] + 1 + np.arange(len(specials))
        )

        packed, offsets = text_bytes(
            to_text_array(ids, ids.itemsize * id_offsets).take(indices)
        )
        return to_list_array(
            packed.view(np.int32),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ids.itemsize,
        )


def _hash_token_ids(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.values.to_numpy().astype("<u4")
    spans = pairwise(token_ids.offsets.to_pylist())
    return pa.array(
        [hashlib.sha256(ids[start:end]).hexdigest() for start, end in spans],
        pa.string(),
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    specials = config["added_tokens"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    specials_supported = not any(
        token["lstrip"] or token["rstrip"] or token["single_word"] for token in specials
    )
    if not (
        model.get("type", "BPE") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and specials_supported
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")
