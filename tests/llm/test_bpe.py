"""Test BPE against the tokenizers library, and trie-based encoding against pairwise merging."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from itertools import pairwise, product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snapflow.llm import queries
from snapflow.llm.arrays import to_list_array
from snapflow.llm.bpe import Vocabulary, decode_tokens, encode_texts
from snapflow.llm.bpe_trie import MergeTable, Trie, TrieWalker
from tests.compare import rows
from tests.llm.corpus import (
    collect_by_key,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def reference_bpe_merge(
    ids: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(ids)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        ids[pos : pos + 2] = [merges[rank][2]]
    return ids


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"\0", b"\1"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            range(len(tokens)), [len(token) ** -2 for token in tokens], k=2
        )
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    words = [
        bytes(word) for size in range(1, 10) for word in product([0, 1], repeat=size)
    ]
    rng.shuffle(words)
    trie = Trie.of(pa.array(words))
    ids, offsets = TrieWalker(MergeTable(tokens, [0, 1], merges)).encode(trie)
    assert len(trie.depths) == len(words)
    assert to_list_array(ids, offsets).to_pylist() == [
        reference_bpe_merge(list(word), merges) for word in words
    ]


def test_encoding_edge_cases_match_library_and_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r\v\f\x00\x1c\x1f\x7f\x85\xa0\u1680\u2003\u2028\u200b\u3000\ufeff'<aZ09.!é¿ß中😀\u0301²",
        *("the", "'s", "'ll", "'S", "<|endoftext|>", "<|endof", "aaaa", "====", "2024"),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    texts += ["a" * 100_001, " " * 5000 + "x", random_text(1, 100_000)]
    actual = collect_by_key(
        decode_tokens(
            encode_texts(table(spark, enumerate(texts)), vocabulary), vocabulary
        )
    )
    for doc_id, expected in enumerate(
        library.encode_batch(texts, add_special_tokens=False)
    ):
        assert (actual[doc_id]["token_ids"], actual[doc_id]["decoded"]) == (
            expected.ids,
            texts[doc_id],
        )


def test_pretokenization_matches_library_across_code_points(spark, vocabulary, library):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s ".join(characters[start : start + 64]) + "'s"
        for start in range(0, len(characters), 64)
    ]
    actual = collect_by_key(encode_texts(table(spark, enumerate(texts)), vocabulary))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [
        hex(ord(text[0]))
        for n, text in enumerate(texts)
        if actual[n]["token_ids"] != expected[n].ids
    ] == []


def test_decoding_arbitrary_ids_matches_library(spark, vocabulary, library):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(90, 260), 50256, 50257, 10**6], k=rng.randint(0, 8))
        for _ in range(3000)
    ]
    tokens_df = table(
        spark,
        [*enumerate(sequences), (-1, None), (-2, [None, -5, 64])],
        "doc_id BIGINT, token_ids ARRAY<INT>",
    )
    expected = [
        (-2, "a"),
        (-1, ""),
        *enumerate(library.decode_batch(sequences, skip_special_tokens=False)),
    ]
    assert rows(decode_tokens(tokens_df, vocabulary), "doc_id", "decoded") == expected


def test_handles_edge_case_rows(spark, vocabulary):
    docs_df = with_conflicting_columns(
        table(spark, [(1, None), (2, ""), (None, "a"), (None, "a")]),
        "token_ids",
        "Decoded",
    )
    decoded_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    assert rows(decoded_df, "doc_id", "token_ids", "decoded") == [
        *[(None, [64], "a")] * 2,
        (1, [], ""),
        (2, [], ""),
    ]
    assert rows(
        encode_texts(docs_df, vocabulary, decode=True), *decoded_df.columns
    ) == rows(decoded_df)
    assert (
        rows(decode_tokens(encode_texts(table(spark, []), vocabulary), vocabulary))
        == []
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_query_matches_library(spark, sample_dir, library):
    expected = []
    for doc_id, text in rows(
        run_sql(sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows(queries.token_digests(spark, sample_dir)) == expected
