"""Batch byte-pair encoding of words in a single trie traversal.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning the pair on
its own would encode to the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization"). The encoding
of a prefix is therefore determined by its last token: the unique token that ends there and is compatible with the last
token of the preceding prefix. This state propagates down the trie, so a shared prefix is encoded only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    text_bytes,
)

_NO_TOKEN = -1
_ROOT = -1
_MAX_CACHE_SIZE = 2**19


class Trie(NamedTuple):
    """Array-backed trie: each node's depth and byte label in depth-first order, and each word's terminal node."""

    depths: np.ndarray
    labels: np.ndarray
    word_ends: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Trie:
        """Build a trie from distinct, non-empty words.

        Words are inserted in sorted order, each adding nodes after its common prefix with the previous word.
        """
        order = pc.sort_indices(words).to_numpy()
        data, offsets = text_bytes(words.take(order))
        lengths = np.diff(offsets)
        word_indices = offsets_to_row_indices(offsets)
        depths = concat_ranges(1, lengths)
        prev_lengths = np.append(0, lengths)[word_indices]
        is_mismatch = (depths > prev_lengths) | (
            data != data[np.arange(len(data)) - prev_lengths]
        )
        nodes = np.flatnonzero(
            np.maximum.accumulate((word_indices + 1) * is_mismatch) > word_indices
        )
        word_ends = np.empty(len(words), np.int64)
        word_ends[order] = np.searchsorted(nodes, offsets[1:]) - 1
        return cls(depths[nodes], data[nodes], word_ends)


class MergeTable:
    """BPE merge rules. ``tokens`` maps ids to bytes, and ``merges`` lists (left, right, merged) ids in rank order."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        byte_ids: Iterable[int],
        merges: Iterable[tuple[int, int, int]],
    ):
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        # Maps each token to the (rank, left, right) of the merge that produces it. Single bytes need no merge.
        self._made = dict.fromkeys(byte_ids, (-1, _NO_TOKEN, _NO_TOKEN))
        for rank, (left, right, merged) in enumerate(merges):
            if (
                left in self._made
                and right in self._made
                and self.stay_apart(left, right)
            ):
                self._made[merged] = (rank, left, right)
                self._rank_of_pair[left, right] = rank
        self.size = len(tokens)
        self.ids = {tokens[token_id]: token_id for token_id in self._made}
        self.beginnings = {
            text[:end] for text in self.ids for end in range(len(text) + 1)
        }

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges at their boundary in reverse rank order, checking that no merge across it would apply first.
        """
        token_merges = self._made
        pair_ranks = self._rank_of_pair
        rank_limit = math.inf
        while pair_ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = token_merges[left]
            right_rank, right_prefix, _ = token_merges[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class TrieWalker:
    """Encodes the words in a trie, reusing a bounded cache of pair checks and state transitions across tries."""

    def __init__(self, table: MergeTable):
        self._table = table
        self._apart = _Memo(
            lambda pair_key: table.stay_apart(*divmod(pair_key, table.size))
        )
        self._tails = _Memo(self._tail)

    def encode(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-word offsets, backtracking from each word's terminal node."""
        last_tokens, backpointers = self._walk(trie)

        def backtrack() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            word_indices = np.arange(len(trie.word_ends))
            nodes = trie.word_ends
            while len(word_indices):
                yield word_indices, nodes
                nodes = backpointers[nodes]
                word_indices = word_indices[nodes != _ROOT]
                nodes = nodes[nodes != _ROOT]

        token_counts = np.zeros(len(trie.word_ends), np.int64)
        for word_indices, _ in backtrack():
            token_counts[word_indices] += 1
        offsets = lengths_to_offsets(token_counts)
        ids = np.empty(token_counts.sum(), np.int32)
        for step, (word_indices, nodes) in enumerate(backtrack(), 1):
            ids[offsets[word_indices + 1] - step] = last_tokens[nodes]
        return ids, offsets

    def _walk(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's last token and a backpointer to the ancestor where the previous token ends."""
        if len(self._apart) > _MAX_CACHE_SIZE:
            self._apart.clear()
            self._tails.clear()
        is_compatible = self._apart
        stride = self._table.size
        height = trie.depths.max(initial=0) + 1
        # Path from the root to the current node: the node, its last token and its suffix state at each depth.
        path_nodes = [_ROOT] * height
        path_tokens = [_NO_TOKEN] * height
        states = [self._tails[b""]] * height
        last_tokens, backpointers = [], []
        for node, (depth, byte) in enumerate(
            zip(trie.depths.tolist(), trie.labels.tobytes())
        ):
            _, candidates = states[depth] = states[depth - 1][0][byte]
            for length, token_id in candidates:
                if (
                    length == depth
                    or is_compatible[path_tokens[depth - length] * stride + token_id]
                ):
                    break
            path_nodes[depth], path_tokens[depth] = node, token_id
            last_tokens.append(token_id)
            backpointers.append(path_nodes[depth - length])
        return np.array(last_tokens, np.int32), np.array(backpointers, np.int64)

    def _tail(self, text: bytes) -> tuple[dict, tuple[tuple[int, int], ...]]:
        """Return the automaton state for the longest suffix of ``text`` that is a token prefix. The state holds
        the transitions by next byte, and the (length, id) of every token that the suffix ends with.
        """
        if text not in self._table.beginnings:
            return self._tails[text[1:]]
        suffixes = (text[start:] for start in range(len(text)))
        candidates = tuple(
            (len(suffix), self._table.ids[suffix])
            for suffix in suffixes
            if suffix in self._table.ids
        )
        return _Memo(lambda byte: self._tails[text + bytes([byte])]), candidates


class _Memo(dict):
    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        self[key] = value = self._compute(key)
        return value
