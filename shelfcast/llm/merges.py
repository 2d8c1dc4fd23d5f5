"""Byte-pair encoding (BPE) of words using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023). All words are therefore tokenized by greedy
longest match and all adjacent pairs are validated in vectorized passes. Only words with an invalid
pair fall back to applying merges one at a time.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.llm.texts import flatten_bytes, lengths_to_offsets, concat_ranges

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Vectorized encoding takes one iteration per token or merge, so longer words are handled separately.
_MAX_VECTORIZED_WORD_BYTES = 64


class MergeTable:
    """A byte-level BPE vocabulary and its merge rules."""

    def __init__(self, ids: dict[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        """``merges`` must be in rank order, and each must create a new token from earlier ones."""
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError("the vocabulary must have a token for every byte")
        self._size = max(ids.values()) + 1
        self._byte_tokens = [ids[bytes([byte])] for byte in range(256)]
        self._made = [ids[left + right] for left, right in merges]
        merge_pairs = np.array(
            [(ids[left], ids[right]) for left, right in merges], int
        ).reshape(-1, 2)
        self._pairs = pd.Index(merge_pairs[:, 0] * self._size + merge_pairs[:, 1])
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

        ranks = np.arange(len(merges))
        self._born = np.full(self._size, _NO_MERGE_RANK)
        self._born[self._byte_tokens], self._born[self._made] = -1, ranks
        if (
            len(set(self._made)) < len(merges)
            or (self._born[merge_pairs] >= ranks[:, None]).any()
        ):
            raise ValueError("every merge must make a new token out of earlier ones")
        self._parts = np.zeros((self._size, 2), int)
        self._parts[self._made] = merge_pairs

        # Tokens always preempted by an earlier merge are unreachable and must not be proposed.
        reachable = set(self._byte_tokens)
        valid_merges = self._stay_apart(merge_pairs[:, 0], merge_pairs[:, 1], ranks)
        for token, pair, is_valid in zip(
            self._made, merge_pairs.tolist(), valid_merges.tolist()
        ):
            if is_valid and reachable.issuperset(pair):
                reachable.add(token)
        self._edges, self._node_tokens = _build_trie(
            {k: v for k, v in ids.items() if v in reachable}
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        proposed = self.propose(words)
        tokens = proposed.values.to_numpy()
        word_indices = proposed.value_parent_indices().to_numpy()
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_invalid = np.zeros(len(words), bool)
        is_invalid[
            word_indices[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True

        is_long = np.diff(flatten_bytes(words)[1]) > _MAX_VECTORIZED_WORD_BYTES
        short_indices = np.flatnonzero(is_invalid & ~is_long)
        long_indices = np.flatnonzero(is_invalid & is_long)
        long_encodings = [
            self.merge(word)
            for word in words.take(long_indices).cast(pa.binary()).to_pylist()
        ]
        fallback_encodings = self._merge_in_step(words.take(short_indices)), pa.array(
            long_encodings, proposed.type
        )
        result_indices = np.arange(len(words))
        result_indices[np.concatenate([short_indices, long_indices])] = len(
            words
        ) + np.arange(is_invalid.sum())
        return pa.concat_arrays([proposed, *fallback_encodings]).take(result_indices)

    def propose(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words by greedy longest match, splitting long words into independent chunks."""
        data, offsets = flatten_bytes(words)
        token_at = np.full(len(data), -1)
        chunk_counts = -(-np.diff(offsets) // _MAX_VECTORIZED_WORD_BYTES)
        chunk_offsets = _MAX_VECTORIZED_WORD_BYTES * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        starts = np.repeat(offsets[:-1], chunk_counts) + chunk_offsets
        ends = np.minimum(
            starts + _MAX_VECTORIZED_WORD_BYTES, np.repeat(offsets[1:], chunk_counts)
        )
        while len(starts):
            token_at[starts], lengths = self._longest_tokens(data, starts, ends)
            starts = starts + lengths
            starts, ends = starts[starts < ends], ends[starts < ends]
        return _group_tokens_by_word(token_at, offsets)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether re-encoding each token pair's bytes yields the same two tokens."""
        return self._stay_apart(
            left.astype(int), right.astype(int), np.full(len(left), _NO_MERGE_RANK)
        )

    def merge(self, word: bytes) -> list[int]:
        """Encode one word with standard BPE: repeatedly merge the leftmost lowest-rank pair."""
        ranks = self._ranks
        vocab_size = self._size
        end = len(word)
        tokens = [self._byte_tokens[byte] for byte in word]
        next_index = list(range(1, end + 1))
        prev_index = list(range(-1, end))
        merge_heap: list[tuple[int, int]] = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < end:
                if (
                    rank := ranks.get(tokens[left] * vocab_size + tokens[right])
                ) is not None:
                    heapq.heappush(merge_heap, (rank, left))

        for position in range(end - 1):
            push_candidate(position, position + 1)
        while merge_heap:
            rank, left = heapq.heappop(merge_heap)
            right = next_index[left]
            if (
                right < end
                and ranks.get(tokens[left] * vocab_size + tokens[right]) == rank
            ):
                tokens[left], tokens[right] = self._made[rank], -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return [token for token in tokens if token >= 0]

    def _merge_in_step(self, words: pa.Array) -> pa.ListArray:
        """Vectorized ``merge`` that applies the next merge to every word in each iteration."""
        data, offsets = flatten_bytes(words)
        token_at = np.take(self._byte_tokens, data)
        token_by_rank = np.array(self._made, int)
        positions, lengths = np.arange(len(data)), np.diff(offsets)

        def get_pair_ranks(indices: np.ndarray) -> np.ndarray:
            left, right = (
                token_at[positions.take(indices + n, mode="clip")] for n in (0, 1)
            )
            ranks = self._pairs.get_indexer(left * self._size + right)
            return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

        ranks = get_pair_ranks(positions)
        while len(lengths):
            active_offsets = lengths_to_offsets(lengths)
            ranks[active_offsets[1:] - 1] = _NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), active_offsets[:-1]
            )
            has_merge = best_merges >> 32 < _NO_MERGE_RANK
            rank, left = np.divmod(best_merges[has_merge], 2**32)
            token_at[positions[left]], token_at[positions[left + 1]] = (
                token_by_rank[rank],
                -1,
            )

            is_active = np.repeat(has_merge, lengths)
            is_active[left + 1] = False
            positions, ranks, lengths = (
                positions[is_active],
                ranks[is_active],
                lengths[has_merge] - 1,
            )
            left += lengths_to_offsets(lengths)[:-1] - active_offsets[:-1][has_merge]
            affected_pairs = np.concatenate([left - 1, left])
            ranks[affected_pairs] = get_pair_ranks(affected_pairs)
        return _group_tokens_by_word(token_at, offsets)

    def _longest_tokens(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.zeros_like(starts)
        lengths = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        depth = 0
        while len(active):
            nodes = (
                self._edges.get_indexer(nodes * 256 + data[starts[active] + depth]) + 1
            )
            depth += 1
            is_token = self._node_tokens[nodes] >= 0
            tokens[active[is_token]], lengths[active[is_token]] = (
                self._node_tokens[nodes[is_token]],
                depth,
            )
            can_advance = (nodes > 0) & (starts[active] + depth < ends[active])
            active = active[can_advance]
            nodes = nodes[can_advance]
        return tokens, lengths

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return True for token pairs whose boundary no merge ranked below ``rank_limit`` crosses.

        Undoes both tokens' merges in reverse order. Each pair of subtokens at the boundary would
        have merged if its rank preceded that of the merge that consumed either subtoken.
        """
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            rank = self._pairs.get_indexer(left * self._size + right)
            crosses_boundary = (rank >= 0) & (rank < rank_limit)
            is_compatible[active_pairs[crosses_boundary]] = False

            left_rank = self._born[left]
            right_rank = self._born[right]
            undo_left = left_rank > right_rank
            # Ties merge leftmost first, so the boundary pair takes precedence over the right token.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._parts[left, 1], left)
            right = np.where(undo_left, right, self._parts[right, 0])
            is_active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            rank_limit = rank_limit[is_active]
        return is_compatible


def _group_tokens_by_word(token_at: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Group tokens by word, given the token that starts at each byte (-1 if none)."""
    is_token_start = token_at >= 0
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_token_start)[offsets],
        token_at[is_token_start].astype(np.int32),
    )


def _build_trie(ids: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return trie edges (``256 * parent + byte``) and node tokens. Edge n leads to node n + 1."""
    prefixes = sorted(
        {token[:length] for token in ids for length in range(len(token) + 1)}
    )
    nodes = {prefix: node for node, prefix in enumerate(prefixes)}
    edges = pd.Index([256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]])
    return edges, np.array([ids.get(prefix, -1) for prefix in prefixes])
