"""Speculative byte-pair encoding (BPE): propose tokens for a batch of words, then verify them.

A token sequence is the encoding of its text if and only if every adjacent pair, in isolation, is the encoding of its
own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Proposals can therefore be verified with
vectorized pairwise checks, and only words that fail verification fall back to sequential merging.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from coldtrail.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from coldtrail.llm.vocabulary import REMOVED_SYMBOL, Merges, merge_in_place

_NO_MERGE_RANK = np.iinfo(np.int32).max


class SpeculativeEncoder:
    """Encodes words, given as their initial symbols, with a merge table over ``size`` token ids."""

    def __init__(self, merges: Merges, size: int):
        self._merges, self._size = merges, size
        table = np.array(
            sorted((*merge, *pair) for pair, merge in merges.items()), np.int64
        ).reshape(-1, 4)
        ranks, merged_ids, left, right = table.T
        self._pairs = pd.Index(left * size + right)
        self._ranks = np.append(ranks, _NO_MERGE_RANK)
        self._born, self._left, self._right = np.full((3, size), -1)
        self._born[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            left,
            right,
        )
        # Verification requires each token to come from a single merge of lower-rank tokens, as BPE trainers produce.
        is_rank_ordered = np.maximum(self._born[left], self._born[right]) < ranks
        self._provable = (
            len(set(merged_ids)) == len(merged_ids) and is_rank_ordered.all()
        )
        self._build_trie(
            table[self._stay_apart(left, right, ranks)] if self._provable else table[:0]
        )

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of the words in ``symbols`` delimited by ``offsets``. Words must be non-empty."""
        if self._provable:
            tokens = self.propose(symbols, offsets)
            fallback_idx = self.refute(tokens, offsets)
        else:
            tokens = symbols.copy()
            fallback_idx = np.arange(len(offsets) - 1)
        starts = offsets[fallback_idx]
        ends = offsets[fallback_idx + 1]
        merged = []
        for start, end in zip(starts.tolist(), ends.tolist()):
            word = symbols[start:end].tolist()
            merge_in_place(word, self._merges)
            merged += word
        tokens[concat_ranges(starts, ends - starts)] = merged
        is_token = tokens != REMOVED_SYMBOL
        return to_list_array(
            tokens[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
        )

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize left to right by longest match, returning ids at token starts and ``REMOVED_SYMBOL`` elsewhere."""
        match_tokens, match_lengths = self._longest_matches(symbols, offsets)
        tokens = np.full(len(symbols), REMOVED_SYMBOL)
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            tokens[positions] = match_tokens[positions]
            positions = positions + match_lengths[positions]
            positions, ends = positions[positions < ends], ends[positions < ends]
        return tokens

    def refute(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words whose proposal has an adjacent token pair that exact BPE cannot produce."""
        positions = np.flatnonzero(tokens != REMOVED_SYMBOL)
        word_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[positions]
        pairs = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        is_compatible = self._stay_apart(
            tokens[positions[pairs]],
            tokens[positions[pairs + 1]],
            np.full(len(pairs), _NO_MERGE_RANK),
        )
        return np.unique(word_idx[pairs[~is_compatible]])

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Flag the token pairs whose boundary is not crossed by any merge with a rank below ``rank_limit``.

        Repeatedly splits the more recently merged token to visit every symbol pair that is adjacent at the boundary.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = (
                self._ranks[self._pairs.get_indexer(left * self._size + right)]
                < rank_limit
            )
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            split_left = left_rank > right_rank
            # Equal-rank merges apply left to right, so the boundary merge takes precedence over the right token's.
            rank_limit = np.where(split_left, left_rank, right_rank + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
            is_active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            rank_limit = rank_limit[is_active]
        return is_compatible

    def _build_trie(self, reachable_merges: np.ndarray) -> None:
        """Build a trie of the tokens that exact BPE can produce. A single symbol's node id is its symbol id."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._born < 0).tolist()
        }
        edges, token_by_node = {}, {}
        for _, merged_id, left, right in reachable_merges.tolist():
            if left in token_symbols and right in token_symbols:
                node, *rest = token_symbols[merged_id] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in rest:
                    node = edges.setdefault(
                        node * self._size + symbol, self._size + len(edges)
                    )
                token_by_node[node] = merged_id
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_after_edge = np.array(
            [token_by_node.get(node, REMOVED_SYMBOL) for node in edges.values()],
            np.int64,
        )

    def _longest_matches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and length of the longest token starting at each position, within word boundaries."""
        match_tokens = symbols.copy()
        match_lengths = np.ones(len(symbols), np.int64)
        start = np.arange(len(symbols))
        remaining_lengths = np.repeat(offsets[1:], np.diff(offsets)) - start
        node, depth = symbols, 1
        while len(start):
            in_bounds = remaining_lengths[start] > depth
            start = start[in_bounds]
            edge = self._edges.get_indexer(
                node[in_bounds] * self._size + symbols[start + depth]
            )
            start, edge = start[edge >= 0], edge[edge >= 0]
            node = self._size + edge
            depth = depth + 1
            token = self._token_after_edge[edge]
            matched = start[token != REMOVED_SYMBOL]
            match_tokens[matched], match_lengths[matched] = (
                token[token != REMOVED_SYMBOL],
                depth,
            )
        return match_tokens, match_lengths
