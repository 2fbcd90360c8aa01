"""Vectorized byte-pair merging over a batch of words.

The symbols of all words are stored in one flat array. Each iteration merges the lowest-ranked pair of every word and
removes finished words from the working set. Pair ranks are looked up by binary search over the sorted merge keys.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ratebook.llm.batches import find_run_starts

_NO_RANK = np.iinfo(np.int32).max
_SENTINEL_KEY = np.iinfo(np.int64).max


class MergeTable:
    """Lookup table of BPE merges, built from ``(left_id, right_id, result_id)`` tuples in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self.results = np.array(merges, np.int32).reshape(-1, 3).T
        order = np.argsort(_encode_pair_keys(left, right), kind="stable")
        self.keys = np.append(_encode_pair_keys(left, right)[order], _SENTINEL_KEY)
        self.ranks = np.append(order, _NO_RANK).astype(np.int32)

        # In a trained table, each token is created before any merge uses it. A merge then cannot create a pair of
        # higher priority, so all its occurrences in a word can merge in one iteration. Otherwise, merge one at a time.
        rank_by_result = {result: rank for rank, (_, _, result) in enumerate(merges)}
        self.parts_come_first = all(
            rank_by_result.get(part, -1) < rank
            for rank, merge in enumerate(merges)
            for part in merge[:2]
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated words of the given lengths. Return flat token ids and per-word token counts."""
        symbols = symbols.astype(np.int32)
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = find_run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_RANK
            finished.append((symbols[~is_active], word_ids[~is_active]))

            merge_positions = self._choose(
                np.flatnonzero(is_active & (ranks == min_ranks)), word_ids
            )
            symbols[merge_positions] = self.results[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]

            new_positions = is_active.cumsum(dtype=np.int32)[merge_positions] - 1
            stale_positions = np.concatenate(
                [new_positions, new_positions[new_positions > 0] - 1]
            )
            ranks[stale_positions] = self._ranks_at(stale_positions, symbols, word_ids)
        tokens, token_word_ids = map(np.concatenate, zip(*finished))
        return tokens[np.argsort(token_word_ids, kind="stable")], np.bincount(
            token_word_ids, minlength=len(lengths)
        )

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = _encode_pair_keys(symbols[positions], symbols[next_pos])
        indices = np.searchsorted(self.keys, keys)
        is_merge = (
            (self.keys[indices] == keys)
            & (next_pos > positions)
            & (word_ids[next_pos] == word_ids[positions])
        )
        return np.where(is_merge, self.ranks[indices], _NO_RANK)

    def _choose(self, positions: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Select which lowest-ranked pairs to merge now. Where they overlap, as in ``aaaaa``, take every other one."""
        if not self.parts_come_first:
            return positions[find_run_starts(word_ids[positions])]
        starts = find_run_starts(positions - np.arange(len(positions)))
        run_start = np.repeat(positions[starts], np.diff(starts, append=len(positions)))
        return positions[(positions - run_start) % 2 == 0]


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
