"""Vectorized byte-pair encoding (BPE) merges for batches of short pre-tokens."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from vitrine.llm.pre_tokens import sizes_to_offsets
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)


class BpeMerger:
    """Apply BPE merge rules. `merges` maps each token pair to its merged token, highest priority first."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        # Store in reverse so that a higher index means higher priority and unknown pairs (-1) rank lowest.
        left, right = np.array([*reversed(merges)], np.int64).reshape(-1, 2).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = np.array([*reversed(merges.values())], np.int32)

    def __call__(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
        """Return the tokens for each symbol sequence delimited by `offsets`.

        Sequences of equal length form a matrix. Each row merges its highest-priority pair (leftmost on ties) and
        moves to the matrix for the next shorter length. A row is done when it has no mergeable pair.
        """
        sizes, results = np.diff(offsets), symbols.copy()
        max_len = sizes.max(initial=1)
        starts, tokens, priorities = (
            np.empty(0, int),
            np.empty((0, max_len), np.int32),
            np.empty((0, max_len - 1), np.int32),
        )
        for length in range(max_len, 1, -1):
            new_rows = np.flatnonzero(sizes == length)
            new_tokens = symbols[offsets[new_rows, None] + np.arange(length)]
            starts, tokens = np.append(starts, offsets[new_rows]), np.vstack(
                [tokens, new_tokens]
            )
            priorities = np.vstack(
                [priorities, self._place_of(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = priorities.argmax(axis=1)
            best = priorities[np.arange(len(merge_pos)), merge_pos]
            done = best < 0
            results[starts[done, None] + np.arange(length)] = tokens.compress(
                done, axis=0
            )
            starts, tokens, priorities, merge_pos, best = (
                arr.compress(~done, axis=0)
                for arr in (starts, tokens, priorities, merge_pos, best)
            )
            results[starts + length - 1] = -1
            tokens, priorities = self._merge_at(
                tokens, priorities, merge_pos, self._merged[best]
            )
        results[starts] = tokens[:, 0]
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(results >= 0)[offsets], results[results >= 0]
        )

    def _merge_at(
        self,
        tokens: np.ndarray,
        priorities: np.ndarray,
        merge_pos: np.ndarray,
        merged: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row, recomputing priorities only for the two pairs that contain the new token."""
        before_merge = np.arange(priorities.shape[1]) < merge_pos[:, None]
        tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
        priorities = np.where(
            before_merge[:, :-1], priorities[:, :-1], priorities[:, 1:]
        )
        tokens[np.arange(len(merge_pos)), merge_pos] = merged
        for start in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((start >= 0) & (start < priorities.shape[1]))
            priorities[row, start[row]] = self._place_of(
                tokens[row, start[row]], tokens[row, start[row] + 1]
            )
        return tokens, priorities

    def _place_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel()).astype(np.int32).reshape(pairs.shape)
        )
