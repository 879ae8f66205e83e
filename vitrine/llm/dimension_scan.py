"""Per-task kernel of the vector search: scan one tile of queries and indexed vectors.

After a random rotation, the first d of D coordinates of a difference vector hold a Beta-distributed
fraction of its squared norm, with mean d / D. A partial distance far above that fraction of the current
k-th best distance rejects the hypothesis that the candidate is nearer, so the candidate is pruned
without reading its remaining blocks (Gao and Long 2023).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Each query's k-th best score is updated after this many candidates.
_CANDIDATE_BATCH_SIZE = 128
_QUERY_BATCH_SIZE = 128
# Exceeds the float32 rounding error of a squared distance.
_TOLERANCE = 1e-5


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def lists_of(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


@dataclass(frozen=True)
class SphereTransform:
    """Maps vectors onto a randomly rotated unit sphere, where a larger inner product means a smaller distance.

    Indexed vectors are divided by the maximum norm, `longest`, and padded to unit norm with one extra
    dimension. Queries are 0 in that dimension.
    """

    longest: float
    rotation: np.ndarray
    blocks: int

    def place(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
            )
            @ self.rotation
        )

    def aim(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries / np.linalg.norm(queries, axis=1, keepdims=True)
        ) @ self.rotation[:-1]

    def in_blocks(self, rotated: np.ndarray) -> list[np.ndarray]:
        return [
            np.ascontiguousarray(block, np.float32)
            for block in np.array_split(rotated, self.blocks, axis=1)
        ]

    def rejection_shares(self, num_stddevs: float) -> np.ndarray:
        """Return the pruning threshold after each block, as a fraction of the k-th best squared distance."""
        fractions = np.cumsum(
            [block.shape[1] for block in self.in_blocks(self.rotation[:1])]
        ) / len(self.rotation)
        return np.minimum(
            1,
            fractions
            + num_stddevs
            * np.sqrt(2 * fractions * (1 - fractions) / (len(self.rotation) + 2)),
        )


def scan_tile(
    queries: pa.Table,
    segment: pa.Table,
    transform: SphereTransform,
    k: int,
    num_stddevs: float,
) -> pa.Table:
    """Return each query's top k candidates in a segment that reach its minimum score, `floor`, with exact scores."""
    query_idx = np.empty(0, int)
    candidate_idx = np.empty(0, int)
    scores = np.empty(0)
    segment = segment.sort_by("id")
    if len(queries) and len(segment):
        scanner = _SegmentScanner(segment, transform, k, num_stddevs)
        starts = range(0, len(queries), _QUERY_BATCH_SIZE)
        batch_results = [
            scanner.best(queries.slice(start, _QUERY_BATCH_SIZE), start)
            for start in starts
        ]
        query_idx, candidate_idx, scores = map(np.concatenate, zip(*batch_results))
    return pa.table(
        {
            "query_id": queries["id"].take(query_idx),
            "vec_id": segment["id"].take(candidate_idx),
            "score": scores,
        }
    )


def prune_pairs(
    query_blocks: list[np.ndarray],
    blocks: list[np.ndarray],
    squared_radii: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose partial squared distance is within the threshold after every block."""
    distances = (
        (query_blocks[0] ** 2).sum(axis=1)[:, None]
        + (blocks[0] ** 2).sum(axis=1)
        - 2 * query_blocks[0] @ blocks[0].T
    )
    query_idx, candidate_idx = np.nonzero(
        distances <= thresholds[0] * squared_radii[:, None] + _TOLERANCE
    )
    distances = distances[query_idx, candidate_idx]
    for query_block, block, threshold in zip(
        query_blocks[1:], blocks[1:], thresholds[1:]
    ):
        diffs = query_block.take(query_idx, axis=0) - block.take(candidate_idx, axis=0)
        distances = distances + np.einsum("ij,ij->i", diffs, diffs)
        in_range = distances <= threshold * squared_radii[query_idx] + _TOLERANCE
        query_idx = query_idx[in_range]
        candidate_idx = candidate_idx[in_range]
        distances = distances[in_range]
    return query_idx, candidate_idx


class _SegmentScanner:
    """Scans one segment, sorted by id, for batches of queries."""

    def __init__(
        self, segment: pa.Table, transform: SphereTransform, k: int, num_stddevs: float
    ):
        self._ids = segment["id"].to_numpy()
        self._vectors = to_matrix(segment["vector"])
        self._blocks = [
            to_matrix(segment[f"block_{i}"]) for i in range(transform.blocks)
        ]
        self._sphere = transform
        self._k = k
        self._shares = transform.rejection_shares(num_stddevs)

    def best(
        self, queries: pa.Table, query_offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = queries["id"].to_numpy()
        vectors = to_matrix(queries["vector"])
        min_scores = queries["floor"].to_numpy().copy()
        query_blocks = self._sphere.in_blocks(self._sphere.aim(vectors))
        max_scores = np.linalg.norm(vectors, axis=1) * self._sphere.longest
        top_k = np.empty(0, int), np.empty(0, int), np.empty(0)
        for start in range(0, len(self._ids), _CANDIDATE_BATCH_SIZE):
            blocks = [
                block[start : start + _CANDIDATE_BATCH_SIZE] for block in self._blocks
            ]
            query_idx, candidate_idx = prune_pairs(
                query_blocks, blocks, 2 - 2 * min_scores / max_scores, self._shares
            )
            not_self = ids[query_idx] != self._ids[candidate_idx + start]
            query_idx = query_idx[not_self]
            candidate_idx = candidate_idx[not_self] + start
            # Sum from left to right so that identical vectors get exactly the same score in every task.
            scores = np.cumsum(
                vectors[query_idx] * self._vectors[candidate_idx], axis=1
            )[:, -1]

            query_idx, candidate_idx, scores = map(
                np.concatenate, zip(top_k, (query_idx, candidate_idx, scores))
            )
            order = np.lexsort((candidate_idx, -scores, query_idx))
            ranks = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_idx = order[ranks < self._k]
            kth_idx = order[ranks == self._k - 1]
            min_scores[query_idx[kth_idx]] = np.maximum(
                min_scores[query_idx[kth_idx]], scores[kth_idx]
            )
            top_k = query_idx[top_idx], candidate_idx[top_idx], scores[top_idx]
        return top_k[0] + query_offset, top_k[1], top_k[2]
