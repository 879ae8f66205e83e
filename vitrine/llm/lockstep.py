"""Align two tokenizations of a batch of documents with a vectorized two-pointer merge.

Each document is a vector lane with one pointer into its A tokens and one into its B tokens. All lanes share
a state array and advance together, so the Python loop runs once per step rather than once per token.
"""

from typing import NamedTuple

import numpy as np

from vitrine.llm.pre_tokens import sizes_to_offsets
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Documents with more A tokens than this are split across lanes so that they do not become stragglers.
LANE_TOKENS = 256
# Number of consecutive tokens to try as the start of each additional lane.
_MAX_LANE_ATTEMPTS = 16
# Maximum average number of links per A token to enumerate individually. Above this, ids are pre-aggregated.
_LINKS_PER_TOKEN = 4

_A_FROM, _B_FROM, _A_AT, _B_AT, _A_STOP = range(5)


class AlignmentGroups(NamedTuple):
    """Token ranges within a batch. Each group aligns A tokens `a_from:a_cut` with B tokens `b_from:b_cut`."""

    a_from: np.ndarray
    b_from: np.ndarray
    a_cut: np.ndarray
    b_cut: np.ndarray


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, doc_offsets: np.ndarray
) -> AlignmentGroups:
    """Return the alignment groups of a batch, in text order.

    `a_ends` and `b_ends` are the tokens' end byte offsets within the batch, and `doc_offsets` holds the document
    boundaries as A token indices. At each step, every lane advances past the token that ends first. When both end
    at the same offset, it emits the tokens since its last shared boundary as a group. Finished lanes are dropped.
    """
    a_starts = _lane_starts(a_ends, b_ends, doc_offsets)
    b_starts = np.searchsorted(b_ends, np.append(0, a_ends)[a_starts], "right")
    state = np.stack(
        [a_starts[:-1], b_starts[:-1], a_starts[:-1], b_starts[:-1], a_starts[1:]]
    )
    emitted = [state[:_A_STOP, :0]]
    while state.size:
        a_end = a_ends[state[_A_AT]]
        b_end = b_ends[state[_B_AT]]
        state[_A_AT] += a_end <= b_end
        state[_B_AT] += b_end <= a_end
        is_aligned = a_end == b_end
        emitted.append(state[:_A_STOP].compress(is_aligned, axis=1))
        np.copyto(state[:_A_AT], state[_A_AT:_A_STOP], where=is_aligned)
        is_active = state[_A_AT] < state[_A_STOP]
        if not is_active.all():
            state = state.compress(is_active, axis=1)
    # All four pointers increase monotonically through the text, so each can be sorted independently.
    groups = np.concatenate(emitted, axis=1, dtype=np.int32)
    groups.sort(axis=1)
    return AlignmentGroups(*groups)


def _lane_starts(
    a_ends: np.ndarray, b_ends: np.ndarray, doc_offsets: np.ndarray
) -> np.ndarray:
    """Return the A token index at which each lane starts, followed by the end of the last lane.

    A lane can only start at a boundary shared by both tokenizations.
    """
    extra_lanes = np.diff(doc_offsets) // LANE_TOKENS
    split_points = (
        np.repeat(doc_offsets[:-1], extra_lanes)
        + (_positions_within_segments(extra_lanes) + 1) * LANE_TOKENS
    )
    candidates = np.minimum(
        split_points[:, None] + np.arange(_MAX_LANE_ATTEMPTS), len(a_ends)
    )
    is_aligned = (
        b_ends[np.searchsorted(b_ends, a_ends[candidates - 1])]
        == a_ends[candidates - 1]
    )
    return np.union1d(
        doc_offsets, candidates[is_aligned & (is_aligned.cumsum(axis=1) == 1)]
    )


def count_id_pairs(
    groups: AlignmentGroups,
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    doc_indices: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Count the aligned token id pairs in each document.

    Returns arrays of document index, A id, B id and count, sorted by the first three. `doc_indices` maps each
    group to its document. If groups are large, as on a long span with no shared token boundary, ids are
    pre-aggregated within each group before they are paired.
    """
    a_sizes, b_sizes = (
        np.diff(group_ends, prepend=0) for group_ends in (groups.a_cut, groups.b_cut)
    )
    if pre_aggregate := a_sizes @ b_sizes > _LINKS_PER_TOKEN * len(a_ids):
        (a_ids, a_sizes, a_counts), (b_ids, b_sizes, b_counts) = (
            _distinct_ids_per_group(a_ids, a_sizes),
            _distinct_ids_per_group(b_ids, b_sizes),
        )
    fanout = np.repeat(b_sizes, a_sizes)
    b_indices = np.repeat(
        np.repeat(sizes_to_offsets(b_sizes)[:-1], a_sizes)
        - sizes_to_offsets(fanout)[:-1],
        fanout,
    )
    b_indices += np.arange(len(b_indices))

    id_bits = int(max(a_ids.max(initial=0), b_ids.max(initial=0))).bit_length()
    keys = (
        np.repeat(
            (np.repeat(doc_indices << id_bits, a_sizes) | a_ids) << id_bits, fanout
        )
        | b_ids[b_indices]
    )
    if pre_aggregate:
        keys, inverse = np.unique(keys, return_inverse=True)
        np.add.at(
            counts := np.zeros(len(keys), np.int64),
            inverse,
            np.repeat(a_counts, fanout) * b_counts[b_indices],
        )
    else:
        keys, counts = np.unique(keys, return_counts=True)
    return (
        keys >> 2 * id_bits,
        keys >> id_bits & (1 << id_bits) - 1,
        keys & (1 << id_bits) - 1,
        counts,
    )


def _distinct_ids_per_group(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct ids, the number of distinct ids per group, and each id's count in its group."""
    keys, counts = np.unique(
        np.repeat(np.arange(len(sizes)) << 32, sizes) | ids, return_counts=True
    )
    return keys & 0xFFFFFFFF, np.bincount(keys >> 32), counts


def _positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its segment, for contiguous segments of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
