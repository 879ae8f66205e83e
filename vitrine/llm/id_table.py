"""A fixed-size hash table that caches the token ids of short pre-tokens, with vectorized lookups and inserts."""

import numpy as np
import pyarrow as pa

from vitrine.llm.pre_tokens import get_bytes_and_offsets
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# A slot fills one cache line: the text and its length, so that matches are exact, followed by its ids.
SLOT_BITS = 19
LONGEST_TEXT, MOST_IDS = 15, 12

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class IdTable:
    """A direct-mapped cache. The initial entries are pinned, and later ones evict each other on collision."""

    def __init__(self, texts: pa.LargeStringArray, ids: pa.LargeListArray):
        self._slots = np.zeros((1 << SLOT_BITS, 8), np.uint64)
        self._pinned = np.zeros(1 << SLOT_BITS, bool)
        self.remember(texts, ids)
        self._pinned = self._slots[:, 1] > 0

    def find(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of ids per text (0 on a cache miss) and a flat array of those ids in order."""
        head, tail, slots = self._keys(texts)
        entries = self._slots.take(slots, axis=0)
        ids = entries.view(np.int32)[:, -MOST_IDS:]
        is_valid = (ids >= 0) & ((entries[:, 0] == head) & (entries[:, 1] == tail))[
            :, None
        ]
        popcounts = np.bitwise_count(is_valid.view(np.uint32))
        return sum(popcounts.T, np.zeros(len(popcounts), np.int64)), ids[is_valid]

    def remember(self, texts: pa.LargeStringArray, ids: pa.LargeListArray) -> None:
        head, tail, slots = self._keys(texts)
        id_counts = ids.value_lengths().to_numpy()
        cacheable = (
            (tail >> np.uint64(56) <= LONGEST_TEXT)
            & (id_counts <= MOST_IDS)
            & ~self._pinned[slots]
        )
        padded_ids = np.full((cacheable.sum(), MOST_IDS), -1, np.int32)
        padded_ids[np.arange(MOST_IDS) < id_counts[cacheable, None]] = (
            ids.filter(cacheable).flatten().to_numpy()
        )
        unique_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._slots[unique_slots] = np.column_stack(
            [head[cacheable], tail[cacheable], padded_ids.view(np.uint64)]
        )[first_idx]

    def _keys(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's first eight bytes, its next seven packed with its length, and its slot index."""
        data, offsets = get_bytes_and_offsets(texts)
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), LONGEST_TEXT + 1)
        uint64_windows = np.ndarray(
            len(data) + 8, "<u8", data.tobytes() + bytes(16), strides=1
        )
        head = uint64_windows[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
        tail = uint64_windows[starts + 8] & _PREFIX_MASKS[(sizes - 8).clip(0, 7)] | (
            sizes << 56
        ).view(np.uint64)
        hashes = (
            head ^ head >> np.uint64(29) ^ tail * _HASH_MULTIPLIER
        ) * _HASH_MULTIPLIER
        return (
            head,
            tail,
            (hashes >> np.uint64(65 - len(self._slots).bit_length())).view(np.int64),
        )
