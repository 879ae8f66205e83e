"""Feature hashing of word n-grams, vectorized over the bytes of a batch of texts."""

import zlib
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa

from vitrine.llm.pre_tokens import get_bytes_and_offsets, sizes_to_offsets
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Longer features are too rare to justify a vectorized step per byte, so they are hashed individually.
MAX_VECTORIZED_BYTES = 64

# Words consist of ASCII letters, digits and non-ASCII bytes. Any other byte maps to a space.
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else _SPACE
    for byte in range(256)
).lower()

_UINT32_MASK = 0xFFFFFFFF
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _UINT32_MASK) ^ _UINT32_MASK for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes every space-joined n-gram of 1 to `longest` words to a bucket: its CRC-32 modulo `buckets`.

    Only A to Z are lowercased.
    """

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("Features need at least one word and one bucket")

    def of(self, texts: pa.LargeStringArray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the bucket ids of all n-grams and their per-text offsets, for each n from 1 to `longest`."""
        data, offsets = get_bytes_and_offsets(texts)
        normalized = np.insert(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets[1:],
            _SPACE,
        )
        in_word = normalized != _SPACE
        is_word_end = ~in_word & np.roll(in_word, 1)
        word_offsets = np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        )

        # With exactly one space after each word, every n-gram is a contiguous slice of this array.
        collapsed = normalized[in_word | is_word_end]
        ends = np.flatnonzero(collapsed == _SPACE)
        starts = np.append(0, ends + 1)
        word_counts = np.diff(word_offsets)
        remaining_words = np.repeat(word_offsets[1:], word_counts) - np.arange(
            len(ends)
        )

        def hash_ngrams(n: int) -> tuple[np.ndarray, np.ndarray]:
            first_word_idx = np.flatnonzero(remaining_words >= n)
            hashes = _crc32(
                collapsed, starts[first_word_idx], ends[first_word_idx + n - 1]
            )
            return hashes % self.buckets, sizes_to_offsets(
                np.maximum(word_counts - n + 1, 0)
            )

        return [hash_ngrams(n) for n in range(1, self.longest + 1)]


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each byte range. Sorting by size keeps the unfinished ranges in a contiguous slice."""
    sizes = np.minimum(ends - starts, MAX_VECTORIZED_BYTES + 1).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    *done_counts, num_vectorized = np.searchsorted(
        sizes[order], np.arange(MAX_VECTORIZED_BYTES + 1), "right"
    )
    offsets = starts[order[:num_vectorized]]
    state = np.full(num_vectorized, _UINT32_MASK, np.uint32)
    for step, num_done in enumerate(
        count for count in done_counts if count < num_vectorized
    ):
        active = state[num_done:]
        active[:] = (
            _CRC_TABLE.take(
                active.astype(np.uint8) ^ data[step:].take(offsets[num_done:])
            )
            ^ active >> 8
        )
    hashes = np.empty(len(order), np.uint32)
    hashes[order[:num_vectorized]] = ~state
    hashes[order[num_vectorized:]] = [
        zlib.crc32(data[starts[i] : ends[i]]) for i in order[num_vectorized:]
    ]
    return hashes
