"""Split batches of text into pre-tokens, the spans that a tokenizer never merges across.

Pre-tokens are zero-copy offsets into the batch's existing buffer and are never materialized as Python strings.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Small enough that one chunk's array memory is reused for the next instead of being released to the OS.
CHUNK_BYTES = 256 << 10

# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
_SPACE, _APOSTROPHE = b" '"


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.LargeStringArray]:
    """Yield chunks of about `CHUNK_BYTES` without splitting any text. Nulls become empty strings."""
    for batch in batches:
        texts = batch.fill_null("").cast(pa.large_string())
        chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        yield from (
            texts[start:stop] for start, stop in zip(starts, [*starts[1:], len(texts)])
        )


def with_leading_space(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Prepend a space to each non-empty text."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_before_spaces(texts: pa.LargeStringArray) -> pa.LargeListArray:
    """Split before each run of spaces. A single trailing space stays attached to the last word."""
    data, offsets = get_bytes_and_offsets(texts)
    is_space = data == _SPACE
    is_token_start = is_space & ~np.roll(is_space, 1)
    is_token_start[offsets[offsets > 0] - 1] = False
    is_token_start[offsets[offsets < len(data)]] = True
    return _build_pre_tokens(data, offsets, np.flatnonzero(is_token_start))


class ByteLevelSplitter:
    """Byte-level BPE pre-tokenizer: splits into contractions and runs of letters, digits, symbols or whitespace.

    A space attaches to the following run. Regex engines differ in their Unicode versions, so each
    character's class is looked up once through the tokenizer library and cached.
    """

    def __init__(self):
        self._kinds = np.full(0x110000, _UNSEEN, np.int8)

    def __call__(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        data, offsets = get_bytes_and_offsets(texts)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[np.searchsorted(char_offsets, offsets[offsets < len(data)])] = (
            True
        )

        char_classes = self._kind_of(code_points)
        is_whitespace = char_classes == _BLANK
        class_changed = char_classes != np.roll(char_classes, 1)
        precedes_word = ~np.roll(is_whitespace | is_text_start, -1)
        follows_space = np.roll(code_points == _SPACE, 1)
        is_token_start = is_text_start | np.where(
            is_whitespace, class_changed | precedes_word, class_changed & ~follows_space
        )
        _join_contractions(code_points, is_text_start, is_token_start)
        return _build_pre_tokens(data, offsets, char_offsets[is_token_start])

    def _kind_of(self, code_points: np.ndarray) -> np.ndarray:
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(code_points[self._kinds[code_points] == _UNSEEN]):
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(split(example + chr(code))) == 1
            )
            self._kinds[code] = next(matches, _BLANK)
        return self._kinds[code_points]


def _join_contractions(
    code_points: np.ndarray, is_text_start: np.ndarray, is_token_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_token_start & (code_points == _APOSTROPHE))
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        ends = matches + len(suffix) + 1
        (
            is_token_start[matches + 1],
            is_token_start[ends[ends < len(is_token_start)]],
        ) = (False, True)


def get_bytes_and_offsets(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_pre_tokens(
    data: np.ndarray, text_offsets: np.ndarray, token_starts: np.ndarray
) -> pa.LargeListArray:
    offsets_buffer = pa.py_buffer(np.append(token_starts, len(data)))
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(token_starts), offsets_buffer, pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(token_starts, text_offsets), pre_tokens
    )
