"""Run public tokenizers on Arrow batches, with a fast path for pre-tokens that are already single tokens.

At load time, each vocabulary string is encoded on its own by the tokenizer's library. A pre-token that matches
a string verified to encode to a single token needs no merging. Only the remaining pre-tokens are merged,
and each worker keeps the results in a bounded cache. Token IDs and counts match those of the library.

Tokenizers are broadcast, so the tokenizer file is needed only on the driver.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from vitrine.llm.id_table import IdTable
from vitrine.llm.pair_merging import BpeMerger
from vitrine.llm.pre_tokens import (
    ByteLevelSplitter,
    get_bytes_and_offsets,
    sizes_to_offsets,
    split_before_spaces,
    with_leading_space,
)
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Longer pre-tokens are too rare to be worth vectorizing, so the library merges them one at a time.
MAX_VECTORIZED_LENGTH = 20

_ID_LIST_TYPE = pa.large_list(pa.int32())
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Byte-level vocabularies map bytes that are unprintable in Latin-1 to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_UNICODE_TO_BYTE = dict(enumerate(_UNPRINTABLE, 256))
_BYTE_TO_UNICODE = {byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()}


class Tokenizer(ABC):
    """Base tokenizer. `token_bytes` maps IDs to bytes, and `whole` holds the verified single-token strings."""

    # Whether encoding prepends a space to the text, and the strings that represent special tokens.
    adds_space = False
    special_strings: tuple[str, ...] = ()

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.token_sizes = pc.binary_length(self.token_bytes).to_numpy()
        strings = [
            text
            for token in token_bytes
            if (text := token.decode(errors="ignore")).encode() == token
        ]
        strings = [
            text for text in strings if text.startswith(" ") or not self.adds_space
        ]
        encoded = pa.array(self.by_library(strings), _ID_LIST_TYPE)
        is_single_token = pc.equal(encoded.value_lengths(), 1)
        self.whole = pa.array(strings, pa.large_string()).filter(is_single_token)
        self._whole_ids = encoded.filter(is_single_token)

    def __getstate__(self) -> dict:
        """Exclude cached properties, such as the ID table and library objects, which are rebuilt lazily."""
        cached_names = {
            name
            for name in vars(self)
            if isinstance(getattr(type(self), name, None), cached_property)
        }
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_names
        }

    @cached_property
    def _table(self) -> IdTable:
        return IdTable(self.whole, self._whole_ids)

    @cached_property
    def _whole_without_slot(self) -> tuple[pa.LargeStringArray, pa.LargeListArray]:
        is_missing = self._table.find(self.whole)[0] == 0
        return self.whole.filter(is_missing), self._whole_ids.filter(is_missing)

    @abstractmethod
    def pre_tokens(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        """Split each text into a list of pre-tokens."""

    @abstractmethod
    def by_library(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode each pre-token to token IDs using the underlying tokenizer library."""

    def merge(self, pre_tokens: pa.LargeStringArray) -> pa.LargeListArray:
        return pa.array(
            self.by_library(pre_tokens.to_numpy(zero_copy_only=False).tolist()),
            _ID_LIST_TYPE,
        )

    def count(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Count the tokens in each text. Special token strings are treated as plain text."""
        return self.encode(texts).value_lengths().to_numpy()

    def encode(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode each text to token IDs. Special token strings are treated as plain text."""
        pre_tokens = self.pre_tokens(texts)
        sizes, cached_ids = self._table.find(pre_tokens.values)
        is_cache_miss = sizes == 0
        cache_misses = pre_tokens.values.filter(is_cache_miss).dictionary_encode()
        new_ids = self._learn(cache_misses.dictionary).take(cache_misses.indices)

        sizes[is_cache_miss] = new_ids.value_lengths().to_numpy()
        ids = np.empty(sizes.sum(), np.int32)
        is_new = np.repeat(is_cache_miss, sizes)
        ids[is_new], ids[~is_new] = new_ids.values.to_numpy(), cached_ids
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes)[pre_tokens.offsets], ids
        )

    def _learn(self, pre_tokens: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode and cache distinct pre-tokens missing from the ID table. Known single tokens skip merging."""
        single_tokens, single_token_ids = self._whole_without_slot
        indices = pc.index_in(pre_tokens, single_tokens)
        needs_merge = indices.is_null().to_numpy(zero_copy_only=False)
        ids = _interleave(
            needs_merge,
            self.merge(pre_tokens.filter(needs_merge)),
            single_token_ids.take(indices.drop_null()),
        )
        self._table.remember(pre_tokens, ids)
        return ids


def _interleave(from_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    indices = (
        np.where(from_first, np.cumsum(from_first), np.cumsum(~from_first) + len(first))
        - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


class ByteLevelTokenizer(Tokenizer):
    """A byte-level BPE tokenizer in the JSON format of the `tokenizers` library."""

    def __init__(self, definition: bytes):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        has_match_flags = any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        if (
            config["normalizer"]
            or not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
            or has_match_flags
        ):
            raise ValueError(
                "Only byte-level tokenizers that leave the text as it is are supported"
            )
        self.special_strings = tuple(token["content"] for token in added_tokens)

        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        id_to_bytes = {
            token_id: token.translate(_UNICODE_TO_BYTE).encode("latin1")
            for token, token_id in vocabulary.items()
        }
        byte_to_id = {
            token[0]: token_id
            for token_id, token in id_to_bytes.items()
            if len(token) == 1
        }
        self._byte_ids = np.array(
            [byte_to_id.get(byte, -1) for byte in range(256)], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merger = BpeMerger(
            {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in pairs}
        )
        super().__init__(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    @cached_property
    def _model(self) -> tokenizers.models.Model:
        return tokenizers.Tokenizer.from_buffer(self._definition).model

    @cached_property
    def _splitter(self) -> ByteLevelSplitter:
        return ByteLevelSplitter()

    def pre_tokens(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        return self._splitter(texts)

    def by_library(self, pre_tokens: list[str]) -> list[list[int]]:
        byte_level_texts = (
            text.encode().decode("latin1").translate(_BYTE_TO_UNICODE)
            for text in pre_tokens
        )
        return [
            [token.id for token in self._model.tokenize(text)]
            for text in byte_level_texts
        ]

    def merge(self, pre_tokens: pa.LargeStringArray) -> pa.LargeListArray:
        is_long = pc.binary_length(pre_tokens).to_numpy() > MAX_VECTORIZED_LENGTH
        content, offsets = get_bytes_and_offsets(pre_tokens.filter(~is_long))
        vectorized_ids = self._merger(self._byte_ids[content], offsets)
        return _interleave(
            is_long, super().merge(pre_tokens.filter(is_long)), vectorized_ids
        )


class SentencePieceTokenizer(Tokenizer):
    """A SentencePiece tokenizer. Pre-tokens are words, since no vocabulary piece may span a word boundary."""

    adds_space = True

    def __init__(self, definition: bytes):
        self._definition = definition
        model = self._model
        pieces = [
            model.id_to_piece(token_id).replace(_PIECE_SPACE, " ")
            for token_id in range(len(model))
        ]
        probe = " \N{FULLWIDTH LATIN CAPITAL LETTER A}\tB  "
        preserves_text = (
            model.normalize(probe).replace(_PIECE_SPACE, " ") == f" {probe}"
        )
        if not preserves_text or any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(
                "Only SentencePiece models that keep the text and its word boundaries are supported"
            )
        super().__init__(
            [
                bytes.fromhex(piece[3:5]) if model.is_byte(token_id) else piece.encode()
                for token_id, piece in enumerate(pieces)
            ]
        )

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._definition)

    def pre_tokens(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        return split_before_spaces(
            with_leading_space(pc.replace_substring(texts, _PIECE_SPACE, " "))
        )

    def by_library(self, pre_tokens: list[str]) -> list[list[int]]:
        return self._model.encode([word[1:] for word in pre_tokens], num_threads=1)


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a `.json` or `.model` file. Relative names resolve against `folder` (default: `$TOKENIZER_DIR`)."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    class_by_suffix = {".json": ByteLevelTokenizer, ".model": SentencePieceTokenizer}
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"A tokenizer file must end in {' or '.join(class_by_suffix)}: {path}"
        )
    return class_by_suffix[path.suffix](path.read_bytes())


def split_on_special_tokens(
    texts: pa.LargeStringArray, tokenizer: Tokenizer
) -> pa.ListArray:
    """Split each text into the segments around its special token strings, preferring the longest match."""
    longest_first = sorted(tokenizer.special_strings, key=len, reverse=True)
    return pc.split_pattern_regex(texts, "|".join(map(re.escape, longest_first)))
