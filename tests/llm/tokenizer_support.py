"""Test helpers for loading the public tokenizers with vitrine and with their reference libraries."""

import os
from functools import cache

import sentencepiece
import tokenizers
from hypothesis import strategies as st

from vitrine.llm.jobs import BYTE_BPE, PIECE_BPE
from vitrine.llm.tokenization import load_tokenizer

own = cache(load_tokenizer)

# Synthetic texts that cover pre-tokenization edge cases.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  ",
    "a ",
    "a  ",
    " a",
    "\n",
    "a\n\n b",
    "a \n",
    "a\t'll",
    "it's I'd we're 'tis ''s ' s 'S",
    "'",
    "'r",
    "x1½²٣ 12.5%",
    "naïve cafe\N{COMBINING ACUTE ACCENT}",
    "日本語のテキスト",
    "🌿🌱 🫠",
    "a\xa0b\x85c\x1cd　 e",
    "\0",
    "\N{BOM}x",
    "<|endoftext|>",
    "a <|endoftext|><|endoftext|> b",
    "<s> </s> <unk> <0x41>",
    "a\N{LOWER ONE EIGHTH BLOCK} b",
    "\N{REPLACEMENT CHARACTER}",
    "=" * 3000,
    " " * 500 + "x",
]
FRAGMENTS = [
    *"ab1.'' \n\té語🌿\xa0\N{LOWER ONE EIGHTH BLOCK}",
    "  ",
    "s",
    "ll",
    "re",
    " the",
    "<|endoftext|>",
]
edge_case_text_lists = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=8,
)


@cache
def byte_library(special_tokens: bool) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)
    )
    tokenizer.encode_special_tokens = not special_tokens
    return tokenizer


@cache
def piece_library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE)
    )


def byte_ids(text, special_tokens=False):
    return byte_library(special_tokens).encode(text, add_special_tokens=False).ids
