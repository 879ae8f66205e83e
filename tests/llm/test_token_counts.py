import copy
import json
import sys

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    extra_columns_preserved,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.llm.tokenizer_support import (
    EDGE_CASE_TEXTS,
    byte_ids,
    byte_library,
    own,
    piece_library,
    edge_case_text_lists,
)
from tests.support import get_physical_plan, read_raw_rows
from vitrine.llm import id_table, jobs
from vitrine.llm.jobs import BYTE_BPE, PIECE_BPE
from vitrine.llm.token_counts import count_tokens
from vitrine.llm.tokenization import ByteLevelTokenizer, load_tokenizer


def batch(texts):
    return pa.array(["sliced off", *texts], pa.large_string())[1:]


@settings(max_examples=300, deadline=None, database=None)
@given(edge_case_text_lists)
@example(EDGE_CASE_TEXTS)
def test_ids_and_counts_match_reference_tokenizers(texts):
    for name, encode in {BYTE_BPE: byte_ids, PIECE_BPE: piece_library().encode}.items():
        expected = list(map(encode, texts))
        assert own(name).encode(batch(texts)).to_pylist() == expected
        assert own(name).count(batch(texts)).tolist() == list(map(len, expected))


def test_pre_tokenization_matches_reference_across_unicode():
    characters = [
        chr(code) for code in [*range(0x3100), *range(0xE000, sys.maxunicode, 53)]
    ]
    text = "".join(f"a{c}1{c}.{c} {c}{c}\n" for c in characters)
    expected = [
        text[start:end]
        for _, (start, end) in byte_library(False).pre_tokenizer.pre_tokenize_str(text)
    ]
    assert own(BYTE_BPE).pre_tokens(batch([text])).to_pylist() == [expected]


def test_merge_skips_single_token_words_and_caches_results(monkeypatch):
    tokenizer, merge_inputs = own(BYTE_BPE), []
    original_merge = tokenizer.merge
    with monkeypatch.context() as patch:
        patch.setattr(
            ByteLevelTokenizer,
            "merge",
            lambda _, pre_tokens: merge_inputs.extend(pre_tokens.to_pylist())
            or original_merge(pre_tokens),
        )
        for _ in range(2):
            tokenizer.count(batch(["the zorblax of the zorblax", "and the zorblax"]))
    assert merge_inputs == [" zorblax"]


def test_small_id_table_preserves_ids_and_skips_merge_for_single_token_words(
    monkeypatch,
):
    monkeypatch.setattr(id_table, "SLOT_BITS", 13)
    tokenizer = copy.copy(own(BYTE_BPE))
    for text in (generate_text(seed % 3, 300) for seed in range(6)):
        assert tokenizer.encode(batch([text])).to_pylist() == [byte_ids(text)]

    words = [
        word
        for word in tokenizer.whole.to_pylist()
        if word.isascii() and word[1:].isalpha() and word[0] == " "
    ]
    original_merge, merge_inputs = tokenizer.merge, []
    tokenizer.merge = lambda pre_tokens: merge_inputs.extend(
        pre_tokens
    ) or original_merge(pre_tokens)
    assert (
        tokenizer.count(batch(["".join(words)])).tolist() == [len(words)]
        and not merge_inputs
    )


def test_unreachable_vocabulary_entry_is_not_treated_as_single_token():
    # In this synthetic vocabulary `b c` merges first, so `abc` is unreachable.
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    reference = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer = ByteLevelTokenizer(reference.to_str().encode())
    assert tokenizer.whole.to_pylist() == ["a", "b", "c", "bc", "ab"]
    assert (
        tokenizer.count(batch(["abc", "ab"])).tolist()
        == [len(reference.encode("abc").ids), 1]
        == [2, 1]
    )

    lowercase_config = json.loads(reference.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="leave the text as it is"):
        ByteLevelTokenizer(json.dumps(lowercase_config).encode())
    with pytest.raises(ValueError, match="must end in"):
        load_tokenizer("vocabulary.txt")


def test_counts_edge_case_rows_without_truncation_and_preserves_extra_columns(spark):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "one two",
        "one two",
        "one two three",
        generate_text(1, 400_000),
        "after the long one",
    ]
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, [(None, text) for text in texts]),
        "N_Tokens",
        "size",
        "tokens",
    )
    rows = records(count_tokens(docs, own(BYTE_BPE), limit=2))
    assert (
        len(rows) == len(texts)
        and extra_columns_preserved(rows)
        and "N_Tokens" not in rows[0]
    )
    for row in rows:
        text = row["text"] or ""
        count = len(byte_ids(text, special_tokens=True))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()),
            count,
            count > 2,
        )


def test_supports_disabled_special_tokens_sentencepiece_and_empty_input(spark):
    text = "a<|endoftext|>b"
    docs = create_df(spark, TEXT_SCHEMA, [(1, text)])
    assert (
        count_tokens(docs, own(BYTE_BPE), 9, special_tokens=False).first().n_tokens
        == len(byte_ids(text))
        > 3
    )
    assert count_tokens(docs, own(PIECE_BPE), 9).first().n_tokens == len(
        piece_library().encode(text)
    )
    assert (
        count_tokens(create_df(spark, TEXT_SCHEMA, []), own(BYTE_BPE), 9).collect()
        == []
    )


def test_job_matches_reference_in_single_pass_without_shuffle(spark, data_dir):
    counts_df = jobs.token_counts(spark, data_dir)
    assert get_physical_plan(counts_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(counts_df)
    expected = {
        row["doc_id"]: len(byte_ids(row["text"], True))
        for row in read_raw_rows(data_dir, "documents")
    }
    assert {row["doc_id"]: row["n_tokens"] for row in records(counts_df)} == expected
