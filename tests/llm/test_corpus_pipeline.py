from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_df,
    extra_columns_preserved,
    records,
    with_conflicting_columns,
)
from tests.support import read_raw_rows
from vitrine.llm.jobs import read_corpus_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, small_data_dir, tmp_path_factory):
    """Return each stage's input and the final output for the sample documents plus injected test cases."""
    sample = read_raw_rows(small_data_dir, "documents")
    english_tokens = [
        row["text"].split()
        for row in sample
        if row["lang"] == "en" and len(set(row["text"].split())) > 200
    ]
    text_a, text_b, text_c, text_d = (
        " ".join(reversed(tokens)) for tokens in english_tokens[:4]
    )
    benchmark_text = read_raw_rows(small_data_dir, "benchmark")[0]["text"]
    injected = [
        (1000, text_a),
        (1000, text_a),
        (1001, text_a + " the end"),
        (1002, f"{text_b} {benchmark_text}"),
        (None, text_c),
    ]
    injected += [
        (1003, None),
        (1004, ""),
        (1005, "12 34"),
        (1006, " ".join([text_d] * 30)),
    ]
    rows = [tuple(row.values()) for row in sample] + [
        (doc_id, text, None, None, None) for doc_id, text in injected
    ]

    corpus_dir = tmp_path_factory.mktemp("corpus")
    stage_inputs = []
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows),
        "score",
        "size",
        "taken",
        "epoch",
        "contaminated",
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    read_corpus_table(spark, small_data_dir, "benchmark").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(records(docs)) or stage(
            spark, docs, sf_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        result = records(corpus_pipeline.run(spark, str(corpus_dir)))
    return [*stage_inputs, result]


def count_injected_ids(rows):
    return Counter(row["doc_id"] for row in rows if row["source"] is None)


def test_each_filter_drops_its_injected_cases_without_modifying_rows(stages):
    assert count_injected_ids(stages[1]) == {
        1000: 2,
        1001: 1,
        1002: 1,
        1006: 1,
        None: 1,
    }
    assert count_injected_ids(stages[2]) == {1000: 1, 1002: 1, 1006: 1, None: 1}
    assert count_injected_ids(stages[3]) == {1000: 1, 1006: 1, None: 1}
    assert all(row in stages[0] for row in stages[3]) and len(stages[3]) > 0.7 * len(
        stages[0]
    )


def test_mixing_resamples_documents_and_preserves_word_count(stages):
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in stages[3:5]
    )
    id_counts = Counter(row["doc_id"] for row in stages[4])
    assert (
        abs(words_before - words_after) <= 11
        and max(id_counts.values()) in (2, 3)
        and len(id_counts) < len(stages[3])
    )
    assert all(row["n_chars"] in (None, len(row["text"])) for row in stages[4])


def test_every_row_gets_a_unique_shard_slot_and_columns_are_preserved(stages):
    assert sorted(row["slot"] * 8 + row["shard"] for row in stages[5]) == list(
        range(len(stages[4]))
    )
    assert all(list(rows[0]) == list(stages[0][0]) for rows in stages[:5])
    assert extra_columns_preserved(stages[5]) and {
        row["taken"] for row in stages[5]
    } == {"taken"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, small_data_dir, name, stage):
    assert (
        stage(spark, create_df(spark, DOCUMENT_SCHEMA, []), small_data_dir).collect()
        == []
    )


@pytest.mark.parametrize(("number", "kept"), [(1, 3), (2, 4), (3, 1), (4, 4)])
def test_downstream_stages_handle_null_and_empty_texts(
    spark, small_data_dir, number, kept
):
    rows = [
        (1, None, None, None, None),
        *[(2, "", "en", "a", 0)] * 2,
        (None, "two words", "en", "a", 9),
    ]
    _, stage = corpus_pipeline.STAGES[number]
    assert (
        stage(spark, create_df(spark, DOCUMENT_SCHEMA, rows), small_data_dir).count()
        == kept
    )
