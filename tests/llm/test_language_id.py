import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    create_df,
    extra_columns_preserved,
    records,
    with_conflicting_columns,
)
from tests.support import read_raw_rows
from vitrine.llm import jobs
from vitrine.llm.language_id import (
    FEATURE_BITS,
    MAX_NGRAM_LENGTH,
    drop_unidentified,
    identify_language,
    train_language_model,
)

LABELLED_TEXT_SCHEMA = "lang string, text string"

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk en et og hed øj",
    "nb": "sk en et og het øy",
    "sv-FI": "sk en et och het ö",
    "es": "ra do mente es ción ñ",
    "pt": "ra do mente es ção nh",
    "xx": "жа ми ко ту",
}


def generate_language_text(lang, rng, length=40):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(length)
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    rows = [
        (lang, generate_language_text(lang, rng))
        for lang in SYLLABLES
        for _ in range(300 if lang == "da" else 30)
    ]
    return (
        rows
        + [rows[-1]] * 200
        + [(None, "sk en"), ("es", None), ("zz", "123"), ("zz", "")]
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_language_model(
        with_conflicting_columns(
            create_df(spark, LABELLED_TEXT_SCHEMA, examples), "draw"
        ),
        examples=150,
    )


def test_distinguishes_languages_within_a_family(model):
    assert model.families == (("da", "nb", "sv-FI"), ("es", "pt"), ("xx",))
    assert [weights.shape[1] for weights in model.duel_weights] == [3, 1, 0]
    rng = random.Random(2)
    assert all(
        model.predict(generate_language_text(lang, rng))[0] == lang
        for lang in SYLLABLES
        for _ in range(20)
    )


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    assert (
        model.predict(
            f"{generate_language_text('es', rng, 3000)} {generate_language_text('nb', rng, 60_000)}".upper()
        )[0]
        == "nb"
    )


def reference_predict_language(model, text):
    """Select the top-scoring family from hashed n-gram counts, then the language by one-vs-one voting."""
    padded_text = f" {' '.join(text.lower().split())} "
    counts = Counter()
    for start in range(len(padded_text)):
        ngram_hash = 0
        for character in padded_text[start : start + MAX_NGRAM_LENGTH]:
            ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 32 - FEATURE_BITS] += 1

    def compute_margins(weights):
        return sum(count**0.5 * weights[bucket] for bucket, count in counts.items())

    family = int(np.argmax(compute_margins(model.family_weights)))
    margins = {lang: [] for lang in model.families[family]}
    for (first, second), margin in zip(
        combinations(margins, 2), compute_margins(model.duel_weights[family])
    ):
        margins[first].append(margin)
        margins[second].append(-margin)
    return max(
        margins,
        key=lambda lang: (
            sum(margin > 0 for margin in margins[lang]),
            sum(margins[lang]),
            lang,
        ),
    )


def test_mixed_and_long_texts_match_reference_predictions(spark, model):
    rng = random.Random(5)
    texts = [
        " ".join(
            generate_language_text(lang, rng, 2)
            for lang in rng.choices([*SYLLABLES], k=3)
        )
        for _ in range(200)
    ]
    docs = create_df(
        spark, "text string", zip([*texts, generate_language_text("pt", rng, 30_000)])
    )
    predictions = {
        row["text"]: row["lang_pred"] for row in records(identify_language(docs, model))
    }
    assert (
        predictions
        == {text: reference_predict_language(model, text) for text in predictions}
        and len(set(predictions.values())) > 4
    )


def test_ties_resolve_to_last_language_of_first_family(model):
    zero_pairwise_weights = tuple(map(np.zeros_like, model.duel_weights))
    zero_weight_model = replace(
        model,
        family_weights=np.zeros_like(model.family_weights),
        duel_weights=zero_pairwise_weights,
    )
    assert zero_weight_model.predict("any") == ("sv-FI", pytest.approx(1 / 9))


def test_training_does_not_depend_on_row_order(spark, examples, model):
    retrained_model = train_language_model(
        create_df(spark, LABELLED_TEXT_SCHEMA, examples[::-1], 2), examples=150
    )
    assert np.array_equal(retrained_model.family_weights, model.family_weights)


def test_texts_without_letters_are_undetermined_and_dropped_with_unknown_languages(
    spark, model
):
    portuguese_text = generate_language_text("pt", random.Random(4))
    docs = create_df(
        spark,
        LABELLED_TEXT_SCHEMA,
        [
            ("da", text)
            for text in (
                None,
                "",
                "12 + 3 ½ _ ́",
                "漢字",
                portuguese_text,
                portuguese_text,
            )
        ],
    )
    docs = with_conflicting_columns(docs, "score", "guess")
    rows = records(identify_language(docs, model))
    assert [row["lang_pred"] == "und" for row in rows] == [True] * 3 + [
        False
    ] * 3 and extra_columns_preserved(rows)
    assert [row["score"] for row in rows[:3]] == [0] * 3 and 0 < rows[3][
        "score"
    ] < 0.5 < rows[4]["score"] <= 1
    assert records(drop_unidentified(docs, model)) == records(docs)[-2:]


def test_empty_and_single_language_models(spark):
    docs = create_df(spark, LABELLED_TEXT_SCHEMA, [(None, "words"), (None, "42")])
    empty_model = train_language_model(create_df(spark, LABELLED_TEXT_SCHEMA, []))
    assert [
        row["lang_pred"] for row in records(identify_language(docs, empty_model))
    ] == ["und", "und"]
    assert [row["text"] for row in records(drop_unidentified(docs, empty_model))] == [
        "words"
    ]
    assert identify_language(docs.limit(0), empty_model).collect() == []
    assert train_language_model(
        create_df(spark, LABELLED_TEXT_SCHEMA, [("en", "a")])
    ).predict("b") == ("en", 1.0)


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_raw_rows(data_dir, "documents")
    }
    rows = records(jobs.document_languages(spark, data_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.97
    )
