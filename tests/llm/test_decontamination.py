import random
import re

import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    extra_columns_preserved,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import read_raw_rows
from vitrine.llm import jobs
from vitrine.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    find_unusable_items,
)
from vitrine.llm.templates import tokenize_with_template

ITEM_SCHEMA = "item_id long, text string"

# All questions are synthetic test data.
QUESTION_TEMPLATE = "{} gives {} {} {} of rope and keeps {} {} for the boat. How much rope does {} have in the end?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ann", 3, "metres", 5, "metres", "Ann"
)
APPLES_TEMPLATE = "{0} has {1} apples and buys {2} more apples at the market. How many apples does {0} have now?"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Why do owls hunt at night?"),
    (3, "12 7 19 4 88 23 61 5 90 34"),
    (4, generate_text("long item", 60)),
    (5, "the boat"),
    (6, None),
    (7, ""),
    (8, "Who was Mara Linn Voss Junior?"),
    (9, "Odo Bram Tell sailed where?"),
    (10, "Who was Ida Holm?"),
    (11, APPLES_TEMPLATE.format("Tom", 3, 3)),
    (12, "Who wrote Hamlet?"),
    (13, "Why? Explain briefly."),
]
CONTAMINATED_CASES = {
    "verbatim": (
        f"{generate_text(1, 30)} {ORIGINAL_QUESTION}\n{generate_text(2, 30)}",
        1,
        False,
    ),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Maria", "Li", "1,250.5", "feet", "twenty-one", "feet", "Li"
        ),
        1,
        True,
    ),
    "longer names": (
        QUESTION_TEMPLATE.format("Mary Jane", "Åsa Berg", 8, "m", 2, "m", "Åsa Berg"),
        1,
        True,
    ),
    "lower case": (ORIGINAL_QUESTION.lower().replace(".", "\n"), 1, False),
    "title case": (ORIGINAL_QUESTION.title(), 1, False),
    "short item": (f"{generate_text(3, 9)} why do owls hunt at night", 2, False),
    "short item with a long name": (
        f"{generate_text(8, 9)} Who was Mara Linn Voss Junior? {generate_text(9, 9)}",
        8,
        False,
    ),
    "long name over two lines": ("Who was Mara Linn\nVoss Junior?", 8, False),
    "long name after a capital": ("Quiz Odo Bram Tell sailed where?", 9, False),
    "equal numbers that part": (APPLES_TEMPLATE.format("Li", 5, 8), 11, True),
    "few words with a name": ("Who was Ida Holm?", 10, False),
    "three words as a sentence": ("Quiz: Who wrote Hamlet? Take your time.", 12, False),
    "three words as a line": ("Task 4\nwhy? explain briefly\nTask 5", 13, False),
    "numbers only": ("see 12, 7, 19, 4, 88, 23, 61, 5, 90, 34", 3, False),
    "part of an item": (
        f"{generate_text(4, 20)} {generate_text('long item', 15)} {generate_text(5, 20)}",
        4,
        False,
    ),
    "end of a very long text": (
        f"{generate_text(6, 100_000)} {ORIGINAL_QUESTION}",
        1,
        False,
    ),
}
CLEAN_CASES = {
    "one name in two ways": QUESTION_TEMPLATE.format(
        "Maria", "Li", 4, "feet", 6, "feet", "Maria"
    ),
    "two names as one": QUESTION_TEMPLATE.format(
        "Li", "Li", 4, "feet", 6, "feet", "Li"
    ),
    "one unit in two ways": QUESTION_TEMPLATE.format(
        "Maria", "Li", 4, "feet", 6, "kg", "Li"
    ),
    "other numbers": "1 2 3 4 5 6 7 8 9 10 11 12",
    "a stock phrase": f"{generate_text(7, 20)} {generate_text('long item', 9)}",
    "too short an item": "the boat",
    "three words inside a sentence": "The man who wrote Hamlet was an actor too.",
    "short item with another name": "Who was Pia Runa Dahl Senior?",
    "empty": "",
    "null": None,
}


@pytest.fixture(scope="module")
def flagged(spark):
    texts = [text for text, _, _ in CONTAMINATED_CASES.values()] + [
        *CLEAN_CASES.values()
    ]
    rows = [
        *enumerate(texts),
        (None, ORIGINAL_QUESTION),
        (None, "clean"),
        (0, "clean too"),
        (99, ORIGINAL_QUESTION),
        (99, ORIGINAL_QUESTION),
    ]
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, rows), "item_id", "Coverage"
    )
    return records(flag_contaminated(docs, create_df(spark, ITEM_SCHEMA, BENCHMARK)))


@pytest.mark.parametrize("case", CONTAMINATED_CASES)
def test_flags_contaminated_documents(flagged, case):
    text, item_id, reparameterised = CONTAMINATED_CASES[case]
    [row] = [row for row in flagged if row["text"] == text]
    assert (
        row["contaminated"],
        row["n_items"],
        row["item_id"],
        row["reparameterised"],
    ) == (True, 1, item_id, reparameterised)
    assert row["coverage"] == (0.25 if case == "part of an item" else 1)


@pytest.mark.parametrize("case", CLEAN_CASES)
def test_does_not_flag_similar_but_clean_documents(flagged, case):
    [row] = [row for row in flagged if row["text"] == CLEAN_CASES[case]]
    assert (row["contaminated"], row["n_items"], row["item_id"], row["coverage"]) == (
        False,
        0,
        None,
        0,
    )


def test_flags_rows_by_text_regardless_of_id(flagged):
    assert len(flagged) == len(CONTAMINATED_CASES) + len(
        CLEAN_CASES
    ) + 5 and extra_columns_preserved(flagged)
    assert [
        row["contaminated"] for row in flagged if row["text"] == ORIGINAL_QUESTION
    ] == [True] * 3
    assert not any(
        row["contaminated"] for row in flagged if row["text"] in ("clean", "clean too")
    )


def test_reports_items_that_are_too_short(spark):
    assert sorted(
        map(
            tuple,
            find_unusable_items(create_df(spark, ITEM_SCHEMA, BENCHMARK)).collect(),
        )
    ) == [(5, 2), (6, 0), (7, 0)]


def test_matches_reference_template_matcher_on_random_substitutions(spark):
    rng = random.Random(6)
    values_by_kind = {
        "name": ["Tom", "Ann Berg", "Li"],
        "number": ["3", "3", "12.5", "seven"],
        "unit": ["metres", "kg"],
    }

    def sample_values(kinds):
        return [rng.choice(values_by_kind[kind]) for kind in kinds]

    def render_item(item_id, values):
        return " ".join(
            f"{generate_text(f'{item_id} {i}', 3)} {value}"
            for i, value in enumerate(values)
        )

    def is_consistent_substitution(kinds, old_values, new_values):
        substitutions = {
            kind: {
                (a, b) for k, a, b in zip(kinds, old_values, new_values) if k == kind
            }
            for kind in ("name", "unit")
        }
        is_single_valued = all(
            len(pairs) == len(dict(pairs)) for pairs in substitutions.values()
        )
        return is_single_valued and len(substitutions["name"]) == len(
            {b for _, b in substitutions["name"]}
        )

    # Every fourth token is a slot, so two consecutive unchanged slots leave over half of the item verbatim.
    def is_half_verbatim(old_values, new_values):
        return any(old_values[i : i + 2] == new_values[i : i + 2] for i in range(3))

    templates = [rng.choices([*values_by_kind], k=4) for _ in range(15)]
    originals = list(map(sample_values, templates))
    cases = [
        (n, sample_values(kinds))
        for n, kinds in enumerate(templates)
        for _ in range(12)
    ]
    expected = [
        (
            n
            if is_consistent_substitution(templates[n], originals[n], new_values)
            or is_half_verbatim(originals[n], new_values)
            else None
        )
        for n, new_values in cases
    ]
    items = create_df(
        spark,
        ITEM_SCHEMA,
        [(n, render_item(n, old_values)) for n, old_values in enumerate(originals)],
    )
    docs = create_df(
        spark,
        TEXT_SCHEMA,
        [(doc_id, render_item(*case)) for doc_id, case in enumerate(cases)],
    )
    actual = {
        row["doc_id"]: row["item_id"] for row in records(flag_contaminated(docs, items))
    }
    assert (
        actual == dict(enumerate(expected))
        and 20 < expected.count(None) < len(expected) - 20
    )


def test_replaces_values_with_typed_placeholders(spark):
    text = "If Mary Jane runs 3.5 km in Twenty Five min, the m costs $2."
    [row] = records(tokenize_with_template(create_df(spark, "text string", [(text,)])))
    assert (
        " ".join(row["template"])
        == "if <name> runs <number> <unit> in <number> <unit> the m costs <unit> <number>"
    )
    assert row["tokens"][1:4] == ["mary jane", "runs", "3.5"]


@pytest.mark.parametrize(
    "docs, items", [([], BENCHMARK), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_drops_nothing_when_either_input_is_empty(spark, docs, items):
    clean_df = drop_contaminated(
        create_df(spark, TEXT_SCHEMA, docs), create_df(spark, ITEM_SCHEMA, items)
    )
    assert [tuple(row) for row in clean_df.collect()] == docs


def test_job_flags_documents_sharing_a_13_gram_with_the_benchmark(spark, data_dir):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W\d_]+|\d+|[$%]", text.lower())
        return {tuple(tokens[i : i + 13]) for i in range(len(tokens) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in read_raw_rows(data_dir, "benchmark"))
    )
    expected = {
        row["doc_id"]: bool(extract_ngrams(row["text"]) & benchmark_ngrams)
        for row in read_raw_rows(data_dir, "documents")
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["contaminated"]
        for row in records(jobs.benchmark_leaks(spark, data_dir))
    } == expected
