import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_tables import EDGE_CASE_VALUES
from tests.support import (
    to_multiset,
    cleaned,
    collect_ordered,
    get_physical_plan,
    table,
)
from vitrine.columns import ROW_ORDER, MissingColumnError
from vitrine.functions.text import WHITE_SPACE
from vitrine.functions.vocabulary import LIFE_STAGE, SEX, Vocabulary
from vitrine.operators import cleaning, filters, projection


def apply_to_values(spark, values, operator, *args):
    """Apply an operator to the values in a column named `c` and return a mapping of input to output."""
    return dict(
        zip(
            values,
            collect_ordered(operator(table(spark, "c string", values), *args), "c"),
        )
    )


def test_whitespace_matches_python_definition(spark):
    chars = [chr(code) for code in range(1, 0x3100)] + ["\N{BOM}"]
    assert sorted(WHITE_SPACE) == [char for char in chars if char.isspace()]
    values = [f"{x}a{x}b{x}{x}c {x}" for x in chars]
    assert apply_to_values(spark, values, cleaning.tidy_text) == {
        value: " ".join(value.split()) for value in values
    }


def test_whitespace_normalization_preserves_nulls_and_numbers(spark):
    df = table(
        spark,
        "`a b.c` string, n bigint",
        [("  foo  ", 1), ("bar  baz", 2), ("  ", 3), (None, None)],
    )
    assert collect_ordered(cleaning.tidy_text(df)) == [
        ("foo", 1),
        ("bar baz", 2),
        ("", 3),
        (None, None),
    ]


def test_clean_values(spark):
    df = cleaning.select_clean(
        table(spark, "c string", EDGE_CASE_VALUES), ROW_ORDER, c="c"
    )
    assert collect_ordered(df) == [cleaned(value) for value in EDGE_CASE_VALUES]


def test_null_markers_and_null_words_use_separate_lists(spark):
    values = ["NA", "none", "NONE", " NA", None]
    assert [*apply_to_values(spark, values, cleaning.null_markers).values()] == [
        None,
        "none",
        "NONE",
        " NA",
        None,
    ]
    assert [*apply_to_values(spark, values, cleaning.blank_null_words).values()] == [
        "NA",
        "",
        "NONE",
        " NA",
        "",
    ]
    expected = {"NA": "NA", "it's \\N": None}
    assert (
        apply_to_values(spark, expected, cleaning.null_markers, ["it's \\N"])
        == expected
    )


@pytest.mark.parametrize(
    ("token", "expected"),
    [
        (
            "00",
            {
                "00": "",
                "000": "",
                "0": "0",
                "10": "10",
                "001": "1",
                "2000": "2",
                None: None,
            },
        ),
        (":", {" : a ::": "a", ": :a": ":a", " a ": " a ", ": :": "", "a:\n": "a"}),
        (".*", {".**a": "a", "ab": "ab"}),
    ],
)
def test_trim_token(spark, token, expected):
    assert apply_to_values(spark, expected, cleaning.trim_token, "c", token) == expected


def test_pad_zero(spark):
    expected = {
        "5": "05",
        "": "",
        "123": "123",
        "-": "-0",
        "+": "+0",
        "🌿": "0🌿",
        "\n": "0\n",
        None: "",
    }
    assert apply_to_values(spark, expected, cleaning.pad_zero, "c") == expected


def test_add_prefix_skips_null_and_empty_values(spark):
    expected = {"a": "x/a", " ": "x/ ", "": "", None: None}
    assert apply_to_values(spark, expected, cleaning.add_prefix, "c", "x/") == expected


def test_replace_values_matches_exact_values_and_nulls(spark):
    expected = {"UNKNOWN": "?", None: "?", "UNKNOWN COUNTRY": "UNKNOWN COUNTRY", "": ""}
    assert (
        apply_to_values(spark, expected, cleaning.replace_values, "c", "UNKNOWN", "?")
        == expected
    )


def test_move_values_creates_or_overwrites_target_column(spark):
    df = table(
        spark,
        "country string, continent string",
        [("Sweden", "Europe"), ("Asia", "x"), (None, None)],
    )
    moved_df = cleaning.move_values(df, "country", "continent", ["Asia"])
    assert collect_ordered(moved_df) == [
        ("Sweden", "Europe"),
        ("", "Asia"),
        (None, None),
    ]
    assert collect_ordered(
        cleaning.move_values(df, "country", "new", ["Asia"]), "new"
    ) == [None, "Asia", None]


def test_compose_id_prepends_column_and_renders_nulls_as_nan(spark):
    df = cleaning.compose_id(
        table(spark, "a string, b int", [("S", 7), ("S", None)]), ["a", "b"], "id"
    )
    assert collect_ordered(df) == [("S:7", "S", 7), ("S:nan", "S", None)]


def test_partial_dates(spark):
    expected = {
        ("1998.0", "3.0", "7.0"): "1998-03-07",
        ("1998", None, "7"): "1998",
        (None, "3", "7"): "",
        ("98", "13", "45"): "98-13-45",
        (" 1998 .0\n", "?", "-"): "1998-0?--0",
        ("1998", "5.0 ", ".0"): "1998-5.0",
    }
    df = table(spark, "y string, m string, d string", expected)
    assert collect_ordered(cleaning.build_date(df, "y", "m", "d", "date"), "date") == [
        *expected.values()
    ]
    numeric_df = table(spark, "y double, m int, d double", [(1998.0, 3, None)])
    assert collect_ordered(
        cleaning.build_date(numeric_df, "y", "m", "d", "date"), "date"
    ) == ["1998-03"]


def test_normalize_timestamps(spark):
    expected = {
        "2024": "2024-01-01T00:00:00.000Z",
        "2024-03-05T01:02:03.999999+02:00": "2024-03-04T23:02:03.999Z",
        "2024-03-10 02:30:00": "2024-03-10T02:30:00.000Z",
        "2024-3-5 1:2:3.5-0330": "2024-03-05T04:32:03.500Z",
        " 3/5/2024\N{ZERO WIDTH SPACE}": "2024-03-05T00:00:00.000Z",
        "20240305": "2024-03-05T00:00:00.000Z",
        "1678/1/1": "1678-01-01T00:00:00.000Z",
        None: "",
        "\xa0": "",
    }
    invalid = [
        "2024-02-30 ",
        "2024-05-00",
        "12:30:00",
        "12345",
        "1677",
        "2024-01-01T10:00",
        "2024-1-1 0:0:0+1801",
    ]
    expected |= dict(zip(invalid, invalid))
    assert (
        apply_to_values(spark, expected, cleaning.normalize_timestamps, "c") == expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31)),
            st.integers(-1080, 1080),
        ),
        min_size=20,
    )
)
def test_iso_timestamps_are_converted_to_utc(spark, timestamps):
    zoned = [
        dt.replace(tzinfo=timezone(timedelta(minutes=offset)))
        for dt, offset in timestamps
    ]
    expected = {
        t.isoformat(): t.astimezone(timezone.utc).isoformat(timespec="milliseconds")[
            :23
        ]
        + "Z"
        for t in zoned
    }
    assert (
        apply_to_values(spark, expected, cleaning.normalize_timestamps, "c") == expected
    )


def test_build_dms_formats_coordinates(spark):
    parts = [
        ("59", "20", "15", "N"),
        ("59", "20", None, "N"),
        ("", None, None, ""),
        (None,) * 4,
    ]
    df = cleaning.build_dms(
        table(spark, "d string, m string, s string, h string", parts), *"dmsh", "text"
    )
    assert collect_ordered(df, "text") == ["59° 20' 15'' N", "59° 20' N", "°", ""]


def test_clean_coordinates_removes_empty_components_and_is_idempotent(spark):
    expected = {
        "18°3'''E": "18°3'E",
        " 59°'15''N\t1°'''W": "59°N 1°W",
        "59°20'15'N,": "59°20'15''N",
        "ca59°'''N": "ca59°'''N",
        None: "",
    }
    expected |= {text: text for text in expected.values()}
    assert (
        apply_to_values(spark, expected, cleaning.clean_coordinates, "c", "c")
        == expected
    )


def test_pack_json_matches_python_serialization(spark):
    values = [*EDGE_CASE_VALUES, "".join(map(chr, range(160))), "\\\x1f\\\\\x0b"]
    json_df = cleaning.pack_json(
        table(spark, "c string", values), ["c", "absent"], "json"
    )
    expected = [
        json.dumps({"c": c} if c else {}, ensure_ascii=False, separators=(",", ":"))
        for c in values
    ]
    assert collect_ordered(json_df, "json") == expected


def test_split_rows_preserves_empty_tokens_nulls_and_order(spark):
    df = table(spark, "c string", ["b. a.", None])
    assert collect_ordered(cleaning.split_rows(df, "c", ".", "n")) == [
        ("b", 1),
        ("a", 2),
        ("", 3),
        (None, 1),
    ]
    assert collect_ordered(cleaning.split_rows(df, "c", r"\.\s")) == ["b", "a.", None]


@pytest.mark.parametrize(
    ("vocabulary", "expected"),
    [
        (
            SEX,
            {
                "MALE": "Male",
                "Femle": "Female",
                "fmale": "Female",
                "0": "Unknown",
                "F": "Unknown",
                None: "",
            },
        ),
        (
            LIFE_STAGE,
            {
                "Adut": "adult",
                "adlt": "adult",
                "adulx": "",
                "Okänd": "",
                "Unknown ": "Unknown",
                "": "",
            },
        ),
        (
            Vocabulary({"ab": "first", "ac": "second", "x" * 62: "long"}, 40, "?"),
            {"az": "first", "x" * 99: "long"},
        ),
    ],
)
def test_standardize_maps_values_to_vocabulary(spark, vocabulary, expected):
    assert (
        apply_to_values(spark, expected, cleaning.standardize, "c", vocabulary, "c")
        == expected
    )


def test_standardize_scores_distinct_values_once_and_joins_without_shuffle(spark):
    labelled_df = cleaning.standardize(
        spark.range(50_000).selectExpr("'Femle' || id % 2 AS c"), "c", SEX, "c"
    )
    plan = get_physical_plan(labelled_df)
    assert not any(
        node in plan for node in ("Python", "Exchange hashpartitioning", "array_max")
    )
    assert spark.read.parquet(*labelled_df.inputFiles()).count() == 2
    assert to_multiset(labelled_df.groupBy("c").count()) == [("Female", 50_000)]


def test_merge_similar_strings(spark):
    expected = {
        (" Same", " Same"): " Same",
        ("abcde", "abcdx"): "abcdx",
        ("Different", "Other "): "Different Other",
        (None, "x"): "x",
        (None, None): "",
        ("a" * 3000 + "b" * 2000, "a" * 3000 + "c" * 2000): "a" * 3000
        + "b" * 2000
        + " "
        + "a" * 3000
        + "c" * 2000,
    }
    merged_df = cleaning.merge_similar(
        table(spark, "a string, b string", expected), "a", "b", "c"
    )
    assert collect_ordered(merged_df, "c") == [*expected.values()]


def test_filter_by_pattern_keep_and_drop_are_complementary(spark):
    df = table(spark, "c string", ["foo", "bar", "baz\nfoo", "FOO", None])
    assert collect_ordered(filters.filter_by_pattern(df, "c", "f.o")) == [
        "foo",
        "baz\nfoo",
    ]
    assert collect_ordered(filters.filter_by_pattern(df, "c", "f.o", keep=False)) == [
        "bar",
        "FOO",
        None,
    ]


def test_drop_blank_keeps_whitespace_only_values(spark):
    assert collect_ordered(
        filters.drop_blank(table(spark, "c string", [None, "", " "]), "c")
    ) == [" "]


def test_renames_apply_simultaneously_and_constants_overwrite_columns(spark):
    df = projection.rename_columns(
        table(spark, "a int, b int", [(1, 2)]), {"a": "b", "b": "a", "x": "y"}
    )
    assert collect_ordered(df, "a", "b") == [(2, 1)]
    assert collect_ordered(projection.set_constants(df, {"a": "k", "n": None})) == [
        (1, "k", None)
    ]
    assert projection.select_fields(df, ["a", "x", "b"]).columns == [
        "a",
        "b",
        ROW_ORDER,
    ]
    assert projection.drop_columns(df, ["A", "b"]).columns == ["a", ROW_ORDER]


def test_rejects_ambiguous_column_names(spark):
    df = table(spark, "Type string, b string", [])
    with pytest.raises(ValueError, match="caseSensitive"):
        projection.set_constants(df, {"type": "x"})
    with pytest.raises(ValueError, match="repeat"):
        projection.rename_columns(df, {"Type": "b"})


@pytest.mark.parametrize(
    ("operator", "arguments"),
    [
        (filters.drop_blank, ()),
        (filters.filter_by_pattern, ("x",)),
        (cleaning.add_prefix, ("x",)),
        (cleaning.normalize_timestamps, ()),
    ],
)
def test_optional_operators_warn_and_skip_missing_column(
    spark, caplog, operator, arguments
):
    assert to_multiset(
        operator(table(spark, "c string", [""]), "absent", *arguments)
    ) == [("",)]
    assert "absent" in caplog.text


@pytest.mark.parametrize(
    ("operator", "arguments"),
    [
        (cleaning.trim_token, (":",)),
        (cleaning.replace_values, ("x",)),
        (cleaning.split_rows, ("/",)),
        (cleaning.move_values, ("c", [])),
        (cleaning.build_date, ("c", "c", "new")),
        (cleaning.merge_similar, ("c", "new")),
        (cleaning.standardize, (SEX, "new")),
        (cleaning.clean_coordinates, ("new",)),
    ],
)
def test_required_operators_raise_on_missing_column(spark, operator, arguments):
    with pytest.raises(MissingColumnError, match="absent"):
        operator(table(spark, "c string", []), "absent", *arguments)
