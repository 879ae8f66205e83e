"""Row-level cleaning operators. All support streaming, and all except `standardize` are simple projections."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.columns import (
    ColumnNames,
    as_list,
    assign_columns,
    col,
    computed_once,
    data_columns,
    select_columns,
    has_column_or_warn,
    require_columns,
    text_col,
    text_columns,
)
from vitrine.functions import coordinates, dates, text, values
from vitrine.functions.similarity import needed_in_common, similarity
from vitrine.functions.vocabulary import (
    Vocabulary,
    closest_label,
    exact_label,
    spelling,
)
from vitrine.operators.ordering import refine_order
from vitrine.operators.skew import balanced_join
from vitrine.storage import materialize


def null_markers(
    df: DataFrame, markers: Collection[str] = text.NULL_MARKERS
) -> DataFrame:
    """Replace an export's missing-value markers with null."""
    names = text_columns(df) if markers else []
    return assign_columns(
        df, {name: text.nullify_markers(name, markers) for name in names}
    )


def tidy_text(df: DataFrame) -> DataFrame:
    """Trim every string column and collapse internal whitespace. Nulls are preserved."""
    return assign_columns(df, {name: text.tidy(name) for name in text_columns(df)})


def select_clean(df: DataFrame, *unchanged: str | Column, **cleaned: str) -> DataFrame:
    """Select some columns unchanged, and clean and alias others given as `new_name="column"`."""
    selected = df.select(
        *unchanged,
        *(text.clean(source).alias(alias) for alias, source in cleaned.items()),
    )
    return computed_once(selected, *cleaned)


def blank_null_words(df: DataFrame) -> DataFrame:
    """Cast every data column to string, replacing nulls and markers like `None` with empty strings."""
    return assign_columns(df, {name: text.published(name) for name in data_columns(df)})


def add_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Prepend a prefix to each non-empty value, for example to turn file names into URLs."""
    if not has_column_or_warn(df, column, "the prefix"):
        return df
    value = text_col(column)
    return assign_columns(
        df, {column: F.concat(F.when(value != "", prefix).otherwise(""), value)}
    )


def compose_id(df: DataFrame, parts: Sequence[str], into: str) -> DataFrame:
    """Build a colon-separated composite ID as the first column. Null parts are written as `nan`."""
    require_columns(df, *parts)
    composite_id = F.concat_ws(
        ":", *(F.coalesce(text_col(part), F.lit("nan")) for part in parts)
    )
    return select_columns(
        assign_columns(df, {into: composite_id}), dict.fromkeys([into, *df.columns])
    )


def trim_token(df: DataFrame, column: str, token: str) -> DataFrame:
    """Trim padding such as colons, dashes or zeros from both ends of each value in a column."""
    require_columns(df, column)
    return assign_columns(df, {column: text.trim_token(text_col(column), token)})


def pad_zero(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Zero-pad one-character months or days to two characters. Nulls become empty strings."""
    names = as_list(columns)
    require_columns(df, *names)
    return assign_columns(
        df, {name: text.pad_zero(text.null_to_empty(text_col(name))) for name in names}
    )


def replace_values(
    df: DataFrame, columns: ColumnNames, old: ColumnNames, new: str | None = ""
) -> DataFrame:
    """Replace nulls and exact matches of any `old` value with `new`."""
    names, old_values = as_list(columns), as_list(old)
    require_columns(df, *names)
    string_columns = {name: text_col(name) for name in names}
    return assign_columns(
        df,
        {
            n: F.when(~c.isin(old_values), c).otherwise(new)
            for n, c in string_columns.items()
        },
    )


def move_values(
    df: DataFrame, source: str, target: str, listed: Iterable[str]
) -> DataFrame:
    """Move `listed` values from `source` to `target`, overwriting it and setting `source` to an empty string."""
    require_columns(df, source)
    source_value = text_col(source)
    should_move = source_value.isin(as_list(listed))
    target_value = text_col(target) if target in df.columns else None
    return assign_columns(
        df,
        {
            target: F.when(should_move, source_value).otherwise(target_value),
            source: F.when(should_move, "").otherwise(source_value),
        },
    )


def build_date(df: DataFrame, year: str, month: str, day: str, into: str) -> DataFrame:
    """Build a full or partial ISO date from separate year, month and day columns."""
    require_columns(df, year, month, day)
    return assign_columns(
        df, {into: dates.partial_date(*map(text_col, (year, month, day)))}
    )


def normalize_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Normalize mixed-format timestamps to a single UTC format, preserving unparseable values."""
    if not has_column_or_warn(df, column, "the time conversion"):
        return df
    return assign_columns(df, {column: dates.normalize_timestamp(text_col(column))})


def build_dms(
    df: DataFrame, degrees: str, minutes: str, seconds: str, direction: str, into: str
) -> DataFrame:
    """Build a degrees-minutes-seconds (DMS) string like `59° 20' N` from separate columns."""
    parts = (degrees, minutes, seconds, direction)
    require_columns(df, *parts)
    return assign_columns(df, {into: coordinates.format_dms(*map(text_col, parts))})


def clean_coordinates(df: DataFrame, column: str, into: str) -> DataFrame:
    """Remove DMS symbols that have no value from coordinates. Nulls become empty strings in both columns."""
    require_columns(df, column)
    filled = assign_columns(df, {column: text.null_to_empty(text_col(column))})
    return assign_columns(
        filled, {into: coordinates.remove_empty_dms_marks(text.tidy(column))}
    )


def pack_json(df: DataFrame, columns: ColumnNames, into: str) -> DataFrame:
    """Serialize columns into a JSON object, omitting blank values and missing columns."""
    string_columns = text_columns(df)
    fields = {
        name: F.nullif(col(name), F.lit("")) if name in string_columns else col(name)
        for name in as_list(columns)
        if name in df.columns
    }
    return assign_columns(df, {into: values.to_compact_json(fields)})


def standardize(
    df: DataFrame, column: str, vocabulary: Vocabulary, into: str
) -> DataFrame:
    """Map free text to vocabulary labels, using fuzzy matching to tolerate typos.

    Each distinct misspelling is scored once and eagerly materialized, so Spark knows the size of the lookup
    table and can join it without shuffling the input. For streaming input, misspellings are scored per row.
    """
    require_columns(df, column)
    normalized_df = df.withColumn("_spelled", spelling(text_col(column)))
    normalized_text = col("_spelled")
    exact_match = exact_label(normalized_text, vocabulary)
    fuzzy_match = closest_label(normalized_text, vocabulary)
    if not df.isStreaming:
        unmatched = (
            normalized_df.select(normalized_text)
            .distinct()
            .filter(exact_match.isNull())
        )
        labels = materialize(unmatched.withColumn("_closest", fuzzy_match), "spellings")
        normalized_df = balanced_join(normalized_df, labels, "_spelled", "left")
        fuzzy_match = col("_closest")
    return assign_columns(
        normalized_df, {into: F.coalesce(exact_match, fuzzy_match)}
    ).drop("_spelled", "_closest")


def merge_similar(
    df: DataFrame, first: str, second: str, into: str, alike: int = 80
) -> DataFrame:
    """Concatenate two strings with a space, or keep only the second if their similarity is at least `alike`."""
    require_columns(df, first, second)
    a = text.null_to_empty(text_col(first))
    b = text.null_to_empty(text_col(second))
    min_overlap = needed_in_common(F.length(a) + F.length(b), alike)
    # Pass strings to the UDF only for pairs that the equality and length checks cannot resolve.
    needs_scoring = (a != b) & (F.least(F.length(a), F.length(b)) >= min_overlap)
    score = similarity(F.when(needs_scoring, a), F.when(needs_scoring, b))
    merged = F.when((a == b) | (score >= alike), b).otherwise(
        text.strip(F.concat_ws(" ", a, b))
    )
    return assign_columns(df, {into: merged})


def split_rows(
    df: DataFrame, column: str, delimiter: str, number: str | None = None
) -> DataFrame:
    """Explode a delimited column into one row per trimmed token, keeping rows for empty tokens and nulls.

    A one-character delimiter is literal and a longer one is a regular expression. `number` names an
    optional output column for the token's 1-based position.
    """
    require_columns(df, column)
    pattern = text.escape_regex(delimiter) if len(delimiter) == 1 else delimiter
    exploded = df.select(
        "*",
        F.posexplode_outer(F.split(text_col(column), pattern)).alias("_at", "_token"),
    )
    position = F.coalesce("_at", F.lit(0)) + 1
    assignments = {column: text.strip(col("_token"))} | (
        {number: position} if number else {}
    )
    return refine_order(assign_columns(exploded, assignments), position).drop(
        "_at", "_token"
    )


def parse_coordinates(
    df: DataFrame, latitude: Sequence[str], longitude: Sequence[str]
) -> DataFrame:
    """Replace the DMS parts of each axis with a validated `decimalLatitude` and `decimalLongitude`.

    The parts are degrees, minutes, seconds and direction. `status` is `missing` if no part is populated,
    `ok` if both axes are valid, and `invalid` otherwise. Only `ok` rows have coordinates.
    """
    parts = [*latitude, *longitude]
    require_columns(df, *parts)
    axes = {
        "decimalLatitude": coordinates.to_decimal_degrees(
            *map(col, latitude), letters="NS", limit=90
        ),
        "decimalLongitude": coordinates.to_decimal_degrees(
            *map(col, longitude), letters="EW", limit=180
        ),
    }
    is_valid = col("decimalLatitude").isNotNull() & col("decimalLongitude").isNotNull()
    is_missing = F.least(*(col(name).isNull() for name in parts))
    status = F.when(is_valid, "ok").when(is_missing, "missing").otherwise("invalid")
    numeric_parts = {
        name: coordinates.parse_dms_part(col(name))
        for name in [*latitude[:3], *longitude[:3]]
    }
    cleaned = assign_columns(df, {name: text.clean(name) for name in parts})
    parsed = computed_once(
        assign_columns(assign_columns(cleaned, numeric_parts), axes), *axes
    )
    return assign_columns(
        parsed,
        {name: F.when(is_valid, col(name)) for name in axes} | {"status": status},
    ).drop(*parts)
