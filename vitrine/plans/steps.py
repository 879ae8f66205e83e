"""The built-in recipe steps.

Step and parameter names are referenced by dataset specs and must stay stable. The steps
delegate to the generic operators in `vitrine.operators`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import functions as F

from vitrine.columns import as_list, assign_columns, col, require_columns, text_col
from vitrine.functions.text import null_to_empty, strip
from vitrine.functions.vocabulary import LIFE_STAGE, SEX
from vitrine.operators import cleaning, filters, ordering, projection
from vitrine.plans.registry import Section, register_step

# Values that appear in country columns but are not countries.
CONTINENTS = (
    "Africa",
    "Antarctica",
    "Asia",
    "Europe",
    "North America",
    "Oceania",
    "South America",
)
OCEANS = (
    "Pacific Ocean",
    "Atlantic Ocean",
    "Indian Ocean",
    "Arctic Ocean",
    "Southern Ocean",
)

# Maps the column that lists a fossil's synonyms to its separator.
SYNONYM_SEPARATORS = {"taxonRemarks": " | "}

builtin_step = partial(register_step, reads_all_rows=True)
row_step = builtin_step(keeps_rows=True)


def _touches_only(param_name: str) -> Callable[[Section, Section], bool]:
    """Build an `unaffected_by` predicate for a step that adds no columns and accesses only those in `param_name`."""

    def is_unaffected(params: Section, constants: Section) -> bool:
        return {name.lower() for name in constants}.isdisjoint(
            map(str.lower, as_list(params[param_name]))
        )

    return is_unaffected


def _constants_are_normalized(params: Section, constants: Section) -> bool:
    return all(
        value == " ".join(value.split())
        for value in constants.values()
        if isinstance(value, str)
    )


def _get_unmapped_params(section: Section) -> dict:
    return {"columns": section.get("unmapped") or []}


def _get_primary_key_params(section: Section) -> dict:
    key = (section.get("load") or {}).get("database_table_pk_column")
    return {"key": key} if key else {}


@row_step
def drop_columns(df, columns_to_drop):
    """Drop the listed columns, ignoring any that are missing."""
    return projection.drop_columns(df, columns_to_drop)


@builtin_step(keeps_rows=True, params_from=_get_unmapped_params)
def drop_unmapped_columns(df, columns):
    """Drop the columns in the source's `unmapped` list."""
    return projection.drop_columns(df, columns)


@builtin_step(unaffected_by=_touches_only("column_to_check"))
def drop_empty_rows(df, column_to_check):
    """Drop rows where the column is null or empty."""
    return filters.drop_blank(df, column_to_check)


@builtin_step(unaffected_by=_touches_only("column_to_check"))
def select_matched_string(df, column_to_check, string_to_match):
    """Keep rows that match a regular expression; nulls are dropped."""
    return filters.filter_by_pattern(df, column_to_check, string_to_match)


@builtin_step(unaffected_by=_touches_only("column_to_check"))
def drop_matched_string(df, column_to_check, string_to_match):
    """Drop rows that match a regular expression; nulls are kept."""
    return filters.filter_by_pattern(df, column_to_check, string_to_match, keep=False)


@builtin_step(params_from=_get_primary_key_params, unaffected_by=_touches_only("key"))
def drop_duplicate_rows(df, key):
    """Deduplicate by `key` (the source's primary key by default), keeping the first row."""
    return ordering.keep_first(df, key)


@builtin_step(unaffected_by=_touches_only("column"))
def split_and_explode(df, column, delimiter):
    """Split a column on a delimiter and explode it into one row per token."""
    return cleaning.split_rows(df, column, delimiter)


@builtin_step(keeps_rows=True, unaffected_by=_touches_only("column"))
def forward_fill(df, column):
    """Fill each null with the last preceding non-null value."""
    return ordering.forward_fill(df, column)


@builtin_step(keeps_rows=True, unaffected_by=_constants_are_normalized)
def clean_whitespace(df):
    """Trim all string columns and collapse internal whitespace."""
    return cleaning.tidy_text(df)


@builtin_step(keeps_rows=True, unaffected_by=_touches_only("target_column"))
def addprefix(df, target_column, prefix):
    """Add a prefix to non-blank values."""
    return cleaning.add_prefix(df, target_column, prefix)


@builtin_step(keeps_rows=True, unaffected_by=_touches_only("column"))
def trim_value(df, column, value):
    """Trim a padding token from both ends of each value."""
    return cleaning.trim_token(df, column, value)


@builtin_step(keeps_rows=True, unaffected_by=_touches_only("columns_to_replace"))
def replace_values(df, columns_to_replace, to_replace, value=""):
    """Replace nulls and the given placeholder values with `value`."""
    return cleaning.replace_values(df, columns_to_replace, to_replace, value)


@row_step
def move_values(df, source, target, values):
    """Move listed values to another column."""
    return cleaning.move_values(df, source, target, values)


@row_step
def generate_occ_id_triplet(df):
    """Build `occurrenceID` from the institution code, collection code and catalogue number."""
    return cleaning.compose_id(
        df, ("institutionCode", "collectionCode", "catalogNumber"), "occurrenceID"
    )


@row_step
def create_dynamicproperties(df, list_of_columns):
    """Serialize columns without a standard term as JSON in `dynamicProperties`."""
    return cleaning.pack_json(df, list_of_columns, into="dynamicProperties")


@row_step
def create_date(df, col_year, col_month, col_day, col_date):
    """Build a full or partial date from year, month and day columns."""
    return cleaning.build_date(df, col_year, col_month, col_day, into=col_date)


@builtin_step(keeps_rows=True, unaffected_by=_touches_only("date_column"))
def convert_date_columns(df, date_column):
    """Normalize timestamps to a single UTC format."""
    return cleaning.normalize_timestamps(df, date_column)


@row_step
def generate_dms_coordinates_column(
    df,
    degrees_column_name,
    minutes_column_name,
    seconds_column_name,
    direction_column_name,
    dms_column_name,
):
    """Build a coordinate string from degrees, minutes, seconds and direction columns."""
    parts = (
        degrees_column_name,
        minutes_column_name,
        seconds_column_name,
        direction_column_name,
    )
    return cleaning.build_dms(df, *parts, into=dms_column_name)


@row_step
def update_coordinates(df, coordinate_column):
    """Write `verbatimCoordinates` without empty minute and second marks."""
    return cleaning.clean_coordinates(df, coordinate_column, into="verbatimCoordinates")


@row_step
def merge_columns(df, firstcolumn, secondcolumn, targetcolumn):
    """Concatenate two string columns unless their values are near-duplicates."""
    return cleaning.merge_similar(df, firstcolumn, secondcolumn, into=targetcolumn)


@row_step
def clean_column_sex(df):
    """Trim `sex` and add its standard label as `sex_p`."""
    standardized_df = cleaning.standardize(df, "sex", SEX, into="sex_p")
    return assign_columns(
        standardized_df, {"sex": strip(null_to_empty(text_col("sex")))}
    )


@row_step
def clean_column_lifestage(df):
    """Replace `lifeStage` with its standard label."""
    return cleaning.standardize(df, "lifeStage", LIFE_STAGE, into="lifeStage")


@row_step
def pal_move_continents(df):
    """Move continents from `country` to `continent`."""
    return cleaning.move_values(df, "country", "continent", CONTINENTS)


@row_step
def pal_move_oceans(df):
    """Move oceans from `country` to `waterBody`."""
    return cleaning.move_values(df, "country", "waterBody", OCEANS)


@row_step
def pal_adhoc_transform(df, place="LocalityName", site="SiteName"):
    """Derive a fossil's `locality` and `createdDate`, and zero-pad its month and day."""
    require_columns(df, "modified")
    derived_cols = {"createdDate": col("modified")}
    if {place, site} <= set(df.columns):
        derived_cols = {
            "locality": F.concat(text_col(place), F.lit(" - "), text_col(site))
        } | derived_cols
    return assign_columns(cleaning.pad_zero(df, ("month", "day")), derived_cols)


@builtin_step()
def pal_fix_synonyms(
    df, species="Species name", author="Author", count=None, number_group=None
):
    """Merge a fossil's continuation rows into one record, listing its synonyms in `taxonRemarks`.

    `number_group` names a column that has the same value for catalogue numbers differing only in whitespace.
    Deduplicating by a key that includes it requires no additional shuffle.
    """
    remarks_df = with_synonym_remarks(df, species, author)
    return ordering.merge_continuation_rows(
        remarks_df, "catalogNumber", SYNONYM_SEPARATORS, count, key_group=number_group
    )


def with_synonym_remarks(df, species, author):
    """Set `taxonRemarks` to each row's species name and author. Nulls in those two columns become empty strings."""
    require_columns(df, species, author)
    name_cols = {name: null_to_empty(text_col(name)) for name in (species, author)}
    remark = F.btrim(F.concat_ws(", ", *name_cols.values()), F.lit(", "))
    return assign_columns(df.drop("taxonRemarks"), name_cols | {"taxonRemarks": remark})
