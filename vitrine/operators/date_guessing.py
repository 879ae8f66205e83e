"""Heuristic parsing of dates that match none of the known formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.columns import ColumnNames, as_list, col, computed_once
from vitrine.functions.dates import parse_utc
from vitrine.functions.text import extract_first_match, tidy
from vitrine.operators.skew import balanced_join
from vitrine.storage import materialize

# Month names in English, Swedish, German and French. Three-letter abbreviations also match.
MONTH_NAMES = (
    "january januari januar janvier",
    "february februari februar février",
    "march mars märz",
    "april avril",
    "may maj mai",
    "june juni juin",
    "july juli juillet",
    "august augusti août",
    "september septembre sept",
    "october oktober octobre",
    "november novembre",
    "december dezember décembre",
)
ROMAN_MONTHS = (
    "i",
    "ii",
    "iii",
    "iv",
    "v",
    "vi",
    "vii",
    "viii",
    "ix",
    "x",
    "xi",
    "xii",
)
# Matches qualifiers that mark a date as a bound or an estimate, and decades such as "1920s".
UNCERTAINTY_PATTERN = r"(?<!\p{L})(?:before|after|about|around|circa|ca|maybe|decade|före|efter|omkring)(?!\p{L})|\?|\d{4}s"
# Default cutoff for two-digit years, which expand to the latest matching year up to this one.
LATEST_YEAR = 2025

_TIME_OF_DAY = r"t?\d\d?:\d\d(?::\d\d(?:\.\d+)?)?(?: ?[ap]m)?(?:z|[+-]\d\d:?\d\d)?"
_YEAR = r"(?<!\d)(?:1[6-9]|2[0-2])\d\d(?!\d)"
_COMPACT_DATE = r"(?<!\d)(\d{4})(\d\d)(\d\d)(?!\d)"
_DAY_RANGE = r"(?<![\d./-])\d\d? ?[-–] ?\d\d?(?=\.? \p{L}{3})"
# A Roman numeral is a month only after a day number, or joined to a number by a date separator.
_ROMAN = (
    r"(?:(?<!\d)\d\d?[ ./-]+|\d[./-]|(?<!\p{L})(?=[ivx]+[./-] ?\d))([ivx]+)(?!\p{L})"
)
_YEAR_LAST = r"\A\D*(\d\d?)[ ./-]+(\d\d?)[ ./-]+\d\d"
_SHORT_YEAR_LAST = r"\A\D*(?:\d\d?\W+(?:\d\d?|\p{L}+)|\p{L}{3}\W+\d\d?)\W+(\d\d)\D*\z"


def guess_dates(
    df: DataFrame,
    column: str,
    habits_by: ColumnNames,
    every_text: bool = False,
    latest_year: int = LATEST_YEAR,
) -> DataFrame:
    """Infer dates for unparseable non-null values, or all non-null values if `every_text` is set. Drop other rows.

    Adds `guessed_date` (a full or partial ISO date), `precision` (`day`, `month`, `year`, or null if
    no year is found) and `hedged` (true for uncertain dates such as "before 2000"). Invalid date
    components are dropped rather than coerced, and a day range resolves to its month.

    The day/month order of ambiguous values such as `03.04.2011` is inferred for each `habits_by`
    group from its unambiguous values. Groups without any default to day-first.
    """
    keys, text = as_list(habits_by), col(column)
    first, second = (
        extract_first_match(tidy(column), _YEAR_LAST, group).cast("int")
        for group in (1, 2)
    )
    date_order_df = df.groupBy(*keys).agg(
        (F.count_if(second > 12) > F.count_if(first > 12)).alias("_month_first")
    )

    candidates_df = materialize(
        df.filter(text.isNotNull() & (F.lit(every_text) | parse_utc(text).isNull())),
        "dates",
    )
    precision = "CASE length(guessed_date) WHEN 10 THEN 'day' WHEN 7 THEN 'month' WHEN 4 THEN 'year' END"
    return (
        balanced_join(candidates_df, date_order_df, keys, null_safe=True)
        .withColumn("_words", _normalize_date_text(tidy(column)))
        .transform(computed_once, "_words")
        .withColumn("_parts", _extract_date_parts(col("_words"), latest_year))
        .transform(computed_once, "_parts")
        .withColumn("guessed_date", _resolve_date(col("_parts"), col("_month_first")))
        .withColumns(
            {
                "precision": F.expr(precision),
                "hedged": col("_words").rlike(UNCERTAINTY_PATTERN),
            }
        )
        .drop("_month_first", "_words", "_parts")
    )


def _normalize_date_text(text: Column) -> Column:
    """Lowercase the text, strip times and day ranges, and hyphenate compact dates such as `19450500`."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(text), f"{_TIME_OF_DAY}|{_DAY_RANGE}", " "),
        _COMPACT_DATE,
        "$1-$2-$3",
    )


def _parse_month_name(text: Column) -> Column:
    # Exclude "jui", which is ambiguous between the French "juin" and "juillet".
    spellings = [
        sorted({*names.split(), *(name[:3] for name in names.split())} - {"jui"})
        for names in MONTH_NAMES
    ]
    patterns = (
        rf"(?<!\p{{L}})(?:{'|'.join(variants)})(?!\p{{L}})" for variants in spellings
    )
    name_matches = (
        F.when(text.rlike(pattern), month) for month, pattern in enumerate(patterns, 1)
    )
    roman_month = F.array_position(
        F.lit([*ROMAN_MONTHS]), F.regexp_extract(text, _ROMAN, 1)
    )
    return F.coalesce(*name_matches, F.nullif(roman_month, F.lit(0)).cast("int"))


def _extract_date_parts(text: Column, latest_year: int) -> Column:
    """Extract the year, the named month and the first two one- or two-digit numbers from anywhere in the text."""
    month = _parse_month_name(text)
    numbers = F.regexp_extract_all(text, F.lit(r"(?<!\d)\d\d?(?!\d)"), 0).cast(
        "array<int>"
    )
    # In "sep 66" the only number is too large to be a day, so treat it as the year.
    standalone_year = F.when(
        (F.size(numbers) == 1) & (F.get(numbers, 0) > 31) & month.isNotNull(),
        F.get(numbers, 0),
    )
    short_year = F.coalesce(
        extract_first_match(text, _SHORT_YEAR_LAST, 1).cast("int"), standalone_year
    )
    full_year = latest_year - F.pmod(latest_year - short_year, F.lit(100))
    return F.struct(
        F.coalesce(extract_first_match(text, _YEAR).cast("int"), full_year).alias(
            "year"
        ),
        text.rlike(rf"\A\D*{_YEAR}").alias("year_leads"),
        month.alias("named_month"),
        F.get(numbers, 0).alias("one"),
        F.get(numbers, 1).alias("two"),
    )


def _resolve_date(parts: Column, month_first: Column) -> Column:
    """Return the first valid full date, falling back to year-month and then to the year."""
    year = parts.year
    named_month = parts.named_month
    first = parts.one
    second = parts.two
    month_day = _try_make_date(year, first, second)
    day_month = _try_make_date(year, second, first)
    full_date = (
        F.when(named_month.isNotNull(), _try_make_date(year, named_month, first))
        .when(parts.year_leads, month_day)
        .when(month_first, F.coalesce(month_day, day_month))
        .otherwise(F.coalesce(day_month, month_day))
    )
    month = F.coalesce(
        named_month, F.when(~parts.year_leads & ~month_first, second), first
    )
    return F.coalesce(
        full_date,
        _try_make_date(year, month, F.lit(1)).substr(1, 7),
        year.cast("string"),
    )


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    midnight = [F.lit(0)] * 3
    return (
        F.try_make_timestamp_ntz(year, month, day, *midnight)
        .cast("date")
        .cast("string")
    )
