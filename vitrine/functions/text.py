"""String expressions for whitespace normalization, null markers and data entry cleanup.

`tidy`, `clean`, `nullify_markers` and `published` are applied to dozens of columns at a time and
reference their input more than once. They therefore take a column name, and are each built from one
SQL string. The other functions accept any column expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.columns import quoted

# Unicode's White_Space characters, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regex. The first character class rejects visible ASCII in one comparison.
SPACE_PATTERN = r"[[^!-~]&&[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]]"

# Source values that represent missing data (exact match).
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Values that are published as empty strings (exact match).
NULL_WORDS = ("None", "none", "NaN", "nan", "null", "NULL", "Null")

# Matches anything but visible Latin-1 text and single spaces. Most values do not match and skip regexp_replace.
_NEEDS_CLEANING_PATTERN = r"[^!-~\xa1-\xff](?<! (?=[!-~]))"


def _sql_list(values: Iterable[str]) -> str:
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "(" + ", ".join(f"'{value}'" for value in escaped) + ")"


def _sql_null_if_in(expr: str, null_values: Iterable[str]) -> str:
    return f"IF({expr} IN {_sql_list(null_values)}, NULL, {expr})"


def _clean_and_nullify(column_name: str, null_values: tuple[str, ...]) -> Column:
    quoted_name = quoted(column_name)
    branches = [
        f"trim(regexp_replace({quoted_name}, r'{SPACE_PATTERN}+', ' '))",
        f"trim({quoted_name})",
    ]
    normalized, trimmed = (
        _sql_null_if_in(expr, null_values) if null_values else expr for expr in branches
    )
    return F.expr(
        f"IF({quoted_name} RLIKE r'{_NEEDS_CLEANING_PATTERN}', {normalized}, {trimmed})"
    )


def tidy(column_name: str) -> Column:
    """Trim the column and collapse consecutive whitespace into a single space."""
    return _clean_and_nullify(column_name, ())


def clean(column_name: str) -> Column:
    """Normalize whitespace, then replace `NULL_MARKERS` and `NULL_WORDS` with null."""
    return _clean_and_nullify(column_name, NULL_MARKERS + NULL_WORDS)


def nullify_markers(column_name: str, markers: Iterable[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match a marker with null, leaving other values unchanged."""
    return F.expr(_sql_null_if_in(quoted(column_name), markers))


def published(column_name: str) -> Column:
    """Cast the column to string for output, replacing nulls and `NULL_WORDS` with empty strings."""
    cast_expr = f"CAST({quoted(column_name)} AS STRING)"
    return F.expr(f"IF({cast_expr} NOT IN {_sql_list(NULL_WORDS)}, {cast_expr}, '')")


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column) -> Column:
    """Return true if the string is neither null nor empty. Whitespace counts as non-empty."""
    return null_to_empty(text) != ""


def extract_first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return a group from the first regex match, or null. Unlike `regexp_substr`, this evaluates its input once."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def escape_regex(text: str) -> str:
    """Escape a string for literal matching, using one regex atom per character."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def trim_token(text: Column, token: str) -> Column:
    """Remove one occurrence of the token, and its surrounding whitespace, from each end.

    The token's last character may repeat, so `00` matches two or more zeros.
    """
    if not token:
        raise ValueError("The token to trim must not be empty")
    pattern = f"{SPACE_PATTERN}*{escape_regex(token)}+{SPACE_PATTERN}*"
    return F.regexp_replace(text, rf"\A{pattern}|{pattern}\z", "")


def pad_zero(text: Column) -> Column:
    """Zero-pad a single character to length two. The zero goes after a sign and before any other character."""
    return F.regexp_replace(text, r"(?s)\A(?=.\z)(?<sign>[+-]?)", "${sign}0")
