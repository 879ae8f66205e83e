"""Pieces of the SQL that restates the jobs' results, written for DuckDB and sharing no code with them."""

from __future__ import annotations

SPACE_PATTERN = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
NULL_MARKERS = """'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""
NULL_WORDS = "'None', 'none', 'NaN', 'nan', 'null', 'NULL', 'Null'"
OCEANS = "'Pacific Ocean', 'Atlantic Ocean', 'Indian Ocean', 'Arctic Ocean', 'Southern Ocean'"

# Vocabulary keys in order, each with its label.
SEX_KEYS = """female=Female, female?=Female, male=Male, male?=Male, 0=Unknown, 0?=Unknown, male m=Male,
    hermafrodit=Hermaphrodite, hermaphrodite=Hermaphrodite, hona=Female, okänt=Unknown, unknown=Unknown,
    castrated=Castrated, -=Unknown, indeterminate=Unknown"""
LIFE_STAGE_KEYS = """adult=adult, adult?=adult, adut=adult, embryo=embryo, featus=fetus, fetus=fetus,
    immature=immature, juvenil=juvenile, juvenile=juvenile, juvenile?=juvenile, juvenlie=juvenile, okänd=,
    subadult=subadult, subadult?=subadult, unknown=Unknown"""

_NUMBER_COLUMNS = (
    "'row_id', 'art_id', 'katalog_id', 'namn_id', 'ersatt_av_id', 'coll_cat_id'"
)
_TEXT_COLUMNS = f"COLUMNS(lambda c: c NOT IN ('source_file', {_NUMBER_COLUMNS}))"
_NON_TEXT_COLUMNS = f"COLUMNS(lambda c: c IN ('source_file', {_NUMBER_COLUMNS}))"


def let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE_PATTERN}+|{SPACE_PATTERN}+$', '', 'g')"


def tidy(text: str) -> str:
    return f"trim(regexp_replace({text}, '{SPACE_PATTERN}+', ' ', 'g'), ' ')"


def unless_marker(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({NULL_MARKERS}) THEN {text} END"


def clean(text: str) -> str:
    return f"CASE WHEN {tidy(text)} NOT IN ({NULL_MARKERS}, {NULL_WORDS}) THEN {tidy(text)} END"


def published(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({NULL_WORDS}) THEN {text} ELSE '' END"


def transform_text_columns(rule, relation: str) -> str:
    """A raw table, or one derived from it, with a rule applied to all its text columns."""
    return f"(SELECT {_NON_TEXT_COLUMNS}, {let('cell', _TEXT_COLUMNS, rule('cell'))} FROM {relation})"


def trim_pattern(text: str, run: str) -> str:
    front = f"regexp_replace({text}, '^{SPACE_PATTERN}*{run}{SPACE_PATTERN}*', '')"
    return f"regexp_replace({front}, '{SPACE_PATTERN}*{run}{SPACE_PATTERN}*$', '')"


def zero_pad(text: str) -> str:
    return let(
        "p",
        text,
        "CASE WHEN p IN ('-', '+') THEN p || '0' WHEN length(p) = 1 THEN '0' || p ELSE p END",
    )


def event_date(*year_month_day: str) -> str:
    parts = ", ".join(
        strip(rf"regexp_replace(coalesce({part}, ''), '\.0\n?$', '')")
        for part in year_month_day
    )
    return let(
        "d",
        f"[{parts}]",
        f"""CASE WHEN d[1] = '' OR d[2] = '' THEN d[1]
            WHEN d[3] = '' THEN d[1] || '-' || {zero_pad("d[2]")}
            ELSE d[1] || '-' || {zero_pad("d[2]")} || '-' || {zero_pad("d[3]")} END""",
    )


def parse_timestamp(text: str) -> str:
    """The UTC time in a text, or null."""
    iso = rf"regexp_replace({strip(text)}, '[\x{{a0}}\x{{200b}}\x{{feff}}]', '', 'g')"
    for layout, order in (
        (r"(\d{4})/(\d\d?)/(\d\d?)", r"\1-\2-\3"),
        (r"(\d\d?)/(\d\d?)/(\d{4})", r"\3-\1-\2"),
        (r"(\d{4})(\d\d)(\d\d)", r"\1-\2-\3"),
        (r"\d{4}", r"\0-1"),
        (r"\d{4}-\d+", r"\0-1"),
        (r"\d{4}-\d+-\d+", r"\0 0:0"),
        (r"\d{4}-\d+-\d+ \d+:\d+", r"\0:0"),
    ):
        iso = f"regexp_replace({iso}, '^{layout}$', '{order}')"
    whole = r"^(\d{4})-(\d\d?)-(\d\d?)[ T](\d\d?):(\d\d?):(\d\d?)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):?(\d\d))?$"
    fields = f"regexp_extract({iso}, '{whole}', ['y', 'm', 'd', 'h', 'n', 's', 'f', 'sign', 'oh', 'om'])"
    number = {
        name: f"('0' || t.{name})::INT" for name in ("y", "h", "n", "s", "oh", "om")
    }
    offset = f"({number['oh']} * 60 + {number['om']})"
    return let(
        "t",
        fields,
        f"""CASE WHEN {number["y"]} BETWEEN 1678 AND 2261 AND {number["h"]} < 24 AND {offset} <= 1080
                AND greatest({number["n"]}, {number["s"]}, {number["om"]}) < 60
            THEN try_cast(concat_ws('-', t.y, t.m, t.d) AS DATE) + to_hours({number["h"]})
                + to_minutes({number["n"]} + if(t.sign = '-', 1, -1) * {offset})
                + to_milliseconds(1000 * {number["s"]} + rpad(t.f, 3, '0')::INT) END""",
    )


def format_iso_timestamp(text: str) -> str:
    return f"strftime({parse_timestamp(text)}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def normalize_timestamp(text: str) -> str:
    return let(
        "raw",
        text,
        f"coalesce({format_iso_timestamp('raw')}, if({strip('raw')} <> '', raw, ''))",
    )


def json_object(**members: str) -> str:
    def member(name: str, text: str) -> str:
        escaped = r"""CASE WHEN c IN ('"', '\') THEN '\' || c
            WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
            WHEN unicode(c) < 32 THEN '\' || printf('u%04x', unicode(c)) ELSE c END"""
        letters = (
            f"list_transform(string_split(nullif({text}, ''), ''), lambda c: {escaped})"
        )
        return f"""'"{name}":"' || array_to_string({letters}, '') || '"'"""

    return f"'{{' || concat_ws(',', {', '.join(member(*item) for item in members.items())}) || '}}'"


def score_pairs(pairs: str) -> str:
    """The distinct `a`, `b` of a query with their `score`, by the textbook table of common lengths."""
    return f"""(
        WITH RECURSIVE walk(a, b, i, lengths) AS (
            SELECT a, b, 0, list_resize([0], length(b) + 1, 0) FROM (SELECT DISTINCT a, b FROM ({pairs}))
            UNION ALL
            SELECT a, b, i + 1, list_transform(lengths, lambda known, j: greatest(known, list_max(gains[:j - 1])))
            FROM (
                SELECT *, list_transform(lengths, lambda known, j: if(b[j] = a[i + 1], known + 1, 0)) AS gains
                FROM walk WHERE i < length(a)))
        SELECT a, b, round_even(200 * lengths[-1] / (length(a) + length(b)), 0)::INT AS score
        FROM walk WHERE i = length(a))"""


def best_key_matches(spellings: str, keys: str) -> str:
    """For each non-empty `a` of a query, its best `key`, `label` and `score`."""
    entries = [entry.strip().split("=") for entry in keys.split(",")]
    rows = ", ".join(
        f"({place}, '{key}', '{label}')" for place, (key, label) in enumerate(entries)
    )
    pairs = f"SELECT a, unnest({[key for key, _ in entries]}) AS b FROM ({spellings}) WHERE a <> ''"
    return f"""(
        SELECT a, b AS key, label, score FROM {score_pairs(pairs)} JOIN (VALUES {rows}) k(place, b, label) USING (b)
        QUALIFY row_number() OVER (PARTITION BY a ORDER BY score DESC, place) = 1)"""


def qualify_first_row(key: str, order: str = "row_id") -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def filled(column: str) -> str:
    return f"last_value({column} IGNORE NULLS) OVER (ORDER BY row_id)"
