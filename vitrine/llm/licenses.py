"""Licence detection by sentence matching (based on German, Manabe and Inoue 2010).

Each sentence is normalised and replaced by the names of the patterns it matches. Rules are then applied
in order to the sequence of names. The whole scan is a single projection with no shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.llm.license_rules import (
    CATEGORIES,
    RULES,
    SENTENCES,
    SHORTHANDS,
    LicenseRule,
    SentencePattern,
)
from vitrine.llm.rows import let, packed, unpack_row

# Maximum number of unmatched sentences, such as clause numbers or asides, between two sentences of a rule.
MAX_SKIPPED = 3

# Split on terminal punctuation (except after abbreviations) and on blank lines. Single line breaks are not
# boundaries, because they occur inside wrapped notices.
SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\binc\.)(?<!\bltd\.)\s"
PARAGRAPH_END = r"\n\s*\n"


def scan_licenses(
    docs: DataFrame,
    *,
    sentences: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    text_column: str = "text",
) -> DataFrame:
    """Detect licences in each document's full text and add the results as columns.

    - `license_sentences`: the names of the matched sentence patterns, in text order.
    - `licenses`: all detected licences, deduplicated and sorted.
    - `license`, `license_category`: the most restrictive licence; ties resolve to the earlier rule.

    Matching ignores case, punctuation, comment markers and line wrapping. A rule can skip a few unmatched
    sentences, but not a paragraph with no matches (except through `...`). If no rule matches, `license` is
    null and the category is `unknown` if any sentence pattern matched, or `none` otherwise, including for null
    or empty text. Rows are scanned independently, so duplicates get the same result and empty input gives
    empty output. Existing output columns are overwritten.
    """
    _validate_rules(sentences, rules)
    text = F.lower(F.coalesce(col(text_column), F.lit("")))
    scan = let(
        let(text, lambda lowercase_text: _build_outline(lowercase_text, sentences)),
        lambda outline: F.struct(
            F.regexp_extract_all(outline, F.lit("<(.*?)>")).alias("names"),
            _match_rules(outline, rules).alias("found"),
        ),
    )
    # Wrap the scan in a generator so it is evaluated once, however many columns and downstream filters use it.
    scanned_df = packed(docs, scan=F.explode(F.array(scan)))
    names = F.col("scan.names")
    strictest = F.array_max("scan.found")
    return unpack_row(
        scanned_df,
        license=strictest["license"],
        license_category=F.coalesce(
            strictest["category"],
            F.when(F.size(names) > 0, "unknown").otherwise("none"),
        ),
        licenses=F.array_sort(F.array_distinct("scan.found.license")),
        license_sentences=names,
    )


def _validate_rules(
    sentences: Sequence[SentencePattern], rules: Sequence[LicenseRule]
) -> None:
    valid_names = {"...", *(sentence.name for sentence in sentences)}
    if not rules:
        raise ValueError("There must be at least one rule")
    for rule in rules:
        if (
            unknown_names := {name.removesuffix("?") for name in rule.sequence.split()}
            - valid_names
        ):
            raise ValueError(
                f"The rule for {rule.license} names unknown sentences: {sorted(unknown_names)}"
            )
        if rule.category not in CATEGORIES:
            raise ValueError(
                f"The category of {rule.license} must be one of {CATEGORIES}"
            )


def _build_outline(
    lowercase_text: Column, sentences: Sequence[SentencePattern]
) -> Column:
    """Encode text as `<name>` per pattern match, `.` per unmatched sentence and `|` per paragraph with no matches."""
    keywords = F.lit(
        sorted(
            {keyword for sentence in sentences for keyword in sentence.cues.split("|")}
        )
    )

    def has_keyword(text: Column) -> Column:
        return F.exists(keywords, lambda keyword: F.contains(text, keyword))

    def match_patterns(words: Column) -> Column:
        candidates = [
            F.struct(
                F.regexp_instr(words, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(f"<{name}>").alias("name"),
            )
            for name, _, pattern in sentences
        ]
        matches = F.sort_array(
            F.filter(F.array(*candidates), lambda candidate: candidate["at"] > 0)
        )
        return F.regexp_replace(F.array_join(matches["name"], ""), r"\A\z", ".")

    def encode_sentence(sentence: Column) -> Column:
        return F.when(
            has_keyword(sentence), let(_normalise_sentence(sentence), match_patterns)
        ).otherwise(".")

    def encode_paragraph(paragraph: Column) -> Column:
        encoded = F.array_join(
            F.transform(F.split(paragraph, SENTENCE_END), encode_sentence), ""
        )
        return F.when(
            has_keyword(paragraph), F.regexp_replace(encoded, r"\A\.+\z", "|")
        ).otherwise("|")

    outline = F.array_join(
        F.transform(F.split(lowercase_text, PARAGRAPH_END), encode_paragraph), ""
    )
    return F.when(has_keyword(lowercase_text), outline).otherwise("")


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in SHORTHANDS.items():
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")


def _rule_to_regex(rule: LicenseRule) -> str:
    def token_to_regex(token: str) -> str:
        if token == "...":
            return "[^#]*?"
        return (
            rf"(?:\.{{0,{MAX_SKIPPED}}}<{re.escape(token.rstrip('?'))}>)"
            + "?" * token.endswith("?")
        )

    return "".join(map(token_to_regex, rule.sequence.split()))


def _match_rules(outline: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order, replacing each match with `#<rule index>`, and return the matched rules' metadata."""
    sequence, rule_structs = outline, []
    for rule_idx, rule in enumerate(rules):
        sequence = F.regexp_replace(sequence, _rule_to_regex(rule), f"#{rule_idx}")
        rule_structs.append(
            F.struct(
                F.lit([CATEGORIES.index(rule.category), -rule_idx]).alias("precedence"),
                F.lit(rule.license).alias("license"),
                F.lit(rule.category).alias("category"),
            )
        )
    matched_indices = F.regexp_extract_all(
        F.when(outline.contains("<"), sequence).otherwise(""), F.lit(r"#(\d+)")
    )
    return F.transform(
        matched_indices, lambda rule_idx: F.array(*rule_structs)[rule_idx.cast("int")]
    )
