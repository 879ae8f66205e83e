"""Fuzzy matching of free text against a small controlled vocabulary.

The vocabulary is embedded in the query plan as a literal, and scoring runs in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.similarity import position_masks
from vitrine.functions.text import null_to_empty, strip

# One bit per key character, plus a carry bit, must fit in a signed 64-bit integer.
MAX_KEY_LENGTH = 62


@dataclass(frozen=True)
class Vocabulary:
    """Mapping of lowercase spellings to canonical labels. Order matters: ties resolve to the first key."""

    labels: Mapping[str, str]
    score_above: int
    fallback: str

    def __post_init__(self) -> None:
        if not self.labels or not all(
            0 < len(key) <= MAX_KEY_LENGTH for key in self.labels
        ):
            raise ValueError(
                f"A vocabulary needs keys of 1 to {MAX_KEY_LENGTH} characters"
            )


# Sex values found on English and Swedish specimen labels.
SEX = Vocabulary(
    {
        "female": "Female",
        "female?": "Female",
        "male": "Male",
        "male?": "Male",
        "0": "Unknown",
        "0?": "Unknown",
        "male m": "Male",
        "hermafrodit": "Hermaphrodite",
        "hermaphrodite": "Hermaphrodite",
        "hona": "Female",
        "okänt": "Unknown",
        "unknown": "Unknown",
        "castrated": "Castrated",
        "-": "Unknown",
        "indeterminate": "Unknown",
    },
    score_above=60,
    fallback="Unknown",
)
# Life stage values found on English and Swedish specimen labels.
LIFE_STAGE = Vocabulary(
    {
        "adult": "adult",
        "adult?": "adult",
        "adut": "adult",
        "embryo": "embryo",
        "featus": "fetus",
        "fetus": "fetus",
        "immature": "immature",
        "juvenil": "juvenile",
        "juvenile": "juvenile",
        "juvenile?": "juvenile",
        "juvenlie": "juvenile",
        "okänd": "",
        "subadult": "subadult",
        "subadult?": "subadult",
        "unknown": "Unknown",
    },
    score_above=80,
    fallback="",
)


def spelling(text: Column) -> Column:
    """Normalize text for vocabulary matching: trim, lowercase and replace null with an empty string."""
    return F.lower(strip(null_to_empty(text)))


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def best_match(normalized_text: Column, vocabulary: Vocabulary) -> Column:
    """Return the highest-scoring match as a struct with `score`, `key` and `label`. No threshold is applied."""
    entries = _typed_literal(
        [
            {
                "key": key,
                "label": label,
                "bits": (1 << len(key)) - 1,
                "masks": position_masks(key),
            }
            for key, label in vocabulary.labels.items()
        ],
        "array<struct<key: string, label: string, bits: bigint, masks: map<string, bigint>>>",
    )

    def score_entry(entry: Column, index: Column) -> Column:
        masks = F.transform(
            F.split(normalized_text, ""),
            lambda c: F.coalesce(F.try_element_at(entry.masks, c), F.lit(0)),
        )
        unmatched_bits = F.aggregate(
            masks,
            entry.bits,
            lambda acc, mask: (acc + acc.bitwiseAND(mask))
            .bitwiseOR(acc - acc.bitwiseAND(mask))
            .bitwiseAND(entry.bits),
        )
        lcs_length = F.length(entry.key) - F.bit_count(unmatched_bits)
        score = F.rint(
            200 * lcs_length / (F.length(entry.key) + F.length(normalized_text))
        ).cast("int")
        return F.struct(
            score.alias("score"),
            (-index).alias("precedence"),
            entry.key.alias("key"),
            entry.label.alias("label"),
        )

    return F.array_max(F.transform(entries, score_entry))


def resolve_label(match: Column, vocabulary: Vocabulary) -> Column:
    """Return the match's label if its score exceeds the threshold, otherwise the vocabulary's fallback."""
    accepted = F.filter(
        F.array(match), lambda candidate: candidate.score > vocabulary.score_above
    )
    return F.coalesce(F.get(accepted, 0).label, F.lit(vocabulary.fallback))


def exact_label(normalized_text: Column, vocabulary: Vocabulary) -> Column:
    """Return the exact-match label for text normalized by `spelling`, or null. Empty strings stay empty."""
    return F.try_element_at(
        _typed_literal({"": "", **vocabulary.labels}, "map<string, string>"),
        normalized_text,
    )


def closest_label(normalized_text: Column, vocabulary: Vocabulary) -> Column:
    """Return the fuzzy-match label for text normalized by `spelling`.

    Scoring against every key is slow, so use this only for values with no exact match.
    """
    return resolve_label(best_match(normalized_text, vocabulary), vocabulary)
