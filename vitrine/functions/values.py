"""Expressions for parsing numbers and booleans, inferring types and serializing values to JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import extract_first_match, strip

# Regex that a trimmed value must match for each type, narrowest type first.
TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "integer": r"[+-]?\d{1,18}",
    "double": r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?",
}
# Type aliases accepted in specs.
_TYPE_ALIASES = {
    "str": "string",
    "object": "string",
    "category": "string",
    "bool": "boolean",
    "int": "integer",
    "int32": "integer",
    "int64": "integer",
    "bigint": "integer",
    "float": "double",
    "float32": "double",
    "float64": "double",
}


def normalize_type_name(declared_type: str) -> str:
    """Resolve a type name or alias to `string`, `boolean`, `integer` or `double`."""
    type_name = _TYPE_ALIASES.get(declared_type.lower(), declared_type.lower())
    if type_name != "string" and type_name not in TYPE_PATTERNS:
        raise ValueError(f"Unknown column type {declared_type!r}")
    return type_name


def typed(text: Column, declared_type: str) -> Column:
    """Cast a string to the declared type, returning null unless the entire value is valid.

    Integers may end in `.0`, as in spreadsheet exports. Doubles must be finite.
    """
    type_name = normalize_type_name(declared_type)
    if type_name == "string":
        return text
    suffix = r"(?:\.0)?" if type_name == "integer" else ""
    matched = extract_first_match(
        strip(text), rf"\A({TYPE_PATTERNS[type_name]}){suffix}\z", 1
    )
    value = matched.cast("bigint" if type_name == "integer" else type_name)
    return (
        F.when(F.abs(value) < float("inf"), value) if type_name == "double" else value
    )


def infer_narrowest_type(text: Column) -> Column:
    """Build an aggregate that returns the narrowest type matching all non-null values, or `empty` if there are none."""
    stripped = strip(text)
    inferred_type = F.when(F.count(text) == 0, "empty")
    for type_name, pattern in TYPE_PATTERNS.items():
        inferred_type = inferred_type.when(
            F.bool_and(stripped.rlike(rf"\A{pattern}\z")), type_name
        )
    return inferred_type.otherwise("string")


def to_compact_json(values: Mapping[str, Column]) -> Column:
    """Serialize non-null values to a JSON object, preserving key order and using lowercase hex escapes."""
    if not values:
        return F.lit("{}")
    struct_col = F.struct(*(value.alias(name) for name, value in values.items()))
    json_text = F.to_json(struct_col, {"ignoreNullFields": "true"})
    escapes = [
        (f"\\u{code:04X}", f"\\u{code:04x}") for code in range(32) if code % 16 > 9
    ]
    # The serialized JSON never contains a raw newline, so it is a safe placeholder for escaped backslashes.
    for old, new in [("\\\\", "\n"), *escapes, ("\n", "\\\\")]:
        json_text = F.replace(json_text, F.lit(old), F.lit(new))
    return json_text
