"""Coordinate expressions: degrees-minutes-seconds (DMS) strings, decimal degrees and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# (pattern, replacement) pairs for DMS tokens with no minutes, no seconds, or all components.
_TOKEN_REPAIRS = (
    (r"(\d+°)'\d*''?([NSEW])", "$1$2"),
    (r"(\d+°\d+')''?([NSEW])", "$1$2"),
    (r"(\d+°\d+'\d+)''?([NSEW])", "$1''$2"),
)


def format_dms(
    degrees: Column, minutes: Column, seconds: Column, direction: Column
) -> Column:
    """Format the non-null components as a DMS string, such as `59° 20' 15'' N`."""
    return F.concat_ws(
        " ",
        F.concat(degrees, F.lit("°")),
        F.concat(minutes, F.lit("'")),
        F.concat(seconds, F.lit("''")),
        F.nullif(direction, F.lit("")),
    )


def remove_empty_dms_marks(normalized_text: Column) -> Column:
    """Remove minute and second marks with no preceding number: `18°3'''E` becomes `18°3'E`."""
    for pattern, replacement in _TOKEN_REPAIRS:
        normalized_text = F.regexp_replace(
            normalized_text, f"(?<![^ ]){pattern}[^ ]*", replacement
        )
    return normalized_text


def parse_dms_part(text: Column) -> Column:
    """Parse a DMS component as a double. Invalid text becomes infinity so that it fails every range check."""
    return F.when(~text.rlike(r"\A\d+(?:\.\d+)?\z"), float("inf")).otherwise(
        text.cast("double")
    )


def to_decimal_degrees(
    degrees: Column,
    minutes: Column,
    seconds: Column,
    direction: Column,
    letters: str,
    limit: int,
) -> Column:
    """Convert a DMS latitude or longitude to signed decimal degrees.

    Return null if a component is out of range or the magnitude exceeds `limit`.
    `letters` gives the positive and negative directions, in that order: `NS` or `EW`.
    """
    minutes, seconds = (F.coalesce(part, F.lit(0.0)) for part in (minutes, seconds))
    magnitude = degrees + minutes / 60 + seconds / 3600
    positive, negative = ((letter, letter.lower()) for letter in letters)
    sign = F.when(direction.isin(*positive), 1).when(direction.isin(*negative), -1)
    return (
        F.when((F.greatest(minutes, seconds) < 60) & (magnitude <= limit), sign)
        * magnitude
    )


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in kilometers using the haversine formula."""

    def haversine(angle: Column) -> Column:
        return F.pow(F.sin(F.radians(angle) / 2), 2)

    lon_term = (
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * haversine(lon_b - lon_a)
    )
    half_chord = F.sqrt(haversine(lat_b - lat_a) + lon_term)
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def parse_grid_cell(text: Column) -> Column:
    """Parse a latitude/longitude pair into a one-degree grid cell, such as `59N 0W`.

    Return null unless the entire string matches. The input must not contain whitespace.
    Minutes and seconds are skipped without validation.
    """
    lat_pattern = r"(?=\d{1,3}[.°])0*([1-8]?\d)"
    lon_pattern = r"(?=\d{1,3}[.°])0*(1[0-7]\d|[1-9]?\d)"
    dms_suffix = r"(?:\.0)?°[\d.']*+"
    full_pattern = rf"(?is)\A(?:{lat_pattern}{dms_suffix}([NS])[,/]?{lon_pattern}{dms_suffix}([EW])\z|.*)"
    return F.nullif(
        F.upper(F.regexp_replace(text, full_pattern, "$1$2 $3$4")), F.lit(" ")
    )
