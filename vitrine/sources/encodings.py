"""Map Python encoding names and aliases, such as `latin1`, `cp1252` or `utf-16`, to JVM charset names."""

from __future__ import annotations

import codecs
import re

# The charsets that Spark accepts in any session. Others need `spark.sql.legacy.javaCharsets`.
STANDARD_CHARSETS = (
    "US-ASCII",
    "ISO-8859-1",
    "UTF-8",
    "UTF-16",
    "UTF-16BE",
    "UTF-16LE",
)

# Overrides for Python encoding names that the JVM does not recognize or interprets differently.
_JVM_CHARSET_NAMES = {
    "ascii": "US-ASCII",
    "cp932": "windows-31j",
    "cp949": "x-windows-949",
    "cp950": "x-windows-950",
    "mac-roman": "x-MacRoman",
    "utf-8-sig": "UTF-8",
    "utf-32": "X-UTF-32BE-BOM",
}


def charset(encoding: str) -> str:
    """Return the JVM charset name for an encoding. Raises `ValueError` if the encoding is unknown."""
    try:
        codec_name = codecs.lookup(encoding).name
        "".encode(codec_name)
    except LookupError:
        raise ValueError(f"Unknown encoding {encoding!r}") from None
    return _JVM_CHARSET_NAMES.get(codec_name) or re.sub(
        r"-(?=[BL]E$)", "", codec_name.upper()
    ).replace("ISO8859", "ISO-8859")
