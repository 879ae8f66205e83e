"""Check a delimited file for corruption that Spark's CSV reader would silently ignore.

The file is decoded strictly, and one regular expression matches its records a batch at a time. Records end
with LF, CRLF or CR, in any combination, and empty lines do not count as records.
"""

import codecs
import csv
import re
import sys
from collections.abc import Collection, Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# A quote that stays open for this many characters is reported as unterminated.
MAX_RECORD_LENGTH = 1 << 28

# No decoder yields a lone surrogate, so one can serve as a sentinel for undecodable bytes.
_DECODE_ERROR_MARKER = "\udcff"
_LINE_END_PATTERN = r"\r\n?|\n"


class CorruptFileError(ValueError):
    """Raised when a file does not conform to its declared format."""


class Dialect(NamedTuple):
    """File format and record selection options."""

    delimiter: str
    encoding: str
    title_lines: int = 0
    skipped: frozenset[int] = frozenset()
    limit: int | None = None


class FileProfile(NamedTuple):
    """Metadata for a valid file: its location, column names, header record number and total record count.

    Spark can read the whole file if `line_end` is set, or read it in `splits` if those are listed. Each split is
    a pair of its byte offset and first record number.
    """

    address: str
    names: list[str]
    header: int
    records: int
    line_end: str | None
    splits: list[tuple[int, int]] | None = None


def last_record_number(skipped: Collection[int], limit: int | None, header: int) -> int:
    """Return the number of the last record to read to get `limit` non-skipped records after the header."""
    last = sys.maxsize // 2 if limit is None else header + limit
    for number in sorted(set(skipped)):
        last += header < number <= last
    return last


class FileValidator:
    """Validates one file sequentially, detecting its column `names` and `header` record number.

    It also checks whether Spark's CSV reader would parse the same records; see `line_end`.
    """

    def __init__(self, path: str, dialect: Dialect):
        self.path, self._dialect = path, dialect
        self.names = []
        self.header = 0
        self._regular = True
        self._line_ends = set()
        self._delimiter = delimiter = re.escape(dialect.delimiter)
        self._quoted = r'"[^"]*+(?:""[^"]*+)*+"'
        field = rf'(?:{self._quoted}|(?!"))[^{delimiter}\r\n]*+'
        self._any_record = rf"(?![\r\n]){field}(?:{delimiter}{field})*+(?=[\r\n])"

    @property
    def line_end(self) -> str | None:
        """The line separator for Spark's reader, or None if the file has irregular quoting or mixed line endings."""
        return (
            max(self._line_ends, default="\n")
            if self._regular and len(self._line_ends) < 2
            else None
        )

    def records(self, chunks: Iterable[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Yield `(first record number, batch)` pairs for the records after the header, up to the limit."""
        buffer = ""
        attempted_length = 0
        first_number = None
        for text, is_final in self._decoded(chunks):
            buffer += text
            # Retry an incomplete record only once the buffer has doubled, so long records parse in linear time.
            if len(buffer) < 2 * attempted_length and not is_final:
                continue
            if not self.names:
                buffer = self.after_header(buffer)
            if self.names:
                first_number = first_number or self.header + 1
                remaining = (
                    last_record_number(
                        self._dialect.skipped, self._dialect.limit, self.header
                    )
                    + 1
                    - first_number
                )
                batch, buffer = self._whole_records(buffer, first_number, remaining)
                yield first_number, batch
                if len(batch) == remaining:
                    return
                first_number += len(batch)
            if (attempted_length := len(buffer)) > MAX_RECORD_LENGTH:
                break
        if self.names and buffer:
            raise CorruptFileError(f"{self.path} is cut off inside quotes")

    def _decoded(self, chunks: Iterable[bytes]) -> Iterator[tuple[str, bool]]:
        """Yield `(text, is_final)` chunks up to the first invalid byte, never splitting a CRLF across chunks."""
        codecs.register_error(__name__, lambda error: (_DECODE_ERROR_MARKER, error.end))
        decode = codecs.getincrementaldecoder(self._dialect.encoding)(__name__).decode
        trailing_cr = ""
        encoding_error = CorruptFileError(
            f"{self.path} is not valid {codecs.lookup(self._dialect.encoding).name.upper()}"
        )
        for chunk in chunks:
            try:
                text, error_marker, _ = (trailing_cr + decode(chunk)).partition(
                    _DECODE_ERROR_MARKER
                )
            except UnicodeError:
                raise encoding_error from None
            trailing_cr = "\r" if text.endswith("\r") and not error_marker else ""
            yield text.removesuffix(trailing_cr), bool(error_marker)
            if error_marker:
                raise encoding_error
        if decode(b"", final=True):
            raise encoding_error
        yield trailing_cr or self.line_end or "\n", True

    def after_header(self, text: str) -> str:
        """Parse the header from the start of the file and return the text after it, or all text if none is found.

        Empty header fields are named by position, and duplicates are numbered: `a`, `a.1`, `a.2`.
        """
        text = text.removeprefix("\N{BOM}")
        for number, record in enumerate(
            re.finditer(rf"(?s)({self._any_record})|[^\r\n].*", text)
        ):
            lines_seen = len(re.findall(_LINE_END_PATTERN, text[: record.end()]))
            if (
                record[1]
                and lines_seen >= self._dialect.title_lines
                and number not in self._dialect.skipped
            ):
                names = [
                    field or f"Unnamed: {index}"
                    for index, field in enumerate(self._fields(record[1]))
                ]
                duplicate_counts = [
                    names[:index].count(name) for index, name in enumerate(names)
                ]
                self.names, self.header = [
                    f"{name}.{n}" if n else name
                    for name, n in zip(names, duplicate_counts)
                ], number
                # After a byte order mark, Spark would not detect that the first line is empty or quoted.
                self._regular &= not re.match(
                    rf'[\r\n]|"[^"]*?[{self._delimiter}\r\n]', text
                )
                strict_pattern = rf"(?:{self._strict_record('')}[\r\n]++)*+"
                self._regular &= bool(
                    re.fullmatch(strict_pattern, text[: record.end() + 1])
                )
                self._note_line_ends(
                    [re.sub(self._any_record, " ", text[: record.start()])]
                )
                return text[record.end() :]
        return text

    def _strict_record(self, max_delimiters: int | str) -> str:
        field = rf'(?:(?!")[^{self._delimiter}\r\n\uffff]*+|{self._quoted})'
        return rf"{field}(?:{self._delimiter}{field}){{0,{max_delimiters}}}+"

    def _whole_records(
        self, text: str, first_number: int, most: int
    ) -> tuple[list[str], str]:
        """Return up to `most` complete records from the text, and any trailing incomplete record."""
        strict_pattern = self._strict_record(len(self.names) - 1)
        matches = re.findall(
            rf"(?s)(?=[^\r\n])(?:({strict_pattern})(?=[\r\n])|({self._any_record})|(.+))([\r\n]*+)",
            text,
        )
        self._note_line_ends(
            {re.match(r"[\r\n]*", text)[0], *map(itemgetter(3), matches)}
        )
        remainder = matches.pop()[2] if matches and matches[-1][2] else ""
        return [
            match[0] or self._requoted(match[1], n)
            for n, match in enumerate(matches[:most], first_number)
        ], remainder

    def _note_line_ends(self, separators: Iterable[str]) -> None:
        self._line_ends.update(re.findall(_LINE_END_PATTERN, " ".join(separators)))

    def _requoted(self, record: str, number: int) -> str:
        """Requote an irregular record, such as one with text after a closing quote, so Spark parses it correctly."""
        fields = self._fields(record)
        if len(fields) > len(self.names) and number not in self._dialect.skipped:
            raise CorruptFileError(
                f"In {self.path}, record {number} has more fields than its header"
            )
        self._regular = False
        return self._dialect.delimiter.join(
            '"' + field.replace('"', '""') + '"' for field in fields
        )

    def _fields(self, record: str) -> list[str]:
        csv.field_size_limit(MAX_RECORD_LENGTH)
        return next(csv.reader([record], delimiter=self._dialect.delimiter))
