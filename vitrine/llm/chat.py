"""Render conversations as training text that is verified to parse back into the same turns.

Content that looks like the template's markers could inject a turn or shift the loss mask. To prevent this,
rendered text is parsed and compared with its source, and conflicting content is escaped until it
round-trips. Text without a conflict is left unchanged.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.columns import col
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

ESCAPE = "\\"
# These roles are rendered capitalised. Other roles are percent-encoded and prefixed with `_CUSTOM_ROLE_PREFIX`.
STANDARD_ROLES = ("system", "user", "assistant", "tool")
_CUSTOM_ROLE_PREFIX = "Role="

_FORMATTED_SCHEMA = (
    "part struct<block: long, piece: int>, n_turns long, text string,"
    " loss_spans array<struct<start: long, end: long>>, escaped_turns long"
)
_CHARACTERS_PER_BATCH = 4_000_000


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the span of its content in the rendered text, in code points."""

    turn: Turn
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar `(opening role ": " content closing newline)*`.

    In content, a backslash escapes a following marker or backslash; any other backslash is literal.
    """

    opening: str = "### "
    closing: str = "</turn>"

    def __post_init__(self):
        if (
            not self.opening
            or not self.closing
            or ESCAPE in self.opening + self.closing
        ):
            raise ValueError("Markers must not be empty or contain a backslash")

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Render a conversation, verify that it round-trips, and return the text and parsed turns."""
        text = "".join(map(self._render_turn, turns))
        parsed = self.parse(text)
        if [parsed_turn.turn for parsed_turn in parsed] != list(turns):
            raise ValueError("The template's markers run into each other between turns")
        return text, parsed

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse turns in a single left-to-right pass. Raises ValueError if the text does not match the grammar."""
        header_pattern = re.compile(rf"{re.escape(self.opening)}([\w%=.~-]+): ")
        token_pattern = re.compile(
            f"{self._escaped()}|{_regex_alternation([self.closing, self.opening])}"
        )
        turns, position = [], 0
        while position < len(text):
            if not (header := header_pattern.match(text, position)):
                raise ValueError(f"Expected a turn to open at character {position}")
            start = header.end()
            end = next(
                (
                    match.start()
                    for match in token_pattern.finditer(text, start)
                    if not match[1]
                ),
                len(text),
            )
            if not text.startswith(self.closing + "\n", end):
                raise ValueError(f"Expected a turn to close at character {end}")
            turns.append(
                ParsedTurn(
                    Turn(_label_to_role(header[1]), self.unescape(text[start:end])),
                    start,
                    end,
                )
            )
            position = end + len(self.closing) + 1
        return turns

    def unescape(self, content: str) -> str:
        return re.sub(self._escaped(), itemgetter(1), content)

    def _escaped(self) -> str:
        return f"{re.escape(ESCAPE)}({_regex_alternation([self.closing, self.opening, ESCAPE])})"

    def _render_turn(self, turn: Turn) -> str:
        """Render a turn with the minimal escaping that round-trips: none, markers, or markers and backslashes."""
        markers = [self.closing, self.opening]
        for to_escape in ([], markers, [*markers, ESCAPE]):
            content = (
                re.sub(
                    _regex_alternation(to_escape),
                    lambda match: ESCAPE + match[0],
                    turn.text,
                )
                if to_escape
                else turn.text
            )
            rendered = (
                f"{self.opening}{_role_to_label(turn.role)}: {content}{self.closing}\n"
            )
            if self._reads_as(rendered, turn):
                return rendered
        raise ValueError(
            "The template's markers overlap themselves, so this content cannot be escaped"
        )

    def _reads_as(self, rendered: str, turn: Turn) -> bool:
        try:
            return [parsed_turn.turn for parsed_turn in self.parse(rendered)] == [turn]
        except ValueError:
            return False


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _role_to_label(role: str) -> str:
    return (
        role.capitalize()
        if role in STANDARD_ROLES
        else _CUSTOM_ROLE_PREFIX + quote(role, safe="")
    )


def _label_to_role(label: str) -> str:
    return (
        unquote(label.removeprefix(_CUSTOM_ROLE_PREFIX))
        if label.startswith(_CUSTOM_ROLE_PREFIX)
        else label.lower()
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render a table with one row per turn into one row per conversation.

    Returns `conv_id`, `part`, `n_turns`, `text`, `loss_spans` (start and end offsets, in code points, of
    the content of each turn in `loss_roles`) and the number of `escaped_turns`. A conversation whose turn
    numbers exceed `turns_per_part` is split across several tasks and output rows; concatenate their texts
    in `part` order to get the full conversation.

    Turns are ordered by number, nulls last, then by role and text; duplicate rows are kept as separate turns.
    A null role or text is treated as empty, and all rows with a null id form one conversation. Other columns
    are ignored, and empty input gives empty output.
    """
    normalized = turns.select(
        col(id_column).alias("conv_id"),
        col(order_column).alias("turn"),
        F.coalesce(
            F.floor(col(order_column) / turns_per_part).cast("long"), F.lit(2**63 - 1)
        ).alias("block"),
        F.coalesce(F.make_valid_utf8(col(role_column)), F.lit("")).alias("role"),
        F.coalesce(F.make_valid_utf8(col(text_column)), F.lit("")).alias("text"),
    )
    schema = StructType(
        [normalized.schema["conv_id"], *StructType.fromDDL(_FORMATTED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, block), group in groupby(rows, itemgetter("conv_id", "block")):
            for piece, chunk in enumerate(
                batched(
                    (Turn(row["role"], row["text"]) for row in group), turns_per_part
                )
            ):
                text, parsed = template.render(chunk)
                yield {
                    "conv_id": conv_id,
                    "part": (block, piece),
                    "n_turns": len(parsed),
                    "text": text,
                    "loss_spans": [
                        (start, end)
                        for turn, start, end in parsed
                        if turn.role in loss_roles
                    ],
                    "escaped_turns": sum(
                        end - start > len(turn.text) for turn, start, end in parsed
                    ),
                }

    ordered = normalized.repartition("conv_id", "block").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "role", "text"
    )
    return ordered.mapInArrow(
        lambda batches: _to_record_batches(render_parts(batches), arrow_schema), schema
    )


def _to_record_batches(
    parts: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for part in parts:
        buffer.append(part)
        buffered_chars += len(part["text"])
        if buffered_chars >= _CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def digest_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum formatted conversations to audit a training set against its source.

    Returns per `conv_id`: `n_turns`; `turns_sha256`, over each parsed role and text, both newline-terminated;
    `loss_chars` and `loss_sha256`, over the unescaped text in the loss spans; and `formatted_chars`.
    SHA-256 is sequential, so each conversation is streamed through a single task, one batch at a time.
    """
    digest_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType([formatted.schema["conv_id"], *StructType.fromDDL(digest_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        for rows in batched(
            (
                {"conv_id": key} | _digest_conversation(parts, template)
                for key, parts in conversations
            ),
            10_000,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    partitioned = formatted.select("conv_id", "part", "text", "loss_spans").repartition(
        "conv_id"
    )
    return partitioned.sortWithinPartitions("conv_id", "part").mapInArrow(
        compute_digests, schema
    )


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        text = part["text"]
        turns = [parsed_turn.turn for parsed_turn in template.parse(text)]
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(text)
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
