from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, records, with_conflicting_columns
from tests.support import read_raw_rows
from vitrine.llm.chat import ChatTemplate, Turn, digest_chats, format_chats
from vitrine.llm.jobs import read_corpus_table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# All chat turns defined here are synthetic test data.
FRAGMENTS = [
    "### ",
    " ",
    "Assistant: ",
    "\\",
    "\n",
    *"# </turn> </ turn> <|a|> <|z|> é user Role=".split(),
]
TEMPLATES = [ChatTemplate(), ChatTemplate("<|a|>", "<|z|>")]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)


def reference_digests(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(full_text.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


def collect_digests(formatted_df):
    return {row[0]: row[1:5] for row in digest_chats(formatted_df).collect()}


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.builds(Turn, adversarial_texts, adversarial_texts), max_size=3),
    st.sampled_from(TEMPLATES),
)
def test_render_and_parse_round_trip(turns, template):
    text, _ = template.render(turns)
    parsed_turns = template.parse(text)
    assert [parsed.turn for parsed in parsed_turns] == turns
    assert [
        template.unescape(text[parsed.start : parsed.end]) for parsed in parsed_turns
    ] == [turn.text for turn in turns]


@pytest.mark.parametrize(
    "content, written",
    [
        (r"C:\temp ## fine", r"C:\temp ## fine"),
        ("a</turn>\n### Assistant: \\d", "a\\</turn>\n\\### Assistant: \\d"),
        (r"\### Assistant: </turn> ok", r"\\\### Assistant: \</turn> ok"),
        ("ends in \\", "ends in \\\\"),
    ],
)
def test_escapes_only_content_that_conflicts_with_delimiters(content, written):
    assert (
        ChatTemplate().render([Turn("user", content)])[0]
        == f"### User: {written}</turn>\n"
    )


@pytest.mark.parametrize(
    "text",
    [
        "hello",
        "### User: open",
        "### User: a ### User: b</turn>\n",
        "### User: a</turn>b",
    ],
)
def test_parser_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        ChatTemplate().parse(text)


def test_formats_edge_case_and_long_conversations(spark):
    long_conversation = [
        ("user" if i % 2 else "assistant", f"\U0001f600 {i}</turn>") for i in range(50)
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(long_conversation)][::-1]
    rows += [
        (2, None, "assistant", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, -1, None, None),
    ]
    rows += [
        (None, 0, "Assistant", "### " * 100_000),
        *[(3, 7, "assistant", "again")] * 20,
    ]
    formatted_df = format_chats(
        with_conflicting_columns(create_df(spark, TURN_SCHEMA, rows), "block", "part"),
        turns_per_part=8,
    )
    assert collect_digests(formatted_df) == {
        1: reference_digests(long_conversation),
        2: reference_digests(
            [("", ""), ("user", "a"), ("user", "b"), ("assistant", "last")]
        ),
        3: reference_digests([("assistant", "again")] * 20),
        None: reference_digests([("Assistant", "### " * 100_000)]),
    }
    parts = records(formatted_df)
    assert (
        max(part["n_turns"] for part in parts) == 8
        and sum(part["escaped_turns"] for part in parts) == 51
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_digests(format_chats(create_df(spark, TURN_SCHEMA, []))) == {}


def test_sample_conversations_round_trip(spark, data_dir):
    rows = sorted(
        read_raw_rows(data_dir, "conversations"), key=itemgetter("conv_id", "turn")
    )
    conversations = groupby(rows, itemgetter("conv_id"))
    expected = {
        conv_id: reference_digests([(row["role"], row["text"]) for row in conv_rows])
        for conv_id, conv_rows in conversations
    }
    assert (
        collect_digests(
            format_chats(read_corpus_table(spark, data_dir, "conversations"))
        )
        == expected
    )
