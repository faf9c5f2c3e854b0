"""All conversations in this module are synthetic test data."""

import hashlib
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat import (
    Flattener,
    TokenRates,
    format_conversations,
    parse_turns,
    text_parts,
)
from tallyhouse.llm.chat_audit import audit_formatting
from tallyhouse.llm.corpus import load
from tests import support
from tests.support import NO_COALESCE_CONF, assert_same_rows, create_df, read_table_rows

TEXT_MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGE_PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
MARKUP_TEXT_STRATEGY = st.lists(
    st.sampled_from(["<", "\\", "turn>", "/turn>", "<body>", "<image:1>", "\n", "é"])
).map("".join)


def compute_expected_digests(messages):
    sorted_messages = sorted(
        messages,
        key=lambda m: (str(m[0]), m[1] is None, m[1] or 0, m[2] or "", m[3] or ""),
    )
    for conv_id, conv_messages in groupby(sorted_messages, lambda message: message[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_messages]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_sha, loss_text_sha = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_sha, len(loss_text), loss_text_sha


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "Is <image:9> like "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "c.pdf"},
        {"type": "note", "text": "🙂"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, None, None)]
    messages_df = create_df(
        spark,
        f"conv_id int, turn int, role string, parts array<{MESSAGE_PART_TYPE}>",
        rows,
    )
    (chunk,) = format_conversations(messages_df).collect()
    assert chunk.text == (
        "<turn>user<body>Is <\\image:9> like <image:1><audio:2></turn>\n"
        "<turn>assistant<body>See <document:3>🙂</turn>\n<turn><body></turn>\n"
    )
    assert [chunk.text[start:end] for start, end in chunk.loss_spans] == ["See ", "🙂"]
    assert [(a.uri, a.tokens) for a in chunk.attachments] == [
        ("a.png", 6),
        ("b.wav", 38),
        ("c.pdf", 256),
    ]
    assert all(
        chunk.text.startswith(f"<{a.type}:{a.number}>", a.start)
        for a in chunk.attachments
    )
    assert (chunk.n_turns, chunk.attachment_tokens, chunk.expanded_tokens) == (
        3,
        300,
        3 * 4 + 5 + 300,
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(MARKUP_TEXT_STRATEGY, st.lists(MARKUP_TEXT_STRATEGY))))
def test_markup_in_role_or_text_cannot_inject_a_turn(turns):
    flattener = Flattener(TokenRates(), "assistant")
    for role, texts in turns:
        flattener.add_turn(role, [{"type": "text", "text": text} for text in texts])
    assert list(parse_turns(flattener.result()["text"])) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_splits_long_conversation_at_turn_boundaries_without_losing_turns(spark):
    messages_df = create_df(
        spark,
        TEXT_MESSAGE_SCHEMA,
        [(1, turn, "user", str(turn)) for turn in range(100)],
    )
    with_parts_df = messages_df.withColumn("parts", text_parts("text"))
    chunks = sorted(
        format_conversations(
            with_parts_df, turns_per_section=40, chars_per_piece=200
        ).collect()
    )
    assert [text for chunk in chunks for _, text in parse_turns(chunk.text)] == list(
        map(str, range(100))
    )
    assert {chunk.section for chunk in chunks} == {0, 1, 2} and max(
        len(chunk.text) for chunk in chunks
    ) < 240


def test_typical_edge_case_and_very_long_conversations_round_trip(spark, small_dir):
    messages = [
        tuple(row.values()) for row in read_table_rows(small_dir, "conversations")
    ]
    messages += [
        (-1, turn, ("user", "assistant")[turn % 2], f"<{turn}\\")
        for turn in range(-1500, 3000)
    ]
    messages += [
        (-2, 0, "user", "b"),
        (-2, 0, "user", "a"),
        (-2, 0, "user", "a"),
        (-2, None, "assistant", "last"),
    ]
    messages += [
        (-3, 0, None, None),
        (-3, 1, "assistant", "語" * 1_200_000),
        (-3, 2, "assistant", ""),
    ]
    messages += [(None, 5, "x", "y")]
    with support.settings(spark, NO_COALESCE_CONF):
        audit_df = audit_formatting(create_df(spark, TEXT_MESSAGE_SCHEMA, messages))
        assert_same_rows(
            audit_df.drop("formatted_chars"), list(compute_expected_digests(messages))
        )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert audit_formatting(load(spark, empty_corpus, "conversations")).collect() == []
