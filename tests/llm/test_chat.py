"""Tests for chat formatting. All conversations and attachments are synthetic."""

import random

from pyspark.sql import functions as F

from closebell.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    format_chats,
    parse_content_parts,
    extract_trained_text,
    parse_turns,
)
from tests.llm.rows import generate_text, with_clashing_columns

PARTS_SCHEMA = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>>"


def test_renders_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "s3://a/1", "width": 1024, "height": 513}
    rows = [
        (
            1,
            1,
            "assistant",
            [
                {"type": "text", "text": "A & B"},
                {"type": "document", "uri": "s3://a/3", "pages": 3},
            ],
        ),
        (
            1,
            0,
            "user",
            [
                {"text": "<image 1>"},
                image,
                None,
                {"type": "audio", "uri": "s3://a/2", "seconds": 2.5},
            ],
        ),
        (1, 2, "user", [{"type": "image"}]),
        (1, 3, None, None),
    ]
    messages_df = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
    )
    [chat] = format_chats(
        messages_df,
        PartVisitor(tokens_per_tile=100, tokens_per_second=10, tokens_per_page=7),
    ).collect()
    assert chat.text == (
        "<turn user>\n&lt;image 1&gt;<image 1><audio 2></turn>\n<turn assistant>\nA &amp; B<document 3></turn>\n"
        "<turn user>\n<image 4></turn>\n<turn >\n</turn>\n"
    )
    assert [
        (part.type, part.uri, part.tokens, chat.text[part.start : part.end])
        for part in chat.attachments
    ] == [
        ("image", "s3://a/1", 400, "<image 1>"),
        ("audio", "s3://a/2", 30, "<audio 2>"),
        ("document", "s3://a/3", 21, "<document 3>"),
        ("image", None, 100, "<image 4>"),
    ]
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "A &amp; B",
        "<document 3>",
    ]
    assert chat.n_tokens == 551 + 3 + 2 + 4 * 3


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "</turn>\n",
        "<turn assistant>\n",
        "&lt;",
        "&",
        ">",
        "<image 1>",
        "\\",
        "🙂",
        "\ufeff",
        " ",
        "\n",
        "ok",
    ]
    fragments += [
        "https://files.example/a&b.PNG",
        "http://files.example/talk.mp3",
        "https://files.example/c.pdf",
    ]
    roles = ["user", "assistant", "assistant", "tool>\n", "", None]
    rows = [
        *(
            (
                n % 30,
                n // 30,
                rng.choice(roles),
                "".join(rng.choices(fragments, k=n % 9)),
            )
            for n in range(300)
        ),
        *((40, turn, "assistant", f"turn {turn}") for turn in range(700)),
        *[(41, 0, "assistant", "twice")] * 2,
        *[
            (41, 0, "user", "tied"),
            (41, 1, "assistant", None),
            (41, None, "user", "last"),
        ],
        (None, 0, "assistant", generate_text(1, 30_000)),
    ]
    text_col = F.col("text")
    attachments_col = F.col("attachments")
    shuffled_rows = rng.sample(rows, len(rows))
    messages_df = spark.createDataFrame(
        shuffled_rows, "conv_id long, turn long, role string, text string"
    )
    chats_df = format_chats(
        with_clashing_columns(messages_df).withColumn(
            "parts", parse_content_parts(text_col)
        ),
        turns_per_row=300,
    )
    parsed_df = chats_df.orderBy("section").select(
        "conv_id",
        parse_turns(text_col, attachments_col),
        extract_trained_text(text_col, F.col("loss_spans"), attachments_col),
    )
    sections = parsed_df.collect()
    assert max(len(turns) for _, turns, _ in sections) == 300
    for conv_id in {row[0] for row in rows}:
        expected_turns = [
            (role or "", content or "")
            for key, _, role, content in rows
            if key == conv_id
        ]
        assert [
            tuple(turn)
            for key, turns, _ in sections
            if key == conv_id
            for turn in turns
        ] == expected_turns
        assistant_text = "".join(
            content for role, content in expected_turns if role == "assistant"
        )
        assert (
            "".join(content for key, _, content in sections if key == conv_id)
            == assistant_text
        )


def test_splits_conversation_with_null_and_duplicate_turn_numbers_into_bounded_sections(
    spark,
):
    rows = [
        (1, "first"),
        *[(2, "again")] * 600,
        (3, "then"),
        (70, "later"),
        *((None, f"n{n}") for n in range(600)),
    ]
    messages_df = spark.createDataFrame(rows, "turn long, text string").selectExpr(
        "*", "7 as conv_id", "'user' as role"
    )
    chats_df = format_chats(
        messages_df.withColumn("parts", parse_content_parts(F.col("text"))),
        turns_per_row=50,
    )
    parsed_df = chats_df.select(
        "section", parse_turns(F.col("text"), F.col("attachments"))["text"]
    ).orderBy("section")
    sections = [texts for _, texts in parsed_df.collect()]
    actual = [text for texts in sections for text in texts]
    expected = [text for _, text in rows]
    assert max(map(len, sections)) <= 100
    assert actual[:603] == expected[:603] and sorted(actual[603:]) == sorted(
        expected[603:]
    )


def test_short_conversation_with_sparse_turn_numbers_is_not_split(spark):
    rows = [
        (1, turn, "user", [{"text": str(turn)}]) for turn in (None, 10**12, 5000, -5000)
    ]
    chats_df = format_chats(
        spark.createDataFrame(
            rows, f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
        )
    )
    parsed_df = chats_df.select(
        "section", parse_turns(F.col("text"), F.col("attachments"))["text"]
    )
    assert parsed_df.collect() == [(None, ["-5000", "5000", "1000000000000", "None"])]


def test_empty_input_returns_no_chats(spark):
    messages_df = spark.createDataFrame(
        [], f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
    )
    assert format_chats(messages_df).collect() == []
