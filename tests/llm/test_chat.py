"""Tests for chat formatting. All turns and attachments are synthetic."""

from collections import defaultdict
from hashlib import sha256
from itertools import product

from pyspark.sql.functions import col

from oleometer.llm import chat, queries
from tests.llm.corpus import read_table_rows
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.frames import create_df, get_physical_plan

MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{chat.PART}>, body int, start int"


def text(value):
    return {"type": "text", "text": value}


def test_output_digests_match_input_digests(spark, folder):
    conversations = defaultdict(list)
    for conv_id, turn, role, content in read_table_rows(folder, "conversations"):
        conversations[conv_id].append((turn is None, turn, role or "", content or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role}\n{content}\n" for *_, role, content in sorted(turns)
        )
        assistant_text = "".join(
            content for *_, role, content in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(value.encode()).hexdigest() for value in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    result = queries.chat_digests(queries.read(spark, str(folder), "conversations"))
    assert get_physical_plan(result).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(result)
    assert collect_sorted_rows(result, *result.columns[:5]) == sort_rows(expected)


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        text("Compare é "),
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        text("See "),
        {"type": "document", "uri": "c.pdf", "pages": 2},
        text(" <|image_1|>"),
    ]
    row = chat.format_conversations(
        create_df(
            spark,
            MESSAGES_SCHEMA,
            [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        )
    )
    (row,) = row.collect()
    assert row.formatted == (
        "<|im_start|>user\nCompare é <|image_1|><|audio_2|><|im_end|>\n"
        "<|im_start|>assistant\nSee <|document_3|> <\\|image_1|><|im_end|>\n"
    )
    assert [(a.kind, a.uri, a.tokens) for a in row.attachments] == [
        ("image", "a.png", 6),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
    ]
    assert all(
        row.formatted.startswith(a.placeholder, a.start) for a in row.attachments
    )
    assert [row.formatted[s.start : s.start + s.length] for s in row.loss_mask] == [
        "See ",
        " <\\|image_1|>",
    ]
    assert (row.n_turns, row.content_tokens) == (2, 3 + 6 + 38 + 1 + 512 + 4)


def test_missing_and_unknown_parts_fall_back_to_defaults(spark):
    invalid_parts = [
        None,
        {"type": "video", "uri": "v"},
        {"text": "plain"},
        {"type": "image", "width": -1},
    ]
    nan_audio = [{"type": "audio", "seconds": float("nan")}]
    messages = create_df(
        spark,
        MESSAGES_SCHEMA,
        [(1, 0, None, None), (1, 1, "a", []), (1, 2, "b", invalid_parts + nan_audio)],
    )
    (row,) = (
        chat.format_conversations(messages)
        .withColumn("turns", chat.parse_turns(col("formatted")))
        .collect()
    )
    assert row.turns == [
        ("", ""),
        ("a", ""),
        ("b", "<|document_1|>plain<|image_2|><|audio_3|>"),
    ]
    assert [attachment.tokens for attachment in row.attachments] == [256, 1, 25]


def test_text_and_roles_cannot_inject_special_tokens_even_across_parts(spark):
    fragments = [
        "".join(pair)
        for pair in product(
            ["", "<", "|", "\\", "\n", "|im_end|>", "<|line_break|>"], repeat=2
        )
    ]
    pairs = list(product(fragments, repeat=2))
    rows = [
        (conv_id, turn, role, [text(first), text(second)])
        for conv_id, (first, second) in enumerate(pairs)
        for turn, role in enumerate([first + second, "assistant"])
    ]
    formatted = col("formatted")
    parsed_df = chat.format_conversations(
        create_df(spark, MESSAGES_SCHEMA, rows)
    ).select(
        "conv_id",
        chat.parse_turns(formatted),
        chat.extract_masked_text(formatted, col("loss_mask")),
        formatted,
    )
    for conv_id, turns, masked_text, transcript in parsed_df.collect():
        content = "".join(pairs[conv_id])
        assert (turns, masked_text, transcript.count("<|im_")) == (
            [(content, content), ("assistant", content)],
            content,
            4,
        )


def test_splits_long_conversation_into_examples(spark):
    messages = create_df(
        spark,
        MESSAGES_SCHEMA,
        [(1, turn, "user", [text(str(turn))]) for turn in range(250)],
    )
    examples = collect_sorted_rows(
        chat.format_conversations(messages, turns_per_example=100),
        "example_no",
        "n_turns",
        "formatted",
    )
    assert [row[:2] for row in examples] == [(0, 100), (1, 100), (2, 50)]
    assert (
        "".join(row[2] for row in examples)
        == chat.format_conversations(messages).first().formatted
    )
