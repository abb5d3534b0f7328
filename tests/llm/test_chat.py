"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from separatrix.llm import ChatTemplate, PartVisitor, jobs
from separatrix.llm.chat import BODY, END, PART_FIELDS, PLACEHOLDERS, TURN
from tests.compare import assert_rows_equal
from tests.frames import frame, get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, make_text

TURNS_SCHEMA = "conv_id long, turn long, role string"
PARTS_SCHEMA = f"parts array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>>"
CONTROL_TOKENS = [TURN, BODY, END, *PLACEHOLDERS.values(), *PartVisitor().reserved]


def test_formats_parts_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Compare é "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"text": " with <|image|> "},
        {"type": "audio", "uri": "b.wav", "seconds": 2.02},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        None,
        {"type": "video"},
    ]
    assistant_parts += [
        {"type": "audio", "seconds": float("nan")},
        {"type": "image", "width": -1},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "assistant", None),
    ]
    chat = (
        ChatTemplate()
        .format(frame(spark, f"{TURNS_SCHEMA}, {PARTS_SCHEMA}", rows))
        .first()
    )

    response = "<|document|><|document|><|audio|><|image|>"
    assert chat.formatted == (
        "<|turn|>user<|body|>Compare é <|image|> with &#60;|image|> <|audio|><|end|>"
        f"<|turn|>assistant<|body|>{response}<|end|><|turn|>assistant<|body|><|end|>"
    )
    assert list(map(tuple, chat.attachments)) == [
        *(("image", "a.png", 6), ("audio", "b.wav", 51), ("document", "c.pdf", 768)),
        *(("document", None, 256), ("audio", None, 1), ("image", None, 1)),
    ]
    assert chat.attachment_tokens == 6 + 51 + 768 + 256 + 2
    loss_bytes = [
        chat.formatted.encode()[start:][:length] for start, length in chat.loss_spans
    ]
    assert loss_bytes == [response.encode(), b""]


def test_escaping_is_lossless_and_prevents_control_token_injection(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_TOKENS,
        "&#60;",
        "&#38;",
        "&#",
        "&",
        "<",
        "[",
        "\\",
        "$1",
        "\n",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(300)]
    split_offsets = [rng.randrange(len(text)) for text in texts]
    rows = [
        (n, 0, text, [{"text": text[:offset]}, {"text": text[offset:]}])
        for n, (text, offset) in enumerate(zip(texts, split_offsets))
    ]
    template = ChatTemplate()
    chats = template.format(frame(spark, f"{TURNS_SCHEMA}, {PARTS_SCHEMA}", rows))
    for chat in chats.withColumn("turns", template.parse(F.col("formatted"))).collect():
        assert list(map(tuple, chat.turns)) == [(texts[chat.conv_id],) * 2]
        assert sum(map(chat.formatted.count, CONTROL_TOKENS)) == 3


def test_segments_are_size_bounded_and_concatenate_to_full_conversation(
    spark, many_partitions
):
    roles = ["assistant", "user", None]
    rows = [
        (7, n // 2, roles[n % 3], [{"text": make_text(n, 5, "fr")}]) for n in range(600)
    ]
    rows += [
        (None, n or None, "assistant", [{"text": "</s>"}, {"type": "image"}])
        for n in range(9)
    ]
    rows += [*rows[-9:], (8, 0, "user", None)]
    turns = frame(spark, f"{TURNS_SCHEMA}, {PARTS_SCHEMA}", rows).withColumn(
        "segment", F.lit(-1)
    )
    template = ChatTemplate()
    segments = template.format_segments(turns, 500).orderBy("segment").collect()
    assert max(len(segment.formatted.encode()) for segment in segments) < 600

    def concat_content(chats):
        loss_bytes = [
            c.formatted.encode()[start:][:length]
            for c in chats
            for start, length in c.loss_spans
        ]
        return (
            "".join(c.formatted for c in chats),
            loss_bytes,
            [a for c in chats for a in c.attachments],
        )

    for chat in template.format(turns).collect():
        assert concat_content(
            [s for s in segments if s.conv_id == chat.conv_id]
        ) == concat_content([chat])
    assert template.format_segments(turns.limit(0), 500).collect() == []


def digests(rows):
    chats = {}
    rows = [
        (conv, n is None, n or 0, role or "", text or "")
        for conv, n, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(rows, key=lambda row: row[1:]):
        chats.setdefault(conv_id, []).append((role, text))
    for conv_id, turns in chats.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": sha256(
                "".join(f"{r}\n{t}\n" for r, t in turns).encode()
            ).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
        }


def test_round_trips_edge_cases_tied_turns_and_long_conversations(spark):
    roles = ["assistant", "user", None, "tool"]
    rows = [
        (n % 3 or None, n // 5 or None, roles[n % 4], t)
        for n, t in enumerate(EDGE_CASE_TEXTS * 3)
    ] * 2
    rows += [(7, n, roles[n % 2], make_text(n, 20, "fr") + "</s>") for n in range(3000)]
    rows += [(8, 0, "user", make_text(0, 50_000))]
    turns = frame(spark, f"{TURNS_SCHEMA}, text string", rows).withColumn(
        "formatted", F.lit(1)
    )
    result = jobs.chat_digests(turns.repartition(3))
    assert_rows_equal(result.drop("formatted_chars"), digests(rows))
    assert jobs.chat_digests(turns.limit(0)).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_tables):
    turns = jobs.read_corpus_table(spark, small_tables.dir, "conversations")
    plan = get_physical_plan(jobs.chat_digests(turns))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert_rows_equal(
        jobs.chat_digests(turns).drop("formatted_chars"), digests(turns.collect())
    )


def test_segmenting_long_conversation_preserves_digests(spark, many_partitions):
    long_chat = [
        (None, n, ["user", "assistant"][n % 2], f"{make_text(n, 20)}</s>")
        for n in range(300)
    ]
    turns = frame(
        spark,
        f"{TURNS_SCHEMA}, text string",
        [*long_chat, *long_chat[:5], (2, None, None, None)],
    )
    segmented_df = jobs.chat_digests(turns, segment_bytes=2000)
    assert "segment" in get_physical_plan(
        segmented_df
    ) and "Python" not in get_physical_plan(segmented_df)
    assert_rows_equal(segmented_df, jobs.chat_digests(turns))
