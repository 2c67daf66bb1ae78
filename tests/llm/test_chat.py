"""Tests that chat formatting round-trips losslessly. All conversations are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.chat import (
    PART_FIELDS,
    assemble_examples,
    format_parts,
    extract_loss_text,
)
from gaugeflow.llm.jobs import build_chat_examples, compute_conversation_digests
from gaugeflow.sources.tables import create_small_df
from tests.compare import rows
from tests.llm.corpus import with_colliding_columns, make_text
from tests.support import physical_plan

pytestmark = pytest.mark.side_by_side

TURN_SCHEMA = "conv_id bigint, turn bigint, role string"


def make_typed_turns(spark, records):
    part_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in PART_FIELDS.items()
    )
    return with_colliding_columns(
        create_small_df(
            spark, records, f"{TURN_SCHEMA}, parts array<struct<{part_schema}>>"
        )
    )


def format_conversations(turns, **options):
    return assemble_examples(format_parts(turns, **options))


def text(content: str | None) -> dict:
    return {"type": "text", "text": content}


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    image = {"type": "image", "uri": "a.png", "width": 57, "height": 56}
    audio = {"type": "audio", "uri": "b.wav", "seconds": 2.01}
    document = {"type": "document", "uri": "c.pdf", "pages": 2}
    records = [
        (1, 1, "assistant", [text("😀 see "), document, text(" & <image 1/>")]),
        (1, 0, "user", [image, text("What?"), audio]),
    ]
    examples = format_conversations(make_typed_turns(spark, records))
    assert not re.search("Python|Pandas|Arrow", physical_plan(examples))

    loss_text = extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    (example,) = examples.withColumn("learned", loss_text).collect()
    assert example.formatted == (
        '<turn role="user"><image 1/>What?<audio 2/></turn>\n'
        '<turn role="assistant">😀 see <document 3/> &amp; &lt;image 1/&gt;</turn>\n'
    )
    assert example.learned == "😀 see  & <image 1/>"
    formatted = example.formatted
    assert [
        (a.uri, a.tokens, formatted[a.start :][: a.length]) for a in example.attachments
    ] == [
        ("a.png", 6, "<image 1/>"),
        ("b.wav", 51, "<audio 2/>"),
        ("c.pdf", 1500, "<document 3/>"),
    ]
    assert example.attachment_tokens == 1557


def test_handles_missing_parts_and_invalid_attachment_sizes(spark):
    huge_image = {"type": "image", "width": 2**31 - 1, "height": 2**31 - 1}
    invalid_parts = [{"type": "image"}, huge_image, {"type": "document", "pages": -1}]
    invalid_parts += [
        {"type": "audio", "seconds": s} for s in (None, float("nan"), float("inf"))
    ]
    records = [
        (1, 0, None, None),
        (1, 1, "assistant", []),
        (1, 2, "assistant", [None, text(None), {"type": "hologram", "text": "hi"}]),
        (2, 0, "user", invalid_parts),
    ]
    first, second = (
        format_conversations(make_typed_turns(spark, records))
        .orderBy("conv_id")
        .collect()
    )
    assert first.formatted == (
        '<turn role=""></turn>\n<turn role="assistant"></turn>\n<turn role="assistant">hi</turn>\n'
    )
    assert (len(first.loss_spans), first.attachments, first.attachment_tokens) == (
        1,
        [],
        0,
    )
    assert [attachment.tokens for attachment in second.attachments] == [
        1024,
        1024,
        750,
        25,
        25,
        25,
    ]


def make_image_conversation(turn_numbers) -> list[tuple]:
    """Build one conversation with the given turn numbers and an image in every user turn."""
    return [
        (
            (1, turn, "assistant", [text(f"a<{n}")])
            if n % 2
            else (
                1,
                turn,
                "user",
                [{"type": "image", "uri": f"{n // 2 + 1}.png"}, text("?")],
            )
        )
        for n, turn in enumerate(turn_numbers)
    ]


def test_long_conversation_is_one_example_regardless_of_slicing_and_turn_numbers(
    as_if_large,
):
    (example,) = format_conversations(
        make_typed_turns(as_if_large, make_image_conversation(range(300)))
    ).collect()
    placeholders = [
        (a.uri, example.formatted[a.start :][: a.length]) for a in example.attachments
    ]
    assert placeholders == [(f"{n}.png", f"<image {n}/>") for n in range(1, 151)]
    loss_texts = [
        example.formatted[start:][:length] for start, length in example.loss_spans
    ]
    assert loss_texts == [f"a&lt;{n}" for n in range(1, 300, 2)]

    renumbered = make_typed_turns(
        as_if_large, make_image_conversation(range(-500, 29_500, 100))
    )
    assert format_conversations(renumbered, long_conversation=10).collect() == [example]
    assert format_conversations(make_typed_turns(as_if_large, [])).count() == 0


def test_duplicate_rows_with_null_turn_are_spread_across_partitions(as_if_large):
    turns = make_typed_turns(as_if_large, [(None, None, "user", [text("a")])] * 3000)
    segments = format_parts(turns).select(
        "offset", F.length("segment"), F.spark_partition_id()
    )
    offsets, (length, *_), partition_ids = zip(*sorted(segments.collect()))
    assert (
        offsets == tuple(range(0, 3000 * length, length))
        and len(set(partition_ids)) > 1
    )


def test_examples_are_split_only_before_a_user_turn(spark, tmp_path):
    turns = make_typed_turns(
        spark, [(1, -1, "system", [text("Hi")]), *make_image_conversation(range(70))]
    )
    turns.write.parquet(str(tmp_path / "conversations.parquet"))
    (unsplit,) = build_chat_examples(spark, str(tmp_path)).collect()
    first, second = (
        build_chat_examples(spark, str(tmp_path), 32).orderBy("example").collect()
    )
    assert first.formatted + second.formatted == unsplit.formatted
    assert second.formatted.startswith('<turn role="user"><image 33/>')
    assert second.attachments[0].start == len('<turn role="user">')
    assert second.formatted[second.loss_spans[0].start :].startswith("a&lt;65</turn>")


def test_arbitrary_roles_and_text_round_trip(as_if_large):
    rng = random.Random(1)
    fragments = [
        "</turn>\n",
        '<turn role="',
        '">',
        "&lt;",
        "&amp;",
        "&",
        "\\",
        "### ",
        "\n",
        "😀",
        "a",
    ]

    def random_content() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", None, 'x">y</turn>\n"']
    conversations = {
        conv_id: [
            (turn, rng.choice(roles), random_content()) for turn in range(n_turns)
        ]
        for conv_id, n_turns in ((1, 1), (2, 9), (3, 300), (None, 3))
    }
    conversations[4] = [(0, "assistant", None), (1, "assistant", make_text(100_000, 1))]
    conversations[5] = [
        *[(0, "assistant", "tie")] * 2,
        (0, "user", "tie"),
        (None, "user", "last"),
    ]

    def expected_digests(conv_id: int | None, turns: list[tuple]) -> tuple:
        full_text = "".join(
            f"{role or ''}\n{content or ''}\n" for _, role, content in turns
        )
        loss_text = "".join(
            content or "" for _, role, content in turns if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (full_text, loss_text)
        )
        return conv_id, len(turns), full_digest, len(loss_text), loss_digest

    records = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    rng.shuffle(records)
    turns = with_colliding_columns(
        create_small_df(as_if_large, records, f"{TURN_SCHEMA}, text string")
    )
    actual = rows(compute_conversation_digests(turns).drop("formatted_chars"))
    assert set(actual) == {
        expected_digests(*conversation) for conversation in conversations.items()
    }
