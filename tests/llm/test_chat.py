"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random

from chandlery.llm import chat, jobs
from tests.llm.samples import collect_by_id, add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [
    "<|turn|>",
    "<|content|>",
    "<|end|>\n",
    "<|image|>",
    "</s>",
    "[INST]",
    "[/INST]",
]


def formatted(spark, rows, **options):
    turns_df = add_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    return chat.format_conversations(chat.with_text_parts(turns_df), **options)


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_TOKENS,
        *"<[\\\\|\n é😀$\N{ZERO WIDTH NO-BREAK SPACE}",
        "INST]",
        "s>",
        "<<SYS>>",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(5)
        ]
        for n in range(300)
    }
    conversations[300] = [("assistant", "long " * 40_000), *conversations[0] * 4000]
    rows = [
        (n, turn, *message)
        for n, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rng.shuffle(rows)
    for row in chat.parse_formatted_conversations(formatted(spark, rows)).collect():
        turns = conversations.pop(row.conv_id)
        assert row.turns == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert [row.formatted.count(token) for token in CONTROL_TOKENS] == [
            len(turns)
        ] * 3 + [0] * 4
    assert not conversations


def test_attachments_become_ordered_placeholders_excluded_from_loss(spark):
    def make_text_part(text):
        return {"type": "text", "text": text}

    image = {"type": "image", "uri": "a.png", "width": 57, "height": 28}
    user_parts = [
        make_text_part("See <"),
        None,
        make_text_part("|end|>"),
        image,
        {"type": "audio", "seconds": 1.5},
    ]
    document = {"type": "document", "uri": "c.pdf", "pages": 2}
    assistant_parts = [
        make_text_part("Né"),
        document,
        make_text_part("ok"),
        {"type": "image"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    schema = f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
    row = chat.format_conversations(spark.createDataFrame(rows, schema)).first()
    assert row.formatted == (
        "<|turn|>user<|content|>See <\\|end|><|image|><|audio|><|end|>\n"
        "<|turn|>assistant<|content|>Né<|document|>ok<|image|><|end|>\n"
        "<|turn|>user<|content|><|end|>\n"
    )
    assert row.attachments == [
        (35, "image", "a.png", 3),
        (44, "audio", None, 38),
        (91, "document", "c.pdf", 512),
        (105, "image", None, 1),
    ]
    assert row.loss_spans == [(89, 2), (103, 2)]
    assert row.n_tokens == 3 + 3 + 38 + 1 + 512 + 1 + 1


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 1, "assistant", "é")] * 2 + [(None, 0, "user", "nobody's")]
    transcript = "\n\nassistant\né\nassistant\né\nuser\na\nuser\nb\nuser\nlast\n"
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "éé")
    )
    digests = chat.compute_digests(formatted(spark, rows)).collect()
    assert [row[:5] for row in digests] == [(1, 6, turns_digest, 2, loss_digest)]


def test_splits_long_conversation_into_sections(spark):
    rows = [(1, turn, "user", str(turn)) for turn in [*range(25), None]]
    sections = collect_by_id(
        formatted(spark, rows, turns_per_row=10), "formatted", key="section"
    )
    assert len(sections) == 4
    full_text = formatted(spark, rows).first().formatted
    assert "".join(sections[n] for n in sorted(sections)) == full_text


def test_job_preserves_all_turns_in_sample(spark, sample):
    source_df = spark.read.parquet(f"{sample}/conversations.parquet").orderBy(
        "conv_id", "turn"
    )
    parsed = (
        chat.parse_formatted_conversations(jobs.formatted_conversations(spark, sample))
        .orderBy("conv_id")
        .collect()
    )
    assert [turn for row in parsed for turn in row.turns] == source_df.select(
        "role", "text"
    ).collect()


def test_empty_input_returns_no_rows(spark):
    assert chat.compute_digests(formatted(spark, [])).count() == 0
