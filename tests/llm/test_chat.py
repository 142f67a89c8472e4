"""All conversations here are made up, and many imitate control strings on purpose."""

import random
import re

import pytest
from pyspark.sql import functions as F

from recension.llm.chat import ChatTemplate, format_conversations
from tests.helpers import collect_dicts, create_df, get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

INST_TEMPLATE = ChatTemplate("<s>", "[INST]", "[/INST]", "</s>", reserved=())


def create_turns_df(spark, rows):
    records = [
        dict(zip(("conv_id", "turn", "role", "text"), row, strict=True)) for row in rows
    ]
    return add_conflicting_columns(
        create_df(
            spark, records, "conv_id bigint, turn bigint, role string, text string"
        ).repartition(3)
    )


def parse_formatted_conversations(formatted_df, template):
    """Return the parsed turns and the text selected by the loss mask for each conversation."""
    text_col, result = F.col("text"), {}
    parts_df = formatted_df.select(
        "conv_id",
        "part",
        template.parse(text_col),
        template.masked_text(text_col, F.col("loss_spans")),
    )
    for conv_id, _, turns, loss_text in collect_sorted_rows(parts_df):
        prev_turns, prev_loss_text = result.get(conv_id, ([], ""))
        result[conv_id] = (
            prev_turns + [(turn["role"], turn["text"]) for turn in turns],
            prev_loss_text + loss_text,
        )
    return result


def expected_conversations(rows):
    result = {}
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    )
    for conv_id, _, role, text in sorted_rows:
        turns, loss_text = result.get(conv_id, ([], ""))
        result[conv_id] = (
            [*turns, (role or "", text or "")],
            loss_text + (text or "") * (role == "assistant"),
        )
    return result


def test_consecutive_turns_with_same_role_share_a_block(spark):
    rows = [(1, 3, "assistant", "é😀"), (1, 1, "user", "a<b \\n")]
    rows += [(1, 2, "user", "</s>"), (1, 9, "assistant", "<|end|>")]
    formatted_df = format_conversations(create_turns_df(spark, rows))
    (row,) = collect_dicts(formatted_df)
    assert row["text"] == (
        r"<|start|>user<|message|>a<b \n<|next|><\/s><|end|><|start|>assistant<|message|>é😀<|next|><\|end|><|end|>"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "é😀",
        r"<\|end|>",
    ]
    assert (row["part"], row["n_turns"]) == (0, 4) and not re.search(
        "Python|Arrow", get_query_plan(formatted_df)
    )


@pytest.mark.parametrize("template", [ChatTemplate(), INST_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    control_strings = [
        template.start,
        template.message,
        template.next,
        template.end,
        "[INST]",
        "</s>",
    ]
    fragments = [
        *control_strings,
        *(control[1:] for control in control_strings),
        "<",
        "[",
        "\\",
        "\\\\",
        "$1",
        "\n",
        "x",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(8)]),
            rng.choice(
                ["user", "assistant", "assistant", None, generate_adversarial_text()]
            ),
            text,
        )
        for text in [
            *EDGE_CASE_TEXTS,
            generate_text(0, 200_000),
            *(generate_adversarial_text() for _ in range(500)),
        ]
    ]
    rows += rows[-20:]
    assert parse_formatted_conversations(
        format_conversations(create_turns_df(spark, rows), template), template
    ) == expected_conversations(rows)


def test_splits_long_conversation_into_bounded_parts(spark, as_if_large):
    rows = [
        (0, turn, ("user", "assistant", "assistant")[turn % 3], "w" * (turn % 50))
        for turn in range(900)
    ]
    rows += [(1, 0, "user", "short")]
    formatted_df = format_conversations(
        create_turns_df(spark, rows), part_chars=400, part_turns=20
    )
    assert parse_formatted_conversations(
        formatted_df, ChatTemplate()
    ) == expected_conversations(rows)
    assert all(
        n_turns <= 20 and text.count("w") < 450
        for n_turns, text in collect_sorted_rows(formatted_df, "n_turns", "text")
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_turns_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "markers",
    [{"end": "<<end>>"}, {"end": "<|start|>x"}, {"next": "|"}, {"next": "<a\\b>"}],
)
def test_rejects_unparseable_markers(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**markers)
