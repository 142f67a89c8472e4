"""Chat template formatting and parsing for fine-tuning, using only native Spark expressions.

Consecutive turns with the same role form a block and are separated by a marker:

    <|start|>user<|message|>Hello<|next|>Anyone there?<|end|><|start|>assistant<|message|>Yes<|end|>

To prevent marker injection, control strings in roles and texts are escaped with a backslash after their first
character. Already escaped ones get an additional backslash. All other text is unchanged.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recension.llm.texts import sanitize_text
from recension.plans import along
from recension.plans.groups import SkewAwareGroups

MAX_PART_CHARS = 1_000_000
MAX_PART_TURNS = 500


@dataclass(frozen=True)
class ChatTemplate:
    """The four chat markers, plus reserved strings that the model's tokenizer treats as special tokens."""

    start: str = "<|start|>"
    message: str = "<|message|>"
    next: str = "<|next|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        forbidden = {"\\", *(control[:1] for control in self._controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "a control string needs a first character that occurs only first, more, and no backslash"
            )
        if any(
            control.startswith(prefix)
            for control, prefix in permutations(self._controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_character, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_character + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns, as an array of (`role`, `text`) structs."""

        def parse_block(block: Column) -> Column:
            role = self.unescape(F.substr(block[0], F.lit(len(self.start) + 1)))
            texts = F.split(block[1], re.escape(self.next))
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        blocks = F.array_remove(F.split(formatted, re.escape(self.end)), "")
        headers_and_bodies = F.transform(
            blocks, lambda block: F.split(block, re.escape(self.message))
        )
        return F.flatten(F.transform(headers_and_bodies, parse_block))

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by `loss_spans`, concatenated without a separator."""
        texts = F.transform(
            loss_spans,
            lambda span: formatted.substr(span.start + 1, span.end - span.start),
        )
        return F.array_join(F.transform(texts, lambda text: self.unescape(text)), "")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.message, self.next, self.end, *self.reserved)

    @property
    def _first_character(self) -> str:
        """Matches the first character of a control string, escaped or not."""
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_chars: int = MAX_PART_CHARS,
    part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as (`conv_id`, `part`, `n_turns`, `text`, `loss_spans`).

    Loss spans (`start`, `end`; zero-based code point offsets, end exclusive) cover only the texts of `loss_roles`.

    Each conversation produces one row (part 0) unless it exceeds `part_chars` or `part_turns`. Longer conversations
    are split at turn boundaries into well-formed parts, so no row or task has to hold an unbounded conversation.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept. A null role or text is
    treated as empty, and rows with a null `conv_id` form a single conversation.
    """
    clean_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    numbered_df = SkewAwareGroups(clean_df, ["conv_id"]).scan(
        clean_df,
        ["turn IS NULL", "turn", "role", "text"],
        position=along.position(),
        chars=along.running_sum("length(text)"),
    )
    part = F.expr(
        f"(position - 1) DIV {part_turns} + (chars - length(text)) DIV {part_chars}"
    )
    turn = F.struct(
        "position",
        *(template.escape(F.col(name)).alias(name) for name in ("role", "text")),
    )
    parts_df = numbered_df.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    segments = F.col("pieces")
    return parts_df.withColumn(
        "pieces",
        _render_turns(_merge_adjacent_turns(F.col("turns")), template, loss_roles),
    ).select(
        "conv_id",
        "part",
        F.size(segments).cast("long").alias("n_turns"),
        F.array_join(
            F.transform(segments, lambda seg: F.concat(seg.lead, seg.text, seg.tail)),
            "",
        ).alias("text"),
        _compute_loss_spans(segments).alias("loss_spans"),
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (`role`, `texts`) blocks."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.array_append(last_block.texts, turn.text)
        )
        new_block = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        merged_blocks = F.array_append(
            F.slice(blocks, 1, F.size(blocks) - 1), extended_block
        )
        return F.when(last_block.role == turn.role, merged_blocks).otherwise(
            F.array_append(blocks, new_block)
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _render_turns(
    blocks: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Render each turn as a struct of prefix (`lead`), `text`, suffix (`tail`) and loss mask flag (`learnt`)."""

    def render_block(block: Column) -> Column:
        header = F.concat(F.lit(template.start), block.role, F.lit(template.message))
        return F.transform(
            block.texts,
            lambda text, index: F.struct(
                F.when(index == 0, header).otherwise(template.next).alias("lead"),
                text.alias("text"),
                F.when(index == F.size(block.texts) - 1, template.end)
                .otherwise("")
                .alias("tail"),
                block.role.isin(*loss_roles).alias("learnt"),
            ),
        )

    return F.flatten(F.transform(blocks, render_block))


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc.written + F.length(segment.lead)
        end = start + F.length(segment.text)
        with_span = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment.learnt & (segment.text != ""), with_span).otherwise(
            acc.spans
        )
        return F.struct(
            (end + F.length(segment.tail)).alias("written"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("written"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(segments, initial, add_segment, lambda acc: acc.spans)
