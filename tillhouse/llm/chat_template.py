"""Renders canonical turns as a single training text with a loss mask, using only built-in Spark functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import evaluate_once, expand_struct

# Control strings from common chat templates, which a tokenizer might treat as special tokens if left in the text.
COMMON_CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped: backslashes are doubled, and a backslash is inserted after the first character of any
    marker or ``reserved`` string. This prevents turn injection, and unescaping restores the original text.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = COMMON_CONTROL_STRINGS
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = self.control_strings[:3]
        if len(set(markers)) < 3 or any(
            len(control) < 2 or "\\" in control for control in self.control_strings
        ):
            raise ValueError(
                "markers must differ, and control strings need two characters and no backslash"
            )
        suffixes = [
            marker[start:] for marker in markers for start in range(1, len(marker))
        ]
        has_nested_marker = any(
            inner in outer for inner in markers for outer in markers if inner != outer
        )
        if has_nested_marker or any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        ):
            raise ValueError("markers must not overlap, or a text could complete one")

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into turns (role, text)."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = F.substr(
                F.substring_index(rendered_turn, self.text_start, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(rendered_turn, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text of all loss spans, unescaped and concatenated without a separator."""

        # UTF-32 is fixed-width, so slicing a span needs no scan of the preceding text. The decoder strips one BOM.
        def extract_span(span: Column, code_points: Column) -> Column:
            span_bytes = F.substr(
                code_points, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return self.unescape(
                F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), span_bytes), "UTF-32")
            )

        texts = evaluate_once(
            F.encode(formatted, "UTF-32"),
            lambda utf32: F.transform(loss_spans, lambda s: extract_span(s, utf32)),
        )
        return F.array_join(texts, "")


def format_chats(
    df: DataFrame, template: ChatTemplate = ChatTemplate(), turns_col: str = "turns"
) -> DataFrame:
    """Add ``formatted`` and its ``loss_spans``, as zero-based ``[start, end)`` code point offsets.

    Each turn of a trained role gets one span, covering the escaped text without markers. A null role or text is treated
    as empty, an empty array gives an empty string, and a null array gives nulls. Never truncates or shuffles.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(F.coalesce(turn[name], F.lit("")))
            for name in ("role", "text")
        )
        header = F.concat(F.lit(template.turn_start), role, F.lit(template.text_start))
        is_trained = turn["role"].isin(*template.trained_roles)
        return F.struct(
            header.alias("head"), text.alias("text"), is_trained.alias("trained")
        )

    def get_loss_span(part: Column, turn_end_offset: Column) -> Column:
        end = turn_end_offset - len(template.turn_end)
        return F.when(
            part["trained"],
            F.struct((end - F.length(part["text"])).alias("start"), end.alias("end")),
        )

    def assemble_chat(parts: Column) -> Column:
        texts = F.transform(
            parts,
            lambda part: F.concat(part["head"], part["text"], F.lit(template.turn_end)),
        )
        spans = F.zip_with(
            parts,
            _prefix_sums(F.transform(texts, lambda x: F.length(x)), F.size(parts)),
            get_loss_span,
        )
        return F.struct(
            F.array_join(texts, "").alias("formatted"),
            F.array_compact(spans).alias("loss_spans"),
        )

    return expand_struct(
        df, evaluate_once(F.transform(turns_col, render_turn), assemble_chat)
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute an array's inclusive prefix sums in O(n log n), doubling the stride each step (Hillis-Steele scan)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: value
            + F.coalesce(F.get(acc, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.greatest(size, F.lit(1))).cast("int")),
        values,
        scan_step,
    )
