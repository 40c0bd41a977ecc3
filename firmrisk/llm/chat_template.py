r"""Chat template: format canonical turns as training text with a loss mask, and parse them back.

A turn is ``<|im_start|>``, its role, a line feed, its text, ``<|im_end|>`` and a line feed. Within a
text, ``<|`` is escaped as ``<\|``, and a backslash is also added wherever ``<`` and ``|`` have only
backslashes between them. This prevents special token injection, is reversible, and leaves other
text unchanged. Roles are URL-encoded, which does not affect ordinary role names.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.llm.corpus import let

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def with_formatted_chat(
    chats: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Add ``formatted``, the rendered text of all ``turns``, and ``loss_spans``, its loss mask.

    Each turn with a role in ``loss_roles``, even an empty one, gets a span with the ``start`` and ``end``
    of its text as zero-based UTF-8 byte offsets. An empty ``turns`` array gives an empty text and mask,
    and a null one gives nulls. Existing columns with the same names are overwritten.
    """

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        def update_state(span: Column) -> Column:
            is_loss_role = turn.role.isin(*loss_roles)
            spans = F.when(is_loss_role, F.array_append(acc.spans, span)).otherwise(
                acc.spans
            )
            return F.struct(
                (span.end + len(TURN_END)).alias("size"), spans.alias("spans")
            )

        start = acc.size + F.octet_length(_format_turn_header(turn))
        end = start + F.octet_length(escape(turn.text))
        return let(F.struct(start.alias("start"), end.alias("end")), update_state)

    def format_turn(turn: Column) -> Column:
        return F.concat(_format_turn_header(turn), escape(turn.text), F.lit(TURN_END))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("size"), empty_spans.alias("spans"))
    return chats.withColumns(
        {
            "formatted": F.array_join(F.transform("turns", format_turn), ""),
            "loss_spans": F.aggregate("turns", initial_state, accumulate_spans).spans,
        }
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted chat back into its turns."""

    def parse_turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        text_length = F.length(block) - F.length(role) - 1 - len(TURN_END)
        text = F.substring(block, F.length(role) + 2, text_length)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in a loss mask."""

    def extract_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                F.substring(data, span.start + 1, span.end - span.start).cast("string")
            )

        return F.transform(loss_spans, extract_span)

    return let(formatted.cast("binary"), extract_spans)


def escape(text: Column) -> Column:
    """Escape any sequence that could start a special token."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", r"<$1")


def _format_turn_header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n"))
