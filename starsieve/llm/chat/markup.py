"""Control strings for formatted conversations, and escaping to keep them out of content.

A turn is ``<turn>`` role ``<body>`` content ``</turn>`` followed by a newline, and an attachment is
a placeholder such as ``<image:1>``. In texts and roles, a backslash is inserted after each ``<``
that could start a control string or is already followed by a backslash. Other text is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    format_string,
    lit,
    regexp_replace,
    replace,
    split,
    split_part,
    struct,
    substr,
    transform,
)

TURN_START = "<turn>"
BODY_START = "<body>"
TURN_END = "</turn>\n"

# The last alternative matches a trailing partial control string that the next part could complete.
_ESCAPE_PATTERN = r"<(?=\\|/?turn>|body>|[a-z]++:[0-9]++>|[/a-z:0-9]*+\z)"


def format_placeholder(kind: Column, number: Column) -> Column:
    return format_string("<%s:%d>", kind, number)


def escape(text: Column) -> Column:
    """Escape all control strings in the text, treating null as an empty string."""
    return regexp_replace(coalesce(text, lit("")), _ESCAPE_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def parse_turns(formatted: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn, leaving placeholders in the text."""

    def parse_turn(turn: Column) -> Column:
        role, text = (split_part(turn, lit(BODY_START), lit(index)) for index in (1, 2))
        role = substr(role, lit(len(TURN_START) + 1))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask spans, concatenated and unescaped."""
    substrings = transform(
        spans,
        lambda span: substr(formatted, span["start"] + 1, span["stop"] - span["start"]),
    )
    return unescape(array_join(substrings, ""))
