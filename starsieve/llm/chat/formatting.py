"""Format conversations as loss-masked training text in pure Spark SQL, shuffling text only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starsieve.functions.text import quoted
from starsieve.llm.chat.markup import (
    BODY_START,
    TURN_END,
    TURN_START,
    escape,
    format_placeholder,
)
from starsieve.llm.chat.parts import PartVisitor, part
from starsieve.operators.ordering import with_range_buckets, with_rank
from starsieve.workspace import broadcast_if_small, materialize, release

TURNS_PER_SEGMENT = 256

_SEGMENT_KEYS = ("conv_id", "segment")
_SECTION_KEYS = (*_SEGMENT_KEYS, "section")
_TURN_ORDER = ("turn", "role", "parts")


def with_text_parts(turns_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace the ``parts`` column for a DataFrame of plain-text turns."""
    return turns_df.withColumn(
        "parts", array(part("text", text=col(quoted(text_column))))
    )


def assign_sections(
    turns_df: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Assign each turn a ``segment`` and a ``section`` of at most ``turns_per_segment`` turns.

    The segment is derived from the turn number. Only segments that are oversized because of null
    or duplicate turn numbers are ranked, using a distributed sort, and split into more sections.
    """
    segmented_df = turns_df.selectExpr(
        "conv_id", f"greatest(turn, 0) div {turns_per_segment} AS segment", *_TURN_ORDER
    ).withColumn("section", expr("0L"))
    # Hash collisions are harmless: at worst, a segment is ranked unnecessarily.
    keyed_df = segmented_df.withColumn("key", xxhash64(*_SEGMENT_KEYS))
    oversized_keys_df = materialize(
        keyed_df.groupBy("key").count().filter(f"count > {turns_per_segment}")
    )
    if oversized_keys_df.isEmpty():
        release(oversized_keys_df)
        return segmented_df
    oversized_keys_df = broadcast_if_small(oversized_keys_df)
    sort_keys = [*_TURN_ORDER, "copy"]
    oversized_df = materialize(
        keyed_df.join(oversized_keys_df, "key", "left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    ranked_df = with_rank(
        with_range_buckets(oversized_df, [*_SEGMENT_KEYS, *sort_keys]),
        _SEGMENT_KEYS,
        sort_keys,
    )
    release(oversized_df)
    split_df = ranked_df.withColumn(
        "section", expr(f"(rank - 1) div {turns_per_segment}")
    )
    unsplit_df = keyed_df.join(oversized_keys_df, "key", "left_anti")
    return unsplit_df.select(segmented_df.columns).union(
        split_df.select(segmented_df.columns)
    )


def _with_attachment_offsets(turns_df: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Add ``earlier``, the number of attachments in the conversation's preceding sections."""

    def is_attachment(content: Column) -> Column:
        return (content["type"] != "text") & (visitor.visit(content)["kind"] != "text")

    counts_df = turns_df.withColumn("own", array_size(F.filter("parts", is_attachment)))
    if counts_df.filter("own > 0").isEmpty():
        return turns_df.withColumn("earlier", lit(0))
    window_spec = "PARTITION BY conv_id ORDER BY segment, section"
    offsets_df = materialize(
        counts_df.groupBy(*_SECTION_KEYS)
        .agg(expr("nvl(sum(own), 0) AS own"))
        .selectExpr(
            f"struct({', '.join(_SECTION_KEYS)}) key",
            f"sum(own) OVER ({window_spec}) - own earlier",
        )
        .filter("earlier > 0")
    )
    join_condition = " AND ".join(f"{name} <=> key.{name}" for name in _SECTION_KEYS)
    return turns_df.join(
        broadcast_if_small(offsets_df), expr(join_condition), "left"
    ).fillna({"earlier": 0})


def _render_parts(turns_df: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Explode turns into one row per part and render each part.

    Adds ``body``, its ``start`` offset, and ``piece``, which is the body plus any turn markers.
    """
    section_window = Window.partitionBy(*_SECTION_KEYS)
    running_window = section_window.orderBy("rank", "part_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_text = col("kind") == "text"
    part_no = coalesce("part_no", lit(0))
    turn_header = concat(lit(TURN_START), escape(col("role")), lit(BODY_START))
    return (
        _with_attachment_offsets(turns_df, visitor)
        .withColumn("rank", row_number().over(section_window.orderBy(*_TURN_ORDER)))
        .withColumn("n_parts", coalesce(array_size("parts"), lit(0)))
        .select("*", posexplode_outer("parts").alias("part_no", "part"))
        .withColumn("part", visitor.visit(col("part")))
        .select(
            *_SECTION_KEYS,
            "rank",
            "turn",
            "role",
            "n_parts",
            "part_no",
            "earlier",
            "part.*",
        )
        .withColumn("number", col("earlier") + count_if(~is_text).over(running_window))
        .withColumns(
            {
                "head": when(part_no == 0, turn_header).otherwise(""),
                "body": when(is_text, escape(col("text"))).otherwise(
                    format_placeholder(col("kind"), col("number"))
                ),
                "tail": when(part_no >= col("n_parts") - 1, TURN_END).otherwise(""),
            }
        )
        .withColumn("piece", concat("head", "body", "tail"))
        .withColumn(
            "start",
            F.sum(length("piece")).over(running_window)
            - length("body")
            - length("tail"),
        )
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and typed ``parts`` using ``markup``.

    Returns one row per ``conv_id`` and ``segment`` (a range of ``turns_per_segment`` turn numbers),
    so a very long conversation never has to fit in one task. A segment that exceeds that size
    because of null or duplicate turn numbers gets one row per ``section``; otherwise ``section`` is
    0. Concatenating the rows in segment and section order gives the full conversation. Columns:

    - ``formatted`` and ``n_turns``: the rendered text and its turn count;
    - ``loss_spans``: ``start`` and exclusive ``stop``, in code points, of each text part from a
      role in ``trained_roles``. Markers and placeholders are excluded from the loss mask;
    - ``attachments``: the ``number``, ``kind``, ``uri``, ``turn``, ``start`` and ``tokens`` of each
      placeholder. Numbering is continuous across the whole conversation;
    - ``n_tokens``: the token count with placeholders expanded, plus four per turn for its markers
      and role.

    A null role or text is treated as empty, and a turn without parts has no content. Null turn
    numbers sort first. Ties on turn number are broken by role and content, and duplicate rows are
    kept. Rows with a null ``conv_id`` form one conversation. Extra columns are ignored, and empty
    input gives an empty result.
    """
    return format_sections(
        assign_sections(turns_df, turns_per_segment), visitor, trained_roles
    )


def format_sections(
    sections_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the output of ``assign_sections``. See ``format_conversations`` for details."""

    def collect_sorted(condition: Column, *fields: str | Column) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    is_text = col("kind") == "text"
    stop = (col("start") + length("body")).alias("stop")
    in_loss_mask = is_text & col("role").isin(*trained_roles) & (col("body") != "")
    attachment_fields = ("number", "kind", "uri", "turn", "start", "tokens")
    return (
        _render_parts(sections_df, visitor)
        .groupBy(*_SECTION_KEYS)
        .agg(
            array_join(
                collect_sorted(lit(True), "rank", "part_no", "piece")["piece"], ""
            ).alias("formatted"),
            F.max("rank").cast("long").alias("n_turns"),
            collect_sorted(in_loss_mask, "start", stop).alias("loss_spans"),
            collect_sorted(~is_text, *attachment_fields).alias("attachments"),
            (F.sum("tokens") + 4 * F.max("rank")).alias("n_tokens"),
        )
    )
