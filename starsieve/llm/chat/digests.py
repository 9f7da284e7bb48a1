"""Checksums of formatted conversations, used to verify that formatting is lossless."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, expr, lit, transform

from starsieve.llm.chat.formatting import (
    format_sections,
    assign_sections,
    with_text_parts,
)
from starsieve.llm.chat.markup import extract_masked_text, parse_turns
from starsieve.workspace import broadcast_if_small, materialize


def _aggregate_digest(column: str) -> Column:
    sorted_sections = f"sort_array(collect_list(struct(segment, section, {column})))"
    concatenated = f"array_join({sorted_sections}.{column}, '')"
    return expr(f"IF(bool_or(continued), sha2({concatenated}, 256), {concatenated})")


def compute_conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, then parse and hash the result.

    Returns one row per conversation with ``n_turns``, ``turns_sha256`` (over role, newline, text
    and newline for each turn), ``loss_chars`` and ``loss_sha256`` (over the text in the loss mask),
    ``formatted_chars`` and ``n_tokens``. Single-section conversations are hashed in the task that
    formats them. Partial SHA-256 digests cannot be merged, so the text of a multi-section
    conversation is collected into one row for this check.
    """
    sections_df = assign_sections(with_text_parts(turns_df))
    multi_section_ids_df = materialize(
        sections_df.filter("segment > 0 OR section > 0")
        .selectExpr("conv_id AS long_id")
        .distinct()
    )
    formatted = col("formatted")
    newline = lit("\n")
    return (
        format_sections(sections_df)
        .withColumns(
            {
                "turns": parse_turns(formatted),
                "loss": extract_masked_text(formatted, col("loss_spans")),
            }
        )
        .join(
            broadcast_if_small(multi_section_ids_df.withColumn("continued", lit(True))),
            expr("conv_id <=> long_id"),
            "left",
        )
        .withColumn(
            "said",
            array_join(
                transform(
                    "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
                ),
                "",
            ),
        )
        .selectExpr(
            "conv_id",
            "segment",
            "section",
            "continued",
            "n_tokens",
            "size(turns) AS n_turns",
            "length(loss) AS loss_chars",
            "length(formatted) AS formatted_chars",
            "IF(continued, said, sha2(said, 256)) AS said",
            "IF(continued, loss, sha2(loss, 256)) AS loss",
        )
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            _aggregate_digest("said").alias("turns_sha256"),
            F.sum("loss_chars").alias("loss_chars"),
            _aggregate_digest("loss").alias("loss_sha256"),
            F.sum("formatted_chars").alias("formatted_chars"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
