"""Render text and Markdown reports from small, precomputed summaries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from starsieve.operators.correlation import HIGH_CORRELATION
from starsieve.schema import MISSIONS, UNIFIED_COLUMNS

# The heading and value format spec of each profile section.
_PROFILE_SECTIONS = {
    "mission": ("Rows per mission", ".0f"),
    "class": ("Rows per class (1 = planet or candidate, 0 = false positive)", ".0f"),
    "balance": ("Rows per mission and class", ".0f"),
    "missing": ("Columns with the highest share of missing values", ".6f"),
    "correlated_total": (
        f"Pairs with an absolute correlation of at least {HIGH_CORRELATION}",
        ".0f",
    ),
    "correlated": ("The most strongly correlated of them", ".3f"),
    "usage": ("Use of the source columns", ".0f"),
}
_SECTIONS_SORTED_BY_NAME = ("balance", "usage")

# Why each category of source column is excluded from the unified table.
_EXCLUSION_REASONS = {
    "Errors and limits": "the models take each measurement at its face value.",
    "Sky positions": "they tell which field a mission watched, not what caused a dip.",
    "Names, citations and dates": "one id per object is enough to find its source row.",
    "Other encodings": "each quantity is kept once, in one unit.",
    "Verdicts and vetting results": "they make the label, so as features they would leak it.",
}


def _join_lines(lines: Iterable[str]) -> str:
    return "".join(f"{line}\n" for line in lines)


def render_profile_text(stats: Sequence[Mapping]) -> str:
    lines = []
    for section, (heading, fmt) in _PROFILE_SECTIONS.items():
        items = sorted(
            (row["item"], row["value"] or 0)
            for row in stats
            if row["section"] == section
        )
        if section not in _SECTIONS_SORTED_BY_NAME:
            items.sort(key=itemgetter(1), reverse=True)
        lines += [
            f"{heading}:",
            *(f"  {item:<28}{value:>12{fmt}}" for item, value in items),
            "",
        ]
    return _join_lines([*lines, "Unified columns:", f"  {', '.join(UNIFIED_COLUMNS)}"])


def render_dropped_columns_text(
    mission: str, dropped: Sequence[Mapping], sources: Sequence[Mapping]
) -> str:
    """Render one mission's dropped columns by category, and each target's unused aliases."""
    lines = [f"{mission}: dropped columns (not used as features)"]
    mission_columns = sorted(
        (row["category"], row["column_name"])
        for row in dropped
        if row["mission"] == mission
    )
    for category, entries in groupby(mission_columns, key=itemgetter(0)):
        column_lines = [f"  - {name}" for _, name in entries]
        lines += ["", f"[{category}] ({len(column_lines)}):", *column_lines]
    aliases = sorted(
        (row["target"], row["aliases"])
        for row in sources
        if row["mission"] == mission and row["aliases"]
    )
    alias_lines = [f"  - {target}: {names}" for target, names in aliases] or [
        "  (none)"
    ]
    return _join_lines(
        [*lines, "", "Present but not chosen (redundant aliases):", *alias_lines]
    )


def render_rationale_markdown(entries: Sequence[Mapping]) -> str:
    """Render a section per unified column, in order, with a table of its source per mission."""
    ordered = sorted(
        entries, key=lambda row: (row["ordinal"], MISSIONS.index(row["mission"]))
    )
    lines = ["# The unified columns: meaning, purpose and origin"]
    for (target, meaning, reason), group in groupby(
        ordered, itemgetter("target", "meaning", "reason")
    ):
        lines += [
            "",
            f"## `{target}`",
            "",
            f"- Meaning: {meaning}",
            f"- Why it is kept: {reason}",
        ]
        if source_rows := [row for row in group if row["source_column"]]:
            lines += [
                "",
                "| Mission | Source | Unused aliases | Conversion |",
                "|---|---|---|---|",
            ]
            lines += [
                f"| {row['mission']} | `{row['source_column']}` "
                f"| {row['aliases'] or ''} | {row['transform'] or ''} |"
                for row in source_rows
            ]
    lines += ["", "## Label-only sources", ""]
    lines += [
        f"- {row['mission']}: {row['label_sources']}"
        for row in ordered
        if row["label_sources"]
    ]
    lines += [
        "",
        "## What is left out",
        "",
        *(
            f"- {category}: {rationale}"
            for category, rationale in _EXCLUSION_REASONS.items()
        ),
    ]
    return _join_lines(lines)
