"""Spark SQL expression builders shared by several operators. Each takes and returns SQL strings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from starsieve.functions.text import bind_variables, quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> str:
    return f"coalesce(string({quoted(column)}), '')"


def extract_lowercase_words(text_expr: str, pattern: str = WORD_PATTERN) -> str:
    """Return SQL that lowercases ASCII letters only, then extracts all matches of ``pattern``."""
    lowercase_expr = f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"regexp_extract_all({lowercase_expr}, r'{pattern}', 0)"


def prefix_scan(array_expr: str, combine_template: str = "{} + {}") -> str:
    """Return SQL for an array's inclusive prefix scan, using recursive doubling in O(n log n)."""
    step_expr = combine_template.format("_own", "_totals[_at - _reach]")
    return bind_variables(
        f"""aggregate(
            transform(sequence(0, int(log2(greatest(size(_values), 1)))), _i -> shiftleft(1, _i)),
            _values,
            (_totals, _reach) -> transform(_totals, (_own, _at) -> IF(_at < _reach, _own, {step_expr}))
        )""",
        _values=array_expr,
    )
