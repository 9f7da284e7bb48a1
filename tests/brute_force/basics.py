from __future__ import annotations

import math
import re
import statistics
from collections import defaultdict
from collections.abc import Iterable

ASCII_WHITESPACE = " \t\n\r\f\v"
DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number(text: str | None) -> float | None:
    stripped = (text or "").strip(ASCII_WHITESPACE)
    is_number = re.fullmatch(
        rf"[+-]?({DECIMAL_PATTERN}|inf|infinity)", stripped, re.IGNORECASE | re.ASCII
    )
    return float(stripped) if is_number else None


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_missing(value: float | None) -> bool:
    return value is None or math.isnan(value)


def filter_finite(values: Iterable[float | None]) -> list[float]:
    return [value for value in values if is_finite(value)]


def median(values: list[float]) -> float | None:
    return statistics.median(values) if values else None


def pearson(pairs: list[tuple[float, float]]) -> float | None:
    xs = [x for x, _ in pairs]
    ys = [y for _, y in pairs]
    return (
        statistics.correlation(xs, ys)
        if len(set(xs)) > 1 and len(set(ys)) > 1
        else None
    )


def safe_divide(
    numerator: float, denominator: float, default: float | None = None
) -> float | None:
    return numerator / denominator if denominator else default


def group_rows_by(rows: Iterable[dict], *keys: str) -> list[tuple[dict, list[dict]]]:
    """Group rows into (key dict, rows) pairs, preserving input order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return [
        (dict(zip(keys, values, strict=True)), group)
        for values, group in groups.items()
    ]


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}
