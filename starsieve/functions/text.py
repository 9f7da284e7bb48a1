"""Helpers for building SQL strings, normalizing verdicts and formatting display names."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    collect_set,
    from_json,
    initcap,
    lit,
    size,
    sort_array,
    translate,
    upper,
    when,
)

# All Unicode whitespace characters. The highest is U+3000, the ideographic space.
_WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def bind_variables(body: str, **bindings: str) -> str:
    """Bind SQL expressions to variable names, in order, for use in ``body``.

    Spark re-evaluates an expression inside a lambda for every array element. An expression bound
    here is evaluated only once.
    """
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def normalize_verdict(verdict: Column | str) -> Column:
    """Uppercase a verdict and strip surrounding Unicode whitespace (``trim`` misses tabs)."""
    return upper(btrim(verdict, lit(_WHITE_SPACE)))


def display_name(feature: Column | str) -> Column:
    """Format a feature name for display: ``a_over_rstar`` becomes ``A Over Rstar``."""
    return initcap(translate(feature, "_", " "))


def concat_sorted_names(name: Column) -> Column:
    """Aggregate a small set of names into a sorted, comma-separated string, or null if empty."""
    names = collect_set(name)
    return when(size(names) > 0, array_join(sort_array(names), ", "))
