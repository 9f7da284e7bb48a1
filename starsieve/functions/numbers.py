"""Parse numbers from strings and handle non-finite values.

These helpers accept and return SQL strings because they are applied to hundreds of columns at once,
and a single parsed expression is much cheaper to plan than a chain of ``Column`` calls.
"""

from __future__ import annotations

_DECIMAL = r"(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# Stricter than a cast, which would also accept "nan", "1.0d" and hexadecimal floats.
NUMBER_PATTERN = rf"\s*[+-]?(?:{_DECIMAL}|(?i:inf|infinity))\s*"

# Fast path: most values contain only these characters, which match much faster and cast safely.
_PLAIN_PATTERN = "-?[.0123456789]+"

# Mirrors how browsers parse a form field: the longest numeric prefix after leading whitespace.
_LEADING_NUMBER_PATTERN = rf"\A[\s\p{{Z}}\x{{FEFF}}]*([+-]?(?:{_DECIMAL}|Infinity))"


def double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def to_number(text: str) -> str:
    """Parse a decimal or infinity string as a double, returning null for any other string."""
    is_number = rf"{text} RLIKE r'\A(?:{_PLAIN_PATTERN}|{NUMBER_PATTERN})\z'"
    return f"CASE WHEN {is_number} THEN try_cast({text} AS DOUBLE) END"


def parse_leading_number(text: str) -> str:
    """Parse the numeric prefix of user input ("3.5abc" gives 3.5), or null if there is none."""
    fast_path_sql = (
        rf"IF({text} RLIKE r'\A{_PLAIN_PATTERN}\z', try_cast({text} AS DOUBLE), NULL)"
    )
    prefix_sql = f"nullif(regexp_extract({text}, r'{_LEADING_NUMBER_PATTERN}', 1), '')"
    return f"coalesce({fast_path_sql}, double({prefix_sql}))"


def disable_codegen(value: str) -> str:
    """Return the value unchanged while excluding its projection from whole-stage codegen.

    With whole-stage codegen, parsing twenty columns generates a method too large for the JVM to
    compile, which halves throughput. Without it, Spark splits the generated code. Any higher-order
    function has this effect.
    """
    return f"transform(array({value}), same -> same)[0]"


def is_finite(value: str) -> str:
    """Return false for infinities and NaN (which Spark sorts above them), and null for null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, double(NULL))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def midpoint(low: str, high: str) -> str:
    """Return the mean of two values, avoiding overflow."""
    return f"IF({low} = {high}, {low}, {low} / 2 + {high} / 2)"
