"""Parse CSV lines whose delimiter varies by row.

Spark's CSV reader accepts one delimiter per job, strips only full-line comments and silently
repairs malformed quotes. These expressions follow the archives' format instead: ``#`` starts a
comment anywhere outside quotes, and lines with malformed quoting are detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Regex pattern for each delimiter name, in tie-breaking order.
DELIMITER_PATTERNS = {"comma": ",", "tab": "\t", "semicolon": ";", "bar": r"\|"}

IS_BLANK_OR_COMMENT = "substring(ltrim(line), 1, 1) IN ('', '#')"


def detect_delimiter(header: str) -> Column:
    """Return the name of the most frequent delimiter in a header line."""
    candidates = ", ".join(
        f"struct(-regexp_count({header}, r'{pattern}'), {priority}, '{name}' AS name)"
        for priority, (name, pattern) in enumerate(DELIMITER_PATTERNS.items())
    )
    return expr(f"least({candidates}).name")


def _build_split_sql(line: str, separator: str) -> str:
    field_pattern = f'"(?:[^"]++|"")*+"|(?!")[^{separator}#]*+'
    valid_line_pattern = (
        rf"\A(?:{field_pattern})(?:{separator}(?:{field_pattern}))*+(?:#|\z)"
    )
    # A space is prepended to the line to act as the separator before the first field.
    next_field_pattern = rf"\G(?:\A |{separator})({field_pattern})"
    unquote_sql = (
        """IF(f LIKE '"%', replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""
        CASE
            WHEN NOT contains({line}, '"')
                THEN split(substring_index({line}, '#', 1), r'{separator}')
            WHEN {line} RLIKE r'{valid_line_pattern}'
                THEN transform(regexp_extract_all(' ' || {line}, r'{next_field_pattern}'), f -> {unquote_sql})
        END
        """


def split_fields(line: str, delimiter: str) -> Column:
    """Split a line into fields on the named delimiter, or return null if quoting is malformed."""
    branches = (
        f"WHEN '{name}' THEN {_build_split_sql(line, pattern)}"
        for name, pattern in DELIMITER_PATTERNS.items()
    )
    return expr(f"CASE {delimiter} {' '.join(branches)} END")
