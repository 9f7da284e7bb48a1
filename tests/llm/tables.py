"""Small test tables for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsieve.workspace import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12345 !!! ...",
    "ÉCOLE école İstanbul ΟΔΟΣ straße é ́x K",
    "no break space\u0085here \x1c sep \x00 nul \x01 mark",
    "😀 漢字かな 😀\nline\nline\n\n \n \nline",
    "it's <|endoftext|> they'll x<|startoftext|>y",
    "again and again " * 4000,
    "x" * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "block",
        "content",
        "doc",
        "document",
        "fingerprint",
        "key",
        "language",
        "node",
        "part",
    ),
    *(
        "plain",
        "position",
        "rank",
        "root",
        "row",
        "score",
        "size",
        "slot",
        "spans",
        "words",
    ),
    *("_salt", "_slab", "with.dot"),
)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with zero-based IDs and some null languages and sources."""
    rows = [
        (
            i,
            text,
            "en" if i % 5 else None,
            f"s{i % 3}" if i % 7 else None,
            len(text or ""),
        )
        for i, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def by_id(rows: DataFrame, key: str = "doc_id") -> dict:
    collected = rows.collect()
    result = {row[key]: row for row in collected}
    assert len(result) == len(collected)
    return result


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def has_native_plan(rows: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", get_executed_plan(rows)
    )
