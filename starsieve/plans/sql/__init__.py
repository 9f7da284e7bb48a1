"""DuckDB SQL reference implementations of some jobs, over views named after the input tables.

The jobs are tested against these queries, which are written for clarity rather than scale.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``${ref}`` with the SQL in ``<ref>.sql``."""
    template = Template((files(__name__) / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_statement(ref) for ref in template.get_identifiers()}
    )
