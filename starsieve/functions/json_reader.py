"""Strict JSON parser with no limit on nesting depth or token size.

It uses an explicit stack instead of recursion and builds values only to the requested depth.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from json.decoder import scanstring
from typing import Any

_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_TOKEN = re.compile(rf'[ \t\n\r]*(?:([][{{}}:,"]|\Z)|(true|false|null)|({_NUMBER}))')
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_LITERALS = {"true": True, "false": False, "null": None}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}

_STRING, _SCALAR, _END = '"', "scalar", ""


def _tokenize(text: str) -> Iterator[tuple[str, Any]]:
    """Yield each token's type and value, then ``_END`` indefinitely once the input is exhausted."""
    pos = 0
    while match := _TOKEN.match(text, pos):
        (symbol, literal, number), pos = match.groups(), match.end()
        if symbol == _STRING:
            string, pos = scanstring(text, pos)
            yield _STRING, _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", string)
        elif symbol is None:
            yield _SCALAR, _LITERALS[literal] if literal else float(number)
        else:
            yield symbol, None
    raise ValueError(f"no JSON token at character {pos}")


def _expect_token(token_type: str, *allowed: str) -> None:
    if token_type not in allowed:
        raise ValueError(f"expected one of {allowed} in JSON, not {token_type!r}")


def read_json(text: str, depth: int) -> Any:
    """Parse a JSON string, leaving arrays and objects nested deeper than ``depth`` empty.

    Numbers are rounded to the nearest double, duplicate keys keep their last value, and lone
    surrogates become the replacement character. Raises ``ValueError`` if any part of the input is
    not standard JSON.
    """
    tokens, root = _tokenize(text), []
    bracket_stack: list[str] = []
    container_stack: list[list | dict] = [root]
    token_type, value = next(tokens)
    while True:
        key = None
        if bracket_stack[-1:] == ["}"]:
            _expect_token(token_type, _STRING)
            _expect_token(next(tokens)[0], ":")
            key, (token_type, value) = value, next(tokens)
        _expect_token(token_type, _STRING, _SCALAR, *_CLOSING_BRACKETS)
        if closing_bracket := _CLOSING_BRACKETS.get(token_type):
            value = {} if closing_bracket == "}" else []
        if len(bracket_stack) <= depth and key is None:
            container_stack[-1].append(value)
        elif len(bracket_stack) <= depth:
            container_stack[-1][key] = value
        if closing_bracket:
            bracket_stack.append(closing_bracket)
            if len(bracket_stack) <= depth:
                container_stack.append(value)

        token_type, value = next(tokens)
        if closing_bracket and token_type != closing_bracket:
            continue
        while bracket_stack and token_type == bracket_stack[-1]:
            del container_stack[len(bracket_stack) :], bracket_stack[-1]
            token_type, value = next(tokens)
        _expect_token(token_type, "," if bracket_stack else _END)
        if not bracket_stack:
            return root[0]
        token_type, value = next(tokens)
