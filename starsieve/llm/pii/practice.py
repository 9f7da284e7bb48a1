"""Synthetic labelled sentences for training a detector when no labelled corpus is available.

Values are generated randomly from templates, in which ``#`` stands for a digit, ``9`` for a
non-zero digit, ``?`` for a lowercase letter, ``!`` for an uppercase letter, ``~`` for a hexadecimal
digit and ``*`` for any letter or digit.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from starsieve.functions.text import nested_literal

LABELLED_DOCS_SCHEMA = (
    "array<struct<doc_id: bigint, text: string, "
    "spans: array<struct<kind: string, start: int, stop: int>>>>"
)

_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "9": string.digits[1:],
    "?": string.ascii_lowercase,
    "!": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Formats that are PII unless the context indicates otherwise.
_PII_FORMATS = {
    "email": (
        "?????.##@????.example.org",
        "????? [at] ????? [dot] org",
        "????(at)?????.net",
    ),
    "ip": ("1##.9#.9.1##", "2001:db8::~~~~:~~~", "2001:db8:~~~~:~~:~~~~:~~~:~~~~:~~~~"),
    "card": (
        "9" + "#" * 15,
        "9### #### #### ####",
        "9###-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+9 (9##) ###-####",
        "+9# 9## ### ####",
        "(9##) ###-####",
        "9##-###-####",
    ),
    "ssn": ("9##-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##!!!!" + "#" * 14,
        "NL## !!!! #### #### ##",
    ),
    "secret": ("AKIA!!#!!!!#!!!#!!!!", "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
}
# Formats that are PII only when the context indicates it.
_AMBIGUOUS_FORMATS = {
    "card": ("9" + "#" * 12, "9" + "#" * 18),
    "phone": ("9" + "#" * 9, "9" + "#" * 7, "9##.###.###", "9## ### ###"),
    "secret": (
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "#" + "*" * 23,
        "*" * 44,
        "!????##",
        "???#!?#???",
    ),
}
# Hard negatives: formats that only resemble PII.
_NON_PII_FORMATS = (
    "9.##########",
    "0." + "#" * 16,
    "9 ### ### ### ###",
    "20## 20## 20##",
    "9# 9# 9# 9# 9# 9# 9#",
    "9 9 9 9 9 9 9 9 9 9 9 9 9 9 9 9",
    "9" + "#" * 24,
    "978-#-###-#####-#",
    "20##-0#-1# 1#:##:##",
    "1#:##:##",
    "+9.##",
    "+9 ###",
    "9#.#.9###.9##",
    "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "https://example.org/?????-????-??????-20##",
    "??????_????_?????_v#_????",
    "????????",
)
# Context that immediately precedes each kind of PII, and context that precedes non-PII values.
_PII_PREFIXES = {
    "email": ("contact ", "mail: ", "write to "),
    "ip": ("client ", "ip=", "login from "),
    "card": ("card number ", "Visa: ", "paid with "),
    "phone": ("call ", "Tel: ", "my mobile is ", "phone="),
    "ssn": ("SSN ", "social security number: "),
    "iban": ("IBAN: ", "transfer to "),
    "secret": ('token = "', "api_key=", "password: ", "secret: '", "Bearer "),
}
_NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "tracking number: ",
    "serial=",
    "ISBN ",
    "version ",
    "commit ",
    'checksum = "',
    "timestamp: ",
)
_NEUTRAL_PREFIXES = ("", "", "", "", "(", "| ", "name: ", 'id = "')
_SUFFIXES = (" ", " ", " ", ". ", ", ", "\n", "! ", ") ", " | ", "* ")
_FILLER_WORDS = (
    "the",
    "and",
    "of",
    "we",
    "later",
    "found",
    "und",
    "pour",
    "que",
    "was",
    "notes",
)


def _generate_value(rng: Random, template: str) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_CHARSETS.get(symbol, symbol)) for symbol in template
    )


def _generate_mention(rng: Random) -> tuple[str, str, str | None]:
    """Return a random ``(prefix, value, kind)``, where ``kind`` is ``None`` for non-PII values."""
    formats = rng.choice(
        (_PII_FORMATS, _PII_FORMATS, _AMBIGUOUS_FORMATS, _AMBIGUOUS_FORMATS, None)
    )
    if formats is None:
        prefix = rng.choice(_NON_PII_PREFIXES + _NEUTRAL_PREFIXES * 2)
        return prefix, _generate_value(rng, rng.choice(_NON_PII_FORMATS)), None
    kind = rng.choice(list(formats))
    value = _generate_value(rng, rng.choice(formats[kind]))
    prefixes, is_pii = rng.choice(
        (
            (_PII_PREFIXES[kind], True),
            (_NEUTRAL_PREFIXES, formats is _PII_FORMATS),
            (
                _NON_PII_PREFIXES,
                formats is _PII_FORMATS and kind not in ("card", "ssn"),
            ),
        )
    )
    return rng.choice(prefixes), value, kind if is_pii else None


def _generate_sentences(count: int, seed: int) -> Iterator[dict]:
    rng = Random(seed)
    for doc_id in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 2)):
            prefix, value, kind = _generate_mention(rng)
            text += "".join(
                f"{word} " for word in rng.sample(_FILLER_WORDS, rng.randint(0, 5))
            )
            text += prefix
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "stop": len(text) + len(value)}
                )
            closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
            text += value + closing_quote + rng.choice(_SUFFIXES)
        text += rng.choice(_FILLER_WORDS)
        use_uppercase = rng.random() < 0.1
        yield {
            "doc_id": doc_id,
            "text": text.upper() if use_uppercase else text,
            "spans": spans,
        }


def generate_synthetic_documents(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``doc_id``, ``text`` and ground-truth PII ``spans``."""
    sentences = nested_literal(
        list(_generate_sentences(count, seed)), LABELLED_DOCS_SCHEMA
    )
    return spark.range(1, numPartitions=1).select(inline(sentences))
