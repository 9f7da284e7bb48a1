"""Validate the JSON body of a scoring request and parse its records.

``parse_body`` does this in SQL using ``VARIANT``. However, Spark's parser rejects some valid JSON:
duplicate keys, deep nesting, and very long keys, strings or numbers. Rejected bodies fall back to
``read_body``, which returns the same results without those limits.
"""

from __future__ import annotations

import re
from functools import partial
from typing import Any

from starsieve.functions.json_reader import read_json
from starsieve.functions.numbers import NUMBER_PATTERN
from starsieve.functions.text import bind_variables
from starsieve.schema import DEFAULT_MODEL, FEATURES

BODY_SCHEMA = (
    "fault string, model_name string, "
    "records array<struct<features: array<double>, strays: map<string, double>>>, "
    "bad_names array<array<string>>"
)

_NUMBER = re.compile(NUMBER_PATTERN, re.ASCII)

_HIGH_HALF = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_HALF = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE = f"{_HIGH_HALF}(?!{_LOW_HALF})|(?<!{_HIGH_HALF}){_LOW_HALF}"

# A numeric cast accepts formats that the scoring service rejects, such as "nan" and "1.0d".
_IS_VALID_VALUE = (
    rf"value IS NOT NULL AND spelling RLIKE r'\A(?:{NUMBER_PATTERN}|true|false)\z'"
)


def _replace_lone_surrogates(body: str) -> str:
    """Replace each escaped lone surrogate in the body with the Unicode replacement character."""
    backslash = "chr(92)"
    normalized = f"replace({body}, repeat({backslash}, 2), {backslash} || 'u005c')"
    sanitized = f"regexp_replace({normalized}, r'{_LONE_SURROGATE}', '\N{REPLACEMENT CHARACTER}')"
    return f"IF(contains({body}, {backslash}), {sanitized}, {body})"


def parse_body(endpoint: str, body: str) -> str:
    """Build SQL for a struct of ``fault``, ``model_name``, ``records`` and ``bad_names``.

    ``fault`` is ``not_json``, ``bad_shape`` or ``bad_value``, or null for a valid request. Each
    record holds its ``features`` in ``FEATURES`` order (null if missing) and any unknown fields in
    ``strays``. For ``bad_value``, ``bad_names`` lists the invalid fields of each record.
    """
    feature_names = ", ".join(f"'{feature}'" for feature in FEATURES)
    record_sql = f"""struct(
        transform(array({feature_names}), name -> one[name]) AS features,
        map_filter(one, (name, value) -> name NOT IN ({feature_names})) AS strays
    )"""
    invalid_fields_sql = bind_variables(
        "filter(map_keys(one), (name, at) -> NOT allowed[at])",
        allowed=f"zip_with(map_values(one), map_values(spelt), (value, spelling) -> {_IS_VALID_VALUE})",
    )

    def cast_records(value_type: str) -> str:
        return f"""CASE {endpoint}
            WHEN 'single' THEN array(try_cast(members['features'] AS map<string, {value_type}>))
            WHEN 'batch' THEN try_cast(members['data'] AS array<map<string, {value_type}>>)
        END"""

    return bind_variables(
        f"""struct(
            fault AS fault,
            IF(fault IS NULL, nvl2(model, string(model), '{DEFAULT_MODEL}'), NULL) AS model_name,
            IF(fault IS NULL, transform(numbers, one -> {record_sql}), NULL) AS records,
            IF(fault = 'bad_value', offenders, NULL) AS bad_names
        )""",
        # Spark's parser ignores trailing content. To detect it, wrap the body in an array followed
        # by a sentinel: its own MD5 digest, which it cannot contain. The body is valid only if the
        # sentinel is parsed as the second element.
        digest=f"md5({body})",
        items=f"""try_parse_json('[' || {_replace_lone_surrogates(body)} || ',"' || digest || '"]')""",
        members="try_variant_get(items, '$[0]', 'map<string, variant>')",
        model="members['model_name']",
        numbers=cast_records("double"),
        # Number formats only need validating if a field other than model_name holds a string.
        offenders=rf"""IF(
            regexp_count({body}, r':\s*"') > int(schema_of_variant(model) <=> 'STRING'),
            zip_with(numbers, {cast_records("string")}, (one, spelt) -> {invalid_fields_sql}),
            transform(numbers, one -> map_keys(map_filter(one, (name, value) -> value IS NULL)))
        )""",
        fault="""CASE
            WHEN NOT try_variant_get(items, '$[1]', 'string') <=> nvl(digest, '') THEN 'not_json'
            WHEN numbers IS NULL OR exists(numbers, one -> one IS NULL)
                OR schema_of_variant(model) NOT IN ('STRING', 'VOID') THEN 'bad_shape'
            WHEN exists(offenders, one -> size(one) > 0) THEN 'bad_value'
        END""",
    )


def _to_float(value: Any) -> float | None:
    if isinstance(value, str):
        return float(value) if _NUMBER.fullmatch(value) else None
    return float(value) if isinstance(value, bool | float) else None


def read_body(endpoint: str, body: str) -> dict[str, Any]:
    """Parse a body of any size or depth in Python, returning the non-null ``parse_body`` fields."""
    try:
        payload = read_json(body, depth=3)
    except ValueError:
        return {"fault": "not_json"}
    fields = payload if isinstance(payload, dict) else {}
    model_name = fields.get("model_name", DEFAULT_MODEL)
    raw_records = {"single": [fields.get("features")], "batch": fields.get("data")}.get(
        endpoint
    )
    has_records = isinstance(raw_records, list) and all(
        isinstance(record, dict) for record in raw_records
    )
    if not (has_records and isinstance(model_name, str | None)):
        return {"fault": "bad_shape"}
    # Sort keys by UTF-16 code unit to match Spark's parser.
    sort_keys = partial(sorted, key=lambda name: name.encode("utf-16-be"))
    parsed_records = [
        {name: _to_float(record[name]) for name in sort_keys(record)}
        for record in raw_records
    ]
    invalid_fields = [
        [name for name, value in record.items() if value is None]
        for record in parsed_records
    ]
    if any(invalid_fields):
        return {"fault": "bad_value", "bad_names": invalid_fields}
    records = [
        {
            "features": [record.pop(name, None) for name in FEATURES],
            "strays": list(record.items()),
        }
        for record in parsed_records
    ]
    return {"model_name": model_name, "records": records}
