"""Tests of the fallback JSON parser and request bodies that Spark rejects. All are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsieve.functions.json_reader import read_json
from starsieve.functions.request_body import parse_body, read_body
from starsieve.operators.requests import validate
from starsieve.plans import serving
from starsieve.schema import FEATURES
from starsieve.sources.tables import read_table
from starsieve.workspace import create_local_df
from tests.brute_force import scoring
from tests.helpers import rows_of, copy_with_replaced_tables

DEEPLY_NESTED_JSON = "[" * 100_000 + "]" * 100_000
OVERSIZED_BODIES = [
    '{"features":{"snr":12},"note":"' + "x" * 21_000_000 + '"}',
    '{"features":{"snr":12,"' + "n" * 60_000 + '":1}}',
    '{"features":{"snr":12},"deep":' + DEEPLY_NESTED_JSON + "}",
    '{"features":{"snr":12.' + "0" * 5000 + "}}",
    '{"features":null,"features":{"snr":"n/a","snr":" 1.2e1"}}',
]
TOKENS = [
    *'[]{}:,"\\ \n\x0b',
    '"a"',
    '"\\u00e9"',
    '"a":',
    "1",
    "-",
    ".5",
    "e3",
    "0",
    "true",
    "NaN",
]
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda inner: st.lists(inner) | st.dictionaries(st.text(max_size=2), inner),
)


def try_parse(parser, text):
    try:
        return parser(text)
    except (ValueError, KeyError):
        return ValueError


@settings(deadline=None, database=None, max_examples=500)
@given(
    JSON_VALUES,
    st.integers(0, 40),
    st.integers(0, 2),
    st.lists(st.sampled_from(TOKENS), max_size=3),
)
def test_read_json_matches_standard_library(value, pos, n_deleted, inserted):
    doc = json.dumps(value, ensure_ascii=False)
    for text in (
        doc,
        doc[:pos],
        doc[:pos] + "".join(inserted) + doc[pos + n_deleted :],
    ):
        strict_decode = json.JSONDecoder(
            parse_int=float, parse_constant={}.__getitem__
        ).decode
        expected = try_parse(strict_decode, text)
        assert try_parse(lambda s: read_json(s, depth=999), text) == expected
        is_rejected = try_parse(lambda s: read_json(s, depth=0), text) is ValueError
        assert is_rejected == (expected is ValueError)


def test_read_json_returns_empty_containers_beyond_depth_limit():
    assert read_json('[1,[2,[3,[4]],{"a":5}],6]', depth=2) == [1, [2, [], {}], 6]


def test_fallback_parser_matches_spark_on_bodies_spark_can_parse(spark, data_dir):
    requests_df = read_table(spark, data_dir, "score_requests")
    parsed_df = requests_df.selectExpr(
        "endpoint", "body", f"{parse_body('endpoint', 'body')} AS parsed"
    )
    parsed_rows = [
        row for row in rows_of(parsed_df) if row["parsed"]["fault"] != "not_json"
    ]
    assert len(parsed_rows) > requests_df.count() / 2
    for row in parsed_rows:
        expected = dict.fromkeys(row["parsed"]) | read_body(
            row["endpoint"], row["body"]
        )
        assert row["parsed"] == expected


def test_valid_bodies_of_any_size_and_depth_are_scored(spark, tiny_dir, tmp_path):
    requests = [
        dict(request_id=n, endpoint="single", body=body)
        for n, body in enumerate(OVERSIZED_BODIES)
    ]
    input_dir = copy_with_replaced_tables(tiny_dir, tmp_path, score_requests=requests)
    responses = rows_of(serving.score_single_requests(spark, input_dir))
    expected = scoring.predict_probability(tiny_dir, "stacking", {"snr": 12})
    assert [row["p_confirmed"] for row in responses] == pytest.approx(
        [expected] * len(requests)
    )


def test_validate_classifies_errors_in_oversized_bodies_without_changing_spark_conf(
    spark,
):
    error_by_body = {
        '{"data":[{}],"deep":' + DEEPLY_NESTED_JSON[:-1] + "}": "not_json",
        '{"data":' + DEEPLY_NESTED_JSON + "}": "bad_shape",
        '{"data":[{},{"snr":' + DEEPLY_NESTED_JSON + "}]}": "bad_value",
        '{"data":[{"snr":' + "9" * 2000 + '}],"model_name":null}': "unknown_model",
    }
    original_conf = spark.conf.getAll
    df = create_local_df(
        spark,
        [("batch", body) for body in error_by_body],
        "endpoint string, body string",
    )
    rows = rows_of(validate(df, ["stacking"]))
    assert [row["verdict"] for row in rows] == list(error_by_body.values())
    assert rows[2]["bad_names"] == [[], ["snr"]]
    assert rows[3]["records"][0]["features"][FEATURES.index("snr")] == float("inf")
    assert spark.conf.getAll == original_conf
