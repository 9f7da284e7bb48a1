"""Test feature contributions against exact Shapley values computed over all feature subsets."""

from __future__ import annotations

import json
import math
from functools import cache
from itertools import combinations

import pytest

from starsieve.plans import serving
from starsieve.schema import FEATURES
from tests.brute_force import scoring
from tests.helpers import assert_same_rows, rows_of, copy_with_replaced_tables

KEY = ["request_id", "position", "tree_model"]


def compute_raw_output(data_dir, model_name, record):
    p = scoring.predict_probability(data_dir, model_name, record)
    return (
        p
        if scoring.models(data_dir)[model_name]["combine"] == "mean"
        else math.log(p / (1 - p))
    )


def iter_explained_records(data_dir):
    """Yield (key, record) for each tree model used in each prediction."""
    for key, request, record, p in scoring.answers(data_dir):
        base_models = scoring.models(data_dir)[request["model_name"]]["bases"]
        for model in (base_models or [request]) if p is not None else ():
            yield key | {"tree_model": model["model_name"]}, record


def compute_shapley_values(data_dir, model_name, record):
    value_fn = cache(
        lambda subset: compute_raw_output(
            data_dir, model_name, {name: record[name] for name in subset}
        )
    )
    values = dict.fromkeys(FEATURES, 0.0)
    for feature in record:
        for size in range(len(record)):
            for coalition in map(
                frozenset, combinations(record.keys() - {feature}, size)
            ):
                marginal_contribution = value_fn(coalition | {feature}) - value_fn(
                    coalition
                )
                values[feature] += (
                    marginal_contribution
                    / len(record)
                    / math.comb(len(record) - 1, size)
                )
    return values


def test_contributions_are_exact_shapley_values(spark, sample_dir, tmp_path):
    dense_records = [
        record for _, _, record in scoring.records(sample_dir) if len(record) > 15
    ][:6]
    data = [
        {name: record[name] for name in FEATURES[i % 3 :: 3] if name in record}
        for i, record in enumerate(dense_records)
    ]
    fill_values = {
        feature["name"]: feature["fill"]
        for feature in scoring.models(sample_dir)["stacking"]["features"]
    }
    data += [{}, {"snr": fill_values["snr"]}, {"snr": "inf"}]
    requests = [
        dict(
            request_id=i,
            endpoint="batch",
            body=json.dumps({"data": data, "model_name": name}),
        )
        for i, name in enumerate(["stacking", "lightgbm", "unknown"])
    ]
    data_dir = copy_with_replaced_tables(
        sample_dir, tmp_path, score_requests=requests * 2
    )
    expected = []
    for key, record in iter_explained_records(data_dir):
        name = key["tree_model"]
        values = compute_shapley_values(data_dir, name, record)
        max_abs_value = max(map(abs, values.values()))
        top_feature = next(
            feature
            for feature in FEATURES
            if abs(values[feature]) >= max_abs_value - 1e-9
        )
        outputs = {
            "baseline": compute_raw_output(data_dir, name, {}),
            "model_output": compute_raw_output(data_dir, name, record),
        }
        expected.append(
            key
            | outputs
            | values
            | {"top_feature": top_feature if max_abs_value else None}
        )
    assert len(expected) >= 35
    assert_same_rows(
        rows_of(serving.prediction_contributions(spark, data_dir)), expected, KEY
    )


def test_contributions_are_additive_and_zero_for_missing_features(spark, data_dir):
    rows = rows_of(serving.prediction_contributions(spark, data_dir))
    records = {
        tuple(key.values()): record for key, record in iter_explained_records(data_dir)
    }
    assert len(rows) == len(records)
    for row in rows:
        record = records[tuple(row[name] for name in KEY)]
        assert row["model_output"] == pytest.approx(
            compute_raw_output(data_dir, row["tree_model"], record)
        )
        total = row["baseline"] + sum(row[name] for name in FEATURES)
        assert total == pytest.approx(row["model_output"], abs=1e-12)
        assert not any(row[name] for name in FEATURES if name not in record)
