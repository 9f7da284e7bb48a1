from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from starsieve.schema import FEATURES, FLAGS
from tests.brute_force import catalogs, evaluation, preparation
from tests.brute_force.basics import (
    DECIMAL_PATTERN,
    filter_finite,
    group_rows_by,
    is_missing,
    median,
    number,
    select_fields,
)
from tests.helpers import table

THREE_CLASS_COLUMNS = {
    "False Positive": "p_false_positive",
    "Candidate": "p_candidate",
    "Confirmed": "p_confirmed",
}
HTTP_STATUS_BY_ERROR = {
    "not_json": 422,
    "bad_shape": 422,
    "bad_value": 422,
    "unknown_model": 400,
}


@cache
def models(folder):
    return {model["model_name"]: model for model in table(folder, "saved_models")}


def served(folder):
    return [name for name, model in models(folder).items() if model["served"]]


@cache
def specs(folder):
    by_name = {spec["target"]: spec for spec in table(folder, "feature_specs")}
    return {name: by_name[name] for name in FEATURES}


def predict_probability(folder, name, record):
    """Traverse each tree and return the probability (a list if multiclass), or None if unscorable."""
    model = models(folder)[name]
    values = {
        feature["name"]: (
            feature["fill"]
            if is_missing(value := record.get(feature["name"]))
            else value
        )
        for feature in model["features"]
    }
    if any(map(math.isinf, values.values())):
        return None
    leaves = []
    for tree in model["trees"]:
        node = tree[0]
        while node["feature"] is not None:
            node = tree[
                (
                    node["low"]
                    if values[node["feature"]] <= node["threshold"]
                    else node["high"]
                )
            ]
        leaves.append(node["value"])
    if model["combine"] == "mean":
        return sum(leaves) / len(leaves)
    if model["combine"] == "softmax":
        exp_logits = [math.exp(sum(leaves[index::3])) for index in range(3)]
        return [x / sum(exp_logits) for x in exp_logits]
    base_scores = [
        b["weight"] * predict_probability(folder, b["model_name"], record)
        for b in model["bases"]
    ]
    return 1 / (1 + math.exp(-model["intercept"] - sum(leaves) - sum(base_scores)))


def verdict(p, threshold=0):
    if p is None:
        return {"classification": "Error", "confidence_score": 0.0}
    confidence = 100 * max(p, 1 - p)
    label = (
        "Uncertain"
        if confidence < threshold
        else "Confirmed" if p > 0.5 else "False Positive"
    )
    return {"classification": label, "confidence_score": confidence}


def build_reasoning_sentences(p):
    summary = "Analysis suggests this is likely a false positive."
    if p > 0.5:
        summary = "Strong evidence suggests this is a confirmed exoplanet."
    confidence = 100 * max(p, 1 - p)
    if confidence <= 60:
        return [summary, "Lower confidence - additional data may be helpful."]
    return [
        summary,
        f"{'High' if confidence > 80 else 'Moderate'} confidence in this classification.",
    ]


def _value(value):
    if isinstance(value, str):
        return number(value)
    return float(value) if isinstance(value, int | float) else None


def _validate_request(folder, endpoint, body):
    try:
        payload = json.loads(body, parse_constant=lambda name: {}[name])
    except (TypeError, ValueError, KeyError):
        return "not_json", None, None
    if type(payload) is not dict or type(payload.get("model_name")) not in (
        str,
        type(None),
    ):
        return "bad_shape", None, None
    records = [payload.get("features")] if endpoint == "single" else payload.get("data")
    if type(records) is not list or any(type(record) is not dict for record in records):
        return "bad_shape", None, None
    records = [
        {name: _value(value) for name, value in record.items()} for record in records
    ]
    if any(None in record.values() for record in records):
        return "bad_value", None, None
    name = payload.get("model_name", "stacking")
    return "accepted" if name in served(folder) else "unknown_model", name, records


@cache
def requests(folder):
    validated = []
    for _, (request, *duplicates) in group_rows_by(
        table(folder, "score_requests"), "request_id"
    ):
        outcome, name, records = _validate_request(
            folder, request["endpoint"], request["body"]
        )
        derived_fields = dict(
            deliveries=1 + len(duplicates),
            verdict=outcome,
            model_name=name,
            records=records,
        )
        validated.append(request | derived_fields)
    return validated


def records(folder):
    """Yield (key, request, record) for every record of each well-formed request."""
    for request in requests(folder):
        for position, record in enumerate(request["records"] or [], 1):
            yield {
                "request_id": request["request_id"],
                "position": position,
            }, request, record


@cache
def answers(folder):
    """Return (key, request, record, probability) for every record of each accepted request."""
    return [
        (
            key,
            request,
            record,
            predict_probability(folder, request["model_name"], record),
        )
        for key, request, record in records(folder)
        if request["verdict"] == "accepted"
    ]


def _build_response(request, p):
    return verdict(p) | {
        "model_used": request["model_name"],
        "p_false_positive": None if p is None else 1 - p,
        "p_confirmed": p,
        "reasoning": (
            "Prediction failed for this entry:"
            if p is None
            else " ".join(build_reasoning_sentences(p))
        ),
    }


def validate_requests(folder):
    for request in requests(folder):
        size = {
            "n_records": None if request["records"] is None else len(request["records"])
        }
        yield select_fields(
            request, "request_id", "endpoint", "deliveries", "verdict", "model_name"
        ) | size


def score_single_requests(folder):
    scores = {key["request_id"]: p for key, _, _, p in answers(folder)}
    for request in (
        request for request in requests(folder) if request["endpoint"] == "single"
    ):
        p = scores.get(request["request_id"])
        response = (
            dict.fromkeys(_build_response(request, p))
            if p is None
            else _build_response(request, p)
        )
        status = HTTP_STATUS_BY_ERROR.get(request["verdict"], 500 if p is None else 200)
        yield {"request_id": request["request_id"], "status": status} | response


def score_batch_requests(folder):
    for key, request, _, p in answers(folder):
        if request["endpoint"] == "batch":
            yield key | _build_response(request, p) | {
                "cause": bool if p is None else None
            }


def stream_score_requests(folder):
    columns = ("model_used", "classification", "confidence_score", "p_confirmed")
    for key, request, _, p in answers(folder):
        yield key | {"status": 500 if p is None else 200} | select_fields(
            _build_response(request, p), *columns
        )
    for request in requests(folder):
        if status := HTTP_STATUS_BY_ERROR.get(request["verdict"]):
            yield select_fields(request, "request_id") | dict(
                position=0, status=status
            ) | dict.fromkeys(columns)


def stream_request_traffic(folder):
    def truncate_to_hour(timestamp):
        return timestamp and timestamp.replace(minute=0, second=0, microsecond=0)

    bucketed = [
        request | {"hour_start": truncate_to_hour(request["received_at"])}
        for request in requests(folder)
    ]
    for key, group in group_rows_by(bucketed, "hour_start", "endpoint"):
        statuses = [HTTP_STATUS_BY_ERROR.get(request["verdict"]) for request in group]
        yield key | {
            "deliveries": sum(request["deliveries"] for request in group),
            "requests": len(group),
            "invalid": statuses.count(422),
            "unknown_model": statuses.count(400),
            "accepted": statuses.count(None),
            "n_records": sum(
                len(r["records"]) for r in group if r["verdict"] == "accepted"
            ),
        }


def explain_predictions(folder):
    for key, request, record, p in answers(folder):
        if p is None:
            continue
        importances = {
            f["name"]: f["importance"]
            for f in models(folder)[request["model_name"]]["features"]
        }
        rankable_features = [
            name for name in FEATURES if importances.get(name) is not None
        ]
        top_features = sorted(rankable_features, key=lambda name: -importances[name])[
            :3
        ]
        sentences = build_reasoning_sentences(p)
        if top_features:
            title = top_features[0].replace("_", " ").title()
            sentences.insert(
                1, f"The {title} parameter was most influential in this classification."
            )
        yield (key | verdict(p)) | {
            "model_used": request["model_name"],
            "top_features": ", ".join(top_features) or None,
            "filled_features": ", ".join(
                n for n in FEATURES if n in importances and n not in record
            ),
            "reasoning": " ".join(sentences),
        }


def score_three_class_records(folder):
    for key, _, record in records(folder):
        if probs := predict_probability(
            folder, "three_class", dict.fromkeys(FEATURES, 0.0) | record
        ):
            prediction = list(THREE_CLASS_COLUMNS)[probs.index(max(probs))]
            by_class = dict(zip(THREE_CLASS_COLUMNS.values(), probs, strict=True))
            yield key | by_class | {
                "classification": prediction,
                "confidence_score": 100 * max(probs),
            }
        else:
            yield key | verdict(None) | dict.fromkeys(THREE_CLASS_COLUMNS.values())


def apply_fallback_rule(values):
    if sum(values[flag] for flag in FLAGS) > 0:
        return "False Positive", 85
    if values["mes"] <= 5:
        return "False Positive", 70
    return (
        ("Confirmed", 80)
        if values["mes"] > 7.1 and values["snr"] > 10
        else ("Candidate", 65)
    )


def rule_classify_records(folder):
    for key, _, record in records(folder):
        prediction, confidence = apply_fallback_rule(
            dict.fromkeys(FEATURES, 0.0) | record
        )
        top_feature = max(
            sorted(record), key=lambda feature: abs(record[feature]) / 100, default=None
        )
        yield key | {
            "classification": prediction,
            "confidence_score": confidence,
            **{
                column: 0.7 if prediction == label else 0.1
                for label, column in THREE_CLASS_COLUMNS.items()
            },
            "top_feature": top_feature,
            "top_importance": abs(record[top_feature]) / 100 if record else None,
        }


def _check_bounds(value, spec):
    low = spec.get("form_min")
    high = spec.get("form_max")
    return low is not None and value < low, high is not None and value > high


def request_feature_coverage(folder):
    request_records = [record for _, _, record in records(folder)]
    for name in set(FEATURES).union(*request_records):
        spec = specs(folder).get(name, {})
        range_checks = [
            _check_bounds(record[name], spec)
            for record in request_records
            if name in record
        ]
        yield {
            "name": name,
            "known": name in FEATURES,
            "required": spec.get("required", False),
            "records_with": len(range_checks),
            "records_without": len(request_records) - len(range_checks),
            "below_range": sum(below for below, _ in range_checks),
            "above_range": sum(above for _, above in range_checks),
        }


def request_feature_drift(folder):
    dated_records = [
        {
            "day": request["received_at"] and request["received_at"].date(),
            "record": record,
        }
        for _, request, record in records(folder)
    ]
    for name, train_values in preparation.get_finite_values(
        preparation.labelled(folder)
    ).items():
        train_min, train_median, train_max = (
            min(train_values, default=None),
            median(train_values),
            max(train_values, default=None),
        )
        for key, group in group_rows_by(dated_records, "day"):
            values = filter_finite(row["record"].get(name) for row in group)
            yield key | {
                "feature": name,
                "n_records": len(group),
                "n_values": len(values),
                "training_median": train_median,
                "above_median": (
                    sum(value > train_median for value in values)
                    if train_values
                    else None
                ),
                "outside_range": (
                    sum(not train_min <= value <= train_max for value in values)
                    if train_values
                    else None
                ),
            }


def align_records_to_training(folder):
    fill_values = preparation.medians(preparation.labelled(folder))
    for key, _, record in records(folder):
        yield key | {
            **{
                name: (
                    record.get(name, fill_values[name]) if name in fill_values else None
                )
                for name in FEATURES
            },
            "n_filled": len(fill_values.keys() - record),
            "n_ignored": len(record.keys() - fill_values),
        }


def _round_half_up(value):
    return Decimal(repr(value)).quantize(Decimal("0.1"), ROUND_HALF_UP)


def saved_model_importance(folder):
    for name, model in models(folder).items():
        weights = {
            feature["name"]: feature["importance"] or 0 for feature in model["features"]
        }
        total = sum(weights.values())
        shares = {
            f: weights.get(f, 0) / total if total > 0 else 1 / 21 for f in FEATURES
        }
        for rank, feature in enumerate(sorted(FEATURES, key=lambda f: -shares[f]), 1):
            yield {
                "model_name": name,
                "feature": feature,
                "display_name": feature.replace("_", " ").title(),
                "share": shares[feature],
                "percent": float(_round_half_up(100 * shares[feature])),
                "place": rank,
                "top_three": rank <= 3,
            }


def served_model_overview(folder):
    for name in served(folder):
        model = models(folder)[name]
        ensemble = [
            model,
            *(models(folder)[base["model_name"]] for base in model["bases"]),
        ]
        metrics_by_study = {
            key["study_id"]: select_fields(
                evaluation.compute_confusion_metrics(rows), *evaluation.RATE_METRICS
            )
            for key, rows in evaluation.group_predictions_by_run(folder)
            if key["model_name"] == name and evaluation.filter_valid_predictions(rows)
        }
        latest_study = max(metrics_by_study, default=None)
        model_requests = [
            request for request in requests(folder) if request["model_name"] == name
        ]
        yield metrics_by_study.get(
            latest_study, dict.fromkeys(evaluation.RATE_METRICS)
        ) | {
            "model_name": name,
            "recommended": name == "stacking",
            "n_features": len(model["features"]),
            "n_trees": sum(len(member["trees"]) for member in ensemble),
            "latest_study": latest_study,
            "n_requests": len(model_requests),
            "n_records": sum(len(request["records"]) for request in model_requests),
        }


def service_feature_guide(folder):
    for name, values in preparation.get_finite_values(
        preparation.labelled(folder)
    ).items():
        yield select_fields(
            specs(folder)[name], "unit", "meaning", "required", "form_min", "form_max"
        ) | {
            "feature": name,
            "display_name": name.replace("_", " ").title(),
            "n_finite": len(values),
            "min_value": min(values, default=None),
            "median_value": median(values),
            "max_value": max(values, default=None),
        }


def load_typed_entries(folder):
    """Yield each form entry with its parsed values and its count of non-numeric fields."""
    for entry in table(folder, "form_entries"):
        matches = {
            n: re.match(
                rf"[+-]?({DECIMAL_PATTERN}|Infinity)", (entry[n] or "").lstrip()
            )
            for n in FEATURES
        }
        values = {
            name: float(match[0]) if match else 0.0 for name, match in matches.items()
        }
        yield entry, values, list(matches.values()).count(None)


def score_form_entries(folder):
    for entry, values, _ in load_typed_entries(folder):
        name = "stacking" if entry["model_name"] is None else entry["model_name"]
        threshold = 70 if entry["threshold"] is None else entry["threshold"]
        result = verdict(None) | dict(
            model_used="error", reasoning="An error occurred during prediction"
        )
        if name in served(folder) and not any(map(math.isinf, values.values())):
            result = verdict(predict_probability(folder, name, values), threshold) | {
                "model_used": name
            }
            result["reasoning"] = (
                f"ML Model ({name}): {result['classification']} with "
                f"{_round_half_up(result['confidence_score'])}% confidence (threshold: {threshold}%)"
            )
        yield select_fields(entry, "entry_id") | values | result


def stream_form_gate_counts(folder):
    dated_scores = [
        row | {"day": entry["submitted_at"] and entry["submitted_at"].date()}
        for entry, row in zip(
            table(folder, "form_entries"), score_form_entries(folder), strict=True
        )
    ]
    for key, group in group_rows_by(
        dated_scores, "day", "model_used", "classification"
    ):
        mean = sum(row["confidence_score"] for row in group) / len(group)
        yield key | {"entries": len(group), "mean_confidence": mean}


def form_range_quarantine(folder):
    for entry, values, n_zeroed in load_typed_entries(folder):
        range_checks = {
            name: _check_bounds(values[name], spec)
            for name, spec in specs(folder).items()
        }
        violations = [name for name in FEATURES if any(range_checks[name])]
        yield {
            "entry_id": entry["entry_id"],
            "n_zeroed": n_zeroed,
            "n_below": sum(below for below, _ in range_checks.values()),
            "n_above": sum(above for _, above in range_checks.values()),
            "violations": ",".join(violations),
            "clean": not violations,
        }


def form_violation_counts(folder):
    entries = [values for _, values, _ in load_typed_entries(folder)]
    for name, spec in specs(folder).items():
        below, above = zip(
            *(_check_bounds(values[name], spec) for values in entries), strict=True
        )
        yield {"feature": name, "n_below": sum(below), "n_above": sum(above)}


def point_score(folder, values):
    flags = [values[flag] == 1 for flag in FLAGS]
    points = -2 * sum(flags)
    for name, spec in specs(folder).items():
        value = values[name]
        low = spec["rule_low"]
        high = spec["rule_high"]
        in_range = (low is None or value > low) and (high is None or value < high)
        points += spec["rule_points"] * (
            in_range or (name == "impact" and value in (low, high))
        )
    class_index = 0 if sum(flags) > 1 else (points >= 8) + (points >= 12)
    signals = [
        values["mes"] > 7.1,
        values["mes"] > 10,
        values["snr"] > 10,
        values["snr"] > 20,
    ]
    adjustments = zip(
        [*signals, *flags], (15, 10, 10, 5, -20, -15, -15, -25), strict=True
    )
    confidence = (
        50
        + sum(delta for applies, delta in adjustments if applies)
        + (-10, 5, 15)[class_index]
    )
    return {
        "flags_set": sum(flags),
        "points": None if sum(flags) > 1 else points,
        "classification": list(THREE_CLASS_COLUMNS)[class_index],
        "confidence": sorted([15, confidence, 95])[1],
    }


def point_score_forms(folder):
    for entry, values, _ in load_typed_entries(folder):
        yield select_fields(entry, "entry_id") | point_score(folder, values)


def rule_reasoning_forms(folder):
    phrases = (
        "not a transit",
        "stellar system issue",
        "contamination",
        "eclipsing binary",
    )
    for entry, values, _ in load_typed_entries(folder):
        indicators = ", ".join(
            p for flag, p in zip(FLAGS, phrases, strict=True) if values[flag] == 1
        )
        detection = "exceeds" if values["mes"] > 7.1 else "is below"
        quality = ("moderate", "good", "excellent")[
            (values["snr"] > 5) + (values["snr"] > 10)
        ]
        warning = indicators and f"False positive indicators detected: {indicators}. "
        reasoning_pattern = (
            f"Based on comprehensive analysis of 21 astronomical parameters: {warning}(?!False)"
            f".+{detection} the detection threshold.+{quality} detection quality."
        )
        yield {
            "entry_id": entry["entry_id"],
            "classification": point_score(folder, values)["classification"],
            "indicators": indicators,
            "detection": detection,
            "quality": quality,
            "reasoning": re.compile(reasoning_pattern).fullmatch,
        }


def rules_versus_models(folder):
    predictions = []
    for row in preparation.labelled(folder):
        zero_filled = {
            name: 0.0 if is_missing(row[name]) else row[name] for name in FEATURES
        }
        classes = {
            "fallback_rules": apply_fallback_rule(zero_filled)[0],
            "point_score": point_score(folder, zero_filled)["classification"],
        }
        for name in served(folder):
            classes[name] = verdict(predict_probability(folder, name, row), 70)[
                "classification"
            ]
        predictions += [
            dict(judge=classifier, classification=c, label=row["label"])
            for classifier, c in classes.items()
        ]
    for key, group in group_rows_by(predictions, "judge", "classification"):
        labels = [prediction["label"] for prediction in group]
        yield key | {"positives": labels.count(1), "negatives": labels.count(0)}


def score_catalog_all_models(folder):
    for row in catalogs.get_first_labelled_rows(folder):
        scores = {
            name: predict_probability(folder, name, row) for name in served(folder)
        }
        classes = {name: verdict(p)["classification"] for name, p in scores.items()}
        opposite_class = "False Positive" if row["label"] else "Confirmed"
        for name, p in scores.items():
            yield select_fields(row, "mission", "object_id", "label") | {
                "model_name": name,
                "p_confirmed": p,
                "classification": classes[name],
                "label_doubted": set(classes.values()) == {opposite_class},
            }


def follow_up_shortlist(folder):
    candidates = [
        row | {"p_confirmed": p}
        for row in catalogs.get_first_labelled_rows(folder)
        if row["term"] in ("CANDIDATE", "PC")
        and (p := predict_probability(folder, "stacking", row) or 0) >= 0.7
    ]
    candidates.sort(key=lambda row: (-row["p_confirmed"], row["object_id"]))
    for key, group in group_rows_by(candidates, "mission"):
        for rank, row in enumerate(group[:100], 1):
            values = select_fields(
                row, "object_id", "p_confirmed", "period_d", "prad_re", "epoch_bjd"
            )
            yield key | values | {"place": rank}


def failed_request_causes(folder):
    def build_failure_row(request, position, status, cause, names=None, message=None):
        details = dict(
            position=position, status=status, cause=cause, names=names, message=message
        )
        return select_fields(request, "request_id", "endpoint") | details

    for request in requests(folder):
        cause = request["verdict"]
        if cause == "unknown_model":
            message = f"Model {request['model_name']} not found"
            yield build_failure_row(request, 0, 400, cause, message=message)
        elif cause == "bad_value":
            payload = json.loads(request["body"])
            request_records = (
                [payload["features"]]
                if request["endpoint"] == "single"
                else payload["data"]
            )
            for position, record in enumerate(request_records, 1):
                if names := sorted(
                    name for name in record if _value(record[name]) is None
                ):
                    yield build_failure_row(request, position, 422, cause, names)
        elif cause != "accepted":
            yield build_failure_row(request, 0, 422, cause)
    for key, request, record, p in answers(folder):
        if p is None:
            model_features = (
                feature["name"]
                for feature in models(folder)[request["model_name"]]["features"]
            )
            names = sorted(
                name for name in model_features if math.isinf(record.get(name, 0))
            )
            status, message = 200, "Prediction failed for this entry"
            if request["endpoint"] == "single":
                status, message = 500, "Prediction failed"
            yield build_failure_row(
                request, key["position"], status, "unscorable", names, message
            )


def feature_absence_impact(folder):
    for name in served(folder):
        rows = [
            (row, predict_probability(folder, name, row))
            for row in preparation.labelled(folder)
        ]
        rows, impacts = [(row, p) for row, p in rows if p is not None], []
        for feature in FEATURES:
            pairs = [
                (row, p, predict_probability(folder, name, row | {feature: None}))
                for row, p in rows
            ]
            correctness = [
                ((p > 0.5) == row["label"], (q > 0.5) == row["label"])
                for row, p, q in pairs
            ]
            total_shift = sum(abs(p - q) for _, p, q in pairs)
            impacts.append(
                {
                    "model_name": name,
                    "feature": feature,
                    "n_rows": len(rows),
                    "n_present": len(filter_finite(row[feature] for row, _ in rows)),
                    "mean_shift": total_shift / len(rows) if rows else None,
                    "spoiled": correctness.count((True, False)),
                    "mended": correctness.count((False, True)),
                }
            )
        impacts.sort(key=lambda impact: impact["mended"] - impact["spoiled"])
        yield from (impact | {"place": rank} for rank, impact in enumerate(impacts, 1))
