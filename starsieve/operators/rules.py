"""Rule-based classifiers. Both expect a DataFrame with one non-null column per feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, transform_values

from starsieve.functions.numbers import double_literal
from starsieve.functions.verdicts import (
    CANDIDATE,
    CONFIRMED,
    FALSE_POSITIVE,
    get_class_names,
)
from starsieve.operators.requests import record_as_map
from starsieve.schema import FEATURES, FLAGS
from starsieve.sources.settings import FeatureSpec

_IS_DETECTED = "mes > 7.1D"

# Fallback rules as (condition, class, confidence). The first matching rule applies.
FALLBACK_RULES = (
    (f"nanvl({' + '.join(FLAGS)}, 0D) > 0", FALSE_POSITIVE, 85),
    (f"{_IS_DETECTED} AND snr > 10", CONFIRMED, 80),
    ("mes > 5", CANDIDATE, 65),
    ("true", FALSE_POSITIVE, 70),
)
FALLBACK_OWN_PROBABILITY = 0.7
FALLBACK_OTHER_PROBABILITY = 0.1

# Point-based scoring: the minimum points per class and the confidence adjustments.
POINT_THRESHOLDS = {CONFIRMED: 12, CANDIDATE: 8}
POINTS_PER_FLAG = -2
INCLUSIVE_BOUND_FEATURES = ("impact",)
START_CONFIDENCE = 50
LOWEST_CONFIDENCE = 15
HIGHEST_CONFIDENCE = 95
CONFIDENCE_ADJUSTMENTS = {
    _IS_DETECTED: 15,
    "mes > 10": 10,
    "snr > 10": 10,
    "snr > 20": 5,
    "fpflag_nt = 1": -20,
    "fpflag_ss = 1": -15,
    "fpflag_co = 1": -15,
    "fpflag_ec = 1": -25,
    f"classification = '{CONFIRMED}'": 15,
    f"classification = '{CANDIDATE}'": 5,
    f"classification = '{FALSE_POSITIVE}'": -10,
}

# Human-readable description of each false positive flag.
FLAG_DESCRIPTIONS = {
    "fpflag_nt": "not a transit",
    "fpflag_ss": "stellar system issue",
    "fpflag_co": "contamination",
    "fpflag_ec": "eclipsing binary",
}


def fill_missing_with_zero(df: DataFrame) -> DataFrame:
    """Replace null and NaN feature values with 0."""
    return df.fillna(0.0, list(FEATURES))


def classify_with_fallback_rules(df: DataFrame) -> DataFrame:
    """Add ``classification``, ``confidence_score`` and ``probabilities`` from flags and signal."""
    rule_cases = " ".join(
        f"WHEN {condition} THEN struct('{name}' AS classification, {score}D AS confidence_score)"
        for condition, name, score in FALLBACK_RULES
    )
    probabilities = ", ".join(
        f"IF(rule.classification = '{name}', "
        f"{FALLBACK_OWN_PROBABILITY}D, {FALLBACK_OTHER_PROBABILITY}D)"
        for name in get_class_names(3)
    )
    return df.selectExpr("*", f"CASE {rule_cases} END AS rule").selectExpr(
        "* EXCEPT (rule)", "rule.*", f"array({probabilities}) AS probabilities"
    )


def magnitude_importance(records: DataFrame) -> DataFrame:
    """Add ``feature_importance`` (``abs(value) / 100``), ``top_feature`` and ``top_importance``."""
    importances = transform_values(record_as_map(), lambda _, value: F.abs(value) / 100)
    sortable_entries = (
        "transform(map_entries(feature_importance), one -> struct(-one.value, one))"
    )
    return (
        records.withColumn("feature_importance", importances)
        .selectExpr("*", f"array_min({sortable_entries}).one AS top")
        .selectExpr(
            "* EXCEPT (top)", "top.key AS top_feature", "top.value AS top_importance"
        )
    )


def _rule_points_sql(spec: FeatureSpec) -> str:
    operator = "<=" if spec.name in INCLUSIVE_BOUND_FEATURES else "<"
    conditions = ["true"]
    if spec.rule_low is not None:
        conditions.append(f"{double_literal(spec.rule_low)} {operator} {spec.name}")
    if spec.rule_high is not None:
        conditions.append(f"{spec.name} {operator} {double_literal(spec.rule_high)}")
    return f"IF({' AND '.join(conditions)}, {spec.rule_points}, 0)"


def score_with_rules(df: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Add ``flags_set``, ``points`` for in-range values, ``classification`` and ``confidence``.

    Rows with two or more flags set are always false positives and have null ``points``.
    """
    points = " + ".join(
        [f"{POINTS_PER_FLAG} * flags_set", *map(_rule_points_sql, specs)]
    )
    class_cases = " ".join(
        f"WHEN points >= {threshold} THEN '{name}'"
        for name, threshold in POINT_THRESHOLDS.items()
    )
    adjustments = " + ".join(
        f"IF({condition}, {delta}, 0)"
        for condition, delta in CONFIDENCE_ADJUSTMENTS.items()
    )
    raw_confidence = f"{START_CONFIDENCE} + {adjustments}"
    confidence = (
        f"least(greatest({raw_confidence}, {LOWEST_CONFIDENCE}), {HIGHEST_CONFIDENCE})"
    )
    return (
        df.withColumn(
            "flags_set", expr(" + ".join(f"int({flag} = 1)" for flag in FLAGS))
        )
        .withColumn("points", expr(f"IF(flags_set < 2, {points}, NULL)"))
        .withColumn(
            "classification", expr(f"CASE {class_cases} ELSE '{FALSE_POSITIVE}' END")
        )
        .withColumn("confidence", expr(confidence))
    )


def explain_rule_scores(scored: DataFrame) -> DataFrame:
    """Add flag ``indicators``, ``detection`` strength, signal ``quality`` and ``reasoning``."""
    indicators_sql = ", ".join(
        f"IF({flag} = 1, '{text}', NULL)" for flag, text in FLAG_DESCRIPTIONS.items()
    )
    reasoning_sql = f"""
        concat_ws(
            ' ',
            'Based on comprehensive analysis of {len(FEATURES)} astronomical parameters:',
            'False positive indicators detected: ' || nullif(indicators, '') || '.',
            CASE classification
                WHEN '{CONFIRMED}' THEN concat(
                    'A dip every ', period_d, ' days that lasts ', dur_h, ' hours and is ',
                    depth_ppm, ' ppm deep fits a confirmed exoplanet.'
                )
                WHEN '{CANDIDATE}' THEN 'The values make it a candidate that needs more checks.'
                ELSE 'The values point to a false positive.'
            END,
            concat('Its multiple event statistic (', mes, ')'),
            concat(detection, ' the detection threshold.'),
            concat('Its signal-to-noise ratio (', snr, ') means ', quality, ' detection quality.')
        )
        """
    return scored.selectExpr(
        "*",
        f"concat_ws(', ', {indicators_sql}) AS indicators",
        f"IF({_IS_DETECTED}, 'exceeds', 'is below') AS detection",
        "IF(snr > 10, 'excellent', IF(snr > 5, 'good', 'moderate')) AS quality",
    ).selectExpr("*", f"{reasoning_sql} AS reasoning")
