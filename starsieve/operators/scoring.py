"""Score service requests and form entries. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    get,
    isnull,
    lit,
    nullif,
    struct,
    transform,
    when,
)

from starsieve.functions import verdicts
from starsieve.functions.text import display_name, nested_literal
from starsieve.ml.model import Model
from starsieve.ml.predict import with_planet_probability, with_probabilities
from starsieve.operators.forms import parse_entries
from starsieve.operators.requests import (
    IS_ACCEPTED,
    REJECTION_STATUS,
    explode_accepted_records,
)
from starsieve.schema import FEATURES

Models = Mapping[str, Model]

# Messages shown for scored and failed form entries.
FORM_REASONING = "ML Model (%s): %s with %.1f%% confidence (threshold: %d%%)"
FORM_ERROR_MESSAGE = "An error occurred during prediction"

TOP_FEATURES = 3


def _lookup_by_model(values: Mapping[str, object], data_type: str) -> Column:
    """Look up each row's ``model_used`` in ``values``."""
    return nested_literal(values, f"map<string, {data_type}>")[col("model_used")]


def _filter_model_features(
    models: Models, predicate: Callable[[Column], Column]
) -> Column:
    """Return the names of features used by the row's model whose values satisfy ``predicate``."""
    indices_by_model = {
        name: [
            index for index, feature in enumerate(FEATURES) if feature in model.fills
        ]
        for name, model in models.items()
    }
    matching_indices = F.filter(
        _lookup_by_model(indices_by_model, "array<int>"),
        lambda i: predicate(col("record.features")[i]),
    )
    names = nested_literal(FEATURES, "array<string>")
    return transform(matching_indices, lambda i: names[i])


def _infinite_features(models: Models) -> Column:
    return _filter_model_features(models, lambda value: F.abs(value) == float("inf"))


def with_classification(scored: DataFrame) -> DataFrame:
    """Add ``classification`` and ``confidence_score``, derived from ``p_confirmed``."""
    return scored.selectExpr(
        "*",
        f"{verdicts.classify_probability('p_confirmed')} AS classification",
        f"{verdicts.compute_confidence('p_confirmed')} AS confidence_score",
    )


def score_requests(
    validated: DataFrame, models: Models, spread: bool = True
) -> DataFrame:
    """Return one response per accepted record, and one at position 0 per rejected or empty request.

    ``status`` is 422 for an invalid request, 400 for an unknown model, 500 for a record that the
    model cannot score, and 200 otherwise. ``spread`` repartitions the records across tasks, which
    only batch requests need.
    """
    scored = with_planet_probability(
        explode_accepted_records(validated, spread), models
    )
    response_fields = {
        "model_used": "model_name",
        "classification": "classification",
        "confidence_score": "confidence_score",
        "p_false_positive": "1 - p_confirmed",
        "p_confirmed": "p_confirmed",
        "reasoning": verdicts.build_explanation("classification", "confidence_score"),
    }
    return with_classification(scored).selectExpr(
        "request_id",
        "position",
        "record",
        "verdict",
        "n_records",
        f"coalesce({REJECTION_STATUS}, IF(position > 0 AND p_confirmed IS NULL, 500, 200)) AS status",
        *(
            f"IF(position > 0, {value}, NULL) AS {name}"
            for name, value in response_fields.items()
        ),
    )


def with_failure_cause(responses: DataFrame, models: Models) -> DataFrame:
    """Add ``cause``: a request's rejection reason, or an unscorable record's infinite features."""
    infinite_message = concat(
        lit("infinite value in "), array_join(_infinite_features(models), ", ")
    )
    rejection_reason = nullif("verdict", lit("accepted"))
    return responses.withColumn(
        "cause",
        when(col("status") == 500, infinite_message).otherwise(rejection_reason),
    )


def extract_failures(validated: DataFrame, models: Models) -> DataFrame:
    """Return one row per failure, with ``status``, ``cause``, ``message`` and offending ``names``.

    Records with an invalid or infinite value keep their position; request-level failures use 0. An
    unscorable record in a batch has status 200, because the batch request itself still succeeds.
    """
    is_single = "endpoint = 'single'"
    entries = """CASE verdict
        WHEN 'accepted' THEN transform(records, one -> struct(one AS record, NULL AS names))
        WHEN 'bad_value' THEN transform(bad_names, one -> struct(NULL AS record, one AS names))
    END"""
    return (
        validated.selectExpr("*", f"posexplode_outer({entries}) AS (record_no, entry)")
        .selectExpr("*", "entry.*", "model_name AS model_used")
        .withColumn("names", array_sort(coalesce("names", _infinite_features(models))))
        .filter(f"nvl2(record_no, size(names) > 0, NOT {IS_ACCEPTED})")
        .selectExpr(
            "request_id",
            "coalesce(record_no + 1, 0) AS position",
            "endpoint",
            f"coalesce({REJECTION_STATUS}, IF({is_single}, 500, 200)) AS status",
            f"IF({IS_ACCEPTED}, 'unscorable', verdict) AS cause",
            "nvl2(record_no, names, NULL) AS names",
            f"""CASE verdict
                WHEN 'unknown_model' THEN concat('Model ', nvl(model_name, 'None'), ' not found')
                WHEN 'accepted' THEN 'Prediction failed' || IF({is_single}, '', ' for this entry')
            END AS message""",
        )
    )


def explain(responses: DataFrame, models: Models) -> DataFrame:
    """Add ``top_features`` and the imputed ``filled_features``, and extend ``reasoning``."""

    def get_top_features(model: Model) -> list[str] | None:
        features = [name for name in FEATURES if name in model.importances]
        return (
            sorted(features, key=model.importances.get, reverse=True)[:TOP_FEATURES]
            or None
        )

    top_features = _lookup_by_model(
        {name: get_top_features(model) for name, model in models.items()},
        "array<string>",
    )
    return (
        responses.withColumn("top_name", display_name(get(top_features, 0)))
        .withColumns(
            {
                "top_features": array_join(top_features, ", "),
                "filled_features": array_join(
                    _filter_model_features(models, isnull), ", "
                ),
                "reasoning": expr(
                    verdicts.build_explanation(
                        "classification", "confidence_score", "top_name"
                    )
                ),
            }
        )
        .drop("top_name")
    )


def build_response(models: Models) -> Column:
    """Build a struct in the service's response schema from a scored row and its ``cause``."""
    by_model = {name: dict(model.importances) for name, model in models.items()}
    importances = when(
        col("status") == 200, _lookup_by_model(by_model, "map<string, double>")
    )
    probabilities = verdicts.probability_map("array(p_false_positive, p_confirmed)", 2)
    return struct(
        "classification",
        "confidence_score",
        expr(probabilities).alias("probabilities"),
        importances.otherwise(create_map()).alias("feature_importance"),
        "model_used",
        concat_ws(" ", "reasoning", "cause").alias("prediction_reasoning"),
    )


def classify_multiclass(df: DataFrame, model: Model) -> DataFrame:
    """Add a multiclass model's ``probabilities``, ``classification`` and ``confidence_score``."""
    return with_probabilities(df, [model]).selectExpr(
        "*",
        f"{verdicts.argmax_class('probabilities', model.n_classes)} AS classification",
        "coalesce(100 * array_max(probabilities), 0D) AS confidence_score",
    )


def score_forms(entries: DataFrame, models: Models) -> DataFrame:
    """Parse and score form entries, classifying results below their threshold as uncertain."""
    max_abs_value = f"greatest({', '.join(f'abs({name})' for name in FEATURES)})"
    format_args = "model_used, classification, confidence_score, threshold"
    reasoning = f"format_string('{FORM_REASONING}', {format_args})"
    return (
        with_planet_probability(parse_entries(entries), models)
        .withColumn(
            "p_confirmed",
            expr(f"IF({max_abs_value} < double('inf'), p_confirmed, NULL)"),
        )
        .selectExpr(
            "*",
            "nvl2(p_confirmed, model_name, 'error') AS model_used",
            f"{verdicts.classify_with_threshold('p_confirmed', 'threshold')} AS classification",
            f"{verdicts.compute_confidence('p_confirmed')} AS confidence_score",
        )
        .selectExpr(
            "*", f"nvl2(p_confirmed, {reasoning}, '{FORM_ERROR_MESSAGE}') AS reasoning"
        )
    )


def flag_suspect_labels(labelled: DataFrame, models: Models) -> DataFrame:
    """Return one row per input row and model, flagging suspect labels.

    ``label_doubted`` is true when every model's prediction contradicts the label.
    """
    contradicts_label = "coalesce((p > 0.5D) != (label = 1), false)"
    return (
        with_probabilities(labelled, list(models.values()))
        .selectExpr(
            "*", f"forall(probabilities, p -> {contradicts_label}) AS label_doubted"
        )
        .selectExpr(
            "* EXCEPT (probabilities)",
            "posexplode(probabilities) AS (model_no, p_confirmed)",
        )
        .withColumns(
            {
                "model_name": nested_literal(list(models), "array<string>")[
                    col("model_no")
                ],
                "classification": expr(verdicts.classify_probability("p_confirmed")),
            }
        )
    )
