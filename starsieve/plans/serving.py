"""Jobs that respond to scoring requests and describe the served models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from starsieve.functions import verdicts
from starsieve.functions.text import display_name
from starsieve.ml.training import fit_models
from starsieve.operators import metrics, requests, rules, scoring
from starsieve.operators.absence import feature_ablation_impact
from starsieve.operators.attribution import feature_contributions
from starsieve.operators.importance import normalized_importances
from starsieve.operators.requests import IS_ACCEPTED, RECORD_KEY
from starsieve.operators.training_table import feature_summary
from starsieve.plans.preparation import labelled_rows
from starsieve.plans.requests import load_valid_records, load_validated_requests
from starsieve.plans.training import COMPACT_LEARNERS
from starsieve.schema import DEFAULT_MODEL, DEFAULT_SEED
from starsieve.sources import files
from starsieve.sources.model_table import read_models, read_served_names
from starsieve.sources.registry import ModelRegistry
from starsieve.sources.sinks import write_json_lines, write_json_lists, write_table
from starsieve.sources.tables import read_table
from starsieve.workspace import (
    collect_bounded,
    create_local_df,
    materialize,
    resolve_output_folder,
)

THREE_CLASS_MODEL = "three_class"

# Maps served model names to learner names, where the two differ.
_SERVED_NAME_BY_KIND = {"lightgbm": "boosted_trees"}

_CLASSIFICATION_COLUMNS = ("classification", "confidence_score")
_RESPONSE_COLUMNS = (
    "model_used",
    *_CLASSIFICATION_COLUMNS,
    "p_false_positive",
    "p_confirmed",
    "reasoning",
)
_THREE_CLASS_PROBABILITY_EXPRS = (
    "probabilities[0] AS p_false_positive",
    "probabilities[1] AS p_candidate",
    "probabilities[2] AS p_confirmed",
)


def _load_endpoint_responses(
    spark: SparkSession, data_dir: str, endpoint: str
) -> tuple[DataFrame, Column]:
    """Score one endpoint's requests; return the materialized results and the response column."""
    models = read_models(spark, data_dir).served()
    raw_requests = read_table(spark, data_dir, "score_requests").filter(
        col("endpoint") == endpoint
    )
    validated = requests.validate(requests.deduplicate_requests(raw_requests), models)
    scored = scoring.score_requests(validated, models, spread=endpoint == "batch")
    return materialize(
        scoring.with_failure_cause(scored, models).drop("record")
    ), scoring.build_response(models)


def score_single_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each single-record request with the requested model, or return an error status.

    Writes ``responses.json``, in which a failed request has its cause instead of a response.
    """
    folder = resolve_output_folder(spark, output_dir, "score_single_requests")
    scored, response = _load_endpoint_responses(spark, data_dir, "single")
    response = when(col("status") == 200, response).alias("response")
    write_json_lines(
        scored.select("request_id", "status", response, "cause"),
        f"{folder}/responses.json",
    )
    return scored.selectExpr(
        "request_id",
        "status",
        *(f"IF(status = 200, {name}, NULL) AS {name}" for name in _RESPONSE_COLUMNS),
    )


def score_batch_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score batch requests; a failed record yields an error row without failing the batch.

    Writes a list per accepted request to ``responses.json``, and rejections to ``refused.json``.
    """
    folder = resolve_output_folder(spark, output_dir, "score_batch_requests")
    scored, response = _load_endpoint_responses(spark, data_dir, "batch")
    rejected = scored.filter("status IN (400, 422)").select("request_id", "status")
    write_json_lines(rejected, f"{folder}/refused.json")
    accepted = scored.filter("status IN (200, 500)").withColumnRenamed(
        "n_records", "list_size"
    )
    write_json_lists(
        accepted, "request_id", "responses", response, f"{folder}/responses.json"
    )
    return scored.filter("position > 0").select(
        *RECORD_KEY, *_RESPONSE_COLUMNS, "cause"
    )


def failed_request_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the status, cause and offending names of each failed request or record.

    Writes each failure as an error response to ``errors.json``.
    """
    folder = resolve_output_folder(spark, output_dir, "failed_request_causes")
    models = read_models(spark, data_dir).served()
    validated = load_validated_requests(spark, data_dir, list(models))
    failed = materialize(scoring.extract_failures(validated, models))
    detail = struct("position", "cause", "names", "message").alias("detail")
    write_json_lines(
        failed.select("request_id", "status", detail), f"{folder}/errors.json"
    )
    return failed


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each prediction with the model's top features and the features that were imputed."""
    models = read_models(spark, data_dir).served()
    scored = scoring.score_requests(
        load_validated_requests(spark, data_dir, list(models)), models
    )
    return scoring.explain(scored.filter("p_confirmed IS NOT NULL"), models).select(
        *RECORD_KEY,
        "model_used",
        *_CLASSIFICATION_COLUMNS,
        "top_features",
        "filled_features",
        "reasoning",
    )


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each prediction into signed contributions of the record's feature values."""
    models = read_models(spark, data_dir).served()
    validated = load_validated_requests(spark, data_dir, list(models))
    records = requests.explode_accepted_records(validated, spread=True).filter(
        "position > 0"
    )
    return feature_contributions(records, models, RECORD_KEY)


def score_three_class_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade each record as false positive, candidate or confirmed, taking absent features as 0.

    Writes ``grades.parquet`` and the model's shares of importance to ``importances.json``.
    """
    folder = resolve_output_folder(spark, output_dir, "score_three_class_records")
    model = read_models(spark, data_dir).load(THREE_CLASS_MODEL)
    all_importances = normalized_importances(
        read_table(spark, data_dir, "saved_models")
    )
    importances = collect_bounded(
        all_importances.filter(col("model_name") == THREE_CLASS_MODEL)
    ).to_pydict()
    files.write_json(
        spark,
        f"{folder}/importances.json",
        dict(zip(importances["feature"], importances["share"])),
    )
    classified = scoring.classify_multiclass(
        rules.fill_missing_with_zero(load_valid_records(spark, data_dir, spread=True)),
        model,
    )
    return write_table(
        classified.selectExpr(
            *RECORD_KEY, *_CLASSIFICATION_COLUMNS, *_THREE_CLASS_PROBABILITY_EXPRS
        ),
        f"{folder}/grades.parquet",
    )


def rule_classify_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each record using rules on its false-positive flags and signal strength.

    Writes ``responses.json``.
    """
    folder = resolve_output_folder(spark, output_dir, "rule_classify_records")
    classified = rules.classify_with_fallback_rules(
        rules.fill_missing_with_zero(load_valid_records(spark, data_dir))
    )
    top_feature_cols = ("top_feature", "top_importance")
    results = materialize(
        rules.magnitude_importance(classified).select(
            *RECORD_KEY,
            *_CLASSIFICATION_COLUMNS,
            "probabilities",
            "feature_importance",
            *top_feature_cols,
        )
    )
    responses = results.selectExpr(
        *RECORD_KEY,
        *_CLASSIFICATION_COLUMNS,
        f"{verdicts.probability_map('probabilities', 3)} AS probabilities",
        "feature_importance",
        "'rule-based' AS model_used",
        f"{verdicts.build_explanation(*_CLASSIFICATION_COLUMNS)} AS prediction_reasoning",
    )
    write_json_lines(responses, f"{folder}/responses.json")
    return results.selectExpr(
        *RECORD_KEY,
        *_CLASSIFICATION_COLUMNS,
        *_THREE_CLASS_PROBABILITY_EXPRS,
        *top_feature_cols,
    )


def score_requests_trained_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a model for each served name, then score all requests with them.

    Writes the registry ``models``.
    """
    folder = resolve_output_folder(spark, output_dir, "score_requests_trained_models")
    served_names = read_served_names(spark, data_dir)
    learners = {
        name: COMPACT_LEARNERS[_SERVED_NAME_BY_KIND.get(name, name)]
        for name in served_names
    }
    registry = ModelRegistry(spark, f"{folder}/models")
    registry.save(
        fit_models(labelled_rows(spark, data_dir), learners), random_state=DEFAULT_SEED
    )
    scored = scoring.score_requests(
        load_validated_requests(spark, data_dir, served_names),
        registry.load(*served_names),
    )
    return scored.filter("position > 0").selectExpr(
        *RECORD_KEY,
        "model_used",
        "status = 500 AS failed",
        *_CLASSIFICATION_COLUMNS,
        "p_confirmed",
    )


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and label each saved model's feature importances for display."""
    rank_expr = (
        "row_number() OVER (PARTITION BY model_name ORDER BY share DESC, feature_no)"
    )
    return (
        normalized_importances(read_table(spark, data_dir, "saved_models"))
        .withColumn("display_name", display_name("feature"))
        .selectExpr(
            "model_name",
            "feature",
            "display_name",
            "share",
            "round(100 * share, 1) AS percent",
            f"{rank_expr} AS place",
        )
        .selectExpr("*", f"place <= {scoring.TOP_FEATURES} AS top_three")
    )


def feature_absence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature ablation on each served model to show which features clients must send."""
    return feature_ablation_impact(
        labelled_rows(spark, data_dir), read_models(spark, data_dir).served()
    )


def served_model_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the served models with their size, latest evaluation metrics and request volume."""
    models = read_models(spark, data_dir).served()
    sizes = create_local_df(
        spark,
        [
            (name, name == DEFAULT_MODEL, len(model.fills), model.n_trees)
            for name, model in models.items()
        ],
        "model_name string, recommended boolean, n_features int, n_trees int",
    )
    request_counts = (
        load_validated_requests(spark, data_dir, list(models))
        .filter(IS_ACCEPTED)
        .groupBy("model_name")
        .agg(expr("count(*) AS n_requests"), expr("sum(n_records) AS n_records"))
    )
    predictions = read_table(spark, data_dir, "past_predictions")
    model_metrics = metrics.latest_metrics(
        predictions.filter(col("model_name").isin(list(models)))
    )
    return (
        sizes.join(model_metrics, "model_name", "left")
        .join(request_counts, "model_name", "left")
        .fillna(0, ["n_requests", "n_records"])
    )


def service_feature_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each feature for clients: its meaning, declared range and training data range."""
    feature_specs = read_table(spark, data_dir, "feature_specs").withColumnRenamed(
        "target", "feature"
    )
    return (
        feature_summary(labelled_rows(spark, data_dir))
        .join(feature_specs, "feature", "left")
        .select(
            "feature",
            display_name("feature").alias("display_name"),
            *("unit", "meaning", "required", "form_min", "form_max"),
            *("n_finite", "min_value", "median_value", "max_value"),
        )
    )
