"""Jobs that validate scoring requests and compare their records with the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsieve.ml.preprocessing import NumericPreprocessor
from starsieve.operators import requests
from starsieve.operators.requests import IS_ACCEPTED, RECORD_KEY
from starsieve.operators.training_table import feature_summary
from starsieve.plans.preparation import labelled_rows
from starsieve.schema import FEATURES
from starsieve.sources.model_table import read_served_names
from starsieve.sources.settings import read_feature_specs
from starsieve.sources.sinks import write_table
from starsieve.sources.tables import read_table
from starsieve.workspace import materialize, resolve_output_folder


def load_valid_records(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return requests.explode_valid_records(
        read_table(spark, data_dir, "score_requests"), spread
    )


def load_validated_requests(
    spark: SparkSession, data_dir: str, served_names: list[str]
) -> DataFrame:
    raw_requests = read_table(spark, data_dir, "score_requests")
    return requests.validate(requests.deduplicate_requests(raw_requests), served_names)


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request, marking it as accepted or giving the rejection reason.

    Writes ``accepted_records.parquet``, and the rejected requests to ``quarantine.parquet``.
    """
    folder = resolve_output_folder(spark, output_dir, "validate_requests")
    validated = load_validated_requests(
        spark, data_dir, read_served_names(spark, data_dir)
    )
    exploded = materialize(requests.explode_accepted_records(validated).drop("record"))
    records = exploded.filter("position > 0").selectExpr(
        *RECORD_KEY, "received_at", "model_name", *FEATURES
    )
    write_table(records, f"{folder}/accepted_records.parquet")
    rejected = exploded.filter(f"NOT {IS_ACCEPTED}")
    write_table(
        rejected.selectExpr(
            "request_id", "received_at", "endpoint", "refused_body AS body", "verdict"
        ),
        f"{folder}/quarantine.parquet",
    )
    return exploded.filter("position <= 1").select(
        "request_id", "endpoint", "deliveries", "verdict", "model_name", "n_records"
    )


def request_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features clients send, omit or misspell, and how often they are out of range."""
    return requests.feature_coverage(
        load_valid_records(spark, data_dir), read_feature_specs(spark, data_dir)
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of request features against the training data."""
    summary = feature_summary(labelled_rows(spark, data_dir))
    return requests.feature_drift(load_valid_records(spark, data_dir), summary)


def align_records_to_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each record to the training features, imputing missing values with training medians."""
    preprocessor = NumericPreprocessor(inputCols=FEATURES).fit(
        labelled_rows(spark, data_dir)
    )
    input_cols = preprocessor.getInputCols()
    missing_count_expr = " + ".join(
        ["0", *(f"int({name} IS NULL)" for name in input_cols)]
    )
    ignored_exprs = (
        f"int({name} IS NOT NULL)" for name in FEATURES if name not in input_cols
    )
    records = load_valid_records(spark, data_dir).selectExpr(
        "*",
        f"{missing_count_expr} AS n_filled",
        " + ".join(["size(record.strays)", *ignored_exprs]) + " AS n_ignored",
    )
    return (
        preprocessor.setKeepInfinite(True)
        .transform(records)
        .selectExpr(
            *RECORD_KEY,
            *(
                name if name in input_cols else f"double(NULL) AS {name}"
                for name in FEATURES
            ),
            "n_filled",
            "n_ignored",
        )
    )
