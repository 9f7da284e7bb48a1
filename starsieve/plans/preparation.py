"""Jobs that load, profile and prepare the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starsieve.functions.text import nested_literal
from starsieve.ml.preprocessing import STRATEGIES, NumericPreprocessorModel
from starsieve.operators import folds, training_table
from starsieve.operators.correlation import IS_HIGHLY_CORRELATED, correlation_matrix
from starsieve.schema import DEFAULT_SEED, FEATURES
from starsieve.sources import files
from starsieve.sources.sinks import write_csv, write_table
from starsieve.sources.tables import read_table
from starsieve.sources.training_csv import read_training_csv
from starsieve.workspace import (
    collect_bounded,
    materialize,
    resolve_output_folder,
    repartition_if_small,
)


def labelled_rows(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the labelled training rows in the learners' input schema, plus any ``extra_cols``."""
    df = training_table.filter_labelled(read_table(spark, data_dir, "training_rows"))
    return df.selectExpr("row_id", *extra_cols, "label", *FEATURES)


def load_training_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training table as CSV and read it back for training, dropping unlabelled rows.

    Writes ``training.csv``, and ``load_report.json`` with the number of dropped rows.
    """
    folder = resolve_output_folder(spark, output_dir, "load_training_csv")
    write_csv(read_table(spark, data_dir, "training_rows"), f"{folder}/training.csv")
    df = read_training_csv(spark, f"{folder}/training.csv")
    counts = training_table.with_parsed_label(df).selectExpr(
        "count(*) AS rows_read", "count_if(label IS NULL) AS rows_without_label"
    )
    files.write_json(spark, f"{folder}/load_report.json", counts.first().asDict())
    return training_table.replace_nan_with_null(training_table.filter_labelled(df))


def class_balance_by_mission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled rows per mission, per class and per class within each mission."""
    return training_table.class_balance(labelled_rows(spark, data_dir, "mission"))


def missing_rates_by_mission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's missing rate per mission, ranked from highest to lowest."""
    return training_table.missing_rates(read_table(spark, data_dir, "training_rows"))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the label and features, flagging highly correlated pairs."""
    df = training_table.with_parsed_label(read_table(spark, data_dir, "training_rows"))
    matrix = correlation_matrix(repartition_if_small(df), ["label", *FEATURES])
    return matrix.withColumn("high", expr(IS_HIGHLY_CORRELATED))


def fit_preprocessor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: str = "median",
) -> DataFrame:
    """Fit the preprocessor: retained features, their order and imputation values per strategy.

    Writes the feature summary, and ``preprocessor`` for ``NumericPreprocessorModel.load``.
    """
    folder = resolve_output_folder(spark, output_dir, "fit_preprocessor")
    summary = write_table(
        training_table.feature_summary(
            labelled_rows(spark, data_dir), fills=STRATEGIES
        ),
        f"{folder}/feature_summary.parquet",
    )
    model = NumericPreprocessorModel.from_summary(
        collect_bounded(summary).to_pylist(), strategy
    )
    model.write().overwrite().save(f"{folder}/preprocessor")
    feature_indices = {name: index for index, name in enumerate(model.getInputCols())}
    return summary.select(
        "feature",
        "n_finite",
        expr("n_finite > 0 AS kept"),
        nested_literal(feature_indices, "map<string, int>")[col("feature")].alias(
            "slot"
        ),
        "mean_value",
        "median_value",
        "most_frequent_value",
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median and quartiles in one pass, for low-cost imputation."""
    return training_table.approx_quartiles(labelled_rows(spark, data_dir))


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the labelled rows to shuffled stratified folds, deterministically for a given seed.

    Writes ``folds.parquet`` for reuse across models.
    """
    folder = resolve_output_folder(spark, output_dir, "stratified_folds")
    df = labelled_rows(spark, data_dir).select("row_id", "label")
    return write_table(
        folds.assign_shuffled_folds(df, n_folds, seed), f"{folder}/folds.parquet"
    )


def impute_out_of_fold(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Impute missing values in each unshuffled stratified fold with the other folds' medians."""
    folds_df = folds.assign_ordered_folds(labelled_rows(spark, data_dir), n_folds)
    materialized_df = materialize(
        folds_df.selectExpr("row_id", "label", "fold", *FEATURES)
    )
    return training_table.impute_from_other_folds(materialized_df, n_folds)
