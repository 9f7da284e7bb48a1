"""Jobs that unify the three raw catalogs and document the result."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, when

from starsieve.functions.column_kinds import refuse_verdict_columns
from starsieve.functions.text import nested_literal
from starsieve.operators import catalog_profile, cleaning, lineage
from starsieve.operators.depth import conversion_note, compute_depth_stats
from starsieve.operators.unify import (
    Catalogs,
    map_catalogs,
    infer_mission_depth_units,
    deduplicate_and_normalize,
)
from starsieve.schema import MISSIONS, UNIFIED_COLUMNS
from starsieve.sources import documents, files
from starsieve.sources.settings import (
    ColumnMap,
    LabelTerms,
    read_column_map,
    read_label_terms,
)
from starsieve.sources.sinks import write_csv, write_table
from starsieve.sources.tables import read_catalogs, read_table
from starsieve.sources.training_csv import write_scaling
from starsieve.workspace import (
    collect_bounded,
    materialize,
    resolve_output_folder,
    release,
    run_concurrently,
)


def read_catalog_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Catalogs, ColumnMap, LabelTerms]:
    readers = (read_catalogs, read_column_map, read_label_terms)
    return tuple(
        run_concurrently(
            spark, [partial(reader, spark, data_dir) for reader in readers]
        )
    )


def load_mapped_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_catalogs(*read_catalog_inputs(spark, data_dir))


def load_unified_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_and_normalize(load_mapped_catalogs(spark, data_dir)).selectExpr(
        *UNIFIED_COLUMNS
    )


def publish_unified(unified: DataFrame, folder: str) -> DataFrame:
    """Write a unified table as Parquet and CSV, raising if a column would leak the label."""
    refuse_verdict_columns(unified.columns)
    saved_df = write_table(
        unified, f"{folder}/unified.parquet", partition_by=["mission"]
    )
    write_csv(saved_df, f"{folder}/unified.csv")
    return saved_df


def unify_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unify the three raw catalogs into a labelled table with common units and one row per object.

    Writes ``unified.parquet`` and ``unified.csv``.
    """
    folder = resolve_output_folder(spark, output_dir, "unify_catalogs")
    return publish_unified(load_unified_catalogs(spark, data_dir), folder)


def catalog_eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the unified table: counts, missing values, correlated pairs and source column usage.

    Writes ``eda_report.txt`` and the underlying statistics.
    """
    folder = resolve_output_folder(spark, output_dir, "catalog_eda_report")
    catalogs, column_map, terms = read_catalog_inputs(spark, data_dir)
    unified = deduplicate_and_normalize(
        map_catalogs(catalogs, column_map, terms)
    ).selectExpr(*UNIFIED_COLUMNS)
    columns = lineage.catalog_columns(catalogs)
    lineage_df = lineage.trace_lineage(
        columns, read_table(spark, data_dir, "column_map"), "mission"
    )
    profile_df = write_table(
        catalog_profile.profile_catalogs(materialize(unified), columns, lineage_df),
        f"{folder}/eda_figures.parquet",
    )
    text = documents.render_profile_text(collect_bounded(profile_df).to_pylist())
    files.write_text(spark, f"{folder}/eda_report.txt", text)
    return profile_df


def dropped_columns_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List and categorise the source columns that unification does not use.

    Writes ``dropped_columns_<mission>.txt``, which ends with the unused aliases.
    """
    folder = resolve_output_folder(spark, output_dir, "dropped_columns_report")
    columns = lineage.catalog_columns(read_catalogs(spark, data_dir))
    column_map = read_table(spark, data_dir, "column_map")
    dropped_df = lineage.dropped_columns(columns, column_map)
    sources_df = lineage.target_sources(
        lineage.trace_lineage(columns, column_map, "mission"), ["mission"]
    )
    summaries = [collect_bounded(df).to_pylist() for df in (dropped_df, sources_df)]
    for mission in MISSIONS:
        text = documents.render_dropped_columns_text(mission, *summaries)
        files.write_text(spark, f"{folder}/dropped_columns_{mission}.txt", text)
    return dropped_df


def feature_rationale_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Document each unified column: its meaning and, per mission, its source and conversion.

    Writes ``feature_rationale.md`` and the underlying table.
    """
    folder = resolve_output_folder(spark, output_dir, "feature_rationale_report")
    catalogs = read_catalogs(spark, data_dir)
    mapped = map_catalogs(catalogs, read_column_map(spark, data_dir), terms={})
    lineage_df = lineage.trace_lineage(
        lineage.catalog_columns(catalogs),
        read_table(spark, data_dir, "column_map"),
        "mission",
    )
    has_depths = expr("target = 'depth_ppm' AND source_column IS NOT NULL")
    rationale_df = (
        read_table(spark, data_dir, "feature_specs")
        .select("target", "ordinal", "meaning", "reason")
        .withColumn("mission", explode(nested_literal(MISSIONS, "array<string>")))
        .join(
            infer_mission_depth_units(compute_depth_stats(mapped, ["mission"])),
            "mission",
            "left",
        )
        .join(
            lineage.target_sources(lineage_df, ["mission"]),
            ["target", "mission"],
            "left",
        )
        .withColumn("transform", when(has_depths, conversion_note(col("unit"))))
        .drop("unit")
    )
    saved_df = write_table(rationale_df, f"{folder}/feature_rationale.parquet")
    text = documents.render_rationale_markdown(collect_bounded(saved_df).to_pylist())
    files.write_text(spark, f"{folder}/feature_rationale.md", text)
    return saved_df.drop("ordinal")


def clean_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training set: drop uninformative features, then impute and standardise the rest.

    Writes ``training.csv``, ``training.parquet`` and the preprocessing steps in ``recipe.json``.
    The CSV directory also stores the scaling parameters, which models trained on it retain.
    """
    folder = resolve_output_folder(spark, output_dir, "clean_training_table")
    unified = materialize(load_unified_catalogs(spark, data_dir))
    recipe = cleaning.fit_recipe(unified)
    cleaned_df = cleaning.apply_recipe(unified, recipe)
    refuse_verdict_columns(cleaned_df.columns)
    saved_df = write_table(cleaned_df, f"{folder}/training.parquet")
    release(unified)
    write_csv(saved_df, f"{folder}/training.csv")
    write_scaling(spark, f"{folder}/training.csv", recipe.kept)
    files.write_json(spark, f"{folder}/recipe.json", asdict(recipe))
    return saved_df
