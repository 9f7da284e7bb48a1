"""Jobs that process subsequent catalog exports, delivered as raw CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsieve.functions.column_kinds import refuse_verdict_columns
from starsieve.functions.text import quoted
from starsieve.operators import export_profile, exports
from starsieve.operators.reshape import last_per_key
from starsieve.plans.catalogs import publish_unified, load_unified_catalogs
from starsieve.schema import MISSIONS, OBJECT_KEY, UNIFIED_COLUMNS
from starsieve.sources import archive
from starsieve.sources.csv_folder import read_csv_folder
from starsieve.sources.keyed_table import KeyedTable
from starsieve.sources.settings import read_column_map, read_label_terms
from starsieve.sources.sinks import write_table
from starsieve.sources.tables import CATALOG_TABLES, read_table
from starsieve.workspace import (
    collect_bounded,
    materialize,
    resolve_output_folder,
    release,
    run_concurrently,
)


def _with_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return lines, materialize(exports.find_headers(lines))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def _map_export_lines(lines: DataFrame, settings_dir: str) -> DataFrame:
    spark = lines.sparkSession
    readers = [
        partial(reader, spark, settings_dir)
        for reader in (read_column_map, read_label_terms)
    ]
    lines_and_headers, *settings = run_concurrently(
        spark, [partial(_with_headers, lines), *readers]
    )
    return exports.map_downloads(*lines_and_headers, *settings)


def _unify_lines(lines: DataFrame, settings_dir: str, folder: str) -> DataFrame:
    mapped = materialize(_map_export_lines(lines, settings_dir))
    unified = exports.first_record_per_object(mapped).selectExpr(
        *UNIFIED_COLUMNS, "file_id", "line_no"
    )
    write_tasks = [
        partial(publish_unified, unified, folder),
        partial(
            write_table, exports.malformed_lines(mapped), f"{folder}/quarantine.parquet"
        ),
    ]
    return run_concurrently(lines.sparkSession, write_tasks)[0]


def unify_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unify export files, keeping the first record per object.

    The files may differ in columns, delimiter and depth unit.
    Writes ``unified.parquet``, ``unified.csv`` and, for malformed lines, ``quarantine.parquet``.
    """
    folder = resolve_output_folder(spark, output_dir, "unify_export_files")
    return _unify_lines(_lines(spark, data_dir), data_dir, folder)


def unify_csv_folder(
    spark: SparkSession, csv_dir: str, settings_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unify a directory of raw CSV files in the same way as ``unify_export_files``.

    ``settings_dir`` contains the ``column_map`` and ``label_terms`` tables.
    """
    folder = resolve_output_folder(spark, output_dir, "unify_csv_folder")
    return _unify_lines(read_csv_folder(spark, csv_dir), settings_dir, folder)


def import_catalogs(spark: SparkSession, csv_dir: str, tables_dir: str) -> DataFrame:
    """Import each mission's latest CSV export into ``tables_dir``.

    Writes the catalogs, plus any of the public archive's settings tables that do not exist yet.
    Malformed lines are excluded from the catalogs and returned.
    """
    lines, headers = _with_headers(read_csv_folder(spark, csv_dir))
    latest_headers = materialize(
        last_per_key(
            headers.filter("names IS NOT NULL"), ["mission"], exports.FILE_ORDER
        )
    )
    records = materialize(
        exports.parse_records(exports.split_lines(lines, latest_headers))
    )
    for header in collect_bounded(latest_headers, len(MISSIONS)).to_pylist():
        select_exprs = (
            f"fields[{index}] AS {quoted(name)}"
            for index, name in enumerate(header["names"])
        )
        valid_df = records.filter(
            f"file_id = {header['file_id']} AND {exports.IS_WELL_FORMED}"
        )
        path = f"{tables_dir}/{CATALOG_TABLES[header['mission']]}.parquet"
        write_table(valid_df.selectExpr("line_no AS row_no", *select_exprs), path)
    for name, settings in archive.build_settings_tables(spark).items():
        settings.write.mode("ignore").parquet(f"{tables_dir}/{name}.parquet")
    return exports.malformed_lines(records)


def read_export_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each data line of the exports into fields, recording the reason for any failure.

    Writes ``records.parquet``, and the malformed lines to ``quarantine.parquet``.
    """
    folder = resolve_output_folder(spark, output_dir, "read_export_records")
    split_df = exports.split_lines(*_with_headers(_lines(spark, data_dir)))
    records = write_table(exports.parse_records(split_df), f"{folder}/records.parquet")
    write_table(exports.malformed_lines(records), f"{folder}/quarantine.parquet")
    return records.drop("line")


def export_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export file: header, delimiter, valid rows and schema changes."""
    return export_profile.file_layouts(*_with_headers(_lines(spark, data_dir)))


def export_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each export column's lineage to the unified columns, or report why it is unused."""
    column_map = read_table(spark, data_dir, "column_map")
    return export_profile.column_roles(
        *_with_headers(_lines(spark, data_dir)), column_map
    )


def _load_lines_and_column_choices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines, headers = _with_headers(_lines(spark, data_dir))
    return lines, exports.resolve_columns(headers, read_column_map(spark, data_dir))


def export_depth_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's depth unit and ppm conversion factor from its exact median."""
    return export_profile.infer_depth_units(
        *_load_lines_and_column_choices(spark, data_dir)
    )


def approx_depth_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's depth unit from an approximate median, which avoids a sort."""
    return export_profile.sketched_depth_units(
        *_load_lines_and_column_choices(spark, data_dir)
    )


def export_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List label changes between exports, which make previously trained models stale."""
    return export_profile.label_changes(
        _map_export_lines(_lines(spark, data_dir), data_dir)
    )


class UnifiedStore:
    """The persisted unified table, updated by upserting exports.

    Each row records its source file, and the latest file takes precedence, so merges are
    order-independent and idempotent.
    """

    _COLUMNS = (*UNIFIED_COLUMNS, *exports.FILE_ORDER)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, self._latest)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return last_per_key(
            df, OBJECT_KEY, exports.FILE_ORDER, in_catalog="bool_or(in_catalog)"
        )

    def start(self, unified: DataFrame) -> None:
        """Initialise the store from the unified catalogs, unless it is already initialised."""
        refuse_verdict_columns(unified.columns)
        lineage_exprs = (
            "timestamp(NULL) AS exported_at",
            "bigint(NULL) AS file_id",
            "true AS in_catalog",
        )
        self._table.upsert(
            unified.selectExpr(*UNIFIED_COLUMNS, *lineage_exprs), batch=0
        )

    def merge(self, *updates: DataFrame) -> None:
        """Upsert each result of ``exports.first_record_per_file_object`` as a separate batch."""
        self._table.upsert_each(
            [
                batch.selectExpr(*self._COLUMNS, "false AS in_catalog")
                for batch in updates
            ]
        )

    def compact(self) -> None:
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            *UNIFIED_COLUMNS,
            "file_id",
            "IF(file_id IS NULL, 'kept', IF(in_catalog, 'updated', 'inserted')) AS change_kind",
        )


def merge_export_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the unified catalogs, then upsert each mission's exports as a separate batch.

    Writes the table to ``unified``. If it already exists, only the exports are merged.
    """
    folder = resolve_output_folder(spark, output_dir, "merge_export_updates")
    store = UnifiedStore(spark, f"{folder}/unified")

    def load_mapped_exports() -> DataFrame:
        return materialize(
            _map_export_lines(_lines(spark, data_dir), data_dir), partition_by="mission"
        )

    _, mapped = run_concurrently(
        spark,
        [
            lambda: store.start(load_unified_catalogs(spark, data_dir)),
            load_mapped_exports,
        ],
    )
    store.merge(
        *(
            exports.first_record_per_file_object(
                mapped.filter(col("mission") == mission)
            )
            for mission in MISSIONS
        )
    )
    release(mapped)
    store.compact()
    return store.read()
