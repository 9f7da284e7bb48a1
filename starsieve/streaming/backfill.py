"""Backfill a streaming job from stored tables to build its state before live data arrives."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starsieve.sources import files
from starsieve.sources.sinks import write_table
from starsieve.sources.tables import table_path
from starsieve.streaming.job import StreamingJob
from starsieve.workspace import broadcast_if_small, run_concurrently

DEFAULT_NUM_DELIVERIES = 3
MAX_FILES_PER_BATCH = 1000

# By default, the file source ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

_STAGED_MARKER = "_STAGED"
_FILE_PATH_COLUMN = "_metadata.file_path"


class ChangedInputError(ValueError):
    """Raised when an ingested file was modified or deleted, making the job's result stale."""


def _list_files(tables: Mapping[str, DataFrame]) -> DataFrame:
    metadata_columns = (
        _FILE_PATH_COLUMN,
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    return reduce(
        DataFrame.union, (df.select(*metadata_columns) for df in tables.values())
    ).distinct()


def _keys_span_files(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key appears in multiple files. Only the key columns are read."""
    key_files_df = rows.select(*keys, _FILE_PATH_COLUMN).distinct()
    return not key_files_df.groupBy(*keys).count().filter("count > 1").isEmpty()


def _stage(
    rows: DataFrame,
    wanted: DataFrame,
    deal_by: Sequence[str],
    deliveries: int,
    path: str,
) -> None:
    delivery_id = pmod(xxhash64(*deal_by), lit(deliveries))
    tagged_df = rows.withColumns(
        {"delivery": delivery_id, "_file": col(_FILE_PATH_COLUMN)}
    )
    selected_df = tagged_df.join(wanted, "_file", "left_semi").drop("_file")
    selected_df.write.mode("overwrite").partitionBy("delivery").parquet(path)
    first_partition_path = f"{path}/delivery=0"
    if not files.exists(rows.sparkSession, first_partition_path):
        # Produce one batch even for an empty table, so that the job has a result.
        rows.filter("false").write.parquet(first_partition_path)


def backfill(
    job: StreamingJob,
    data_dir: str,
    tables: Mapping[str, DataFrame],
    deal_by: Sequence[str],
    colocate_keys: bool = False,
    combine: Callable[[dict[str, DataFrame]], DataFrame] | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Run a job over the given tables in ``data_dir`` in micro-batches and return its result.

    A directory table is streamed in place, a few files per batch. A stream cannot split a
    single-file table, so it is first staged into ``deliveries`` partitions by hashing the
    ``deal_by`` columns. With ``colocate_keys``, rows with the same ``deal_by`` key must share a
    batch, so a directory table is also staged if any key spans multiple files. If keys only start
    to span files in a later load, the remaining files are processed as one batch.

    Each call creates an incremental *load* of the files not yet ingested, recorded under ``inbox``
    in the job's directory. Raises ``ChangedInputError`` if an ingested file has since been modified
    or deleted. The stream starts from its checkpoint, so calling this again resumes an interrupted
    backfill. With multiple tables, ``combine`` builds the job's input from their streams.
    """
    spark = job.spark
    inbox_dir = f"{job.folder}/inbox"
    directory_tables = {
        name
        for name, df in tables.items()
        if files.is_folder(spark, table_path(data_dir, name)) and df.inputFiles()
    }
    split_key_tables = {
        name
        for name in directory_tables
        if colocate_keys and _keys_span_files(tables[name], deal_by)
    }

    def needs_staging(name: str, load_id: int) -> bool:
        if name not in directory_tables:
            return True
        if colocate_keys and load_id:
            # Match the first load: the stream tracks files by path, so switching between staged
            # copies and source files would ingest the same rows again.
            return files.exists(spark, f"{inbox_dir}/load-0/{name}")
        return name in split_key_tables

    def read_stream(name: str, load_id: int, delivery_id: int | str) -> DataFrame:
        reader = spark.readStream.schema(tables[name].schema)
        staging_dir = f"{inbox_dir}/load-{load_id}/{name}"
        if files.exists(spark, staging_dir):
            return reader.parquet(
                f"{staging_dir}/{{delivery={delivery_id}}}", recursiveFileLookup=True
            )
        if name not in split_key_tables:
            files_per_batch = math.ceil(len(tables[name].inputFiles()) / deliveries)
            reader.option(
                "maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH)
            )
        return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(
            table_path(data_dir, name)
        )

    def run_job(load_id: int, delivery_id: int | str) -> None:
        streams = {name: read_stream(name, load_id, delivery_id) for name in tables}
        job.start(
            combine(streams) if combine else next(iter(streams.values()))
        ).awaitTermination()

    load_id = len(files.glob(spark, f"{inbox_dir}/load-*/{_STAGED_MARKER}"))
    new_files_df = _list_files(tables)
    if load_id:
        ingested_files_df = spark.read.parquet(
            *(f"{inbox_dir}/load-{i}/files" for i in range(load_id))
        )
        if changed_file := ingested_files_df.subtract(new_files_df).first():
            raise ChangedInputError(
                f"{changed_file.file_path} has changed or gone since {job.folder} took it in; "
                "start again in another folder"
            )
        run_job(load_id - 1, "*")
        new_files_df = new_files_df.subtract(ingested_files_df)
        if new_files_df.isEmpty():
            return job.result()

    load_dir = f"{inbox_dir}/load-{load_id}"
    manifest_df = write_table(new_files_df, f"{load_dir}/files")
    tables_to_stage = {
        f"{load_dir}/{name}": tables[name]
        for name in tables
        if needs_staging(name, load_id)
    }
    if tables_to_stage:
        file_paths_df = broadcast_if_small(manifest_df.selectExpr("file_path AS _file"))
        stage = partial(
            _stage, wanted=file_paths_df, deal_by=deal_by, deliveries=deliveries
        )
        run_concurrently(
            spark,
            [partial(stage, df, path=path) for path, df in tables_to_stage.items()],
        )
    files.write_text(spark, f"{load_dir}/{_STAGED_MARKER}", "")
    for delivery_id in range(deliveries if tables_to_stage else 1):
        run_job(load_id, delivery_id)
    return job.result()
