"""Shared storage for intermediate tables, and size checks for collects and broadcasts.

All files are stored under ``spark.checkpoint.dir`` so that data survives executor loss.
"""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsieve.sources import files

T = TypeVar("T")

MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 << 20

_PACKAGE_ARCHIVE = "starsieve-code.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="starsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's shared directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_root(spark)}/starsieve-{app_id}/{purpose}-{uuid.uuid4().hex[:12]}"
    )


def resolve_output_folder(spark: SparkSession, requested: str | None, job: str) -> str:
    """Return the requested output directory, defaulting to a new shared path."""
    return str(requested).rstrip("/") if requested else new_shared_path(spark, job)


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to a shared Parquet table and read it back to truncate its lineage.

    The table is deleted by ``release`` or when the application exits.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, "scratch")
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    files.delete_at_exit(spark, path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _SCRATCH_TABLES[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if path := _SCRATCH_TABLES.pop(df, None):
            files.delete(df.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block, such as a micro-batch, without leaving scratch files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame is small enough, otherwise a sort-merge join.

    The size is measured uncompressed, because repetitive rows look far smaller in Parquet
    than they are in memory.
    """
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return df.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


def collect_bounded(rows: DataFrame, limit: int = MAX_COLLECTED_ROWS) -> pa.Table:
    """Collect a settings or summary table to the driver, raising if it exceeds ``limit`` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"expected at most {limit} rows of {rows.columns}")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation embedded in the query plan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism so expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    if len(actions) < 2:
        return [action() for action in actions]
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was submitted as an archive, which Spark has already distributed.
        return
    with _SHIP_PACKAGE_LOCK:
        if any(name.endswith(_PACKAGE_ARCHIVE) for name in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_shared_path(spark, 'code')}/{_PACKAGE_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
