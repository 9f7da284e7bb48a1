"""Helpers for small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import suppress
from typing import Any

from pyspark.sql import SparkSession

_PENDING_SUFFIX = ".pending"


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json_atomic(spark: SparkSession, path: str, document: Any) -> None:
    """Write JSON to a temporary file, then rename it, so a crash cannot corrupt the target."""
    write_json(spark, path + _PENDING_SUFFIX, document)
    (_, pending_path), (fs, target_path) = _locate(
        spark, path + _PENDING_SUFFIX
    ), _locate(spark, path)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    file_context.rename(pending_path, target_path, options)


def read_committed_json(spark: SparkSession, path: str) -> Any | None:
    """Return the last complete document written by ``write_json_atomic``, or None.

    Falls back to the temporary file because some file systems delete the target just before the
    rename. The temporary file is fully written by then.
    """
    if exists(spark, path):
        return read_json(spark, path)
    with suppress(json.JSONDecodeError):
        return (
            read_json(spark, path + _PENDING_SUFFIX)
            if exists(spark, path + _PENDING_SUFFIX)
            else None
        )
    return None


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary directory created by this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory created by this run for deletion on application exit."""
    fs, hadoop_path = _locate(spark, path)
    fs.deleteOnExit(hadoop_path)
