"""Helpers to create the test SparkSession and run jobs in a process with its own session."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starsieve.session import build_session
from tests.helpers import rows_of


def start_session(checkpoint_dir: Path) -> SparkSession:
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(checkpoint_dir),
            # Use a non-UTC zone to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_job(
    job: Callable[..., DataFrame], data_dir: str, checkpoint_dir: Path, output_dir: Path
) -> tuple[list[dict], Path]:
    """Run a job and return its result rows and output directory."""
    options = (
        {"output_dir": str(output_dir)} if "output_dir" in job.__annotations__ else {}
    )
    return rows_of(job(start_session(checkpoint_dir), data_dir, **options)), output_dir
