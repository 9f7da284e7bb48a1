"""A file-based model registry with per-model metadata and a manifest for lookup by name."""

from __future__ import annotations

import platform
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import numpy as np
from pyspark.sql import SparkSession

import starsieve
from starsieve.ml.model import Model
from starsieve.sources import files
from starsieve.sources.model_table import ModelLoadError, ModelTable, model_to_dataframe
from starsieve.sources.sinks import write_table
from starsieve.sources.tables import SCHEMAS
from starsieve.workspace import run_concurrently


class ModelRegistry:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._manifest_path = f"{folder}/manifest.json"

    def _manifest(self) -> dict[str, str]:
        """Return each model's directory by name. Paths are relative so the registry is portable."""
        return files.read_committed_json(self._spark, self._manifest_path) or {}

    def _locate(self, name: str) -> str:
        manifest = self._manifest()
        if name not in manifest:
            raise ModelLoadError(f"there is no model named {name!r} in {self._folder}")
        return f"{self._folder}/{manifest[name]}"

    def names(self) -> list[str]:
        return sorted(self._manifest())

    def save(self, models: Mapping[str, Model], **extra_metadata: Any) -> None:
        """Save models with their preprocessing, replacing existing models with the same names.

        Each name alternates between two directories. The new model is written to the inactive one
        and the manifest is updated last, so an interrupted save leaves the existing models intact.
        """
        manifest, new_entries = self._manifest(), {}
        for name in models:
            primary_dir = f"model-{quote(name, safe='')}"
            new_entries[name] = (
                f"second-{primary_dir}"
                if manifest.get(name) == primary_dir
                else primary_dir
            )
        run_concurrently(
            self._spark,
            [
                partial(
                    self._write,
                    name,
                    models[name],
                    f"{self._folder}/{subdir}",
                    extra_metadata,
                )
                for name, subdir in new_entries.items()
            ],
        )
        files.write_json_atomic(
            self._spark, self._manifest_path, manifest | new_entries
        )

    def _write(
        self, name: str, model: Model, model_dir: str, extra_metadata: Mapping[str, Any]
    ) -> None:
        saved_at = datetime.now(UTC)
        write_table(
            model_to_dataframe(self._spark, name, model, saved_at),
            f"{model_dir}/saved_models.parquet",
        )
        metadata = {
            "model_name": name,
            "model_path": f"{model_dir}/saved_models.parquet",
            "saved_at": saved_at.isoformat(),
            "n_rows": model.n_rows,
            "n_features": len(model.fills),
            "versions": {
                "starsieve": starsieve.__version__,
                "spark": self._spark.version,
                "numpy": np.__version__,
                "python": platform.python_version(),
            },
            **extra_metadata,
        }
        files.write_json(self._spark, f"{model_dir}/metadata.json", metadata)

    def metadata(self, name: str) -> dict[str, Any]:
        return files.read_json(self._spark, f"{self._locate(name)}/metadata.json")

    def load(self, *names: str) -> dict[str, Model]:
        paths = [f"{self._locate(name)}/saved_models.parquet" for name in names]
        table = ModelTable(
            self._spark.read.schema(SCHEMAS["saved_models"]).parquet(*paths)
        )
        return {name: table.load(name) for name in names}
