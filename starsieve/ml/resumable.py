"""Cross-validation that checkpoints each fold, so an interruption loses only in-progress folds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starsieve.ml.ensemble import Learner
from starsieve.ml.journal import StaleCheckpointError, data_fingerprint
from starsieve.ml.model import Model
from starsieve.ml.training import fit_folds, out_of_fold_scores, with_oof_prediction
from starsieve.operators.folds import assign_shuffled_folds
from starsieve.schema import DEFAULT_SEED, FEATURES
from starsieve.sources import files
from starsieve.sources.sinks import write_table
from starsieve.workspace import materialize, run_concurrently

_SCHEMA = (
    "row_id bigint, label int, fold int, attempt int, oof_pred int, oof_score double"
)
_FINISHED_MARKER = "_FINISHED"


class StaleFoldsError(StaleCheckpointError):
    """The checkpointed folds were produced with different data or settings."""


class ResumableCrossValidation:
    """A larger ``folds_at_once`` needs fewer data passes but loses more work if interrupted."""

    def __init__(
        self,
        df: DataFrame,
        learner: Learner,
        checkpoint_dir: str,
        n_folds: int = 10,
        seed: int = DEFAULT_SEED,
        folds_at_once: int = 8,
    ) -> None:
        self._spark = df.sparkSession
        self._rows = materialize(assign_shuffled_folds(df, n_folds, seed))
        self._learner = learner
        self._folder = checkpoint_dir
        self._n_folds = n_folds
        self._seed = seed
        self._folds_at_once = folds_at_once

    def _fingerprint(self) -> dict:
        return {
            "data": data_fingerprint(self._rows.select("row_id", "label", *FEATURES)),
            "learner": repr(self._learner),
            "n_folds": self._n_folds,
            "seed": self._seed,
        }

    def _begin_attempt(self) -> int:
        path = f"{self._folder}/progress.json"
        fingerprint = self._fingerprint()
        attempts = 0
        if progress := files.read_committed_json(self._spark, path):
            attempts = progress["attempts"]
            is_compatible = progress["fingerprint"] == fingerprint
        else:
            is_compatible = not self.finished_folds()
        if not is_compatible:
            raise StaleFoldsError(
                f"{self._folder} holds folds of other data or settings"
            )
        progress = {"fingerprint": fingerprint, "attempts": attempts + 1}
        files.write_json_atomic(self._spark, path, progress)
        return attempts + 1

    def _fold_path(self, fold: int) -> str:
        return f"{self._folder}/fold-{fold}"

    def finished_folds(self) -> list[int]:
        return [
            fold
            for fold in range(self._n_folds)
            if files.exists(self._spark, f"{self._fold_path(fold)}/{_FINISHED_MARKER}")
        ]

    def run(self, max_folds: int | None = None) -> None:
        """Fit and checkpoint up to ``max_folds`` pending folds, redoing partially written ones."""
        attempt = self._begin_attempt()
        pending_folds = sorted(set(range(self._n_folds)) - set(self.finished_folds()))[
            :max_folds
        ]
        for start in range(0, len(pending_folds), self._folds_at_once):
            folds = pending_folds[start : start + self._folds_at_once]
            models = fit_folds(self._rows, {"model": self._learner}, folds)["model"]
            write_tasks = [
                partial(self._store, fold, models[fold], attempt) for fold in folds
            ]
            run_concurrently(self._spark, write_tasks)

    def _store(self, fold: int, model: Model, attempt: int) -> None:
        held_out_df = self._rows.filter(f"fold = {fold}")
        scored_df = out_of_fold_scores(held_out_df, {"oof_score": {fold: model}})
        predictions_df = with_oof_prediction(scored_df).selectExpr(
            "row_id", "label", "fold", f"{attempt} AS attempt", "oof_pred", "oof_score"
        )
        write_table(predictions_df, self._fold_path(fold))
        files.write_text(self._spark, f"{self._fold_path(fold)}/{_FINISHED_MARKER}", "")

    def predictions(self) -> DataFrame:
        """Read the predictions of all finished folds, with the attempt that produced each."""
        paths = map(self._fold_path, self.finished_folds())
        return self._spark.read.schema(_SCHEMA).parquet(*paths)
