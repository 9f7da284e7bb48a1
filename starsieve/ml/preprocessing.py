"""Numeric preprocessing as a ``pyspark.ml`` stage: select columns, drop empty ones, and impute.

MLlib's ``Imputer`` fails on an empty column, treats infinities as valid values, and computes an
approximate lower median; this stage avoids all three limitations.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from starsieve.functions.numbers import double_literal, finite_or_null, nan_to_null
from starsieve.functions.text import quoted
from starsieve.operators.training_table import feature_summary
from starsieve.workspace import collect_bounded

STRATEGIES = ("mean", "median", "most_frequent")

_NON_FEATURE_COLUMNS = ("label", "row_id", "fold")


class NumericPreprocessorModel(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Outputs the fitted features in order, as doubles, imputing missing values and columns."""

    fills = Param(
        Params._dummy(), "fills", "a fill per input column", TypeConverters.toListFloat
    )
    droppedCols = Param(
        Params._dummy(),
        "droppedCols",
        "columns without a finite value",
        TypeConverters.toListString,
    )
    keepInfinite = Param(
        Params._dummy(),
        "keepInfinite",
        "leave infinities unfilled",
        TypeConverters.toBoolean,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(keepInfinite=False)

    @classmethod
    def from_summary(
        cls, summary: Iterable[Mapping], strategy: str
    ) -> NumericPreprocessorModel:
        """Build a model from the collected rows of ``feature_summary``."""
        if strategy not in STRATEGIES:
            raise ValueError(f"the strategy must be one of {', '.join(STRATEGIES)}")
        rows = sorted(summary, key=lambda row: row["column_no"])
        return cls()._set(
            inputCols=[row["feature"] for row in rows if row["n_finite"]],
            fills=[row[f"{strategy}_value"] for row in rows if row["n_finite"]],
            droppedCols=[row["feature"] for row in rows if not row["n_finite"]],
        )

    def setKeepInfinite(self, value: bool) -> NumericPreprocessorModel:
        return self._set(keepInfinite=value)

    def getFills(self) -> dict[str, float]:
        return dict(
            zip(self.getInputCols(), self.getOrDefault(self.fills), strict=True)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nullify_invalid = (
            nan_to_null if self.getOrDefault(self.keepInfinite) else finite_or_null
        )
        fill_values = self.getFills()
        existing_columns = dataset.columns

        def impute_expr(name: str) -> str:
            value = f"try_cast({quoted(name) if name in existing_columns else 'NULL'} AS DOUBLE)"
            return f"coalesce({nullify_invalid(value)}, {double_literal(fill_values[name])}) AS {quoted(name)}"

        feature_columns = {*fill_values, *self.getOrDefault(self.droppedCols)}
        passthrough = (
            quoted(name) for name in existing_columns if name not in feature_columns
        )
        return dataset.selectExpr(*passthrough, *map(impute_expr, fill_values))


class NumericPreprocessor(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Selects the features that have finite values and computes their imputation values.

    If ``inputCols`` is unset, uses every numeric column except ``label``, ``row_id`` and ``fold``.
    """

    strategy = Param(
        Params._dummy(), "strategy", " or ".join(STRATEGIES), TypeConverters.toString
    )

    def __init__(
        self, *, inputCols: Sequence[str] | None = None, strategy: str = "median"
    ) -> None:
        super().__init__()
        self._set(strategy=strategy)
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, dataset: DataFrame) -> NumericPreprocessorModel:
        numeric_columns = [
            field.name
            for field in dataset.schema
            if isinstance(field.dataType, NumericType)
            and field.name not in _NON_FEATURE_COLUMNS
        ]
        columns = self.getInputCols() if self.isSet(self.inputCols) else numeric_columns
        features_df = dataset.selectExpr(
            *(f"double({name}) AS {name}" for name in map(quoted, columns))
        )
        strategy = self.getOrDefault(self.strategy)
        summary = collect_bounded(
            feature_summary(features_df, columns, [strategy]), len(columns)
        )
        return NumericPreprocessorModel.from_summary(summary.to_pylist(), strategy)
