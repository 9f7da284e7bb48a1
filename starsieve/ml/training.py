"""Fitting and cross-validating learners on labelled rows.

Rows need a unique ``row_id``, a ``label`` of 0 or 1 and the features. Each model computes its
medians and bin edges from its own training rows, which prevents leakage from the held-out fold.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starsieve.functions.numbers import double_literal, finite_or_null
from starsieve.functions.text import quoted
from starsieve.ml.adaboost import AdaBoost, Node, trace_nodes
from starsieve.ml.binning import MAX_BINS, NO_FOLD, Split, fit_binnings
from starsieve.ml.codes import PRIOR_COLUMN, FeatureEncoding
from starsieve.ml.ensemble import Ensemble, FittedEnsembles, Learner
from starsieve.ml.forests import RandomForest
from starsieve.ml.gradient_boosting import BoostedTrees
from starsieve.ml.journal import TrainingJournal, data_fingerprint
from starsieve.ml.model import Model, Trees
from starsieve.ml.passes import PassRunner
from starsieve.ml.predict import add_leaf_values, with_margin, with_routed_probabilities
from starsieve.ml.stacking import with_inner_folds
from starsieve.schema import FEATURES
from starsieve.workspace import materialize, release, repartition_if_small

# Fallback model for splits with no training rows.
_BASELINE_MODEL = Model(combine="logistic", fills={}, importances={}, n_rows=0)


def nullify_infinite(df: DataFrame, features: Collection[str] = FEATURES) -> DataFrame:
    """Replace non-finite feature values with null so that they are imputed as in training."""
    return df.selectExpr(
        *(
            (
                f"{finite_or_null(f'double({quoted(name)})')} AS {quoted(name)}"
                if name in features
                else quoted(name)
            )
            for name in df.columns
        )
    )


def _alias_features(
    df: DataFrame, features: Sequence[str], *passthrough: str
) -> tuple[DataFrame, dict[str, str]]:
    """Alias features to avoid name collisions; return the DataFrame and an alias-to-name map."""
    names = {f"feature_{index}": name for index, name in enumerate(features)}
    prepared_df = df.selectExpr(
        *passthrough,
        "xxhash64(row_id) AS key",
        "label",
        "fold" if "fold" in df.columns else "0 AS fold",
        *(
            f"{finite_or_null(f'double({quoted(names[alias])})')} AS {alias}"
            for alias in names
        ),
    )
    return prepared_df, names


def _fit_ensembles(
    prepared_df: DataFrame,
    features: Sequence[str],
    required_splits: Mapping[Ensemble, Collection[Split]],
    n_bins: int,
    journal: TrainingJournal | None,
) -> FittedEnsembles:
    """Fit each ensemble on each of its splits, sharing passes over a single copy of the data."""
    if journal:
        fit_specs = [
            repr((ensemble, sorted(splits)))
            for ensemble, splits in required_splits.items()
        ]
        journal.begin(
            {"data": data_fingerprint(prepared_df), "fits": fit_specs, "n_bins": n_bins}
        )
    all_splits = sorted(set().union(*required_splits.values()))
    encoding = FeatureEncoding(
        features, fit_binnings(prepared_df, features, all_splits, n_bins)
    )
    nonempty_views = {
        split: view for split, view in encoding.views.items() if view.binning.n_rows
    }
    with PassRunner(prepared_df, encoding) as runner:
        fits = {
            ensemble: ensemble.fit(runner, views, journal.log(index) if journal else [])
            for index, (ensemble, splits) in enumerate(required_splits.items())
            if (
                views := {
                    split: view
                    for split, view in nonempty_views.items()
                    if split in splits
                }
            )
        }
        models = runner.run(
            list(fits.values()), journal.after_pass if journal else None
        )
    if journal:
        journal.store()
    fitted = dict(zip(fits, models, strict=True))
    return {
        ensemble: dict.fromkeys(required_splits[ensemble], _BASELINE_MODEL)
        | fitted.get(ensemble, {})
        for ensemble in required_splits
    }


def fit_folds(
    df: DataFrame,
    learners: Mapping[str, Learner],
    folds: Sequence[int],
    features: Sequence[str] = FEATURES,
    n_bins: int = MAX_BINS,
    journal: TrainingJournal | None = None,
) -> dict[str, dict[int, Model]]:
    """Fit a model per learner and fold on all other folds; ``NO_FOLD`` trains on all rows.

    All learners share each pass over the data. With a ``journal``, trees are checkpointed as they
    complete, and an interrupted fit resumes from them and produces the same models.
    """
    required_splits: dict[Ensemble, set[Split]] = {}
    for learner in learners.values():
        for ensemble, splits in learner.needs(folds).items():
            required_splits.setdefault(ensemble, set()).update(splits)

    prepared_df, names = _alias_features(df, features)
    inner_splits = (
        split
        for splits in required_splits.values()
        for split in splits
        if split.inner_fold != NO_FOLD
    )
    if stacking_folds := sorted({split.fold for split in inner_splits}):
        prepared_df = materialize(with_inner_folds(prepared_df, stacking_folds))
    try:
        fitted = _fit_ensembles(
            prepared_df, list(names), required_splits, n_bins, journal
        )
        models = {
            name: estimator.assemble(prepared_df, folds, fitted)
            for name, estimator in learners.items()
        }
    finally:
        release(prepared_df)
    return {
        name: {fold: model.renamed(names) for fold, model in by_fold.items()}
        for name, by_fold in models.items()
    }


def fit_models(
    df: DataFrame,
    learners: Mapping[str, Learner],
    features: Sequence[str] = FEATURES,
    n_bins: int = MAX_BINS,
    journal: TrainingJournal | None = None,
) -> dict[str, Model]:
    """Fit each learner on the full dataset."""
    fitted = fit_folds(df, learners, [NO_FOLD], features, n_bins, journal)
    return {name: models[NO_FOLD] for name, models in fitted.items()}


def forest_fold_scores(
    df: DataFrame,
    forest: RandomForest,
    folds: Sequence[int],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute each row's ``probabilities`` under the per-fold forests ``fit_folds`` would produce.

    Trees are trained, applied and discarded in batches, so the forests need not fit in the memory
    of any one process. The result is materialized and includes ``row_id``, ``label`` and ``fold``.
    """
    prepared_df, names = _alias_features(df, features, "row_id")
    splits = [Split(fold) for fold in folds]
    encoding = FeatureEncoding(
        list(names), fit_binnings(prepared_df, list(names), splits, MAX_BINS)
    )
    nonempty_views = {
        split: view for split, view in encoding.views.items() if view.binning.n_rows
    }
    sum_columns = {split: f"sum_{index}" for index, split in enumerate(nonempty_views)}
    sums_df = prepared_df.withColumns(dict.fromkeys(sum_columns.values(), lit(0.0)))
    with PassRunner(prepared_df, encoding) as runner:
        for batch in forest.portions(runner, nonempty_views):
            models, previous_df = {
                sum_columns[split]: model for split, model in batch.items()
            }, sums_df
            sums_df = materialize(
                add_leaf_values(repartition_if_small(previous_df), models)
            )
            release(previous_df)
    mean_exprs = (
        f"{sum_columns[split]} / {forest.n_trees}" if split in sum_columns else "0.5D"
        for split in splits
    )
    scores_df = materialize(
        sums_df.selectExpr(
            "row_id",
            "label",
            "fold",
            f"array({', '.join(mean_exprs)}) AS probabilities",
        )
    )
    release(sums_df)
    return scores_df


def extend_booster(
    df: DataFrame,
    init_model: Model,
    learner: BoostedTrees,
    n_bins: int = MAX_BINS,
    journal: TrainingJournal | None = None,
) -> Model:
    """Warm-start a boosted model, fitting each new round to the residuals of the earlier trees.

    The intercept, features, fill values and trees of ``init_model`` are preserved; if ``df`` is
    empty, the model is returned unchanged. Feature importances are the average of the normalized
    importances of the old and new trees, weighted by tree count.
    """
    if init_model.combine != "logistic":
        raise ValueError(
            f"only boosted trees can be extended, not a model of {init_model.combine!r}"
        )
    prepared_df, names = _alias_features(df, list(init_model.fills))
    aliased_model = init_model.renamed({name: alias for alias, name in names.items()})
    imputed_df = prepared_df.withColumns(
        {
            name: expr(f"nvl({name}, {double_literal(fill_value)})")
            for name, fill_value in aliased_model.fills.items()
        }
    )
    prepared_df = materialize(
        with_margin(repartition_if_small(imputed_df), aliased_model, PRIOR_COLUMN)
    )
    try:
        fitted = _fit_ensembles(
            prepared_df, list(names), {learner: [Split()]}, n_bins, journal
        )
    finally:
        release(prepared_df)
    new_model = fitted[learner][Split()].renamed(names)
    if not new_model.n_rows:
        return init_model
    trees = Trees.concatenate([init_model.trees, new_model.trees])
    importances = dict.fromkeys(init_model.fills, 0.0)
    for model in (init_model, new_model):
        weight = (
            len(model.trees) / len(trees) / (sum(model.importances.values()) or 1.0)
        )
        for name, importance in model.importances.items():
            importances[name] += weight * importance
    return replace(
        init_model, trees=trees, importances=importances, n_rows=new_model.n_rows
    )


def trace_boosting(
    df: DataFrame, learner: AdaBoost, n_bins: int = MAX_BINS
) -> list[Node]:
    """Run AdaBoost on the full dataset and return the tree nodes of every round."""
    prepared_df, names = _alias_features(df, FEATURES)
    encoding = FeatureEncoding(
        list(names), fit_binnings(prepared_df, list(names), [Split()], n_bins)
    )
    view = encoding.views[Split()]
    if not view.binning.n_rows:
        return []
    with PassRunner(prepared_df, encoding) as runner:
        [[rounds]] = runner.run([learner.play(runner, [view], [])])
    return [
        node._replace(feature=names.get(node.feature))
        for node in trace_nodes(view, rounds)
    ]


def out_of_fold_scores(
    df: DataFrame, models: Mapping[str, Mapping[int, Model]]
) -> DataFrame:
    """Add a probability column per model name, from the model that held out the row's ``fold``."""
    folds = next(iter(models.values()))
    routes = {fold: [by_fold[fold] for by_fold in models.values()] for fold in folds}
    features = {
        name
        for fold_models in routes.values()
        for model in fold_models
        for name in model.fills
    }
    scored_df = with_routed_probabilities(
        nullify_infinite(repartition_if_small(df), features), "fold", routes
    )
    return scored_df.withColumns(
        {name: col("probabilities")[index] for index, name in enumerate(models)}
    ).drop("probabilities")


def with_oof_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.selectExpr("*", "int(oof_score > 0.5D) AS oof_pred")
