"""Tune hyperparameters on a fixed validation split with sweeps, grid searches and staged searches.

MLlib's tuners create their own split, approximate the AUC with bins and refit the best model. Here
all models in a search are fitted on one prepared training set, as concurrently as memory allows,
and one additional pass scores all of them exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, posexplode

from lendlens.concurrency import max_concurrency_for_cache, run_concurrently
from lendlens.operators.learners import BoostedTrees, DecisionTree, Learner
from lendlens.operators.metrics import PROB, exact_auc
from lendlens.operators.models import ModelInput, RiskModel, TrainingSet
from lendlens.operators.sampling import FOLDS, TRAIN, VALID, count_by_class, union_folds
from lendlens.sources.schemas import LABEL

# Candidate values for each of a learner's hyperparameters.
Grid = Mapping[str, Sequence[Any]]

# A learner and the number of leading input features to train it on.
TrialConfig = tuple[Learner, int]


@dataclass(frozen=True)
class Trial:
    """A configuration and its AUCs, which are None if the learner does not support it."""

    learner: Learner
    n_inputs: int
    train_auc: float | None = None
    valid_auc: float | None = None


def get_best_trial(trials: Iterable[Trial]) -> Trial | None:
    """Return the trial with the highest validation AUC, preferring the first on ties."""
    evaluated = (trial for trial in trials if trial.valid_auc is not None)
    return max(evaluated, key=lambda trial: trial.valid_auc, default=None)


def valid_rank(trial: Trial, trials: Iterable[Trial]) -> int:
    """Return the trial's rank by validation AUC. Tied trials share a rank."""
    return 1 + sum(other.valid_auc > trial.valid_auc for other in trials)


def score_all(
    models: Sequence[RiskModel], df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Score with all models in one pass; return ``keep_columns``, label, ``model_no`` and ``prob``."""
    output_columns = [f"{PROB}_{i}" for i in range(len(models))]
    for model, output_column in zip(models, output_columns):
        df = model.score(df, output_column)
    return df.select(
        *keep_columns, LABEL, posexplode(array(*output_columns)).alias("model_no", PROB)
    )


def _expand_param_grid(learner: Learner, grid: Grid) -> list[Learner]:
    return [
        replace(learner, **dict(zip(grid, values)))
        for values in product(*grid.values())
    ]


def _largest(config: TrialConfig, configs: Sequence[TrialConfig]) -> TrialConfig:
    """Find the otherwise identical config with the most boosting rounds or lowest ``min_gain``."""
    learner, n_inputs = config
    same_type = [other for other, _ in configs if type(other) is type(learner)]
    if isinstance(learner, BoostedTrees):
        size_grid = {
            "n_trees": sorted((other.n_trees for other in same_type), reverse=True)
        }
    elif type(learner) is DecisionTree:
        size_grid = {"min_gain": sorted(other.min_gain for other in same_type)}
    else:
        return config
    variants = (
        (variant, n_inputs) for variant in _expand_param_grid(learner, size_grid)
    )
    return next(variant for variant in variants if variant in configs)


def _cut(model: RiskModel, learner: Learner) -> RiskModel:
    if isinstance(learner, BoostedTrees):
        return model.first_trees(learner.n_trees)
    return model.pruned(learner.min_gain)


class Tuner:
    """Fits on ``train`` and evaluates on both splits, caching trials to avoid refitting.

    If ``measure_train`` is False, only ``valid`` is scored and the trials have no ``train_auc``.
    """

    def __init__(
        self,
        train: DataFrame,
        valid: DataFrame,
        inputs: Sequence[ModelInput],
        measure_train: bool = True,
    ):
        if len(count_by_class(valid)) < 2:
            raise ValueError("the validation rows hold fewer than two classes")
        self._training = TrainingSet(train, inputs)
        self._folds = union_folds(
            {TRAIN: train, VALID: valid} if measure_train else {VALID: valid}
        )
        self._done: dict[TrialConfig, Trial] = {}

    def _fit(self, configs: Sequence[TrialConfig]) -> list[RiskModel]:
        """Fit the largest models, then truncate or prune them to derive the smaller variants."""
        base_configs = [_largest(config, configs) for config in configs]
        configs_to_fit = list(dict.fromkeys(base_configs))
        fit_tasks = (partial(self._training.fit, *config) for config in configs_to_fit)
        spark = self._folds.sparkSession
        row_bytes = max(
            learner.cached_row_bytes(n_inputs) for learner, n_inputs in configs_to_fit
        )
        max_concurrency = max_concurrency_for_cache(
            spark, row_bytes * self._training.n_rows
        )
        models = dict(
            zip(configs_to_fit, run_concurrently(spark, fit_tasks, max_concurrency))
        )
        return [
            (
                models[base_config]
                if base_config == config
                else _cut(models[base_config], config[0])
            )
            for config, base_config in zip(configs, base_configs)
        ]

    def _run(self, configs: Sequence[TrialConfig]) -> list[Trial]:
        if pending := [
            config for config in dict.fromkeys(configs) if config not in self._done
        ]:
            scored = score_all(self._fit(pending), self._folds, ["fold"])
            auc_rows = exact_auc(scored, ["model_no", "fold"]).collect()
            auc = {(row.model_no, row.fold): row.auc for row in auc_rows}
            for i, config in enumerate(pending):
                self._done[config] = Trial(
                    *config, auc.get((i, FOLDS[TRAIN])), auc[i, FOLDS[VALID]]
                )
        return [self._done[config] for config in configs]

    def sweep(self, learner: Learner, feature_counts: Iterable[int]) -> list[Trial]:
        """Run one trial per count on that many leading features, capped at the number available."""
        return self._run(
            [(learner, min(n, len(self._training.inputs))) for n in feature_counts]
        )

    def grid(self, learner: Learner, grid: Grid) -> list[Trial]:
        """Run one trial per hyperparameter combination in the grid."""
        n_inputs = len(self._training.inputs)
        return self._run(
            [(variant, n_inputs) for variant in _expand_param_grid(learner, grid)]
        )

    def stages(self, learner: Learner, grids: Iterable[Grid]) -> list[list[Trial]]:
        """Search the grids sequentially, starting each from the previous stage's best learner.

        A grid with only unsupported hyperparameters is not fitted and leaves the learner unchanged.
        """
        results = []
        for grid in grids:
            if learner.unsupported.issuperset(grid):
                n_inputs = len(self._training.inputs)
                results.append(
                    [
                        Trial(variant, n_inputs)
                        for variant in _expand_param_grid(learner, grid)
                    ]
                )
            else:
                results.append(self.grid(learner, grid))
                learner = get_best_trial(results[-1]).learner
        return results
