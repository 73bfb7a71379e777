"""Model experiments in which all trials share a persisted data split and feature ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from lendlens.concurrency import max_concurrency_for_cache, run_concurrently
from lendlens.functions.reshape import small_table, string_array_literal
from lendlens.operators.encoding import FEATURES, Encoding, count_missing
from lendlens.operators.history import with_credit_ratio
from lendlens.operators.learners import (
    BoostedTrees,
    DecisionTree,
    Learner,
    RandomForest,
)
from lendlens.operators.metrics import PROB, performance_report, with_prediction
from lendlens.operators.models import RiskModel, TrainingSet
from lendlens.operators.pruning import ColumnSelection
from lendlens.operators.sampling import (
    EXPERIMENT_SPLIT_FRACTIONS,
    SPLIT,
    TEST,
    TRAIN,
    VALID,
    assign_splits,
    filter_splits,
)
from lendlens.operators.selection import MAX_RANKING_ROWS, FeatureRanking
from lendlens.operators.tuning import (
    Grid,
    Trial,
    Tuner,
    get_best_trial,
    score_all,
    valid_rank,
)
from lendlens.plans.features import training_mart
from lendlens.session import short_methods
from lendlens.sources.schemas import APPLICANT_ID, LABEL
from lendlens.sources.scratch import checkpoint, new_scratch_path
from lendlens.sources.stores import RevisionStore, StoredTable, validate_name


class Candidate(NamedTuple):
    """A named learner and the number of top-ranked features to train it on."""

    name: str
    n_features: int
    learner: Learner


BASELINE_TREE = Candidate("baseline_tree", 60, DecisionTree(max_depth=7))
TUNED_TREE = Candidate(
    "tuned_tree", 40, DecisionTree(criterion="entropy", min_leaf_share=0.01)
)
RANDOM_FOREST = Candidate(
    "random_forest",
    50,
    RandomForest(
        criterion="entropy", min_leaf_share=0.01, feature_share="log2", row_share=0.8
    ),
)
BOOSTED_TREES = Candidate("boosted_trees", 45, BoostedTrees(balanced=False))
CANDIDATES = (BASELINE_TREE, TUNED_TREE, RANDOM_FOREST, BOOSTED_TREES)

# Feature counts to sweep, and a fast-training learner for each model type.
SWEEP_SIZES = range(20, 110, 5)
SWEEP_LEARNERS = {
    "tree": BASELINE_TREE.learner,
    "forest": RandomForest(max_depth=7),
    "boosted": BoostedTrees(
        n_trees=100,
        learning_rate=0.3,
        max_depth=4,
        min_child_weight=1,
        l1=0,
        l2=1,
        feature_share=1,
    ),
}

# Hyperparameter grids for each model type. Stages are searched sequentially.
TREE_GRID = {
    "criterion": ("gini", "entropy"),
    "min_leaf_share": (0.01, 0.02, 0.05, 0.1),
    "min_gain": (0.0, 0.0001, 0.001),
}
FOREST_STAGES = (
    {"min_leaf_share": (0.01, 0.02, 0.05, 0.1)},
    {"criterion": ("gini", "entropy")},
    {"n_trees": (50, 100, 150, 200, 250)},
    {"feature_share": ("sqrt", "log2", 0.4, 0.2, 0.3)},
    {"row_share": (0.6, 0.7, 0.8, 0.9, 1.0)},
)
BOOSTED_GRID = {"feature_share": (0.2, 0.4, 0.6, 0.8, 1.0)}
UNTUNED_BOOSTER = BoostedTrees(
    max_depth=6, min_child_weight=1, l1=0, l2=1, feature_share=1
)
BOOSTED_STAGES = (
    {
        "n_trees": (50, 75, 100, 120, 150, 200),
        "learning_rate": (0.001, 0.005, 0.01, 0.03, 0.1, 0.3),
    },
    {"max_depth": (4, 5, 6), "min_child_weight": (3, 5, 7, 9)},
    {"l1": (0.01, 0.1, 1, 2, 5, 10)},
    {"l2": (0.01, 0.1, 1, 2, 5, 10)},
    {"row_share": (0.6, 0.7, 0.8, 0.9, 1.0)},
    BOOSTED_GRID,
)

# Search configuration per model type: (feature count, initial learner, stages).
SEARCHES: Mapping[str, tuple[int, Learner, Sequence[Grid]]] = {
    "tree": (TUNED_TREE.n_features, DecisionTree(), [TREE_GRID]),
    "forest": (RANDOM_FOREST.n_features, RandomForest(), FOREST_STAGES),
    "boosted": (BOOSTED_TREES.n_features, UNTUNED_BOOSTER, BOOSTED_STAGES),
}

_SQL_TYPES = {str: "string", float: "double", int: "int"}


class Experiment:
    """An experiment directory that stores a dataset, its feature ranking and fitted models."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_ranking_rows: int | None = MAX_RANKING_ROWS,
    ):
        self.spark = spark
        self.root = root
        self.max_ranking_rows = max_ranking_rows
        self.mart = StoredTable(spark, f"{root}/mart")
        self._encoded = StoredTable(spark, f"{root}/encoded")

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        max_ranking_rows: int | None = MAX_RANKING_ROWS,
    ) -> Experiment:
        """Open the experiment in ``root``, building its dataset if it does not exist."""
        experiment = cls(
            spark, root or new_scratch_path(spark, "experiment"), max_ranking_rows
        )
        if not experiment._encoded.exists():
            experiment._build_dataset(data_dir)
        return experiment

    def _build_dataset(self, data_dir: str) -> None:
        self.mart.write(with_credit_ratio(training_mart(self.spark, data_dir)))
        selection = ColumnSelection.fit(self.mart.read())
        pruned = StoredTable(self.spark, f"{self.root}/pruned")
        pruned.write(selection.apply(self.mart.read()), columns=asdict(selection))
        splits = assign_splits(pruned.read(), EXPERIMENT_SPLIT_FRACTIONS)
        encoding = Encoding.fit(
            filter_splits(splits, TRAIN), selection, keep_flags=True
        )
        encoded = encoding.apply(splits, [APPLICANT_ID, LABEL, SPLIT])
        with short_methods(self.spark):
            self._encoded.write(encoded, [SPLIT], encoding=asdict(encoding))

    @cached_property
    def rows(self) -> DataFrame:
        """Key, label, split and encoded features of every application."""
        return self._encoded.read()

    @cached_property
    def encoding(self) -> Encoding:
        return Encoding.from_dict(self._encoded.newest().manifest["encoding"])

    @cached_property
    def names(self) -> list[str]:
        return self.encoding.unique_names

    def ranking(self) -> FeatureRanking:
        store = RevisionStore(self.spark, f"{self.root}/ranking")
        max_rows = self.max_ranking_rows
        if not store.exists() or store.newest().manifest.get("max_rows") != max_rows:
            train = filter_splits(self.rows, TRAIN)
            store.commit(
                asdict(FeatureRanking.fit(train, self.names, max_rows=max_rows))
            )
        return FeatureRanking(**store.newest().manifest)

    def model(self, candidate: Candidate) -> RiskModel:
        """Load the candidate's model if its settings match, or fit on the train split and save."""
        store = RevisionStore(
            self.spark, f"{self.root}/models/{validate_name(candidate.name)}"
        )
        features = self.ranking().best(candidate.n_features)
        settings = {
            "features": [entry.name for entry in features],
            **candidate.learner.to_dict(),
        }
        if store.exists() and store.newest().manifest["settings"] == settings:
            return RiskModel.load(store)
        training_set = TrainingSet(filter_splits(self.rows, TRAIN), features)
        model = training_set.fit(candidate.learner)
        model.save(
            store,
            settings=settings,
            caveats=candidate.learner.caveats(training_set.sizes),
        )
        return model

    def overview(self) -> DataFrame:
        """Return each application's split, missing feature count and one feature to spot-check."""
        features = col(FEATURES)
        credit = (
            features[self.names.index("amt_credit")]
            if "amt_credit" in self.names
            else None
        )
        return self.rows.select(
            APPLICANT_ID,
            LABEL,
            SPLIT,
            F.size(features).alias("n_features"),
            count_missing(features).alias("n_missing"),
            lit(credit).cast("double").alias("scaled_credit"),
        )

    def ranking_table(self) -> DataFrame:
        ranking = self.ranking()
        return small_table(
            self.spark,
            [
                (
                    entry.name,
                    ranking.importances[entry.position],
                    rank,
                    ranking.n_complete,
                )
                for rank, entry in enumerate(ranking.best(), start=1)
            ],
            "feature string, importance double, importance_rank int, n_complete bigint",
        )

    def predictions(self, candidate: Candidate) -> DataFrame:
        """Return each application's split and the candidate's predicted probability and class."""
        scored = self.model(candidate).score(self.rows)
        return with_prediction(scored.select(APPLICANT_ID, LABEL, SPLIT, PROB))

    def _measure(self, models: Mapping[str, RiskModel], *splits: str) -> DataFrame:
        scored = score_all(
            list(models.values()), filter_splits(self.rows, *splits), [SPLIT]
        )
        model_scores = scored.withColumn(
            "model_name", string_array_literal(list(models))[col("model_no")]
        )
        return performance_report(model_scores, ["model_name", SPLIT]).drop(
            "n_positive"
        )

    def compare(self, candidates: Sequence[Candidate] = CANDIDATES) -> DataFrame:
        """Evaluate all candidates on train and validation data, and only the best on test data."""
        self.ranking()
        row_bytes = max(c.learner.cached_row_bytes(c.n_features) for c in candidates)
        concurrency = max_concurrency_for_cache(
            self.spark, row_bytes * filter_splits(self.rows, TRAIN).count()
        )
        fitted = run_concurrently(
            self.spark, [partial(self.model, c) for c in candidates], concurrency
        )
        models = {candidate.name: model for candidate, model in zip(candidates, fitted)}
        report = checkpoint(self._measure(models, TRAIN, VALID))
        best_name = (
            filter_splits(report, VALID)
            .orderBy(desc("auc"), "model_name")
            .first()
            .model_name
        )
        metric_columns = report.drop("model_name", SPLIT).columns
        return report.unionByName(
            self._measure({best_name: models[best_name]}, TEST)
        ).select(
            "model_name",
            SPLIT,
            (col("model_name") == best_name).alias("chosen"),
            *metric_columns,
        )

    def _tuner(self, n_features: int, measure_train: bool = True) -> Tuner:
        train, valid = (filter_splits(self.rows, name) for name in (TRAIN, VALID))
        return Tuner(train, valid, self.ranking().best(n_features), measure_train)

    def sweep(self, learner: Learner, sizes: Sequence[int] = SWEEP_SIZES) -> DataFrame:
        """Return train and validation AUC using the top N features, for each N in ``sizes``."""
        trials = self._tuner(max(sizes)).sweep(learner, sizes)
        return small_table(
            self.spark,
            [
                (size, t.n_inputs, t.train_auc, t.valid_auc)
                for size, t in zip(sizes, trials)
            ],
            "n_features int, n_used int, train_auc double, valid_auc double",
        )

    def grid_search(self, n_features: int, learner: Learner, grid: Grid) -> DataFrame:
        """Return train AUC, validation AUC and rank for each parameter combination in the grid."""
        trials = self._tuner(n_features).grid(learner, grid)
        types = {name: _infer_common_type(values) for name, values in grid.items()}

        def to_row(trial: Trial) -> tuple:
            values = (
                as_type(getattr(trial.learner, name)) for name, as_type in types.items()
            )
            return (
                *values,
                trial.train_auc,
                trial.valid_auc,
                valid_rank(trial, trials),
            )

        metrics_ddl = "train_auc double, valid_auc double, valid_rank int"
        return small_table(
            self.spark, map(to_row, trials), f"{_to_ddl(types)}, {metrics_ddl}"
        )

    def staged_search(
        self,
        n_features: int,
        learner: Learner,
        stages: Sequence[Grid],
        measure_train: bool = True,
    ) -> DataFrame:
        """Return one row per stage and trial; the next stage starts from the ``chosen`` trial.

        Each row has its stage's parameters as strings, plus a column for every searched parameter.
        If ``measure_train`` is false, the train split is not scored and ``train_auc`` is null.
        """
        results = self._tuner(n_features, measure_train).stages(learner, stages)
        types = {
            name: _infer_common_type(values)
            for grid in stages
            for name, values in grid.items()
        }
        rows = []
        for stage_no, (grid, trials) in enumerate(zip(stages, results), start=1):
            for trial_no, trial in enumerate(trials, start=1):
                params = ",".join(grid), ",".join(
                    str(getattr(trial.learner, n)) for n in grid
                )
                values = (
                    as_type(getattr(trial.learner, name))
                    for name, as_type in types.items()
                )
                outcome = (
                    trial.train_auc,
                    trial.valid_auc,
                    trial is get_best_trial(trials),
                )
                rows.append((stage_no, trial_no, *params, *values, *outcome))
        return small_table(
            self.spark,
            rows,
            f"stage_no int, trial_no int, param_name string, param_value string, {_to_ddl(types)}, "
            "train_auc double, valid_auc double, chosen boolean",
        )


def _to_ddl(types: Mapping[str, type]) -> str:
    return ", ".join(
        f"{name} {_SQL_TYPES[python_type]}" for name, python_type in types.items()
    )


def _infer_common_type(values: Sequence[object]) -> type:
    return next(
        dtype
        for dtype in _SQL_TYPES
        if any(isinstance(value, dtype) for value in values)
    )


def experiment_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the encoded train, validation and test sets, and return an overview."""
    return Experiment.prepare(spark, data_dir).overview()


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in a random forest fitted on complete training rows."""
    return Experiment.prepare(spark, data_dir).ranking_table()


def baseline_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the baseline model: a class-weighted tree of depth 7 on the top 60 features."""
    return Experiment.prepare(spark, data_dir).predictions(BASELINE_TREE)


def tuned_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with an entropy tree on the top 40 features, with at least 1% of rows per leaf."""
    return Experiment.prepare(spark, data_dir).predictions(TUNED_TREE)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with a class-weighted random forest of 100 trees on the top 50 features."""
    return Experiment.prepare(spark, data_dir).predictions(RANDOM_FOREST)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the final model: unweighted boosted trees on the top 45 features."""
    return Experiment.prepare(spark, data_dir).predictions(BOOSTED_TREES)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four candidates on train and validation data, and the best on test data."""
    return Experiment.prepare(spark, data_dir).compare()


def feature_count_sweep(
    spark: SparkSession, data_dir: str, learner: Learner = SWEEP_LEARNERS["tree"]
) -> DataFrame:
    """Return a learner's train and validation AUC using the top 20 to 105 features."""
    return Experiment.prepare(spark, data_dir).sweep(learner)


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the tree's criterion, leaf size and minimum gain, ranking by validation AUC."""
    experiment = Experiment.prepare(spark, data_dir)
    return experiment.grid_search(TUNED_TREE.n_features, DecisionTree(), TREE_GRID)


def boosted_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the boosted model's feature subsampling rate, ranking by validation AUC."""
    experiment = Experiment.prepare(spark, data_dir)
    return experiment.grid_search(
        BOOSTED_TREES.n_features, BoostedTrees(), BOOSTED_GRID
    )


def forest_staged_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune one random forest parameter per stage, starting from the previous stage's best trial."""
    experiment = Experiment.prepare(spark, data_dir)
    trials = experiment.staged_search(*SEARCHES["forest"], measure_train=False)
    return trials.select("stage_no", "param_name", "param_value", "valid_auc", "chosen")


def boosted_staged_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the boosted model in stages. The L1 and L2 stages are reported but not fitted."""
    trials = Experiment.prepare(spark, data_dir).staged_search(*SEARCHES["boosted"])
    return (
        trials.drop("param_name", "param_value")
        .withColumn("min_child_weight", col("min_child_weight").cast("double"))
        .withColumnsRenamed({"n_trees": "n_rounds", "min_child_weight": "child_weight"})
    )
