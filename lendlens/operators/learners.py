"""Hyperparameters for the three tree model types and their mapping to MLlib estimators."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from typing import Any, ClassVar

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    ProbabilisticClassifier,
    RandomForestClassifier,
)

from lendlens.operators.sampling import SEED

# Maximum tree depth supported by MLlib; used when no depth limit is set.
MAX_DEPTH = 30

# MLlib requires minWeightFractionPerNode to be strictly less than 0.5.
_MAX_LEAF_SHARE = math.nextafter(0.5, 0)

ClassSizes = Mapping[int, int]


class UnsupportedSettingWarning(UserWarning):
    """Issued when a learner cannot apply a hyperparameter exactly."""


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """Base model configuration. Subclass it to rank, sweep or tune any other MLlib classifier."""

    kind: ClassVar[str]
    # Hyperparameters that are accepted but ignored during training.
    unsupported: ClassVar[frozenset[str]] = frozenset()
    balanced: bool = True

    @abstractmethod
    def estimator(self, class_sizes: ClassSizes) -> ProbabilisticClassifier:
        """Build the estimator for a training set with the given class sizes."""

    def caveats(self, class_sizes: ClassSizes) -> dict[str, str]:
        """Map each hyperparameter that is not applied exactly to its fallback behaviour."""
        return {}

    def cached_row_bytes(self, n_inputs: int) -> int:
        """Estimate the bytes cached per training row: label, weight and one bin per input."""
        return 128 + 4 * n_inputs

    def to_dict(self) -> dict[str, Any]:
        return {"model": self.kind, "hyperparameters": asdict(self)}


@dataclass(frozen=True, kw_only=True)
class DecisionTree(Learner):
    kind = "tree"
    criterion: str = "gini"
    max_depth: int | None = None
    min_leaf_share: float = 0.0
    min_gain: float = 0.0
    max_bins: int = 32
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 <= self.min_leaf_share < 1:
            raise ValueError(
                f"min_leaf_share must be a share of rows, not {self.min_leaf_share}"
            )

    def _tree_params(self, class_sizes: ClassSizes) -> dict[str, Any]:
        return {
            "impurity": "entropy" if self.criterion == "log_loss" else self.criterion,
            "maxDepth": self.max_depth or MAX_DEPTH,
            "minInstancesPerNode": max(
                1, math.ceil(self.min_leaf_share * sum(class_sizes.values()))
            ),
            "minInfoGain": self.min_gain,
            "maxBins": self.max_bins,
            "seed": self.seed,
        }

    def estimator(self, class_sizes: ClassSizes) -> ProbabilisticClassifier:
        return DecisionTreeClassifier(**self._tree_params(class_sizes))


def _subset_strategy(feature_share: str | float) -> str:
    """Format a numeric fraction as a float: MLlib reads "1" as one feature and "1.0" as all."""
    return (
        feature_share if isinstance(feature_share, str) else repr(float(feature_share))
    )


@dataclass(frozen=True, kw_only=True)
class RandomForest(DecisionTree):
    """``feature_share`` is 'sqrt', 'log2' or the fraction of features considered at each split."""

    kind = "forest"
    n_trees: int = 100
    feature_share: str | float = "sqrt"
    row_share: float = 1.0

    def estimator(self, class_sizes: ClassSizes) -> ProbabilisticClassifier:
        return RandomForestClassifier(
            numTrees=self.n_trees,
            featureSubsetStrategy=_subset_strategy(self.feature_share),
            subsamplingRate=self.row_share,
            # Cache node IDs to avoid traversing every tree again for each row at each level.
            cacheNodeIds=True,
            **self._tree_params(class_sizes),
        )

    def cached_row_bytes(self, n_inputs: int) -> int:
        """Include the row's bootstrap count and three levels of node IDs for each tree."""
        return super().cached_row_bytes(n_inputs) + 16 * self.n_trees


@dataclass(frozen=True, kw_only=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees with logistic loss. Defaults match the production model."""

    kind = "boosted"
    unsupported = frozenset({"l1", "l2"})
    n_trees: int = 125
    learning_rate: float = 0.1
    max_depth: int = 5
    min_child_weight: float = 5
    l1: float = 2
    l2: float = 2
    feature_share: float = 0.6
    row_share: float = 1.0
    max_bins: int = 32
    seed: int = SEED

    def _leaf_share(self, class_sizes: ClassSizes) -> float:
        """Convert ``min_child_weight``, a Hessian sum of p(1 - p) per row, to a weight fraction."""
        n_rows = sum(class_sizes.values())
        base_rate = 0.5 if self.balanced else min(class_sizes.values()) / n_rows
        return self.min_child_weight / (base_rate * (1 - base_rate)) / n_rows

    def estimator(self, class_sizes: ClassSizes) -> ProbabilisticClassifier:
        return GBTClassifier(
            maxIter=self.n_trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minWeightFractionPerNode=min(
                self._leaf_share(class_sizes), _MAX_LEAF_SHARE
            ),
            featureSubsetStrategy=_subset_strategy(self.feature_share),
            subsamplingRate=self.row_share,
            maxBins=self.max_bins,
            seed=self.seed,
        )

    def cached_row_bytes(self, n_inputs: int) -> int:
        """Include the row's residual and its predictions from three boosting rounds."""
        return super().cached_row_bytes(n_inputs) + 160

    def caveats(self, class_sizes: ClassSizes) -> dict[str, str]:
        messages = {
            "min_child_weight": "approximated with the loss curvature at the base rate",
            "l1": "unsupported, as MLlib does not regularise leaf values",
            "l2": "unsupported, as MLlib does not regularise leaf values",
        }
        if self._leaf_share(class_sizes) > _MAX_LEAF_SHARE:
            messages["min_child_weight"] = (
                "lowered to half the weight of these few training rows"
            )
        return {
            name: message for name, message in messages.items() if getattr(self, name)
        }


_KINDS = {
    "tree": DecisionTree,
    "dt": DecisionTree,
    "forest": RandomForest,
    "rf": RandomForest,
    "boosted": BoostedTrees,
    "xgb": BoostedTrees,
}

# Accept scikit-learn and XGBoost parameter names so that existing config files still work.
_PARAM_ALIASES = {
    "colsample_bytree": "feature_share",
    "max_features": "feature_share",
    "max_samples": "row_share",
    "min_impurity_decrease": "min_gain",
    "min_samples_leaf": "min_leaf_share",
    "n_estimators": "n_trees",
    "random_state": "seed",
    "reg_alpha": "l1",
    "reg_lambda": "l2",
    "subsample": "row_share",
}


def make_learner(kind: str, params: Mapping[str, Any]) -> Learner:
    """Build a learner from config values. Raise ``ValueError`` for an unknown kind or parameter."""
    if kind not in _KINDS:
        raise ValueError(
            f"the model must be 'tree', 'forest' or 'boosted', not {kind!r}"
        )
    valid_names = {field.name for field in fields(_KINDS[kind])}
    if unknown := [
        name for name in params if _PARAM_ALIASES.get(name, name) not in valid_names
    ]:
        raise ValueError(f"a {kind} model has no setting {', '.join(unknown)}")
    return _KINDS[kind](
        **{_PARAM_ALIASES.get(name, name): value for name, value in params.items()}
    )
