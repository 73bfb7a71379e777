"""Train, apply and persist MLlib classifiers for encoded data."""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.ml import classification
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    posexplode,
    size,
    when,
)

from lendlens.functions.expressions import sql_array
from lendlens.functions.reshape import collect_at_most
from lendlens.operators.encoding import FEATURES
from lendlens.operators.learners import Learner, UnsupportedSettingWarning
from lendlens.operators.metrics import PROB
from lendlens.operators.sampling import (
    MAX_CLASSES,
    compute_balanced_weights,
    lookup_by_class,
)
from lendlens.sources.schemas import APPLICANT_ID, LABEL
from lendlens.sources.scratch import checkpoint
from lendlens.sources.stores import RevisionStore

# MLlib trees reject missing values. This sentinel sends them down the left branch of any split on
# the feature. Split candidates are limited to a few quantiles, so any input with nulls in training
# also gets a binary missing indicator, which can isolate those rows however rare they are.
MISSING_SENTINEL = -1e300

MIN_PARTITIONS = 2
MAX_ROWS_PER_PARTITION = 250_000

# Per-partition overhead, in equivalent rows, of shuffling histograms at each tree level.
_PARTITION_COST_IN_ROWS = 2000

_VECTOR = "_inputs"
_WEIGHT = "_weight"
_CLASS_SHARES = "_class_shares"

# Declare the number of classes so that MLlib skips a pass over the labels.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class ModelInput(NamedTuple):
    """The zero-based position and name of one element of the ``features`` array."""

    position: int
    name: str


def build_model_inputs(names: Sequence[str]) -> list[ModelInput]:
    return [ModelInput(*entry) for entry in enumerate(names)]


def select_inputs(inputs: Sequence[ModelInput]) -> Column:
    """Select the given elements of the ``features`` array, in the given order."""
    return expr(sql_array(f"{FEATURES}[{entry.position}]" for entry in inputs))


def _impute_inputs(
    inputs: Sequence[ModelInput], nullable_indices: Sequence[int]
) -> Column:
    """Build an array of imputed inputs, followed by missing indicators for ``nullable_indices``."""
    exprs = [
        f"coalesce({FEATURES}[{entry.position}], {MISSING_SENTINEL!r}D)"
        for entry in inputs
    ]
    exprs += [
        f"double({FEATURES}[{inputs[i].position}] IS NULL)" for i in nullable_indices
    ]
    return expr(sql_array(exprs))


def _replace_input(
    imputed: Column, index_map: Mapping[int, int], position: Column, value: Column
) -> Column:
    """Set ``imputed[index_map[position]]`` to ``value``; a no-op if ``position`` is unmapped."""
    index_exprs = (
        str(index_map.get(i, "int(NULL)")) for i in range(max(index_map, default=0) + 1)
    )
    index = get(expr(sql_array(index_exprs)), position)
    before = F.slice(imputed, 1, index)
    after = F.slice(imputed, index + 2, size(imputed))
    return when(index.isNull(), imputed).otherwise(concat(before, array(value), after))


def _build_vector_metadata(n_values: int, n_indicators: int) -> dict[str, Any]:
    """Mark indicators as binary so that MLlib does not rely on a row sample to find their splits."""
    binary_attrs = [{"idx": n_values + i} for i in range(n_indicators)]
    attributes = {
        "attrs": {"binary": binary_attrs},
        "num_attrs": n_values + n_indicators,
    }
    return {"ml_attr": attributes} if binary_attrs else {}


def _set_stage_columns[Stage](stage: Stage) -> Stage:
    """Configure an estimator or model to read the input vector and output only probabilities."""
    configured = stage.setFeaturesCol(_VECTOR).setProbabilityCol(_CLASS_SHARES)
    return configured.setRawPredictionCol("").setPredictionCol("")


def _partition_count(n_rows: int) -> int:
    """Choose a partition count. The square root balances rows per task against histogram merges."""
    optimal_count = math.sqrt(n_rows / _PARTITION_COST_IN_ROWS)
    return math.ceil(
        max(MIN_PARTITIONS, optimal_count, n_rows / MAX_ROWS_PER_PARTITION)
    )


@dataclass(frozen=True)
class RiskModel:
    """A fitted classifier and its inputs. ``flagged`` indexes those with missing indicators."""

    classifier: ProbabilisticClassificationModel
    inputs: list[ModelInput]
    flagged: list[int]

    @property
    def sources(self) -> list[int]:
        """The index of the source input for each classifier feature."""
        return [*range(len(self.inputs)), *self.flagged]

    @property
    def names(self) -> list[str]:
        return [entry.name for entry in self.inputs]

    def score(self, df: DataFrame, output_col: str = PROB) -> DataFrame:
        """Add the probability of payment difficulty to encoded rows. Runs entirely in the JVM."""
        return self._predict(
            df.withColumn(_VECTOR, _impute_inputs(self.inputs, self.flagged)),
            output_col,
        )

    def score_variants(
        self, df: DataFrame, positions: Sequence[int], value: Column
    ) -> DataFrame:
        """Score each row once for each of the ``positions``, with that feature set to ``value``.

        Adds ``position`` and ``variant``, its index in ``positions``, which ``value`` may reference.
        """
        value_indices = {entry.position: i for i, entry in enumerate(self.inputs)}
        indicator_indices = {
            self.inputs[i].position: n
            for n, i in enumerate(self.flagged, len(self.inputs))
        }
        imputed = col(_VECTOR)
        position = col("position")
        imputed_value = coalesce(value, lit(MISSING_SENTINEL))
        is_missing = value.isNull().cast("double")
        # Reference the input array in the generator, or Spark rebuilds it for every variant.
        positions_array = when(size(imputed) > 0, lit(list(positions)))
        variants = (
            df.withColumn(_VECTOR, _impute_inputs(self.inputs, self.flagged))
            .select("*", posexplode(positions_array).alias("variant", "position"))
            .withColumn(
                _VECTOR, _replace_input(imputed, value_indices, position, imputed_value)
            )
            .withColumn(
                _VECTOR,
                _replace_input(imputed, indicator_indices, position, is_missing),
            )
        )
        return self._predict(variants, PROB)

    def _predict(self, imputed: DataFrame, output_col: str) -> DataFrame:
        scored = self.classifier.transform(
            imputed.withColumn(_VECTOR, array_to_vector(_VECTOR))
        )
        prob = vector_to_array(col(_CLASS_SHARES))[1]
        return scored.select(*imputed.drop(_VECTOR).columns, prob.alias(output_col))

    def importances(self) -> list[float]:
        """Return each input's normalised gain importance, including its missing indicator's."""
        return np.bincount(
            self.sources, self.classifier.featureImportances.toArray()
        ).tolist()

    def first_trees(self, n: int) -> RiskModel:
        """Return the boosted model truncated to its first ``n`` trees."""
        java_model = self.classifier._java_obj
        jvm = SparkContext._jvm
        trees = java_model.trees()[:n]
        weights = java_model.treeWeights()[:n]
        truncated_model = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            trees,
            weights,
            java_model.numFeatures(),
            java_model.numClasses(),
        )
        classifier = classification.GBTClassificationModel(truncated_model)
        return replace(self, classifier=_set_stage_columns(classifier))

    def pruned(self, min_gain: float) -> RiskModel:
        """Return the decision tree pruned as if it had been trained with ``min_gain``."""
        java_model = self.classifier._java_obj
        ml = SparkContext._jvm.org.apache.spark.ml
        new_leaf = ml.tree.LeafNode
        new_branch = ml.tree.InternalNode

        def prune_node(node: JavaObject) -> JavaObject:
            if not node.numDescendants():
                return node
            node_stats = (node.prediction(), node.impurity())
            gain = node.gain()
            if gain >= min_gain:
                left = prune_node(node.leftChild())
                right = prune_node(node.rightChild())
                # Merge sibling leaves that predict the same class, as training does.
                has_subtree = left.numDescendants() or right.numDescendants()
                if has_subtree or left.prediction() != right.prediction():
                    split = node.split()
                    return new_branch(
                        *node_stats, gain, left, right, split, node.impurityStats()
                    )
            return new_leaf(*node_stats, node.impurityStats())

        pruned_model = ml.classification.DecisionTreeClassificationModel(
            java_model.uid(),
            prune_node(java_model.rootNode()),
            java_model.numFeatures(),
            java_model.numClasses(),
        )
        classifier = classification.DecisionTreeClassificationModel(pruned_model)
        return replace(self, classifier=_set_stage_columns(classifier))

    def save(self, store: RevisionStore, **metadata: Any) -> None:
        input_layout = {"inputs": self.inputs, "flagged": self.flagged}
        manifest = {**metadata, **input_layout, "class": type(self.classifier).__name__}
        store.commit(manifest, self.classifier.save)

    @classmethod
    def load(cls, store: RevisionStore) -> RiskModel:
        revision = store.newest()
        classifier = getattr(classification, revision.manifest["class"]).load(
            revision.path
        )
        inputs = [ModelInput(*entry) for entry in revision.manifest["inputs"]]
        return cls(classifier, inputs, revision.manifest.get("flagged", []))


class TrainingSet:
    """Labelled, encoded data, prepared once and reused across fits.

    Rows are partitioned and sorted by key, so the same data and seed produce the same model
    regardless of the source layout.
    """

    def __init__(
        self,
        df: DataFrame,
        inputs: Sequence[ModelInput],
        description: str = "training rows",
    ):
        self.inputs = list(inputs)
        has_nulls = expr(
            sql_array(f"any({FEATURES}[{entry.position}] IS NULL)" for entry in inputs)
        )
        by_label = df.groupBy(LABEL).agg(count("*").alias("n"), has_nulls.alias("gaps"))
        class_stats = sorted(collect_at_most(by_label, MAX_CLASSES, "classes"))
        self.sizes = {row[LABEL]: row.n for row in class_stats}
        self._flagged = [
            i for i in range(len(inputs)) if any(row.gaps[i] for row in class_stats)
        ]
        if len(self.sizes) < 2:
            raise ValueError(
                f"the {description} hold fewer than two classes: {self.sizes}"
            )
        self.n_rows = sum(self.sizes.values())
        prepared = df.select(
            APPLICANT_ID,
            col(LABEL).alias(LABEL, metadata=_BINARY_LABEL_METADATA),
            lookup_by_class(compute_balanced_weights(self.sizes), "double").alias(
                _WEIGHT
            ),
            _impute_inputs(inputs, self._flagged).alias(FEATURES),
        )
        partitioned = prepared.repartition(_partition_count(self.n_rows), APPLICANT_ID)
        self._rows = checkpoint(partitioned.sortWithinPartitions(APPLICANT_ID))

    def fit(self, learner: Learner, n_inputs: int | None = None) -> RiskModel:
        """Fit on all inputs or the first ``n_inputs``. Warn about parameters not applied exactly."""
        for param, message in learner.caveats(self.sizes).items():
            warnings.warn(
                f"{param} is {message}", UnsupportedSettingWarning, stacklevel=2
            )
        inputs = self.inputs[:n_inputs]
        nullable_indices = [i for i in self._flagged if i < len(inputs)]
        estimator = _set_stage_columns(learner.estimator(self.sizes)).setLabelCol(LABEL)
        if learner.balanced:
            estimator.setWeightCol(_WEIGHT)
        indicators = F.slice(FEATURES, len(self.inputs) + 1, len(nullable_indices))
        vector = array_to_vector(concat(F.slice(FEATURES, 1, len(inputs)), indicators))
        metadata = _build_vector_metadata(len(inputs), len(nullable_indices))
        training = self._rows.select(
            LABEL, _WEIGHT, vector.alias(_VECTOR, metadata=metadata)
        )
        return RiskModel(estimator.fit(training), inputs, nullable_indices)
