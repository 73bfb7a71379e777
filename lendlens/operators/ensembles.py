"""Tree ensembles for feature attribution, defined manually or extracted from a fitted model."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from lendlens.functions.expressions import quoted
from lendlens.functions.leaf_shapley import PathCondition, LeafPath
from lendlens.operators.models import RiskModel
from lendlens.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Split:
    """A node that splits on ``feature < threshold``. Each child is a split or a leaf value.

    ``yes_share`` is the fraction of this node's training weight that takes the ``yes`` branch.
    """

    feature: str
    threshold: float
    yes: Split | float
    no: Split | float
    missing_is_yes: bool = False
    yes_share: float = 0.5


Node = Split | float


@dataclass(frozen=True)
class Ensemble:
    """Trees whose leaf values sum to the model output, and the features they may split on."""

    features: Sequence[str]
    trees: Sequence[Node]

    def leaves(self) -> list[LeafPath]:
        """Return every leaf with the splits on its path merged into one condition per feature."""
        positions = {name: i for i, name in enumerate(self.features)}

        def walk(
            node: Node, conditions: Mapping[str, PathCondition]
        ) -> Iterator[LeafPath]:
            if not isinstance(node, Split):
                yield LeafPath(node, tuple(conditions.values()))
                return
            condition = conditions.get(
                node.feature, PathCondition(positions[node.feature])
            )
            yes_condition = condition._replace(
                high=min(condition.high, node.threshold),
                admits_missing=condition.admits_missing and node.missing_is_yes,
                share=condition.share * node.yes_share,
            )
            no_condition = condition._replace(
                low=max(condition.low, node.threshold),
                admits_missing=condition.admits_missing and not node.missing_is_yes,
                share=condition.share * (1 - node.yes_share),
            )
            yield from walk(node.yes, {**conditions, node.feature: yes_condition})
            yield from walk(node.no, {**conditions, node.feature: no_condition})

        return [leaf for tree in self.trees for leaf in walk(tree, {})]

    def base_value(self) -> float:
        """Return the expected model output when no feature is known."""

        def expected(node: Node) -> float:
            if not isinstance(node, Split):
                return node
            return node.yes_share * expected(node.yes) + (
                1 - node.yes_share
            ) * expected(node.no)

        return math.fsum(map(expected, self.trees))

    def weighted_by(self, background: DataFrame) -> Ensemble:
        """Estimate branch weights from ``background``, using 0.5 for splits that no row reaches."""

        def route(node: Node, path: str) -> Column:
            if not isinstance(node, Split):
                return lit(path)
            condition = col(quoted(node.feature)) < node.threshold
            is_yes = coalesce(condition, lit(node.missing_is_yes))
            return when(is_yes, route(node.yes, f"{path}y")).otherwise(
                route(node.no, f"{path}n")
            )

        paths = array(*(route(tree, f"{i}:") for i, tree in enumerate(self.trees)))
        leaf_counts = (
            background.select(explode(paths).alias("leaf")).groupBy("leaf").count()
        )
        rows_per_leaf = dict(leaf_counts.collect())

        def reweight(node: Node, path: str) -> tuple[Node, int]:
            if not isinstance(node, Split):
                return node, rows_per_leaf.get(path, 0)
            (yes, n_yes), (no, n_no) = reweight(node.yes, f"{path}y"), reweight(
                node.no, f"{path}n"
            )
            share = n_yes / (n_yes + n_no) if n_yes + n_no else 0.5
            return replace(node, yes=yes, no=no, yes_share=share), n_yes + n_no

        return replace(
            self,
            trees=[reweight(tree, f"{i}:")[0] for i, tree in enumerate(self.trees)],
        )


def _load_saved_nodes(
    spark: SparkSession, model: RiskModel
) -> dict[tuple[int, int], Row]:
    """Load nodes keyed by tree and node ID. MLlib only exposes them to Python in a saved model."""
    model_path = new_scratch_path(spark, "model")
    model.classifier.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data")
    if "treeID" not in nodes.columns:
        nodes = nodes.select(lit(0).alias("treeID"), struct("*").alias("nodeData"))
    return {(row.treeID, row.nodeData.id): row.nodeData for row in nodes.collect()}


def extract_ensemble(spark: SparkSession, model: RiskModel) -> Ensemble:
    """Extract a fitted model's trees. Outputs sum to log-odds if boosted, else to a probability."""
    nodes = _load_saved_nodes(spark, model)
    sources = model.sources
    n_trees = 1 + max(tree_id for tree_id, _ in nodes)
    is_boosted = isinstance(model.classifier, GBTClassificationModel)
    # Boosted trees predict half the log-odds. Their impurity stats start with the node weight,
    # whereas those of a classification tree hold per-class weights.
    scale_factors = (
        [2 * weight for weight in model.classifier.treeWeights] if is_boosted else []
    )
    get_weight: Callable[[list[float]], float] = (
        (lambda stats: stats[0]) if is_boosted else sum
    )

    def build(tree_id: int, node: Row) -> Node:
        weight = get_weight(node.impurityStats)
        if node.leftChild < 0 and is_boosted:
            return scale_factors[tree_id] * node.prediction
        if node.leftChild < 0:
            return node.impurityStats[1] / weight / n_trees
        left = nodes[tree_id, node.leftChild]
        right = nodes[tree_id, node.rightChild]
        (split_value,) = node.split.leftCategoriesOrThreshold
        is_value_split = node.split.featureIndex < len(model.inputs)
        if not is_value_split and split_value == 1:
            left, right = right, left
        # A split on a missing-value indicator becomes a not-null check on its source feature.
        return Split(
            feature=model.inputs[sources[node.split.featureIndex]].name,
            threshold=(
                math.nextafter(split_value, math.inf) if is_value_split else math.inf
            ),
            yes=build(tree_id, left),
            no=build(tree_id, right),
            missing_is_yes=is_value_split,
            yes_share=get_weight(left.impurityStats) / weight,
        )

    return Ensemble(
        model.names, [build(tree_id, nodes[tree_id, 0]) for tree_id in range(n_trees)]
    )
