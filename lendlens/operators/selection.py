"""Rank candidate features by random forest importance and select the top ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendlens.operators.encoding import FEATURES, count_missing
from lendlens.operators.learners import Learner, RandomForest
from lendlens.operators.models import (
    ModelInput,
    TrainingSet,
    build_model_inputs,
    select_inputs,
)
from lendlens.operators.sampling import (
    count_by_class,
    allocate_proportional_sizes,
    sample_stratified,
)
from lendlens.sources.schemas import APPLICANT_ID, LABEL
from lendlens.sources.scratch import checkpoint

RANKING_FOREST = RandomForest()

# Fully grown trees scale with the row count, and the forest must fit in one process's memory.
MAX_RANKING_ROWS = 100_000


@dataclass(frozen=True)
class FeatureRanking:
    names: list[str]
    importances: list[float]
    n_complete: int
    max_rows: int | None = None

    @classmethod
    def fit(
        cls,
        encoded_df: DataFrame,
        names: Sequence[str],
        learner: Learner = RANKING_FOREST,
        max_rows: int | None = MAX_RANKING_ROWS,
    ) -> FeatureRanking:
        """Fit on rows with no missing features, with class weights balanced on those rows.

        If there are more than ``max_rows`` such rows, use a seeded stratified sample of that
        size. None disables the limit. ``n_complete`` is the number of rows used for fitting.
        """
        # Checkpoint so the counting and sampling passes do not each repeat the missing-value check.
        labelled = encoded_df.select(APPLICANT_ID, LABEL, FEATURES)
        complete_cases = checkpoint(labelled.filter(count_missing(col(FEATURES)) == 0))
        class_counts = count_by_class(complete_cases)
        if max_rows is not None and sum(class_counts.values()) > max_rows:
            complete_cases = checkpoint(
                sample_stratified(
                    complete_cases, allocate_proportional_sizes(class_counts, max_rows)
                )
            )
        training_set = TrainingSet(
            complete_cases, build_model_inputs(names), "complete rows"
        )
        return cls(
            list(names),
            training_set.fit(learner).importances(),
            training_set.n_rows,
            max_rows,
        )

    def best(self, n: int | None = None) -> list[ModelInput]:
        """Return the top ``n`` features (all if None) by descending importance, then by name."""
        ranked = sorted(
            build_model_inputs(self.names),
            key=lambda f: (-self.importances[f.position], f.name),
        )
        return ranked[:n]

    def selected(self, n: int) -> list[ModelInput]:
        """Return the top ``n`` features in their original order, preferring earlier ones on ties."""
        ranked = sorted(
            build_model_inputs(self.names), key=lambda f: -self.importances[f.position]
        )
        return sorted(ranked[:n])

    def apply(self, encoded_df: DataFrame, n: int) -> DataFrame:
        """Keep only the top ``n`` features in every row, including rows with missing values."""
        return encoded_df.withColumn(FEATURES, select_inputs(self.selected(n)))
