"""Prune feature columns that are near-constant, highly correlated or have too many nulls."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendlens.concurrency import run_concurrently
from lendlens.functions.expressions import quoted
from lendlens.operators.categories import MIN_CATEGORY_SHARE, Vocabulary, fit_vocabulary
from lendlens.operators.correlation import CorrelationMatrix, correlate
from lendlens.sources.schemas import get_columns_by_role, require_columns

MAX_CORRELATION = 0.8
MAX_NULL_SHARE = 0.4


def find_single_category_columns(vocabulary: Vocabulary) -> list[str]:
    """Return columns with exactly one frequent category. High-cardinality ones with none are kept."""
    return [name for name, categories in vocabulary.items() if len(categories) == 1]


def find_correlated_columns(
    matrix: CorrelationMatrix,
    columns: Sequence[str],
    threshold: float = MAX_CORRELATION,
    absolute: bool = False,
) -> dict[str, str]:
    """Map each column to drop to the first retained column that it correlates with.

    Earlier columns take precedence. Negative correlations count only if ``absolute`` is set.
    """

    def is_correlated(left: str, right: str) -> bool:
        r = matrix[left, right].pearson_r
        return r is not None and (abs(r) if absolute else r) > threshold

    retained: list[str] = []
    correlated_with: dict[str, str] = {}
    for name in columns:
        first_match = next(
            (other for other in retained if is_correlated(other, name)), None
        )
        if first_match is None:
            retained.append(name)
        else:
            correlated_with[name] = first_match
    return correlated_with


@dataclass(frozen=True)
class NullCounts:
    n_rows: int
    by_column: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> NullCounts:
        count_exprs = (f"count({quoted(name)})" for name in columns)
        n_rows, *non_null_counts = df.selectExpr("count(*)", *count_exprs).first()
        return cls(
            n_rows, {name: n_rows - n for name, n in zip(columns, non_null_counts)}
        )

    def allowance(self, share: float = MAX_NULL_SHARE) -> int:
        return math.ceil(self.n_rows * share)

    def sparse_columns(self, share: float = MAX_NULL_SHARE) -> list[str]:
        return [
            name
            for name, n_null in self.by_column.items()
            if n_null > self.allowance(share)
        ]


@dataclass(frozen=True)
class ColumnSelection:
    """Pruning result: retained feature columns, columns dropped by each rule, and the vocabulary."""

    nominal: list[str]
    numeric: list[str]
    single_category: list[str]
    correlated: list[str]
    heavy_null: list[str]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        mart: DataFrame,
        min_category_share: float = MIN_CATEGORY_SHARE,
        max_correlation: float = MAX_CORRELATION,
        max_null_share: float = MAX_NULL_SHARE,
    ) -> ColumnSelection:
        """Evaluate every feature column of ``mart``, scanning it once per pruning rule.

        Each column is dropped by the first matching rule. The null rule runs last, so a sparse
        column can still cause a correlated one to be dropped. Boolean history flags are exempt
        from the single-category rule.
        """
        nominal = get_columns_by_role(mart.dtypes, "nominal")
        numeric = get_columns_by_role(mart.dtypes, "numeric")
        dtypes = dict(mart.dtypes)
        categorical = [name for name in nominal if dtypes[name] != "boolean"]
        vocabulary, matrix, null_counts = run_concurrently(
            mart.sparkSession,
            [
                lambda: fit_vocabulary(mart, categorical, min_category_share),
                lambda: correlate(mart, numeric),
                lambda: NullCounts.of(mart, [*nominal, *numeric]),
            ],
        )
        single_category = find_single_category_columns(vocabulary)
        correlated = list(find_correlated_columns(matrix, numeric, max_correlation))
        dropped = {*single_category, *correlated}
        sparse = [
            name
            for name in null_counts.sparse_columns(max_null_share)
            if name not in dropped
        ]
        dropped.update(sparse)
        return cls(
            nominal=[name for name in nominal if name not in dropped],
            numeric=[name for name in numeric if name not in dropped],
            single_category=single_category,
            correlated=correlated,
            heavy_null=sparse,
            vocabulary={
                name: values
                for name, values in vocabulary.items()
                if name not in dropped
            },
        )

    @property
    def kept(self) -> list[str]:
        return [*self.nominal, *self.numeric]

    def outcomes(self) -> dict[str, str]:
        """Map each evaluated column to 'kept' or the rule that dropped it."""
        return {
            **dict.fromkeys(self.kept, "kept"),
            **dict.fromkeys(self.single_category, "single_category"),
            **dict.fromkeys(self.correlated, "correlated"),
            **dict.fromkeys(self.heavy_null, "heavy_null"),
        }

    def apply(self, mart: DataFrame) -> DataFrame:
        """Select key, label, then retained nominal and numeric features; raise on missing features."""
        require_columns(mart.columns, self.kept, "the feature table")
        return mart.select(
            *get_columns_by_role(mart.dtypes, "key", "label"), *map(quoted, self.kept)
        )
