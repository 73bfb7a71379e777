"""Encode feature columns as model inputs: min-max scaled values, then one-hot indicators.

Inputs are stored in one array column, with their names tracked separately. Names come from the
data and may differ only in case or punctuation, so they are not safe to use as column names.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, size

from lendlens.concurrency import run_concurrently
from lendlens.functions.expressions import quoted
from lendlens.functions.reshape import SERIES, VALUE, ColumnSet
from lendlens.operators.categories import Vocabulary
from lendlens.operators.pruning import ColumnSelection

FEATURES = "features"

# Sanitize indicator names: hyphens and spaces become underscores; ",", "/" and ":" are removed.
_NAME_PUNCTUATION = str.maketrans({",": None, "/": None, ":": None, "-": "_", " ": "_"})


class FeatureBounds(NamedTuple):
    """A numeric column's min and max in the training data; ``None`` if it had no values."""

    column: str
    low: float | None
    high: float | None

    def scaled(self) -> Column:
        """Min-max scale the column without clipping. A zero range is treated as 1."""
        if self.low is None:
            return lit(None).cast("double")
        return expr(f"({quoted(self.column)} - {self.low!r}D) / {self._span()!r}D")

    def scaled_value(self, value: float) -> float | None:
        return None if self.low is None else (value - self.low) / self._span()

    def _span(self) -> float:
        return self.high - self.low or 1.0


class CategoryLevel(NamedTuple):
    """A one-hot encoded category, numbered from 1 within its column."""

    column: str
    category: str
    number: int

    @property
    def feature(self) -> str:
        return f"{self.column}_{self.category}".translate(_NAME_PUNCTUATION).replace(
            "__", "_"
        )

    def is_set(self) -> Column:
        return col(quoted(self.column)).eqNullSafe(self.category)


def fit_bounds(training: DataFrame, columns: Sequence[str]) -> list[FeatureBounds]:
    values = ColumnSet({"training": training.select(*map(quoted, columns))}).values()
    min_max = values.groupBy(SERIES).agg(F.min(VALUE), F.max(VALUE))
    bounds = {series: (low, high) for series, low, high in min_max.collect()}
    return [
        FeatureBounds(name, *bounds.get(i, (None, None)))
        for i, name in enumerate(columns)
    ]


def scale(df: DataFrame, bounds: Sequence[FeatureBounds]) -> DataFrame:
    return df.withColumns({bound.column: bound.scaled() for bound in bounds})


def fit_levels(training: DataFrame, vocabulary: Vocabulary) -> list[CategoryLevel]:
    """Assign a one-hot indicator to each frequent category.

    If a column has as many frequent categories as distinct values, including null, its
    indicators would always sum to 1. The most frequent is then dropped to avoid collinearity.
    """
    names = list(vocabulary)
    values = ColumnSet({"training": training.select(*map(quoted, names))}).values(
        "string"
    )
    n_distinct = dict(values.distinct().groupBy(SERIES).count().collect())
    levels = []
    for series, name in enumerate(names):
        frequent = vocabulary[name]
        encoded = frequent[1:] if len(frequent) == n_distinct.get(series) else frequent
        levels += [
            CategoryLevel(name, category, i)
            for i, category in enumerate(encoded, start=1)
        ]
    return levels


def one_hot(df: DataFrame, levels: Sequence[CategoryLevel]) -> DataFrame:
    """Replace the encoded columns with one named 0/1 column per level."""
    other_columns = df.drop(*{level.column for level in levels}).columns
    names = [
        name.lower() for name in (*other_columns, *(level.feature for level in levels))
    ]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    indicators = (level.is_set().cast("int").alias(level.feature) for level in levels)
    return df.select(*map(quoted, other_columns), *indicators)


def count_missing(values: Column) -> Column:
    """Count the nulls in an array column."""
    return size(F.filter(values, lambda value: value.isNull()))


@dataclass(frozen=True)
class Encoding:
    """A model's complete feature transformation, fitted on the training data."""

    bounds: list[FeatureBounds]
    levels: list[CategoryLevel]
    passthrough: list[str]

    @classmethod
    def fit(
        cls, training: DataFrame, selection: ColumnSelection, keep_flags: bool = False
    ) -> Encoding:
        """Fit the encoding. ``keep_flags`` passes through integer codes and boolean flags."""
        dtypes = dict(training.dtypes)
        vocab = {
            c: values
            for c, values in selection.vocabulary.items()
            if dtypes[c] == "string"
        }
        bounds, levels = run_concurrently(
            training.sparkSession,
            [
                lambda: fit_bounds(training, selection.numeric),
                lambda: fit_levels(training, vocab),
            ],
        )
        flags = [name for name in selection.nominal if name not in vocab]
        return cls(bounds, levels, flags if keep_flags else [])

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Encoding:
        return cls(
            [FeatureBounds(*fields) for fields in data["bounds"]],
            [CategoryLevel(*fields) for fields in data["levels"]],
            data["passthrough"],
        )

    @property
    def names(self) -> list[str]:
        numeric_columns = [bound.column for bound in self.bounds]
        return [
            *numeric_columns,
            *(level.feature for level in self.levels),
            *self.passthrough,
        ]

    @property
    def unique_names(self) -> list[str]:
        """Feature names, with ``#<position>`` appended to duplicates after the first occurrence."""
        unique: list[str] = []
        for position, name in enumerate(self.names, start=1):
            unique.append(f"{name}#{position}" if name in unique else name)
        return unique

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the ``features`` array. Missing inputs stay null."""
        return df.select(
            *keep, self._inputs(b.scaled() for b in self.bounds).alias(FEATURES)
        )

    def unscaled(self) -> Column:
        """Build the ``features`` array with numeric values in their original units."""
        return self._inputs(col(quoted(b.column)).cast("double") for b in self.bounds)

    def _inputs(self, numeric_inputs: Iterable[Column]) -> Column:
        inputs = [
            *numeric_inputs,
            *(level.is_set().cast("double") for level in self.levels),
            *(expr(f"CAST({quoted(name)} AS double)") for name in self.passthrough),
        ]
        return array(*inputs).cast("array<double>")
