"""Detect outliers using Tukey's IQR fences, and cap, flag or drop them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lendlens.functions.expressions import clamp, holds
from lendlens.functions.reshape import ColumnSet
from lendlens.operators.quantiles import exact_quantiles

IQR_MULTIPLIER = 1.5

# Application columns with extreme outliers. Income outliers are dropped; the others are capped.
INCOME = "amt_income_total"
CAPPED_COLUMNS = (
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "years_beginexpluatation_avg",
    "entrances_avg",
    "years_build_mode",
    "obs_60_cnt_social_circle",
    "obs_30_cnt_social_circle",
)

Number = TypeVar("Number", float, Column)


class Fences(NamedTuple):
    lower: float
    upper: float


def compute_iqr_fences(q1: Number, q3: Number) -> tuple[Number, Number]:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def fit_fences(df: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Compute fences from exact quartiles, omitting columns that have no values."""
    quartiles = exact_quantiles(ColumnSet({"table": df.select(*columns)}), (0.25, 0.75))
    return {
        columns[i]: Fences(*compute_iqr_fences(*quartiles[i]))
        for i in sorted(quartiles)
    }


def cap_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    return df.withColumns(
        {name: clamp(col(name), *bounds) for name, bounds in fences.items()}
    )


def within(column: str, fences: Fences | None) -> Column:
    """Check whether the value is within the fences (inclusive); null if either is missing."""
    return col(column).between(*fences) if fences else lit(None).cast("boolean")


@dataclass(frozen=True)
class OutlierTreatment:
    """Outlier fences fitted on training data and applied to later batches."""

    income: Fences | None
    caps: Mapping[str, Fences]

    @classmethod
    def fit(
        cls, training: DataFrame, capped_cols: Sequence[str] = CAPPED_COLUMNS
    ) -> OutlierTreatment:
        """Fit the income fences, then fit the other columns on rows within those fences."""
        income_fences = fit_fences(training, [INCOME]).get(INCOME)
        return cls(
            income_fences,
            fit_fences(training.filter(within(INCOME, income_fences)), capped_cols),
        )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> OutlierTreatment:
        income_fences = Fences(*data["income"]) if data["income"] else None
        return cls(
            income_fences,
            {name: Fences(*bounds) for name, bounds in data["caps"].items()},
        )

    def for_training(self, applications: DataFrame) -> DataFrame:
        """Drop rows whose income is null or an outlier, and cap the other columns."""
        return cap_outliers(applications.filter(within(INCOME, self.income)), self.caps)

    def for_scoring(self, applications: DataFrame) -> DataFrame:
        """Cap outliers and add ``income_outlier``. Keep all rows: every application needs a score."""
        is_outlier = holds(~within(INCOME, self.income))
        return cap_outliers(
            applications.withColumn("income_outlier", is_outlier), self.caps
        )
