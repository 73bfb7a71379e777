"""Conform a raw DataFrame to its declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendlens.functions.expressions import quoted
from lendlens.sources.schemas import require_columns


def conform_to_schema(
    df: DataFrame, types: Mapping[str, str], table_name: str
) -> DataFrame:
    """Lowercase column names, cast declared columns and put them first, and convert NaN to null.

    Spark sorts NaN above every number, so all operators rely on missing values being null.
    """
    source_columns = {
        column.lower(): (column, data_type) for column, data_type in df.dtypes
    }
    require_columns(source_columns, types, table_name)
    extra_types = {
        column: data_type
        for column, (_, data_type) in source_columns.items()
        if column not in types
    }

    def build_column_expr(column: str, data_type: str) -> str:
        source_name, source_type = source_columns[column]
        expr = quoted(source_name)
        if source_type in ("float", "double"):
            expr = f"nanvl({expr}, NULL)"
        if source_type != data_type:
            expr = f"CAST({expr} AS {data_type})"
        return f"{expr} AS {quoted(column)}"

    return df.selectExpr(
        *(build_column_expr(*field) for field in {**types, **extra_types}.items())
    )
