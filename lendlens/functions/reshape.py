"""Convert between wide tables, long tables and small driver-side results."""

from __future__ import annotations

import json
from collections.abc import Container, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlens.functions.expressions import quoted, sql_array
from lendlens.sources.schemas import get_column_role

SERIES = "series"
VALUE = "value"


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def union_named(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables, adding the source table name as the first column."""
    return union_all(
        df.select(lit(name).alias(name_column), "*") for name, df in tables.items()
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame of fitted values or settings, using Arrow to avoid a Python task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, raising if it exceeds ``limit`` rows to avoid a driver OOM."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def string_array_literal(texts: Sequence[str]) -> Column:
    """Build an array literal, sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(texts))), "array<string>")


def explode_zipped(**arrays: Column) -> Column:
    """Zip and explode equal-length arrays, naming each output column after its argument."""
    return inline(arrays_zip(*arrays.values())).alias(*arrays)


def melt(df: DataFrame, key: str) -> DataFrame:
    """Unpivot the non-key columns into rows of column name, type and numeric or text value."""
    columns = {name: data_type for name, data_type in df.dtypes if name != key}
    numeric_exprs, text_exprs = [], []
    for name, data_type in columns.items():
        is_text = data_type == "string"
        numeric_exprs.append(f"CAST({'NULL' if is_text else quoted(name)} AS double)")
        text_exprs.append(f"CAST({quoted(name) if is_text else 'NULL'} AS string)")
    unpivoted = explode_zipped(
        column_name=string_array_literal(list(columns)),
        data_type=string_array_literal(list(columns.values())),
        num_value=expr(sql_array(numeric_exprs)),
        text_value=expr(sql_array(text_exprs)),
    )
    return df.select(key, unpivoted)


class TableColumn(NamedTuple):
    table: str
    name: str
    data_type: str


class ColumnSet:
    """The columns of several named tables, indexed so one aggregation can cover them all.

    Grouping ``(series, value)`` rows by series keeps the number of jobs and the size of the
    generated code independent of the column count.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = dict(tables)
        self.spark = next(iter(self.tables.values())).sparkSession
        self.columns = [
            TableColumn(table, name, data_type)
            for table, df in self.tables.items()
            for name, data_type in df.dtypes
        ]

    def values(
        self, as_type: str = "double", only: Container[int] | None = None
    ) -> DataFrame:
        """Unpivot to ``(series, value)`` rows, including nulls. Only selected columns are read."""
        long_dfs = []
        for table, df in self.tables.items():
            exprs = {
                str(series): f"CAST({quoted(column.name)} AS {as_type})"
                for series, column in enumerate(self.columns)
                if column.table == table and (only is None or series in only)
            }
            if exprs:
                exploded = df.selectExpr(f"posexplode({sql_array(exprs.values())})")
                long_dfs.append(
                    exploded.selectExpr(
                        f"{sql_array(exprs)}[pos] AS {SERIES}", f"col AS {VALUE}"
                    )
                )
        if not long_dfs:
            return small_table(self.spark, [], f"{SERIES} int, {VALUE} {as_type}")
        return union_all(long_dfs)

    def present_values(self, only: Container[int] | None = None) -> DataFrame:
        return self.values(only=only).where(col(VALUE).isNotNull())

    def _catalog(self) -> DataFrame:
        return small_table(
            self.spark,
            [
                (i, *c, get_column_role(c.name, c.data_type))
                for i, c in enumerate(self.columns)
            ],
            f"{SERIES} int, table_name string, column_name string, data_type string, "
            "column_role string",
        )

    def named(self, rows: DataFrame) -> DataFrame:
        """Join column metadata (table, name, type and role) to each row by series."""
        return broadcast(self._catalog()).join(rows, SERIES)

    def report(
        self,
        statistics: DataFrame,
        counts: Sequence[str],
        on: Sequence[str] = (SERIES,),
    ) -> DataFrame:
        """Left-join column metadata to per-column statistics, filling null ``counts`` with 0."""
        report_df = (
            self._catalog().join(broadcast(statistics), list(on), "left").drop(SERIES)
        )
        return report_df.fillna(0, list(counts))
