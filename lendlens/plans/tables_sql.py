"""Shared helpers for the reports' reference SQL. All SQL uses the DuckDB dialect."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from lendlens.sources import schemas
from lendlens.sources.schemas import TableSchema


def table(schema: TableSchema) -> str:
    """Build a subquery that reads a raw table, replacing NaN and infinity with null."""
    # DuckDB evaluates isnan from Parquet statistics, which exclude NaN; isfinite scans the values.
    column_exprs = (
        (
            f"if(isfinite({name}), {name}, NULL) AS {name}"
            if data_type == "double"
            else name
        )
        for name, data_type in schema.types.items()
    )
    return f"(SELECT {', '.join(column_exprs)} FROM {schema.name})"


def union_all(statements: Iterable[str]) -> str:
    return "(" + " UNION ALL ".join(f"({statement})" for statement in statements) + ")"


def unpivot_columns(
    source: str, columns: Sequence[str], as_type: str = "DOUBLE", keep: str = ""
) -> str:
    """Unpivot ``columns`` into rows of ``column_no``, ``column_name`` and ``value``."""
    return f"""(
        SELECT {keep and keep + ","}
               unnest(range(1, {len(columns) + 1})) AS column_no,
               unnest({list(columns)}) AS column_name,
               unnest([{", ".join(f"{name}::{as_type}" for name in columns)}]) AS value
        FROM {source})"""


def unpivot_tables(
    table_columns: Iterable[tuple[TableSchema, Sequence[str]]], as_type: str = "DOUBLE"
) -> str:
    """Unpivot the given columns of each raw table and union the results with a ``table_name``."""
    return union_all(
        unpivot_columns(
            table(schema), columns, as_type, f"'{schema.name}' AS table_name"
        )
        for schema, columns in table_columns
        if columns
    )


def unpivot_sql(source: str, types: Mapping[str, str], text: str = "{}") -> str:
    """Unpivot to one row per application and column, wrapping strings in the ``text`` template."""
    columns = {
        name: data_type for name, data_type in types.items() if name != "sk_id_curr"
    }
    numeric_exprs = (
        "NULL" if t == "string" else f"{name}::DOUBLE" for name, t in columns.items()
    )
    string_exprs = (
        text.format(name) if t == "string" else "NULL" for name, t in columns.items()
    )
    return f"""
        SELECT sk_id_curr,
               unnest({list(columns)}) AS column_name,
               unnest({list(columns.values())}) AS data_type,
               unnest([{", ".join(numeric_exprs)}]) AS num_value,
               unnest([{", ".join(string_exprs)}]) AS text_value
        FROM {source}"""


TRAIN = table(schemas.APPLICATION_TRAIN)
TEST = table(schemas.APPLICATION_TEST)
BUREAU_LOANS = table(schemas.BUREAU)
PREVIOUS_APPLICATIONS = table(schemas.PREVIOUS_APPLICATION)
PAYMENTS = table(schemas.INSTALLMENTS_PAYMENTS)
