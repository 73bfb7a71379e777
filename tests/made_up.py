"""Helpers for building synthetic test data, some of it intentionally corrupted."""

from __future__ import annotations

from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendlens.functions.reshape import small_table
from lendlens.sources.schemas import (
    APPLICANT_ID,
    BUREAU_FILES,
    RAW_TABLES,
    TableSchema,
    get_column_role,
)


def make_raw_table(
    spark: SparkSession, schema: TableSchema, columns: str, *rows: tuple
) -> DataFrame:
    """Build a raw table with values in the space-separated ``columns`` and nulls elsewhere."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in schema.types.items())
    return small_table(
        spark, [[r.get(name) for name in schema.columns] for r in records], ddl
    )


def link_raw_tables(source_dir: str, target_dir: Path, without: str) -> str:
    """Symlink all raw tables into ``target_dir`` except ``without``, which the test supplies."""
    target_dir.mkdir()
    for name in (
        f"{schema.name}.parquet" for schema in RAW_TABLES if schema.name != without
    ):
        (target_dir / name).symlink_to(Path(source_dir, name).resolve())
    return str(target_dir)


def write_part_files(
    table: pa.Table, target_dir: Path, n_parts: int, only: range | None = None
) -> None:
    """Randomly split a table into ``n_parts`` files and write those in ``only`` (default: all)."""
    target_dir.mkdir(parents=True, exist_ok=True)
    shuffled_indices = np.random.default_rng(5).permutation(table.num_rows)
    for part in only or range(n_parts):
        pq.write_table(
            table.take(shuffled_indices[part::n_parts]),
            target_dir / f"part-{part}.parquet",
        )


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy a data directory, injecting the data quality issues that the jobs must tolerate.

    Optional columns get nulls, plus NaN for doubles and empty or non-ASCII values for strings.
    Monthly and payment tables get duplicate rows and key skew, with a third of the rows assigned
    to one applicant. One numeric column is all null and another is constant. Every table is
    split across multiple part files.
    """
    rng = np.random.default_rng(3)
    hot_applicant_id = pq.read_table(source_dir / "application_train.parquet")[
        APPLICANT_ID
    ][0]

    def inject_value(
        table: pa.Table, name: str, fraction: float, value: Any
    ) -> pa.Table:
        mask = pa.array(rng.random(table.num_rows) < fraction)
        column = pc.if_else(mask, pa.scalar(value, table[name].type), table[name])
        return table.set_column(table.schema.get_field_index(name), name, column)

    dirty_values = {
        "double": (None, float("nan")),
        "string": (None, "", "é "),
        "int": (None,),
    }
    for schema in RAW_TABLES:
        table = pq.read_table(source_dir / f"{schema.name}.parquet")
        for name, data_type in schema.types.items():
            if get_column_role(name, data_type) not in ("key", "label"):
                for value in dirty_values[data_type]:
                    table = inject_value(table, name, 0.01, value)
        if "commonarea_avg" in schema.types:
            table = inject_value(table, "commonarea_avg", 1, None)
            table = inject_value(table, "cnt_children", 1, 2.0)
        if len(schema.key) > 1:
            table = pa.concat_tables(
                [table, table.take(rng.choice(table.num_rows, 200))]
            )
            if APPLICANT_ID in schema.types:
                table = inject_value(
                    table, APPLICANT_ID, 1 / 3, hot_applicant_id.as_py()
                )
        write_part_files(table, target_dir / f"{schema.name}.parquet", 3)
    bureau_files_name = f"{BUREAU_FILES.name}.parquet"
    write_part_files(
        pq.read_table(source_dir / bureau_files_name), target_dir / bureau_files_name, 3
    )
