import duckdb
import pyarrow as pa
import pytest

from lendlens.llm import queries, queries_sql
from tests.comparison import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_rows(query(spark, small_dir).toArrow(), expected)
