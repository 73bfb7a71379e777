"""End-to-end jobs and reports built from the operators.

Every report is a function of ``(spark, data_dir)``. Where a report can be expressed in SQL, the
adjacent ``*_sql`` module provides an equivalent DuckDB query, and the tests compare the results.
"""
