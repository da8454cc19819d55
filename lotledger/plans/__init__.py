"""Batch jobs and reports, organized by domain.

Each domain's modules operate on the DataFrames and directories passed to them. Its `queries`
module binds them to the tables in a data directory, as functions of (spark, data_dir). Where a
result can be expressed in SQL, `sql/` holds an independent DuckDB reference query for the tests.
"""
