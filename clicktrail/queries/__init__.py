"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

Dates and other parameters follow as keyword arguments with defaults. Queries that write tables use
a scratch directory that exists for the lifetime of the application; use the jobs to persist tables.

Each query module has a companion `_sql` module with equivalent DuckDB queries, used by the tests.
"""
