"""Batch jobs and reports.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write results also
take ``output_dir``; if omitted, they write to a temporary directory that lasts until the application exits.
Each ``x_sql`` module holds DuckDB reference queries for the jobs in ``x``; the tests check that the results match.
"""
