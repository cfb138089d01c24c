"""Jobs that apply the generic operators to the surveys, scoring requests and statistics.

Each package exports its jobs as functions that take a SparkSession and the input data directory.
Its `sql` module defines the DuckDB reference queries that tests compare job output against.
"""
