"""Batch pipelines, one package per domain.

In each package, `jobs` holds the entry points that read and write directories, `queries` computes
each result from the tables in a data directory, and `sql` defines the equivalent DuckDB queries for
the tests. The other modules contain DataFrame transformations.
"""
