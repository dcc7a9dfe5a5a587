"""Test each query against the SQL constant of the same name on sample, edge-case and empty data."""

import inspect
from importlib import import_module

import pytest

from tests.compare import assert_matches_sql


def iter_queries_with_sql():
    for domain in ("flights", "films", "indicators", "prices"):
        queries_module = import_module(f"tallyhouse.plans.{domain}.queries")
        sql_module = import_module(f"tallyhouse.plans.{domain}.sql")
        for name, query in inspect.getmembers(queries_module, inspect.isfunction):
            if sql := getattr(sql_module, name.upper(), None):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
