"""Check that every query with a reference SQL implementation returns the same result as that SQL."""

import importlib
import importlib.util

import pytest

from questframe.cli import get_query_functions
from tests.helpers import assert_same_table, get_physical_plan, run_sql


def _queries_with_reference_sql():
    for name, query in get_query_functions().items():
        if importlib.util.find_spec(f"{query.__module__}_sql"):
            sql = getattr(
                importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
            )
            if sql:
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, small_tables, query, sql):
    result = query(spark, small_tables)
    expected = run_sql(small_tables, sql)
    assert expected.num_rows > 0
    assert_same_table(result, expected)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in get_physical_plan(result)
