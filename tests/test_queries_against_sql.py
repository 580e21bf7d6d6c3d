"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import inspect

import pytest

from bellfield.plans import all_queries
from tests import test_queries_against_brute_force
from tests.support import assert_same_rows

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: vars(inspect.getmodule(query)).get(f"{name.upper()}_SQL")
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if statement]
)
def test_query_matches_sql(spark, tables, name):
    expected = tables.query(SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, tables.path).toArrow(), expected)


def test_queries_without_sql_have_brute_force_tests():
    required_tests = {
        f"test_{name}" for name, statement in SQL_STATEMENTS.items() if not statement
    }
    assert required_tests <= vars(test_queries_against_brute_force).keys()
