"""Compare each query that has reference SQL with the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from orderloom.catalog import all_queries
from tests.support import assert_same_rows, physical_plan, run_sql

QUERIES = all_queries()

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def statement(name):
    sql_module = QUERIES[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(import_module(sql_module), name.upper(), None)
        if find_spec(sql_module)
        else None
    )


QUERIES_WITH_SQL = list(filter(statement, QUERIES))


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each leaves most cores idle on small data."""

    def run_query(name):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        return result_df.columns, result_df.collect(), physical_plan(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    columns, rows, plan = results[name].result()
    expected_columns, expected_rows = run_sql(data_dir, statement(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
