"""Check that each catalog query with reference SQL returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clicktrail.queries.catalog import QUERIES
from tests.comparison import assert_same_rows, run_sql, load_reference_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected test case to a future of its Spark and DuckDB results.

    Cases run concurrently because query planning dominates the runtime.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]

    def run_case(name, data_dir):
        query = QUERIES[name]
        return query(spark, data_dir).toArrow(), run_sql(
            load_reference_sql(query), data_dir
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_case, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["dirty_dir", "sample_dir"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_reference_sql(query)]
)
def test_query_matches_sql(results, name, data):
    actual, expected = results.pop((name, data)).result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
