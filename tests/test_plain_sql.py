"""Tests that every exact query returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tillstream.plans.catalog import QUERIES
from tillstream.plans.plain_sql import build_statement, list_statement_names

EXACT_QUERIES = [name for name in QUERIES if name in list_statement_names()]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_sql(data_dir, build_statement(name))
        )

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for test in request.session.items:
        if "comparisons" in test.fixturenames:
            name, folder = test.callspec.params["name"], test.callspec.params["folder"]
            futures[name, folder] = pool.submit(
                compare, name, request.getfixturevalue(folder)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
