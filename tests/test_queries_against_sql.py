"""Compare each query that has a SQL equivalent against that SQL on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from wearwatch.plans import service, service_sql, training
from wearwatch.plans.catalog import named_queries

QUERIES = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ != training.__name__
}
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    selected_names = {test.callspec.params.get("name") for test in tests}
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in STATEMENTS
            if name in selected_names
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(STATEMENTS[name], data_dir))


def test_batch_summaries_match_reference_sql(spark, data_dir):
    responses = service.serve_batch_requests(spark, data_dir)
    assert_same_rows(
        responses.drop("response"), run_sql(service_sql.BATCH_SUMMARIES, data_dir)
    )
