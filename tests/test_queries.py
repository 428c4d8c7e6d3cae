"""Run every catalog query against the sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridloom.plans.catalog import all_queries
from tests.expectations import check_query
from tests.odd_tables import write_empty_tables

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, odd_dir, tmp_path_factory):
    """Yield futures for the selected checks, run concurrently because one small query leaves most cores idle."""
    input_dirs = {
        "sample": data_dir,
        "odd": odd_dir,
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["tables"], case["name"]): pool.submit(
            check_query, spark, input_dirs[case["tables"]], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", all_queries())
def test_query(checks, tables, name):
    checks[tables, name].result()
