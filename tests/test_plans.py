"""Compare every plan that has a SQL equivalent with its DuckDB result on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, connect_duckdb
from windrow import plans
from windrow.plans import sql

STATEMENTS = sql.get_statements()
DATA_DIR_FIXTURES = ["data_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected plans, run concurrently because small jobs spend most of their time waiting."""

    def run_plan(name: str, folder: str):
        return plans.catalog()[name](spark, folder).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_plan_matches_sql"
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_plan, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_plan_matches_sql(request, results, name, folder):
    expected = (
        connect_duckdb(request.getfixturevalue(folder))
        .sql(STATEMENTS[name])
        .to_arrow_table()
    )
    assert expected.num_rows or folder == "empty_dir"
    assert_same_rows(results[name, folder].result(), expected)
