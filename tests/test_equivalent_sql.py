"""Check that each query with a SQL equivalent returns the same result as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.helpers import LARGE_TABLE_CONF, assert_equals_sql, session_settings
from veilflow.queries.catalog import all_queries
from veilflow.queries.equivalents import SHARED_VIEWS, SQL_FOLDER, get_query_sql

SQL_QUERY_NAMES = sorted(
    path.stem for path in SQL_FOLDER.glob("*.sql") if path != SHARED_VIEWS
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark) -> dict[str, Future]:
    """Return a comparison future per selected query. They run concurrently, as one query leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name: str) -> None:
        assert_equals_sql(
            all_queries()[name](spark, data_dir), get_query_sql(name), data_dir
        )

    with session_settings(
        spark, LARGE_TABLE_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected)}


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_equivalent(comparisons, name):
    comparisons[name].result()
