"""Every query with reference DuckDB SQL must match that SQL's result on typical, edge-case and empty data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import pitlake
from pitlake.catalog import discover_queries
from pitlake.expected import expected_sql
from tests.support import assert_matches_sql

QUERIES = [query for query in discover_queries().values() if expected_sql(query)]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> Iterator[dict[Callable, Future]]:
    """Run the selected comparisons in a thread pool, since planning dominates the runtime of small queries."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    selected_queries = {params.get("checked_query") for params in test_params}

    def compare(query: Callable) -> None:
        assert_matches_sql(query(spark, data_dir), expected_sql(query), data_dir)

    pool = ThreadPoolExecutor(5)
    yield {
        query: pool.submit(compare, query)
        for query in QUERIES
        if query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("checked_query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, checked_query):
    comparisons[checked_query].result()


def test_every_sql_file_has_matching_query():
    sql_names = {
        path.stem for path in Path(pitlake.__file__).parent.glob("*/sql/*.sql")
    }
    assert sql_names == {query.__name__ for query in QUERIES}
