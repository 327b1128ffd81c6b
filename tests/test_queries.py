"""Test every query against its DuckDB reference SQL on the sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from halfstar.queries.index import all_queries
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()
CASES = [
    (name, tables)
    for name, query in QUERIES.items()
    for tables in (("small", "awkward", "empty") if query.sql else ("empty",))
]


@pytest.fixture(scope="module")
def outcomes(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each spends most of its time waiting on small Spark stages."""

    def check_query(name: str, folder: str) -> None:
        query = QUERIES[name]
        result = query.run(spark, folder)
        if query.sql:
            assert_same_rows(result, run_sql(folder, query.sql))
        else:
            assert result.toArrow().column_names == result.columns

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        yield {
            case: pool.submit(
                check_query, case[0], request.getfixturevalue(case[1]).folder
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()
