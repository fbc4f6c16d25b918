"""Every query with a reference SQL statement must return the same rows as that SQL and use a scalable plan."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lossdev.plans.catalogue import QUERIES
from lossdev.plans.statements import SQL_FOLDER, load_statement
from tests.support import assert_same_rows, data_folder, run_duckdb_query

STATEMENTS = {
    **{name: name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()},
    "build_warehouse": "mart_control_totals",
    "dashboard_refresh": "portfolio_headlines",
}
UNSCALABLE_OPERATORS = ["CartesianProduct", "NestedLoopJoin", "EvalPython"]


@pytest.fixture(scope="module")
def results(
    request, spark, cramped, odd_folder
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since running them sequentially would leave most cores idle."""
    datasets = {"sample": (spark, data_folder("sf0.001")), "odd": (cramped, odd_folder)}

    def run_query(query: str, book: str) -> tuple:
        session, folder = datasets[book]
        df = QUERIES[query](session, folder)
        return (
            df,
            df.toArrow(),
            run_duckdb_query(load_statement(STATEMENTS[query]), folder),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["book"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("book", ["sample", "odd"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(results, capsys, query, book):
    df, actual, expected = results[query, book].result()
    assert_same_rows(actual, expected)
    assert actual.num_rows or book == "sample"
    df.explain()
    plan = capsys.readouterr().out
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
