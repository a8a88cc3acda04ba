"""Test that every query with a SQL definition returns the same rows as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketsquare.catalog import QUERIES
from marketsquare.definitions import has_sql, build_sql
from marketsquare.errors import InputError
from tests.support import assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if has_sql(query)]

# Together, these queries cover the hot-key code path of every operator.
SPLITTING = (
    "price_metrics",
    "ticker_summary",
    "duplicate_price_keys",
    "market_breadth",
    "watchlist_bars",
    "missing_symbols",
    "watchlist_return_ranking",
    "resample_close",
    "ingest_and_report",
    "stream_move_alerts",
)


def matches_definition(spark, data_dir: str, name: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(
            QUERIES[name](spark, data_dir),
            connection.sql(build_sql(name)).to_arrow_table(),
        )


def copes_without_rows(spark, data_dir: str, name: str) -> None:
    if name in ("price_folder_load", "price_report_build"):
        with pytest.raises(InputError, match="No CSV file"):
            QUERIES[name](spark, data_dir)
    elif name in QUERIES_WITH_SQL:
        matches_definition(spark, data_dir, name)
    elif name == "report_publish":
        assert [row.n_rows for row in QUERIES[name](spark, data_dir).collect()] == [
            0,
            0,
            0,
        ]
    else:
        assert QUERIES[name](spark, data_dir).collect() == []


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def verify(request, spark, outcomes):
    """Return a check runner. Small queries leave most cores idle, so a test's first case runs all its cases concurrently."""

    def run_check(check_fn, data_dir: str, name: str) -> None:
        test_fn = request.function
        if test_fn not in outcomes:
            query_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_fn
            ]
            with ThreadPoolExecutor(4) as pool:
                outcomes[test_fn] = {
                    query_name: pool.submit(check_fn, spark, data_dir, query_name)
                    for query_name in query_names
                }
        outcomes[test_fn][name].result()

    return run_check


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(verify, awkward_data, name):
    verify(matches_definition, awkward_data, name)


@pytest.mark.parametrize(
    "name",
    [
        name if name in SPLITTING else pytest.param(name, marks=pytest.mark.thorough)
        for name in QUERIES_WITH_SQL
    ],
)
def test_matches_sql_with_hot_key_splitting(verify, awkward_data, tiny_tasks, name):
    verify(matches_definition, awkward_data, name)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(verify, sample_data, name):
    verify(matches_definition, sample_data, name)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(verify, empty_data, name):
    verify(copes_without_rows, empty_data, name)


@pytest.mark.parametrize(
    "name", ["preview_prices", "category_counts", "borough_category_counts"]
)
def test_sorted_results_match_sql_row_order(spark, awkward_data, name):
    assert (
        QUERIES[name](spark, awkward_data).collect()
        == connect_duckdb(awkward_data).sql(build_sql(name)).fetchall()
    )
