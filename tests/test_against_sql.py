"""Compare each query that has an equivalent SQL file against the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from laneledger.plans.catalog import get_all_queries
from laneledger.plans.sql import render_equivalent_sql, find_sql_files
from tests.compare import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected test case to a future. Queries run concurrently because one small query leaves cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["small_dir", "hostile_dir", "empty_dir"])
def test_query_matches_equivalent_sql(results, request, data, name):
    data_dir = request.getfixturevalue(data)
    actual = results[name, data].result()
    assert_matches_sql(actual, render_equivalent_sql(name), data_dir)
    assert actual.num_rows or data == "empty_dir", "two empty results prove nothing"


@pytest.mark.parametrize("data", ["small_dir", "hostile_dir"])
def test_published_shipment_master_matches_sql_on_all_columns(spark, request, data):
    data_dir = request.getfixturevalue(data)
    QUERIES["shipment_master"](spark, data_dir)
    published_df = spark.table("shipment_master")
    assert len(set(published_df.columns)) == 103
    sql = f"SELECT {', '.join(published_df.columns)} FROM ({render_equivalent_sql('published_master')})"
    assert_matches_sql(published_df, sql, data_dir)


def test_rollout_effects_are_null_for_empty_input(spark, empty_dir):
    assert [
        row[2:] for row in QUERIES["rollout_benefits"](spark, empty_dir).collect()
    ] == [(0, 0, None, None)] * 6


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if name not in (*QUERIES_WITH_SQL, "rollout_benefits")],
)
def test_estimation_queries_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
