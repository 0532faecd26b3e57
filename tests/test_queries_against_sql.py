"""Test that each query with reference SQL returns the same result as that SQL does in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import ARROW_TYPES, assert_rows_equal, run_sql, write_dataset
from tickpress.queries import catalogue, live_sql

QUERIES = catalogue()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark, data_root, tmp_path_factory):
    """Yield a future for each selected test case. Small queries leave cores idle, so four run concurrently."""
    data_dirs = {
        "sample": f"{data_root}/sf0.01",
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }
    if Path(data_root, "odd").is_dir():
        data_dirs["odd"] = f"{data_root}/odd"

    def run_case(name: str, data: str):
        result_df = QUERIES[name](spark.newSession(), data_dirs[data])
        return (
            result_df.dtypes,
            result_df.collect(),
            run_sql(data_dirs[data], SQL_STATEMENTS[name]),
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case)
        for case in cases
        if case["data"] in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, name, data):
    if (name, data) not in results:
        pytest.skip("There is no sample data set with nulls and repeats.")
    dtypes, rows, expected = results[name, data].result()
    assert [(column, ARROW_TYPES[dtype]) for column, dtype in dtypes] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(rows, expected)
    assert rows or data == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_queries_without_reference_sql_handle_empty_tables(spark, tmp_path, name):
    expected = [(0, None, None, None)] if name == "robust_sentiment_trend" else []
    assert_rows_equal(QUERIES[name](spark, write_dataset(tmp_path)), expected)


def test_compaction_preserves_landed_ticks(spark, data_root):
    days_df = QUERIES["compact_closed_days"](spark, f"{data_root}/sf0.01")
    assert_rows_equal(
        days_df.drop("file_count"), run_sql(f"{data_root}/sf0.01", live_sql.LANDED_DAYS)
    )
    assert_rows_equal(
        days_df.groupBy("day_state").max("file_count"), [("closed", 1), ("open", 4)]
    )


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []
