"""Compare each plan with its reference SQL on sample and edge-case tables, and run each plan on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from feverline.cli import get_available_plans
from tests.compare import assert_same_rows, run_sql

PLANS = get_available_plans()
STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}

# These plans refuse to overwrite the surveillance table when there are no valid responses.
PLANS_REQUIRING_RESPONSES = (
    "surveillance_refresh",
    "weekly_refresh",
    "view_follows_refresh",
)

# Maximum time to wait for a single plan's result.
TIMEOUT_SECONDS = 300

# Process the edge-case tables as if they were large: joins without a guaranteed size bound are shuffled, and each
# task sends its rows to Python in many Arrow batches.
SETTINGS = {
    "odd_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected case. Small plans mostly wait on scheduling, so they run concurrently."""

    def run_plan(name, data, data_dir):
        session = spark.newSession()
        for key, value in SETTINGS.get(data, {}).items():
            session.conf.set(key, value)
        return PLANS[name](session, data_dir).toArrow()

    selected = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(run_plan, name, data, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(results, request, name, data):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(data))
    assert len(expected) > 0
    assert_same_rows(results[name, data].result(TIMEOUT_SECONDS), expected)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize(
    "name",
    [
        name
        for name in PLANS
        if name not in (*PLANS_REQUIRING_RESPONSES, "catalog_publish")
    ],
)
def test_empty_input_returns_empty_result_with_schema(results, name, data):
    actual = results[name, data].result(TIMEOUT_SECONDS)
    assert actual.num_rows == 0
    assert actual.num_columns > 0
    assert not any(pa.types.is_null(column.type) for column in actual.columns)


@pytest.mark.parametrize(("name", "data"), [("catalog_publish", "empty_dir")])
def test_catalog_inventory_lists_columns_of_empty_tables(results, name, data):
    actual = results[name, data].result(TIMEOUT_SECONDS).to_pandas()
    assert (
        actual.table_name.nunique() == 5
        and set(actual.row_count) == {0}
        and actual.abs_sum.isna().all()
    )


@pytest.mark.parametrize(
    "other",
    [[("a", 1.0), ("b", 2.001)], [("a", 1.0), ("b", None)], [("a", 1.0), ("a", 2.0)]],
)
def test_assert_same_rows_detects_mismatch(other):
    def make_table(rows):
        return pa.Table.from_pylist(
            [{"key": key, "value": value} for key, value in rows]
        )

    assert_same_rows(
        make_table([("a", 1.0), ("b", 2.0)]), make_table([("b", 2.0), ("a", 1.0)])
    )
    with pytest.raises(AssertionError):
        assert_same_rows(make_table([("a", 1.0), ("b", 2.0)]), make_table(other))
