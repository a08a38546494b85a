"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and failures."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feverline.plans import common, refresh, refresh_sql
from feverline.sources.schemas import TABLES
from feverline.sources.store import StoredTable
from feverline.streaming.forecasts import ensure_model
from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.stops import stopped_at

# Each stream's source tables and the last table it writes in a micro-batch.
STREAMS = {
    "stream_surveillance_upsert": (
        ["surveillance_responses"],
        "surveillance_stream/surveillance",
    ),
    "stream_season_peaks": (["surveillance_issues"], "peak_stream/peaks"),
    "stream_panel_append": (["search_series"], "search_panel"),
    "stream_regional_interest": (["search_series"], "interest_stream/interest"),
    "stream_extract_progress": (["search_series"], "progress_stream/progress"),
    "stream_combined_join": (
        ["surveillance_history", "search_history"],
        "combined_stream/combined",
    ),
    "stream_forecast_scoring": (["search_history"], "forecast_stream/forecasts"),
}

# Column used to split each table into batches so that the newest rows tend to arrive first.
EVENT_TIME_COLUMNS = {
    "search_series": "as_of",
    "search_history": "date",
    "surveillance_history": "week_start",
}


def split_out_of_order_batches(table: str) -> list[list[dict]]:
    """Split a table into three batches: most of the newest rows, most of the oldest, then late rows from any period."""
    rows = made_up.odd_tables()[table]
    late_rows = rows[: len(rows) // 10]
    rest = rows[len(rows) // 10 :]
    sorted_rows = (
        sorted(rest, key=lambda row: row[EVENT_TIME_COLUMNS[table]])
        if table in EVENT_TIME_COLUMNS
        else rest
    )
    return [sorted_rows[len(rest) // 3 :], sorted_rows[: len(rest) // 3], late_rows]


def make_data_dir_with_empty_sources(data_dir, source_tables: list[str]) -> str:
    for table in TABLES:
        (data_dir / f"{table}.parquet").mkdir(parents=True)
        if table not in source_tables:
            made_up.append_table_file(data_dir, table, made_up.odd_tables()[table])
    return str(data_dir)


def run_with_stops(spark, name: str, odd_dir: str, folder):
    """Return the stream's output before any input and after three batches, two of them interrupted and replayed."""
    source_tables, last_table = STREAMS[name]
    data_dir = make_data_dir_with_empty_sources(folder / "data", source_tables)
    destination = folder / "kept"
    if name == "stream_forecast_scoring":
        ensure_model(
            common.features(spark, odd_dir),
            StoredTable(spark, destination / "forecast_stream/model"),
        )

    def run_stream():
        return getattr(refresh, name)(spark, data_dir, destination, files_per_batch=1)

    def write_batch(batch_index: int):
        for table in source_tables:
            made_up.append_table_file(
                data_dir, table, split_out_of_order_batches(table)[batch_index]
            )

    initial_result = run_stream().toArrow()
    write_batch(0)
    run_stream()
    write_batch(1)
    with stopped_at(destination / last_table, committed=True):
        run_stream()
    run_stream()
    write_batch(2)
    with stopped_at(destination / last_table):
        run_stream()
    return initial_result, run_stream()


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir, tmp_path_factory):
    """Return a future for each stream. Small streams mostly wait on scheduling, so they run concurrently."""
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        folders = {name: tmp_path_factory.mktemp(name) for name in STREAMS}
        return {
            name: pool.submit(run_with_stops, spark, name, odd_dir, folder)
            for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_despite_late_data_failures_and_replays(
    outcomes, odd_dir, tmp_path, name
):
    initial_result, final_result = outcomes[name].result()
    statement, (source_tables, _) = getattr(refresh_sql, name.upper()), STREAMS[name]
    empty_sources_dir = made_up.write_tables(
        tmp_path, made_up.odd_tables() | dict.fromkeys(source_tables, ())
    )
    assert_same_rows(initial_result, run_sql(statement, empty_sources_dir))
    assert_same_rows(final_result, run_sql(statement, odd_dir))


def test_stream_reads_series_partitioned_by_extract_date(spark, odd, tmp_path):
    odd.search_series.write.partitionBy("as_of").parquet(
        str(tmp_path / "search_series.parquet")
    )
    expected = run_sql(refresh_sql.STREAM_EXTRACT_PROGRESS, odd.folder)
    assert_same_rows(refresh.stream_extract_progress(spark, tmp_path), expected)
