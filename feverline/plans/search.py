"""Search interest plans: ingest extracts, maintain and export the panel, and run data quality checks on both."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feverline.jobs import search as jobs
from feverline.operators import fetches, panel, series
from feverline.plans.common import Outputs
from feverline.reports import quality
from feverline.sources import schemas
from feverline.sources.exports import JsonExport, SortedCsvExport, StateCsvExport
from feverline.sources.inputs import PANEL_TABLE, RECOVERED_TABLE, Inputs
from feverline.study import KEYWORD_COLUMNS, KEYWORDS


def search_series_ingest(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Ingest all raw extracts into one cleaned long-format table, and return the stored rows."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, destination).table("search_series")
    jobs.ingest_series(inputs.search_series, inputs.region_map, table)
    return table.read()


def search_panel_build(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    keywords: Sequence[str] = KEYWORDS,
    as_of: date | None = None,
) -> DataFrame:
    """Overwrite the stored panel with the five-year window of one extract (the latest by default), and return it."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, destination).table(PANEL_TABLE)
    jobs.rebuild_panel(inputs.search_series, inputs.region_map, table, keywords, as_of)
    return table.read().drop("as_of")


def search_panel_update(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Append the latest extract's new weeks to the stored panel, which is seeded from the search history."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, destination).table(PANEL_TABLE)
    jobs.seed_panel(table, inputs.search_history)
    jobs.update_panel(inputs.search_series, inputs.region_map, table)
    return table.read().drop("as_of", "action")


def search_panel_catch_up(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Process all extracts in chronological order, and return the panel with each row's source extract date."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, destination).table(PANEL_TABLE)
    jobs.catch_up_panel(inputs.search_series, inputs.region_map, table)
    if table.exists():
        return table.read().drop("action")
    return spark.createDataFrame([], f"{schemas.SEARCH_PANEL}, as_of date")


def search_panel_backfill(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Backfill late-arriving states and weeks skipped by the global high-water mark, and return only those rows."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, destination).table(PANEL_TABLE)
    jobs.seed_panel(table, inputs.search_history)
    return jobs.backfill_panel(inputs.search_series, inputs.region_map, table).drop(
        "as_of", "action"
    )


def search_panel_upsert(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the latest extract into the stored panel, correcting partial weeks and inserting late-arriving ones."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, destination).table(PANEL_TABLE)
    jobs.upsert_panel(
        inputs.search_series, inputs.region_map, inputs.search_history, table
    )
    return panel.with_week_start(table.read()).select(
        *panel.STATE_WEEK_KEY, *KEYWORD_COLUMNS, "action"
    )


def search_files_recover(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Combine the per-state CSV files of an interrupted run into a stored panel, quarantining malformed lines.

    If ``destination`` is set, also seed its search panel from the history and insert any recovered weeks it is missing.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, destination)
    recovered_table = outputs.table(RECOVERED_TABLE)
    jobs.recover_panel(
        inputs.search_files, recovered_table, outputs.table("quarantine/search_lines")
    )
    if destination:
        jobs.seed_panel(outputs.table(PANEL_TABLE), inputs.search_history)
        jobs.restore_missing_weeks(recovered_table.read(), outputs.table(PANEL_TABLE))
    return recovered_table.read()


def search_store_and_export(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Append new weeks to the stored panel, update both CSV exports, and return a per-state summary of each output."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, destination)
    table = outputs.table(PANEL_TABLE)
    state_export = StateCsvExport(spark, outputs.path("state_csv"))
    sorted_export = SortedCsvExport(spark, outputs.path("panel_csv"))
    jobs.seed_panel(table, inputs.search_history)
    jobs.update_and_export_panel(
        inputs.search_series,
        inputs.region_map,
        table,
        state_export,
        sorted_export,
        as_of,
    )
    output_dfs = {"panel": table.read(), "state_csv": state_export.read()}
    return jobs.build_output_report(
        output_dfs
        | ({"sorted_csv": sorted_export.rows()} if sorted_export.files.exists() else {})
    )


def search_state_csv_export(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write each state's most recently fetched window to its own CSV export, and read the exports back."""
    inputs = Inputs(spark, data_dir)
    export = StateCsvExport(spark, Outputs(spark, destination).path("state_csv"))
    jobs.export_states(inputs.search_series, inputs.region_map, export)
    return export.read()


def search_sorted_csv_export(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the updated panel as sorted CSV and return its rows with line numbers, or no rows if no week is new.

    If other jobs have already updated the panel stored in ``data_dir``, the export is still synced with it.
    """
    inputs = Inputs(spark, data_dir)
    export = SortedCsvExport(spark, Outputs(spark, destination).path("panel_csv"))
    if jobs.export_sorted_panel(
        inputs.search_history, inputs.search_series, inputs.region_map, export
    ):
        return export.read()
    if stored_panel := inputs.stored("search_history"):
        jobs.sync_sorted_export(stored_panel, export)
    return spark.createDataFrame([], f"{schemas.SEARCH_PANEL}, line_number bigint")


def search_panel_json_export(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export a JSON preview of the updated panel without writing the panel table, and read the records back."""
    inputs = Inputs(spark, data_dir)
    export = JsonExport(spark, Outputs(spark, destination).path("panel_json"))
    export.write(
        panel.extend_panel(
            inputs.search_history,
            panel.build_panel(inputs.search_series, inputs.region_map),
        )
    )
    return export.read()


def search_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the latest extract's new weeks to match the stored history."""
    inputs = Inputs(spark, data_dir)
    return panel.rescale_new_weeks(
        inputs.search_history,
        series.select_extract(inputs.search_series),
        inputs.region_map,
    )


def search_fetch_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the source's sampling noise and a consensus value for each week fetched more than once."""
    return fetches.compute_fetch_spread(Inputs(spark, data_dir).search_series)


def search_fetch_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align independently scaled fetches into one series per state and keyword."""
    return fetches.align_fetches(Inputs(spark, data_dir).search_series)


def search_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series missing from the latest extract, so that a restarted run fetches only those."""
    inputs = Inputs(spark, data_dir)
    return series.find_missing_series(inputs.search_series, inputs.region_map)


def search_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive missing weeks in each stored series; each gap also invalidates the lag features that use it."""
    return quality.find_panel_gaps(Inputs(spark, data_dir).search_history)


def approx_search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of states with non-zero search interest for each keyword and week."""
    return quality.estimate_keyword_coverage(Inputs(spark, data_dir).search_series)


def region_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate states in the region map, and stored search rows whose region does not match it."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_region_map(inputs.region_map, inputs.search_history)
