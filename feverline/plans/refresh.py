"""Plans that refresh stored tables: the weekly cycle, and streams that stop after processing all available files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.jobs import catalog, repair, weekly
from feverline.jobs.search import seed_panel, update_panel
from feverline.jobs.surveillance import (
    Quarantine,
    seed_surveillance,
    refresh_surveillance,
)
from feverline.plans.common import Outputs, features, load_histories
from feverline.session import checkpoint_to_shared_folder
from feverline.sources.catalog import Namespace
from feverline.sources.inputs import PANEL_TABLE, SURVEILLANCE_TABLE, Inputs
from feverline.sources.keyed import PeriodTable
from feverline.sources.store import StoredTable
from feverline.streaming import combined, forecasts, search, surveillance


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_id: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the weekly cycle from raw responses and extracts to published predictions, and return a per-model report."""
    inputs = Inputs(spark, data_dir)
    destinations = weekly.Destinations.under(Outputs(spark, destination).folder)
    seed_panel(StoredTable(spark, destinations.search_panel), inputs.search_history)
    responses = inputs.surveillance_responses
    series = inputs.search_series
    weekly.run_weekly_cycle(
        responses, series, inputs.region_map, destinations, run_id, namespace
    )
    return weekly.build_cycle_report(spark, destinations)


def store_repair_refit(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Repair the stored tables from recovered files and new fetches, refit, and report what changed for each model."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, destination)
    seed_surveillance(outputs.table(SURVEILLANCE_TABLE), inputs.surveillance_history)
    seed_panel(outputs.table(PANEL_TABLE), inputs.search_history)
    raw_inputs = (
        inputs.surveillance_responses,
        inputs.search_series,
        inputs.search_files,
    )
    repair.repair_and_refit(outputs.folder, *raw_inputs, inputs.region_map)
    return repair.build_repair_report(spark, outputs.folder)


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the histories and backtest as catalog tables at fixed paths, and profile them from a new session."""
    folder = Outputs(spark, destination).folder
    catalog_ns = Namespace.of_folder(spark, folder, namespace)
    return catalog.profile_tables(
        catalog_ns,
        catalog.publish_catalog(*load_histories(spark, data_dir), catalog_ns, folder),
    )


def view_follows_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the combined view once, and summarise it from new sessions before and after each table is refreshed."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, destination)
    catalog_ns = Namespace.of_folder(spark, outputs.folder, namespace)
    tables = catalog.publish_history_tables(
        *load_histories(spark, data_dir), catalog_ns, outputs.folder
    )
    view = catalog.create_combined_view(catalog_ns)
    quarantine = Quarantine(spark, outputs.path("quarantine"))

    def snapshot_view_summary(stage: int) -> DataFrame:
        summary = catalog.summarise_view(spark.newSession().table(view))
        return checkpoint_to_shared_folder(
            summary.select(F.lit(stage).alias("stage"), "*")
        )

    snapshots = [snapshot_view_summary(1)]
    refresh_surveillance(
        inputs.surveillance_responses,
        inputs.region_map,
        tables[SURVEILLANCE_TABLE],
        quarantine,
    )
    snapshots.append(snapshot_view_summary(2))
    update_panel(inputs.search_series, inputs.region_map, tables[PANEL_TABLE])
    return reduce(DataFrame.union, [*snapshots, snapshot_view_summary(3)])


def stream_surveillance_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming responses and upsert the latest record for each region and week.

    If ``destination`` is set, also merge the records into its surveillance table, which is seeded from the history.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, destination)
    history_table = None
    if destination:
        history_table = PeriodTable(spark, outputs.path(SURVEILLANCE_TABLE))
        seed_surveillance(history_table.files, inputs.surveillance_history)
    responses = inputs.stream("surveillance_responses", files_per_batch)
    return surveillance.upsert_latest_records(
        responses, inputs.region_map, outputs.path("surveillance_stream"), history_table
    )


def stream_season_peaks(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the peak rate for each region and season as reports and revisions arrive."""
    inputs = Inputs(spark, data_dir)
    folder = Outputs(spark, destination).path("peak_stream")
    issues = inputs.stream("surveillance_issues", files_per_batch)
    return surveillance.track_season_peaks(issues, inputs.region_map, folder)


def stream_panel_append(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new weeks to the stored search panel as extracts arrive."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, destination)
    seed_panel(outputs.table(PANEL_TABLE), inputs.search_history)
    series = inputs.stream("search_series", files_per_batch)
    return search.append_new_weeks(
        series,
        inputs.region_map,
        outputs.table(PANEL_TABLE),
        outputs.path("panel_stream"),
    )


def stream_regional_interest(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update regional weekly search interest as fetches arrive, with newer fetches superseding older ones."""
    inputs = Inputs(spark, data_dir)
    folder = Outputs(spark, destination).path("interest_stream")
    return search.keep_regional_interest(
        inputs.stream("search_series", files_per_batch), inputs.region_map, folder
    )


def stream_extract_progress(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the progress of long-running extracts to detect stalled runs and repeated fetches."""
    folder = Outputs(spark, destination).path("progress_stream")
    return search.monitor_extracts(
        Inputs(spark, data_dir).stream("search_series", files_per_batch), folder
    )


def stream_combined_join(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Materialise the combined view by joining the surveillance and search streams, which arrive at different times."""
    inputs = Inputs(spark, data_dir)
    table_names = ("surveillance_history", "search_history")
    folder = Outputs(spark, destination).path(
        f"combined_stream{inputs.edition(*table_names)}"
    )
    rates, panel = (
        inputs.stream(table_name, files_per_batch) for table_name in table_names
    )
    return combined.stream_combined_table(rates, inputs.region_map, panel, folder)


def stream_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming weekly search data with a stored model to forecast each region's rate one week ahead."""
    inputs = Inputs(spark, data_dir)
    folder = Outputs(spark, destination).path(
        f"forecast_stream{inputs.edition('search_history')}"
    )
    model_table = StoredTable(spark, f"{folder}/model")
    forecasts.ensure_model(features(spark, data_dir), model_table)
    return forecasts.stream_forecasts(
        inputs.stream("search_history", files_per_batch),
        inputs.region_map,
        model_table,
        folder,
    )
