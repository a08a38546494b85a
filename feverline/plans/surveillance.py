"""Surveillance plans: ingest responses, analyse the archive, and summarise illness rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feverline.jobs.surveillance import (
    Quarantine,
    export_surveillance,
    refresh_surveillance,
    upsert_surveillance,
)
from feverline.operators import archive, responses
from feverline.operators.surveillance import EpiweekRange
from feverline.plans.common import Outputs
from feverline.reports import illness
from feverline.sources.exports import JsonExport
from feverline.sources.inputs import SURVEILLANCE_TABLE, Inputs
from feverline.study import FIRST_EPIWEEK, LAST_EPIWEEK


def surveillance_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    first_epiweek: int = FIRST_EPIWEEK,
    last_epiweek: int = LAST_EPIWEEK,
) -> DataFrame:
    """Overwrite the stored surveillance table with the cleaned responses, and return the stored rows."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, destination)
    table = outputs.table(SURVEILLANCE_TABLE)
    quarantine = Quarantine(spark, outputs.path("quarantine"))
    epiweek_range = EpiweekRange(first_epiweek, last_epiweek)
    refresh_surveillance(
        inputs.surveillance_responses,
        inputs.region_map,
        table,
        quarantine,
        epiweek_range,
    )
    return table.read()


def surveillance_upsert(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the cleaned responses into the stored table, preserving existing weeks that a failed request omitted."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, destination)
    table = outputs.table(SURVEILLANCE_TABLE)
    quarantine = Quarantine(spark, outputs.path("quarantine"))
    history = inputs.surveillance_history
    upsert_surveillance(
        inputs.surveillance_responses, inputs.region_map, history, table, quarantine
    )
    return table.read()


def surveillance_json_export(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the cleaned responses as JSON for dashboards, and read the records back."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, destination)
    export = JsonExport(spark, outputs.path("surveillance_json"))
    quarantine = Quarantine(spark, outputs.path("surveillance_json_quarantine"))
    export_surveillance(
        inputs.surveillance_responses, inputs.region_map, export, quarantine
    )
    return export.read()


def response_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each raw response so that failed requests can be retried. If ``strict``, stop at the first failure."""
    return responses.get_validation_results(
        responses.validate_responses(
            Inputs(spark, data_dir).surveillance_responses, strict
        )
    )


def surveillance_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived records that cannot be cleaned or have inconsistent values."""
    return archive.validate_records(Inputs(spark, data_dir).surveillance_issues)


def epiweek_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the archive's epiweeks to start dates and seasons, with nulls for invalid epiweeks."""
    return archive.calendar(Inputs(spark, data_dir).surveillance_issues)


def surveillance_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size of revisions to published rates, grouped by reporting lag."""
    return archive.revisions_by_lag(Inputs(spark, data_dir).surveillance_issues)


def surveillance_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Build a point-in-time snapshot of the cleaned table as of ``day``, to reproduce a run from that date."""
    inputs = Inputs(spark, data_dir)
    return archive.table_as_of(inputs.surveillance_issues, inputs.region_map, day)


def surveillance_known_at_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's latest published rate as of the start of each week."""
    inputs = Inputs(spark, data_dir)
    return archive.join_latest_published_rate(
        inputs.surveillance_issues, inputs.region_map
    )


def national_weekly_illness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate regional data into a national weekly illness curve."""
    return illness.compute_national_curve(Inputs(spark, data_dir).surveillance_history)


def approx_wili_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quantiles of rates across regions, to plot as a band around the national curve."""
    return illness.estimate_weekly_quantiles(
        Inputs(spark, data_dir).surveillance_history
    )


def region_season_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's seasonal illness burden, rank and previous-season burden, for plotting on a map."""
    return illness.compute_season_burden(Inputs(spark, data_dir).surveillance_history)
