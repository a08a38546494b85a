"""Streaming jobs for surveillance responses and records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.functions.columns import all_not_null, nan_to_null
from feverline.functions.parsing import region_id
from feverline.functions.weeks import epiweek_start
from feverline.jobs.surveillance import Quarantine, screened
from feverline.operators.features import with_season
from feverline.operators.regions import filter_mapped_regions
from feverline.operators.selection import latest_per_key, with_columns_no_pushdown
from feverline.operators.surveillance import (
    COLUMNS,
    KEY,
    PRECEDENCE_COLUMNS,
    merge_surveillance,
)
from feverline.sources.keyed import TOMBSTONE_COLUMN, KeyedTable, PeriodTable
from feverline.streaming.runner import run_available_batches


def upsert_latest_records(
    responses: DataFrame,
    region_map: DataFrame,
    folder: str,
    history: PeriodTable | None = None,
) -> DataFrame:
    """Upsert the highest-precedence record per region and week from streamed responses, and return the table.

    Precedence columns are stored with each row, so a late-arriving older issue cannot overwrite it.
    Each micro-batch also merges the affected seasons into ``history``, the table that the models read.
    """
    spark = region_map.sparkSession
    table = KeyedTable(spark, f"{folder}/surveillance", KEY)
    quarantine = Quarantine(spark, f"{folder}/quarantine")

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with screened(batch, region_map, quarantine, load=batch_name) as latest_records:
            affected_seasons = table.merge(
                latest_records,
                partial(latest_per_key, key=KEY, order=PRECEDENCE_COLUMNS),
            )
        if history:
            history.update(affected_seasons, merge_surveillance)

    return run_available_batches(responses, folder, process_batch, table).select(
        *COLUMNS, "issue", "response_id"
    )


def track_season_peaks(
    issues: DataFrame, region_map: DataFrame, folder: str
) -> DataFrame:
    """Incrementally update and return the peak rate per region and season from streamed records.

    A revision can lower a peak, so the aggregation state holds the full set of a season's reports. Reports are
    deduplicated before the shuffle, leaving at most one per week of the season and publication week.
    """
    table = KeyedTable(
        region_map.sparkSession,
        f"{folder}/peaks",
        ["region", "season"],
        F.col("season"),
    )
    parsed_columns = {
        "region": region_id("region"),
        "week_start": epiweek_start("epiweek"),
    }
    records = with_season(
        with_columns_no_pushdown(issues, parsed_columns).filter(
            all_not_null(parsed_columns)
        )
    )
    report = F.struct("week_start", "issue", nan_to_null("wili").alias("wili"))
    season_reports = records.groupBy("region", "season").agg(
        F.collect_set(report).alias("reports")
    )

    def process_batch(batch: DataFrame, _: str) -> None:
        table.upsert(
            _compute_season_peaks(filter_mapped_regions(batch, region_map)).withColumn(
                TOMBSTONE_COLUMN, F.col("weeks") == 0
            )
        )

    return run_available_batches(season_reports, folder, process_batch, table)


def _compute_season_peaks(season_reports: DataFrame) -> DataFrame:
    """Count the weeks whose latest report has a rate, and find the peak of those rates and its earliest week."""

    def is_latest_with_rate(report: Column, index: Column) -> Column:
        is_superseded = F.get("reports", index + 1)["week_start"].eqNullSafe(
            report["week_start"]
        )
        return ~is_superseded & report["wili"].isNotNull()

    peak = F.array_max("current.wili")
    peak_week = F.get(
        "current.week_start", (F.array_position("current.wili", peak) - 1).cast("int")
    )
    return (
        season_reports.withColumn("reports", F.sort_array("reports"))
        .withColumn("current", F.filter("reports", is_latest_with_rate))
        .select(
            "region",
            "season",
            F.size("current").alias("weeks"),
            peak.alias("peak"),
            peak_week.alias("peak_week"),
        )
    )
