"""Queries on the raw surveillance archive, which stores every published revision of each week."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import all_not_null, nan_to_null, nan_to_null_exprs
from feverline.functions.parsing import (
    REGION_PREFIX,
    iso_date,
    matches_fully,
    region_id,
)
from feverline.functions.weeks import epiweek_start, season_of, sunday_of
from feverline.operators import surveillance
from feverline.operators.regions import filter_mapped_regions
from feverline.operators.selection import latest_per_key, with_columns_no_pushdown

# Maximum difference between the published rate and the rate computed from the counts, in percentage points.
ILI_TOLERANCE = 0.01

_RECORD_KEY = ["region", "epiweek", "issue"]


def table_as_of(
    issues: DataFrame,
    region_map: DataFrame,
    as_of_date: date,
    weeks: surveillance.EpiweekRange = surveillance.ALL_WEEKS,
) -> DataFrame:
    """Return a snapshot of the cleaned table on ``as_of_date``, with each row's source ``issue``."""
    published = _parse_valid_records(
        issues.filter(F.col("epiweek").between(*weeks))
    ).filter(F.col("released") <= as_of_date)
    records = published.withColumn(
        "release_date", F.col("released").cast("timestamp_ntz")
    )
    latest = latest_per_key(
        records.select(*surveillance.COLUMNS, "issue"), surveillance.KEY, ["issue"]
    )
    return filter_mapped_regions(latest, region_map)


def join_latest_published_rate(issues: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return each week's final rate with the latest rate for an earlier week published before the week began.

    This is an as-of join implemented with a window. Each record is exploded to its own week and to the first Sunday
    on which it is available. A running maximum per region then forward-fills the latest report.
    """
    records = _parse_valid_records(issues).filter(F.col("wili").isNotNull())
    available_from = F.date_add(sunday_of(F.greatest("week_start", "released")), 7)
    exploded = records.select(
        "region",
        F.struct("week_start", "issue", "wili").alias("report"),
        F.explode(F.array("week_start", available_from)).alias("week_start"),
    )
    is_report_week = F.col("report.week_start") == F.col("week_start")
    weekly_reports = exploded.groupBy("region", "week_start").agg(
        F.max(F.when(is_report_week, F.col("report"))).alias("final"),
        F.max(F.when(~is_report_week, F.col("report"))).alias("arrived"),
    )
    forward_filled = weekly_reports.withColumn(
        "known",
        F.max("arrived").over(Window.partitionBy("region").orderBy("week_start")),
    )
    return filter_mapped_regions(
        forward_filled.filter(F.col("final").isNotNull()), region_map
    ).select(
        "region",
        "week_start",
        F.col("final.wili").alias("final_wili"),
        F.col("known.week_start").alias("known_week"),
        F.col("known.issue").alias("known_issue"),
        F.col("known.wili").alias("known_wili"),
    )


def rates_as_published(
    issues: DataFrame, region_map: DataFrame, lags: Mapping[str, int]
) -> DataFrame:
    """Return point-in-time lagged rates per region and week. ``lags`` maps each output column to its lag in weeks.

    Each value comes from the latest issue with a rate released before the week began, or is null if there is none.
    """
    records = (
        _parse_valid_records(issues)
        .filter(F.col("wili").isNotNull())
        .withColumn("age", F.explode(F.lit(list(lags.values()))))
    )
    shifted = records.withColumn(
        "week_start", F.date_add("week_start", 7 * F.col("age"))
    )
    rate_aggs = (
        F.max_by("wili", F.when(F.col("age") == lag, F.col("issue"))).alias(name)
        for name, lag in lags.items()
    )
    lagged_rates = (
        shifted.filter(F.col("released") < F.col("week_start"))
        .groupBy("region", "week_start")
        .agg(*rate_aggs)
    )
    return filter_mapped_regions(lagged_rates, region_map)


def revisions_by_lag(issues: DataFrame) -> DataFrame:
    """Summarise the differences between preliminary and final rates by reporting lag in weeks."""
    reports = (
        issues.filter(nan_to_null("wili").isNotNull())
        .select(*_RECORD_KEY, "lag", "wili")
        .distinct()
    )
    latest_first_window = Window.partitionBy("region", "epiweek").orderBy(
        F.desc("issue")
    )
    revisions = reports.select(
        "lag",
        F.row_number().over(latest_first_window).alias("age"),
        (F.first("wili").over(latest_first_window) - F.col("wili")).alias("revision"),
    )
    return (
        revisions.filter((F.col("age") > 1) & F.col("lag").isNotNull())
        .groupBy("lag")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("revision") != 0).alias("changed"),
            F.avg("revision").alias("mean_revision"),
            F.avg(F.abs("revision")).alias("mean_abs_revision"),
            F.max(F.abs("revision")).alias("max_abs_revision"),
        )
    )


def validate_records(issues: DataFrame) -> DataFrame:
    """Check for values that would break cleaning or are inconsistent. Return one row per record and ``problem``."""
    visits = F.col("num_ili")
    patients = F.col("num_patients")
    expected_rate = F.when(patients > 0, 100.0 * visits / patients)
    checks = {
        "bad_region": ~matches_fully("region", f"{REGION_PREFIX}[1-9][0-9]*"),
        "bad_week": epiweek_start("epiweek").isNull(),
        "bad_release_date": F.col("release_date").isNotNull()
        & iso_date("release_date").isNull(),
        "missing_wili": nan_to_null("wili").isNull(),
        "bad_counts": (visits < 0) | (patients < 0) | (visits > patients),
        "ili_mismatch": F.abs(nan_to_null("ili") - expected_rate) > ILI_TOLERANCE,
    }
    problems = F.array(
        *(F.when(condition, problem) for problem, condition in checks.items())
    )
    return (
        issues.select(*_RECORD_KEY, F.explode(problems).alias("problem"))
        .dropna(subset="problem")
        .distinct()
    )


def calendar(issues: DataFrame) -> DataFrame:
    """Return the start date, season and distinct record count of each epiweek in the archive."""
    weeks = (
        issues.select(_RECORD_KEY)
        .distinct()
        .groupBy("epiweek")
        .agg(F.count("*").alias("records"))
    )
    return weeks.withColumn("week_start", epiweek_start("epiweek")).select(
        "epiweek", "week_start", season_of("week_start").alias("season"), "records"
    )


def _parse_valid_records(issues: DataFrame) -> DataFrame:
    """Parse the region id, week and release date, and drop records where any of them is invalid."""
    parse_exprs = {
        "region": region_id("region"),
        "week_start": epiweek_start("epiweek"),
        "released": iso_date("release_date"),
    }
    return (
        with_columns_no_pushdown(issues, parse_exprs)
        .filter(all_not_null(parse_exprs))
        .withColumns(nan_to_null_exprs(surveillance.RATES))
    )
