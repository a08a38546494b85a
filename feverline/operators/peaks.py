"""Find each season's peak: its maximum weekly value and the earliest week with that value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import rounded_sort_key
from feverline.operators.features import with_season
from feverline.study import DEFAULT_STUDY, PEAK_MARGIN_DAYS, Study, mean_column

# Means are rounded to this many decimal places for comparison.
PEAK_DECIMALS = 6


def peak_agg(column: str, decimals: int | None = PEAK_DECIMALS) -> Column:
    """Build an aggregate with ``peak`` and ``peak_week`` fields. If ``decimals`` is None, compare values exactly."""
    sort_key = F.col(column) if decimals is None else rounded_sort_key(column, decimals)
    candidate = F.struct(
        sort_key.alias("height"),
        (-F.unix_date("week_start")).alias("earliness"),
        F.col(column).alias("peak"),
        F.col("week_start").alias("peak_week"),
    )
    return F.max(F.when(F.col(column).isNotNull(), candidate))


def compute_season_peaks(means: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute the peak of the illness rate and of each term per region and season, including incomplete seasons."""

    def summarize_series(series: str) -> Column:
        column = mean_column(series)
        num_weeks = F.count(column).cast("int")
        return F.struct(
            F.lit(series).alias("series"),
            num_weeks.alias("weeks"),
            peak_agg(column).alias("top"),
        )

    return (
        with_season(means, study)
        .groupBy("region", "season")
        .agg(F.inline(F.array(*map(summarize_series, (study.target, *study.terms)))))
        .filter(F.col("weeks") > 0)
        .select("region", "season", "series", "weeks", "top.peak", "top.peak_week")
    )


def with_peak_week(means: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add the ``peak_week`` of the illness rate in each row's region and season.

    Rows are partitioned by region only, so that downstream lag windows need no additional shuffle.
    """
    peak = peak_agg(study.label).over(Window.partitionBy("region", "season"))
    return (
        with_season(means, study)
        .repartition("region")
        .withColumn("peak_week", peak["peak_week"])
    )


def is_near_peak() -> Column:
    """Return a predicate for ``week_start`` within ``PEAK_MARGIN_DAYS`` of ``peak_week``, inclusive."""
    return F.abs(F.datediff("week_start", "peak_week")) <= PEAK_MARGIN_DAYS


def phase() -> Column:
    """Classify ``week_start`` as 'before', 'peak' or 'after', relative to the margin around ``peak_week``."""
    return (
        F.when(is_near_peak(), "peak")
        .when(F.col("week_start") < F.col("peak_week"), "before")
        .otherwise("after")
    )
