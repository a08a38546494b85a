"""Seasonal onset detection for the illness rate and each search term."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import rounded_sort_key
from feverline.operators.features import with_season
from feverline.operators.partitions import repartition_by_count
from feverline.session import checkpoint_to_shared_folder
from feverline.study import DEFAULT_STUDY, Study, mean_column


@dataclass(frozen=True)
class OnsetRule:
    """Onset detection parameters. Baseline weeks are those at or below a series' regional median across all seasons.

    The threshold is the baseline mean plus the largest of: ``deviations`` baseline standard deviations, ``min_rise``
    times that mean, and ``peak_share`` of the distance from that mean to the mean seasonal peak. An onset must exceed
    it for ``run_weeks`` consecutive weeks. With fewer than ``min_quiet_weeks`` baseline weeks, the threshold is null.
    """

    deviations: float = 2.0
    min_rise: float = 0.25
    peak_share: float = 0.3
    run_weeks: int = 3
    min_quiet_weeks: int = 8


def detect_season_onsets(
    means: DataFrame, rule: OnsetRule = OnsetRule(), study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per region, season and series, with its ``threshold``, ``onset_week`` and ``status``.

    The status is 'onset'; 'cut_off' if the week before the first run is missing or already above the threshold, so the
    onset may be earlier; 'no_wave' if no run starts in the season's ``weeks``; 'no_values'; or 'too_few_weeks' to
    compute a threshold. ``lead_weeks`` is how many weeks an onset precedes the illness onset, if neither is cut off.
    Windows process one row per region, series and week, so adding regions increases task count, not task size.
    """
    series_window = Window.partitionBy("region", "series")
    key = ["region", "season", "series"]
    date_window = series_window.orderBy(F.unix_date("week_start"))
    value = F.col("value")
    baseline = F.when(
        rounded_sort_key(value, 6) <= rounded_sort_key("middle", 6), value
    )
    baseline_mean = F.avg(baseline).over(series_window)
    # Averaging over weeks weights each peak by its season's observed weeks, so a season that just began counts little.
    mean_peak = F.avg(F.when(value.isNotNull(), F.col("peak"))).over(series_window)
    margin = F.greatest(
        rule.deviations * F.stddev_samp(baseline).over(series_window),
        rule.min_rise * baseline_mean,
        rule.peak_share * (mean_peak - baseline_mean),
    )
    is_high = rounded_sort_key(value, 6) > rounded_sort_key("threshold", 6)
    starts_run = (
        F.count_if("is_high").over(
            date_window.rangeBetween(0, 7 * (rule.run_weeks - 1))
        )
        == rule.run_weeks
    )
    previous_week_is_low = (
        F.count_if(~F.col("is_high")).over(date_window.rangeBetween(-7, -7)) == 1
    )

    names = (study.target, *study.terms)
    means = checkpoint_to_shared_folder(means)
    # Unlike ``unpivot``, ``inline`` preserves the partitioning, which avoids further shuffles.
    structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("series"), F.col(mean_column(name)).alias("value")
            )
            for name in names
        )
    )
    season_stats = (
        with_season(
            repartition_by_count(means, ["region"], means.count() * len(names)), study
        )
        .select("region", "season", "week_start", F.inline(structs))
        .withColumns(
            {
                "middle": F.median(value).over(series_window),
                "peak": F.max(value).over(Window.partitionBy(key)),
            }
        )
        .withColumn(
            "threshold",
            F.when(
                F.count(baseline).over(series_window) >= rule.min_quiet_weeks,
                baseline_mean + margin,
            ),
        )
        .withColumn("is_high", is_high)
        .withColumn(
            "start",
            F.when(
                starts_run,
                F.struct("week_start", previous_week_is_low.alias("is_seen")),
            ),
        )
        .groupBy(*key, "threshold")
        .agg(
            F.count(value).cast("int").alias("weeks"),
            F.count_if("is_high").cast("int").alias("weeks_above"),
            F.min("start").alias("start"),
        )
    )
    status = (
        F.when(F.col("weeks") == 0, "no_values")
        .when(F.isnull("threshold"), "too_few_weeks")
        .when(F.isnull("start"), "no_wave")
        .when(F.col("start.is_seen"), "onset")
        .otherwise("cut_off")
    )
    onset = F.when(F.col("start.is_seen"), F.col("start.week_start"))
    illness_onset = F.max(F.when(F.col("series") == study.target, onset)).over(
        Window.partitionBy("region", "season")
    )
    return season_stats.select(
        *key,
        status.alias("status"),
        "threshold",
        "weeks",
        "weeks_above",
        F.col("start.week_start").alias("onset_week"),
        (F.datediff(illness_onset, onset) / 7).cast("int").alias("lead_weeks"),
    )
