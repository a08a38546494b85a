"""Comparisons of search and illness peaks. Both reports take the output of ``operators.peaks.compute_season_peaks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import rounded_sort_key
from feverline.functions.stats import pearson
from feverline.study import DEFAULT_STUDY, Study


def compute_lead_times(peaks: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Summarize how many weeks search peaks lead illness peaks across regions, per season and term.

    Leads are whole weeks within a season, so the exact median merges small histograms instead of collecting rows.
    """
    lead_weeks = F.datediff("illness.peak_week", "peak_week") / 7
    return (
        _join_illness_peaks(peaks, study)
        .groupBy("season", "term")
        .agg(
            F.count("*").alias("regions"),
            F.avg(lead_weeks).alias("mean_lead"),
            F.median(lead_weeks).alias("median_lead"),
            F.avg((lead_weeks > 0).cast("double")).alias("share_ahead"),
        )
    )


def compute_intensity_tracking(
    peaks: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Correlate search and illness peaks per region and term, and report the mildest season's relative search peak."""
    mildest = F.min(F.struct(rounded_sort_key("illness.peak", 6), "season", "peak"))
    return (
        _join_illness_peaks(peaks, study)
        .groupBy("region", "term")
        .agg(
            F.count("*").cast("int").alias("seasons"),
            pearson("peak", "illness.peak").alias("correlation"),
            mildest["season"].alias("mildest_season"),
            F.try_divide(mildest["peak"], F.max("peak")).alias("mild_share"),
        )
    )


def _join_illness_peaks(peaks: DataFrame, study: Study) -> DataFrame:
    """Pair each ``term`` peak with the ``illness`` peak of the same region and season, dropping unmatched rows."""
    is_illness = F.col("series") == study.target
    illness_peak = F.max(F.when(is_illness, F.struct("peak", "peak_week"))).over(
        Window.partitionBy("region", "season")
    )
    paired = peaks.withColumn("illness", illness_peak).filter(
        ~is_illness & F.col("illness").isNotNull()
    )
    return paired.withColumnRenamed("series", "term")
