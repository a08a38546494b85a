"""Plans that analyse weekly and seasonal relationships between search interest and illness rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feverline.models import clusters
from feverline.operators import peaks
from feverline.plans.common import load_histories, means
from feverline.reports import onsets, seasons, signals, surges
from feverline.sources.inputs import Inputs


def term_trajectories(
    spark: SparkSession,
    data_dir: str,
    in_regions: Sequence[int] | None = None,
    in_seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Return weekly search interest and illness rates for charting, per region and across all regions."""
    return signals.compute_trajectories(means(spark, data_dir), in_regions, in_seasons)


def term_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the terms by their correlation with the illness rate, overall and in each region."""
    return signals.rank_terms(means(spark, data_dir))


def term_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations to find how many weeks each term leads the illness rate in each region."""
    return signals.compute_lead_correlations(means(spark, data_dir))


def deseasonalized_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate search interest with the illness rate after subtracting monthly means to remove seasonality."""
    return signals.compute_anomaly_correlations(means(spark, data_dir))


def state_keyword_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each state's search interest, including control keywords, with its region's illness rate."""
    return signals.compute_state_correlations(*load_histories(spark, data_dir))


def season_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak value and peak week of the illness rate and each term, per region and season."""
    return peaks.compute_season_peaks(means(spark, data_dir))


def peak_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time in weeks from each term's peak to the illness rate's peak, per season."""
    return seasons.compute_lead_times(season_peaks(spark, data_dir))


def season_intensity_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which terms track season severity and which peak at a similar level every year."""
    return seasons.compute_intensity_tracking(season_peaks(spark, data_dir))


def season_onsets(
    spark: SparkSession,
    data_dir: str,
    peak_share: float = onsets.OnsetRule.peak_share,
    min_quiet_weeks: int = onsets.OnsetRule.min_quiet_weeks,
) -> DataFrame:
    """Detect the onset week for each region and season, and compute each term's lead time over the illness onset."""
    rule = onsets.OnsetRule(peak_share=peak_share, min_quiet_weeks=min_quiet_weeks)
    return onsets.detect_season_onsets(means(spark, data_dir), rule)


def search_surges(
    spark: SparkSession, data_dir: str, min_surge: float = surges.MIN_SURGE
) -> DataFrame:
    """Detect surges in each state's symptom searches, and compare the regional illness rate before and after."""
    return surges.detect_search_surges(*load_histories(spark, data_dir), min_surge)


def region_curve_clusters(
    spark: SparkSession, data_dir: str, groups: int = clusters.CLUSTERS
) -> DataFrame:
    """Cluster regions by the shape and timing of their annual illness curve."""
    return clusters.cluster_profiles(
        clusters.monthly_profiles(Inputs(spark, data_dir).surveillance_history), groups
    )
