"""Exploratory analysis of how search interest correlates with the illness rate, before any model is fitted."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import all_not_null, rounded_sort_key, rollup_label
from feverline.functions.stats import correlation_metrics, pearson
from feverline.operators.combine import REGION_WEEK_KEY, select_weekly_rates
from feverline.operators.features import build_lag_specs, with_season, with_week_lags
from feverline.operators.panel import compute_state_week_means
from feverline.operators.regions import get_region_state_pairs
from feverline.study import (
    DEFAULT_STUDY,
    KEYWORD_COLUMNS,
    Study,
    lag_column,
    mean_column,
)

# A series with variance below this is treated as constant, so its correlation is undefined.
_MIN_ANOMALY_VARIANCE = 1e-12


def compute_trajectories(
    means: DataFrame,
    regions: Collection[int] | None = None,
    seasons: Collection[int] | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return each term's weekly interest and the rate, per region and averaged over 'all', with optional filters."""
    weeks = with_season(means, study)
    for column, allowed_values in (("region", regions), ("season", seasons)):
        if allowed_values is not None:
            weeks = weeks.filter(F.col(column).isin(*allowed_values))
    overall = weeks.groupBy("season", "week_start").agg(
        *(F.avg(name).alias(name) for name in study.means)
    )
    areas = weeks.unionByName(overall, allowMissingColumns=True).withColumn(
        "area", rollup_label("region")
    )
    return _unpivot_terms(areas, ["area", "season", "week_start"], study)


def rank_terms(means: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rank terms by their correlation with the rate, per region and pooled over 'all'."""
    correlations = (
        _unpivot_terms(means, ["region"], study)
        .groupingSets([["region", "term"], ["term"]], "region", "term")
        .agg(*correlation_metrics("interest", study.target))
        .select(rollup_label("region").alias("area"), "term", "pairs", "correlation")
    )
    rank = F.dense_rank().over(
        Window.partitionBy("area").orderBy(rounded_sort_key("correlation", 6).desc())
    )
    return correlations.withColumn(
        "term_rank", F.when(F.col("correlation").isNotNull(), rank)
    )


def compute_lead_correlations(
    means: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Correlate the rate with search interest 0, 1, 2, ... weeks earlier and flag the best lead per region and term."""
    lead_structs = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(lead).alias("lead_weeks"),
            F.col(lag_column(term, lead) if lead else mean_column(term)).alias(
                "interest"
            ),
        )
        for term in study.terms
        for lead in (0, *study.lags)
    ]
    correlations = (
        with_week_lags(means, build_lag_specs(study.terms, study))
        .select("region", study.label, F.inline(F.array(*lead_structs)))
        .groupBy("region", "term", "lead_weeks")
        .agg(*correlation_metrics("interest", study.label))
    )
    window = Window.partitionBy("region", "term").orderBy(
        rounded_sort_key("correlation", 6).desc(), "lead_weeks"
    )
    return correlations.withColumn(
        "is_best", (F.row_number().over(window) == 1) & F.col("correlation").isNotNull()
    )


def compute_anomaly_correlations(
    means: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Correlate interest with the rate per region and term, before and after subtracting their monthly means."""
    columns = ["interest", study.target]
    pairs = _unpivot_terms(means.repartition("region"), REGION_WEEK_KEY, study).filter(
        all_not_null(columns)
    )
    month_window = Window.partitionBy("region", "term", "month")
    anomalies = {
        f"{column}_anomaly": F.col(column) - F.avg(column).over(month_window)
        for column in columns
    }
    return (
        pairs.withColumn("month", F.month("week_start"))
        .withColumns(anomalies)
        .groupBy("region", "term")
        .agg(
            F.count("*").alias("pairs"),
            pearson(*columns, _MIN_ANOMALY_VARIANCE).alias("raw_correlation"),
            pearson(*anomalies, _MIN_ANOMALY_VARIANCE).alias("anomaly_correlation"),
        )
    )


def compute_state_correlations(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    columns: Sequence[str] = KEYWORD_COLUMNS,
) -> DataFrame:
    """Correlate each state's search interest in each keyword with its region's illness rate."""
    return (
        compute_state_week_means(panel, columns)
        .join(get_region_state_pairs(region_map), "state")
        .join(select_weekly_rates(surveillance), REGION_WEEK_KEY)
        .unpivot(["region", "state", "wili"], list(columns), "keyword", "interest")
        .filter(all_not_null(["interest", "wili"]))
        .groupBy("region", "state", "keyword")
        .agg(*correlation_metrics("interest", "wili"))
    )


def _unpivot_terms(means: DataFrame, keys: Sequence[str], study: Study) -> DataFrame:
    """Unpivot the term means into ``term`` and ``interest`` columns, and rename the rate to ``study.target``."""
    terms = [F.col(mean_column(term)).alias(term) for term in study.terms]
    long_df = means.withColumnRenamed(study.label, study.target).unpivot(
        [*keys, study.target], terms, "term", "interest"
    )
    return long_df.select(*keys, "term", "interest", study.target)
