"""Build feature tables with regional means, the season and lagged means.

Window partitions have a fixed number of rows per week, because state rows are aggregated or separated out first.
Partition size therefore depends on the number of weeks, not on the size of the region. All of a region's rows are
shuffled to a single task only when a count has confirmed that the region is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import all_not_null, nan_to_null_exprs
from feverline.functions.weeks import season_of
from feverline.operators.combine import (
    REGION_WEEK_KEY,
    mean_from_totals,
    join_searches_to_regions,
    sum_and_count_aggs,
    weekly_means,
    select_weekly_rates,
)
from feverline.operators.joins import salted_join
from feverline.operators.panel import compute_state_week_means, with_week_start
from feverline.operators.partitions import ROWS_PER_TASK, repartition_by_count
from feverline.operators.regions import (
    is_map_broadcastable,
    listings,
    get_region_state_pairs,
)
from feverline.session import checkpoint_to_shared_folder
from feverline.study import CONTROLS, DEFAULT_STUDY, Study, lag_column, mean_column

# Maps each output column name to its (source column, lag offset).
Lags = Mapping[str, tuple[str, int]]

# A region with more states in the panel than this, or more than ROWS_PER_TASK rows, is never shuffled to a single task.
MAX_COLLECTED_STATES = 500


def build_lag_specs(series: Sequence[str], study: Study = DEFAULT_STUDY) -> Lags:
    """Build lag specs for the regional mean of each series at every lag in the study."""
    return {
        lag_column(name, lag): (mean_column(name), lag)
        for lag in study.lags
        for name in series
    }


def with_season(df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add a ``season`` column derived from ``week_start``."""
    return df.withColumn("season", season_of("week_start", study.season_start_month))


def with_week_lags(df: DataFrame, lags: Lags) -> DataFrame:
    """Add lag columns per region, with offsets in calendar weeks. A missing week gives null."""
    window = Window.partitionBy("region").orderBy(F.unix_date("week_start"))
    return df.withColumns(
        {
            name: F.max(source).over(window.rangeBetween(-7 * lag, -7 * lag))
            for name, (source, lag) in lags.items()
        }
    )


def with_contiguous_lags(
    df: DataFrame, lags: Lags, partition_cols: Sequence[str] = ("region",)
) -> DataFrame:
    """Add lags like :func:`with_week_lags`, keeping only rows with no missing weeks back to the maximum lag.

    For consecutive weeks, row offsets equal week offsets and are cheaper to compute.
    """
    window = Window.partitionBy(*partition_cols).orderBy("week_start")
    max_lag = max(lag for _, lag in lags.values())
    all_lags = {**lags, "_reached": ("week_start", max_lag)}
    lagged = df.withColumns(
        {
            name: F.lag(source, lag).over(window)
            for name, (source, lag) in all_lags.items()
        }
    )
    return lagged.filter(F.datediff("week_start", "_reached") == 7 * max_lag).drop(
        "_reached"
    )


def build_weekly_features(
    means: DataFrame, study: Study = DEFAULT_STUDY, extra_lags: Lags | None = None
) -> DataFrame:
    """Build one feature row per region and week, dropping rows with a null mean or term lag.

    Other columns of ``means`` are passed through. They and the ``extra_lags`` columns may be null.
    """
    lags = {**build_lag_specs(study.terms, study), **(extra_lags or {})}
    return with_contiguous_lags(with_season(means, study), lags).filter(
        all_not_null([*study.means, *study.features])
    )


def build_control_features(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build weekly features with control keyword lags, dropping rows where any of those lags is null."""
    means = weekly_means(
        surveillance, region_map, panel, replace(study, terms=study.terms + CONTROLS)
    )
    control_lags = build_lag_specs(CONTROLS, study)
    return build_weekly_features(means, study, control_lags).filter(
        all_not_null(control_lags)
    )


def shift_forward_one_week(searches: DataFrame) -> DataFrame:
    """Shift each row to the week that uses it as lag 1, so a predicted week needs no search data of its own."""
    return searches.withColumn("week_start", F.date_add("week_start", 7))


def build_lags_from_shifted(
    shifted: DataFrame, partition_cols: Sequence[str], study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Replace the term columns from :func:`shift_forward_one_week` with lags, keeping weeks that have every lag."""
    lags = {
        lag_column(term, lag): (term, lag - 1)
        for lag in study.lags
        for term in study.terms
    }
    return with_contiguous_lags(
        shifted.filter(all_not_null(study.terms)), lags, partition_cols
    ).drop(*study.terms)


def build_state_features(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build features per region and state, using state-level searches instead of regional means."""
    shifted = shift_forward_one_week(compute_state_week_means(panel, study.terms)).join(
        get_region_state_pairs(region_map), "state"
    )
    rates = select_weekly_rates(surveillance, study.target).withColumnRenamed(
        study.target, study.label
    )
    lagged = build_lags_from_shifted(
        shifted.join(rates, REGION_WEEK_KEY, "left"), ["region", "state"], study
    )
    return with_season(lagged.dropna(subset=study.label), study)


def build_row_offset_features(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
    extra_lags: Lags | None = None,
    max_states: int = MAX_COLLECTED_STATES,
) -> DataFrame:
    """Build features with row-offset lags and one row per region, week and distinct pair of control values.

    A lag can come from the row's own week, which causes data leakage. This table exists to measure that effect and
    to compare with results that were obtained this way; prefer :func:`build_weekly_features`.

    Small regions need a single shuffle. Skewed regions get the same result through several shuffles that distribute
    their rows across tasks.
    """
    columns = list(dict.fromkeys([*study.terms, *CONTROLS]))
    lags = {**build_lag_specs(study.terms, study), **(extra_lags or {})}
    rates = select_weekly_rates(surveillance, study.target).withColumnRenamed(
        study.target, study.label
    )

    region_sizes = checkpoint_to_shared_folder(
        _get_region_sizes(region_map, panel, rates, max_states)
    )
    row_counts_by_skew = dict(region_sizes.groupBy("is_crowded").sum("rows").collect())

    small_regions = region_sizes.filter(~F.col("is_crowded"))
    if is_map_broadcastable(small_regions):
        searches = (
            with_week_start(panel)
            .select("state", "week_start", *columns)
            .withColumns(nan_to_null_exprs(columns))
        )
        searches = searches.join(F.broadcast(listings(small_regions)), "state")
    else:
        searches = join_searches_to_regions(panel, small_regions, columns)
    features = _compute_offsets_in_partition(
        searches.select(*REGION_WEEK_KEY, *columns),
        row_counts_by_skew.get(False, 0),
        rates,
        lags,
        study,
    )
    if True in row_counts_by_skew:
        skewed_searches = join_searches_to_regions(
            panel, region_sizes.filter("is_crowded"), columns
        )
        features = features.unionByName(
            _compute_offsets_distributed(skewed_searches, rates, lags, study)
        )
    return features.filter(all_not_null([*CONTROLS, *study.means]))


def _get_region_sizes(
    region_map: DataFrame, panel: DataFrame, rates: DataFrame, max_states: int
) -> DataFrame:
    """Count search ``rows`` per region and flag skew in ``is_crowded``. Duplicate rates for a week also set the flag."""
    state_counts = panel.groupBy("state").count().join(listings(region_map), "state")
    sizes = state_counts.groupBy("region").agg(
        F.sum("count").alias("rows"), F.count("*").alias("searched")
    )
    max_rate_counts = (
        rates.groupBy(REGION_WEEK_KEY)
        .count()
        .groupBy("region")
        .agg(F.max("count").alias("rates"))
    )
    is_skewed = (
        (F.col("searched") > max_states)
        | (F.col("rows") > ROWS_PER_TASK)
        | (F.col("rates") > 1)
    )
    sizes = sizes.join(max_rate_counts, "region").withColumnRenamed(
        "region", "region_id"
    )
    return region_map.join(sizes, "region_id").select(
        "region_id", "states", "rows", is_skewed.alias("is_crowded")
    )


def _compute_offsets_in_partition(
    searches: DataFrame, row_count: int, rates: DataFrame, lags: Lags, study: Study
) -> DataFrame:
    """Compute row-offset lags for small regions in a single shuffle.

    Rates are unioned with the ``row_count`` search rows, then attached to them by a window over each region and week.
    """
    unioned = searches.withColumn("is_rate", F.lit(False)).unionByName(
        rates.withColumn("is_rate", F.lit(True)), allowMissingColumns=True
    )
    # Both windows share a sort order, so each task sorts only once.
    order_cols = ["is_rate", *CONTROLS]
    week_window = Window.partitionBy(REGION_WEEK_KEY).orderBy(order_cols)
    region_window = Window.partitionBy("region").orderBy("week_start", *order_cols)
    full_week_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = reduce(
        and_,
        (F.col(name).eqNullSafe(F.lag(name).over(week_window)) for name in order_cols),
    )
    flagged = repartition_by_count(
        unioned.filter(all_not_null(REGION_WEEK_KEY)), ["region"], row_count
    ).select(
        *REGION_WEEK_KEY,
        *order_cols,
        *(
            F.avg(term).over(full_week_window).alias(mean_column(term))
            for term in study.terms
        ),
        F.max(study.label).over(full_week_window).alias(study.label),
        (
            F.max("is_rate").over(full_week_window) & ~F.col("is_rate") & ~is_duplicate
        ).alias("is_pair"),
    )
    lag_exprs = {
        name: F.lag(source, lag).over(region_window)
        for name, (source, lag) in lags.items()
    }
    pairs = with_season(flagged.filter("is_pair"), study).withColumns(lag_exprs)
    return pairs.filter(all_not_null(study.features)).drop("is_rate", "is_pair")


def _compute_offsets_distributed(
    searches: DataFrame, rates: DataFrame, lags: Lags, study: Study
) -> DataFrame:
    """Compute row-offset lags for skewed regions across multiple tasks.

    All control pairs in a week share its means, so rows after the first ``max_lag`` take every lag from their own week
    and need no sorting. Only the leading rows, which each task selects before the shuffle, enter the region window.
    """
    pairs = checkpoint_to_shared_folder(
        searches.groupBy(*REGION_WEEK_KEY, *CONTROLS).agg(
            *sum_and_count_aggs(study.terms)
        )
    )
    means = pairs.groupBy(REGION_WEEK_KEY).agg(
        *(mean_from_totals(term).alias(mean_column(term)) for term in study.terms)
    )

    pairs = pairs.select(*REGION_WEEK_KEY, *CONTROLS)
    row_num = F.col("place")
    ranked = pairs.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(REGION_WEEK_KEY).orderBy(*CONTROLS)),
    )
    # Row ``max_lag + 1`` represents all remaining rows of its week, so weeks with fewer rows need no further work.
    top_pairs = ranked.filter(row_num <= study.max_lag + 1).join(
        means.hint("merge"), REGION_WEEK_KEY
    )
    top_pairs = checkpoint_to_shared_folder(
        with_season(top_pairs.join(rates.hint("merge"), REGION_WEEK_KEY), study)
    )

    region_window = Window.partitionBy("region").orderBy("week_start", "place")
    leading = top_pairs.filter(row_num <= study.max_lag)
    leading = leading.withColumns(
        {
            name: F.lag(source, lag).over(region_window)
            for name, (source, lag) in lags.items()
        }
    )
    boundary_rows = (
        top_pairs.filter(row_num > study.max_lag)
        .withColumn("from_pair", F.struct(*CONTROLS))
        .drop(*CONTROLS)
    )
    remaining = salted_join(pairs, boundary_rows, REGION_WEEK_KEY).filter(
        F.struct(*CONTROLS) >= F.col("from_pair")
    )
    same_week_lags = {name: F.col(source) for name, (source, _) in lags.items()}
    remaining = remaining.withColumns(same_week_lags).select(leading.columns)
    return (
        leading.filter(all_not_null(study.features))
        .unionByName(remaining)
        .drop("place")
    )
