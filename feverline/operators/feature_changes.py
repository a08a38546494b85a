"""Incrementally compute feature table changes from new and revised weeks, without rebuilding unaffected weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.functions.columns import checksum_agg, nan_to_null_exprs
from feverline.operators.combine import (
    REGION_WEEK_KEY,
    weekly_means,
    select_weekly_rates,
)
from feverline.operators.features import build_weekly_features
from feverline.operators.panel import with_week_start
from feverline.operators.selection import with_columns_no_pushdown
from feverline.study import DEFAULT_STUDY, Study

# Absolute tolerance for treating two values as equal.
TOLERANCE = 1e-9

# Maps each week (yyyy-MM-dd) to a digest of each input that its means depend on.
Digests = dict[str, dict[str, str]]


def compute_input_digests(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> Digests:
    """Compute per-week digests of the rates, reporting regions, searches and region map.

    Each task partially aggregates to one row per week, and the collected result is bounded by the number of weeks.
    """
    rates = select_weekly_rates(surveillance, study.target).groupBy("week_start")
    searches = (
        with_week_start(panel)
        .withColumns(nan_to_null_exprs(study.terms))
        .groupBy("week_start")
    )
    weekly_digests = (
        rates.agg(
            checksum_agg("region", study.target).alias("rates"),
            checksum_agg("region").alias("regions"),
        )
        .join(
            searches.agg(checksum_agg("state", *study.terms).alias("searches")),
            "week_start",
            "full",
        )
        .withColumn("map", region_map.agg(checksum_agg("region_id", "states")).scalar())
        .select("week_start", F.struct("rates", "regions", "searches", "map"))
    )
    return {
        week.isoformat(): digests.asDict() for week, digests in weekly_digests.collect()
    }


def find_affected_weeks(
    before: Digests, after: Digests, study: Study = DEFAULT_STUDY
) -> set[date]:
    """Return the weeks in which any region's features may have changed.

    A revised rate affects only its own week. A changed search row also affects the weeks that use it as a lag. So does
    an inserted or deleted surveillance row, even with a null rate, because only weeks with such a row supply lags.
    """
    affected_weeks = set()
    for week in before.keys() | after.keys():
        if changed_inputs := {
            name
            for name, _ in before.get(week, {}).items() ^ after.get(week, {}).items()
        }:
            max_offset = 0 if changed_inputs == {"rates"} else study.max_lag
            affected_weeks.update(
                date.fromisoformat(week) + timedelta(weeks=offset)
                for offset in range(max_offset + 1)
            )
    return affected_weeks


def compute_feature_changes(
    stored: DataFrame,
    affected_weeks: set[date],
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the rows in ``affected_weeks`` that differ between ``stored`` and features built from current inputs.

    ``action`` is 'inserted', 'updated' or 'deleted'; deleted rows contain their old values. Means are recomputed only
    for the affected weeks and the weeks that supply their lags.
    """
    input_weeks = {
        week - timedelta(weeks=lag)
        for week in affected_weeks
        for lag in (0, *study.lags)
    }
    means = weekly_means(
        _filter_by_weeks(surveillance, input_weeks),
        region_map,
        _filter_by_weeks(with_week_start(panel), input_weeks),
        study,
    )

    def prepare_for_diff(features: DataFrame, alias: str) -> DataFrame:
        values = F.struct(*study.means, "season", *study.features)
        return _filter_by_weeks(features, affected_weeks).select(
            *REGION_WEEK_KEY, values.alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    max_abs_diff = F.greatest(
        *(F.abs(new[name] - old[name]) for name in (*study.means, *study.features))
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(max_abs_diff > TOLERANCE, "updated")
    )
    joined = prepare_for_diff(stored, "old").join(
        prepare_for_diff(build_weekly_features(means, study), "new"),
        REGION_WEEK_KEY,
        "full",
    )
    return (
        with_columns_no_pushdown(joined, {"action": action})
        .dropna(subset="action")
        .withColumn("values", F.coalesce(new, old))
        .select("action", *REGION_WEEK_KEY, "values.*")
    )


def _filter_by_weeks(df: DataFrame, weeks: set[date]) -> DataFrame:
    """Filter to the given weeks, merging consecutive weeks into range predicates to allow Parquet data skipping."""
    range_starts = sorted(
        week for week in weeks if week - timedelta(weeks=1) not in weeks
    )
    range_ends = sorted(
        week for week in weeks if week + timedelta(weeks=1) not in weeks
    )
    predicates = (
        f"week_start BETWEEN DATE '{start}' AND DATE '{end}'"
        for start, end in zip(range_starts, range_ends)
    )
    return df.filter(" OR ".join(predicates) or "false")
