"""Build and update the search panel, which has one row per state and week and one column per keyword.

The weekly update uses a single high-water mark for all states and appends only later weeks. It never updates a
stored week, so use :func:`find_backfill_weeks`, :func:`merge_panel` and :func:`rescale_new_weeks` to repair a panel.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import replace_nan_with_null, nan_to_null
from feverline.operators.partitions import repartition_by_count
from feverline.operators.regions import get_region_state_pairs
from feverline.operators.series import (
    EXTRACT_WEEK_KEY,
    clean_series,
    filter_in_scope,
    select_extract,
    pivot_latest_fetches,
    unpivot_keywords,
)
from feverline.study import KEYWORD_COLUMNS, KEYWORDS, keyword_column

STATE_WEEK_KEY = ["state", "week_start"]


def with_week_start(panel: DataFrame) -> DataFrame:
    """Add ``week_start`` by casting ``date`` to a date, so that matching ignores any stored time of day."""
    return panel.withColumn("week_start", F.col("date").cast("date"))


def get_high_water_mark(panel: DataFrame) -> datetime | None:
    """Return the latest date across all states, or None for an empty panel."""
    return panel.agg(F.max("date")).first()[0]


def is_after(high_water_mark: datetime | None) -> Column:
    """Return a predicate for ``date`` strictly after the high-water mark. It is always true if the mark is None."""
    return (
        F.lit(True)
        if high_water_mark is None
        else F.col("date") > F.lit(high_water_mark.isoformat()).cast("timestamp_ntz")
    )


def pivot_series(series: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Pivot to one row per extract, state and date, with each keyword's latest fetched value in its own column."""
    value_columns = (
        F.col(name)["value"].alias(name) for name in map(keyword_column, keywords)
    )
    return pivot_latest_fetches(filter_in_scope(series, keywords), keywords).select(
        *EXTRACT_WEEK_KEY, *value_columns
    )


def with_regions(pivoted: DataFrame, region_map: DataFrame) -> DataFrame:
    """Join :func:`pivot_series` output to the region map, giving one panel row per region that lists the state."""
    value_columns = (name for name in pivoted.columns if name not in EXTRACT_WEEK_KEY)
    return pivoted.join(get_region_state_pairs(region_map), "state").select(
        "date", *value_columns, "state", "region", "as_of"
    )


def build_extract_panels(
    series: DataFrame, region_map: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Build the panel for every extract in ``series``, identified by ``as_of``."""
    return with_regions(pivot_series(series, keywords), region_map)


def build_panel(
    series: DataFrame,
    region_map: DataFrame,
    keywords: Sequence[str] = KEYWORDS,
    as_of: date | None = None,
) -> DataFrame:
    """Build the panel for one extract, by default the latest."""
    return build_extract_panels(
        select_extract(series, as_of), region_map, keywords
    ).drop("as_of")


def union_panels(panels: Iterable[DataFrame]) -> DataFrame:
    """Union panels by column name, keeping duplicates. Missing keyword columns and NaN values become null."""
    return replace_nan_with_null(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            panels,
        )
    )


def filter_new_weeks(history: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the fetched rows that the weekly update appends. Spark pushes this filter below the pivot."""
    return fetched.filter(is_after(get_high_water_mark(history)))


def extend_panel(history: DataFrame, fetched: DataFrame) -> DataFrame:
    """Apply the weekly update by appending fetched rows after the high-water mark."""
    return union_panels([history, filter_new_weeks(history, fetched)])


def find_backfill_weeks(history: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return fetched rows at or before the high-water mark whose state and week are missing from ``history``."""
    return exclude_stored_weeks(
        history, fetched.filter(~is_after(get_high_water_mark(history)))
    )


def exclude_stored_weeks(history: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the panel rows whose state and week are missing from ``history``."""
    stored_keys = with_week_start(history).select(STATE_WEEK_KEY).distinct()
    return (
        with_week_start(panel)
        .join(stored_keys.hint("merge"), STATE_WEEK_KEY, "left_anti")
        .select(panel.columns)
    )


def get_latest_state_windows(
    series: DataFrame, region_map: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return panel rows from each state's latest extract. A window partition has only one row per extract and week."""
    pivoted = pivot_series(series, keywords).withColumn(
        "newest", F.max("as_of").over(Window.partitionBy("state"))
    )
    return with_regions(
        pivoted.filter(F.col("as_of") == F.col("newest")).drop("newest"), region_map
    ).drop("as_of")


def compute_state_week_means(
    panel: DataFrame, columns: Sequence[str] = KEYWORD_COLUMNS
) -> DataFrame:
    """Aggregate to one row per state and week, averaging duplicates."""
    return (
        with_week_start(panel)
        .groupBy(STATE_WEEK_KEY)
        .agg(*(F.avg(nan_to_null(name)).alias(name) for name in columns))
    )


def merge_panel(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str] = KEYWORD_COLUMNS
) -> DataFrame:
    """Upsert incoming rows by state and week, adding an ``action``: 'inserted', 'updated' or 'unchanged'.

    Each side is deduplicated by taking the maximum of each column. Non-null incoming values then overwrite stored
    ones. Each output row has its date truncated to midnight, the lowest incoming ``region`` (falling back to the
    lowest stored one), and the latest ``as_of``.
    """
    combined = _union_with_source_flag(
        with_week_start(stored),
        with_week_start(incoming),
        [*columns, "region", "as_of"],
    )
    old_values = [F.max(F.when(F.col("is_stored"), F.col(name))) for name in columns]
    new_values = [
        F.coalesce(F.max(F.when(~F.col("is_stored"), F.col(name))), old)
        for name, old in zip(columns, old_values)
    ]
    action = (
        F.when(~F.bool_or("is_stored"), "inserted")
        .when(F.array(*new_values) == F.array(*old_values), "unchanged")
        .otherwise("updated")
    )
    value_columns = (value.alias(name) for name, value in zip(columns, new_values))
    region = F.coalesce(
        F.min(F.when(~F.col("is_stored"), F.col("region"))), F.min("region")
    ).alias("region")
    by_state_week = combined.groupBy(
        "state", F.col("week_start").cast("timestamp_ntz").alias("date")
    )
    merged = by_state_week.agg(
        *value_columns, region, F.max("as_of").alias("as_of"), action.alias("action")
    )
    return merged.select("date", *columns, "state", "region", "as_of", "action")


def rescale_new_weeks(
    history: DataFrame,
    extract: DataFrame,
    region_map: DataFrame,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Rescale one extract's values after the high-water mark to match the scale of ``history``.

    Every fetch is scaled to its own maximum. A series' ``factor`` is the ratio of stored to incoming values, each
    summed over the overlapping weeks. Both sides are pre-aggregated by state and week before partitioning by state.
    """
    columns = [keyword_column(keyword) for keyword in keywords]
    combined = _union_with_source_flag(
        compute_state_week_means(history, columns),
        with_week_start(pivot_series(extract, keywords)),
        columns,
    )
    combined = repartition_by_count(
        combined, ["state"], history.count() + extract.count() // len(keywords)
    )

    def average_where(condition: Column) -> Column:
        return F.struct(
            *(F.avg(F.when(condition, F.col(name))).alias(name) for name in columns)
        )

    def compute_scale_factor(name: str) -> Column:
        old, new = F.col("old")[name], F.col("new")[name]
        in_overlap = old.isNotNull() & new.isNotNull()
        factor = F.try_divide(
            F.sum(F.when(in_overlap, old)), F.sum(F.when(in_overlap, new))
        )
        return F.struct(
            F.count_if(in_overlap).cast("int").alias("overlap_weeks"),
            factor.alias("factor"),
        ).alias(name)

    weekly = combined.groupBy(STATE_WEEK_KEY).agg(
        average_where(F.col("is_stored")).alias("old"),
        average_where(~F.col("is_stored")).alias("new"),
    )
    scale_factors = weekly.groupBy("state").agg(*map(compute_scale_factor, columns))
    new_weeks = clean_series(
        extract.filter(is_after(get_high_water_mark(history))), region_map, keywords
    )
    return (
        new_weeks.dropna(subset="value")
        .join(
            unpivot_keywords(scale_factors, ["state"], keywords), ["state", "keyword"]
        )
        .drop("as_of")
        .withColumn("rescaled", F.col("value") * F.col("factor"))
    )


def _union_with_source_flag(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both panels with an ``is_stored`` flag. Grouping the result joins the panels in a single shuffle."""
    flagged_panels = stored.withColumn("is_stored", F.lit(True)), incoming.withColumn(
        "is_stored", F.lit(False)
    )
    return union_panels(flagged_panels).select(*STATE_WEEK_KEY, *columns, "is_stored")
