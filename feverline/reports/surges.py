"""Detection of state-level search surges, with the illness rates that followed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import rounded_sort_key
from feverline.operators.combine import REGION_WEEK_KEY, select_weekly_rates
from feverline.operators.panel import STATE_WEEK_KEY, compute_state_week_means
from feverline.operators.regions import get_region_state_pairs
from feverline.study import TERMS

# Minimum increase over the baseline, in points, that counts as a surge.
MIN_SURGE = 25.0

# The baseline is the median of the preceding BASELINE_WEEKS weeks and requires MIN_BASELINE_VALUES non-null values.
BASELINE_WEEKS = 8
MIN_BASELINE_VALUES = 4

# Number of weeks after the surge week over which the illness rate is tracked.
FOLLOW_UP_WEEKS = 4


def detect_search_surges(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    min_surge: float = MIN_SURGE,
    terms: Sequence[str] = TERMS,
) -> DataFrame:
    """Return one row per surge and mapped region, with the region's baseline rate and maximum follow-up rate.

    Duplicate rows are averaged first, so each window partition has one row per week for a state or region.
    """
    weeks = compute_state_week_means(panel, terms).withColumns(
        {f"{term}_before": _before(term, "state") for term in terms}
    )
    term_structs = (
        F.struct(
            F.lit(term).alias("term"),
            F.col(term).alias("value"),
            _median(f"{term}_before").alias("baseline"),
        )
        for term in terms
    )
    is_surge = rounded_sort_key(
        F.col("value") - F.col("baseline"), 6
    ) >= rounded_sort_key(F.lit(min_surge), 6)
    surges = weeks.select(*STATE_WEEK_KEY, F.inline(F.array(*term_structs))).filter(
        is_surge
    )
    return (
        surges.join(get_region_state_pairs(region_map), "state")
        .join(
            _compute_baseline_and_follow_up_rates(surveillance), REGION_WEEK_KEY, "left"
        )
        .select(
            "region",
            "state",
            "term",
            "week_start",
            "value",
            "baseline",
            "wili_baseline",
            "wili_after",
        )
        .withColumn("illness_ratio", F.try_divide("wili_after", "wili_baseline"))
    )


def _compute_baseline_and_follow_up_rates(surveillance: DataFrame) -> DataFrame:
    """Compute baseline and follow-up rates for every week with a rate in either window, even if its own is missing."""
    week_offsets = F.explode(F.sequence(F.lit(-FOLLOW_UP_WEEKS), F.lit(BASELINE_WEEKS)))
    weeks = (
        select_weekly_rates(surveillance)
        .repartition("region")
        .withColumn("step", week_offsets)
        .groupBy(
            "region", F.date_add("week_start", 7 * F.col("step")).alias("week_start")
        )
        .agg(F.max(F.when(F.col("step") == 0, F.col("wili"))).alias("wili"))
    )
    follow_up_max = F.max("wili").over(
        _date_ordered_window("region").rangeBetween(0, 7 * FOLLOW_UP_WEEKS)
    )
    windowed_rates = weeks.withColumns(
        {"before": _before("wili", "region"), "wili_after": follow_up_max}
    )
    return windowed_rates.select(
        *REGION_WEEK_KEY, _median("before").alias("wili_baseline"), "wili_after"
    )


def _date_ordered_window(partition_key: str):
    return Window.partitionBy(partition_key).orderBy(F.unix_date("week_start"))


def _before(column: str, partition_key: str) -> Column:
    return F.sort_array(
        F.collect_list(column).over(
            _date_ordered_window(partition_key).rangeBetween(-7 * BASELINE_WEEKS, -7)
        )
    )


def _median(sorted_column: str) -> Column:
    size = F.size(sorted_column)
    lower, upper = (F.get(sorted_column, F.shiftright(n, 1)) for n in (size - 1, size))
    return F.when(size >= MIN_BASELINE_VALUES, (lower + upper) / 2)
