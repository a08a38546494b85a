"""Data quality audits for input rows that the region map, joins and lags silently drop or distort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.functions.columns import nan_to_null
from feverline.functions.weeks import week_number, week_number_start
from feverline.operators.combine import REGION_WEEK_KEY
from feverline.operators.features import build_row_offset_features, with_season
from feverline.operators.panel import STATE_WEEK_KEY, with_week_start
from feverline.operators.regions import listings, get_region_state_pairs
from feverline.study import DEFAULT_STUDY, KEYWORD_COLUMNS, Study

# A sketch with 2 ** 16 registers has a standard error of at most 0.7 percent.
_SKETCH_BITS = 16


def audit_region_map(region_map: DataFrame, panel: DataFrame) -> DataFrame:
    """Report each state's map entry count, its mapped regions, and how many of its panel rows have another region."""
    map_count = F.col("listed")
    panel_count = F.col("stored")
    state_region_counts = (
        listings(region_map)
        .withColumn("in_map", F.lit(True))
        .unionByName(panel.select("region", "state", F.lit(False).alias("in_map")))
        .filter(F.col("state").isNotNull())
        .groupBy("state", "region")
        .agg(
            F.count_if("in_map").alias("listed"),
            F.count_if(~F.col("in_map")).alias("stored"),
        )
    )
    return state_region_counts.groupBy("state").agg(
        F.sum(map_count).alias("listings"),
        F.sort_array(F.collect_list(F.when(map_count > 0, F.col("region")))).alias(
            "regions"
        ),
        F.sum(panel_count).alias("history_rows"),
        F.sum(F.when(map_count == 0, panel_count).otherwise(0)).alias("mistagged_rows"),
    )


def count_join_losses(
    surveillance: DataFrame, region_map: DataFrame, panel: DataFrame
) -> DataFrame:
    """Count rows by source, season and join outcome in the combined view: 'joined', 'unmapped' or 'no_partner'."""
    rate_keys = surveillance.select(*REGION_WEEK_KEY, F.lit(True).alias("has_partner"))
    search_counts = (
        with_week_start(panel)
        .groupBy(STATE_WEEK_KEY)
        .count()
        .join(get_region_state_pairs(region_map), "state", "left")
    )
    searches = (
        search_counts.join(rate_keys, REGION_WEEK_KEY, "left")
        .groupBy(*STATE_WEEK_KEY, "count")
        .agg(
            F.bool_or(F.col("region").isNotNull()).alias("is_mapped"),
            F.bool_or("has_partner").alias("has_partner"),
        )
    )

    regions = region_map.select(
        F.col("region_id").alias("region"),
        F.exists("states", F.isnotnull).alias("is_mapped"),
    )
    search_keys = search_counts.select(
        *REGION_WEEK_KEY, F.lit(True).alias("has_partner")
    ).distinct()
    rates = (
        surveillance.select(*REGION_WEEK_KEY, F.lit(1).alias("count"))
        .join(regions, "region", "left")
        .join(search_keys, REGION_WEEK_KEY, "left")
    )

    outcome = (
        F.when(F.col("has_partner"), "joined")
        .when(F.col("is_mapped"), "no_partner")
        .otherwise("unmapped")
    )

    def count_outcomes(df: DataFrame, source: str) -> DataFrame:
        groups = with_season(df).groupBy(
            F.lit(source).alias("source"), "season", outcome.alias("outcome")
        )
        return groups.agg(F.sum("count").alias("n"))

    return count_outcomes(searches, "search_history").union(
        count_outcomes(rates, "surveillance_history")
    )


def audit_lag_leakage(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compare the actual and expected age of the source rows of row-offset features, per region and lag."""
    lag_specs = {f"source_week{lag}": ("week_start", lag) for lag in study.lags}
    ages = build_row_offset_features(
        surveillance, region_map, panel, study, lag_specs
    ).select(
        "region",
        F.posexplode(
            F.array(*(F.datediff("week_start", name) for name in lag_specs))
        ).alias("index", "age"),
    )
    age, expected_age = F.col("age"), 7 * F.col("lag")
    return (
        ages.withColumn("lag", F.col("index") + 1)
        .groupBy("region", "lag")
        .agg(
            F.count("*").alias("n"),
            F.count_if(age == 0).alias("same_week"),
            F.count_if((age > 0) & (age < expected_age)).alias("too_recent"),
            F.count_if(age == expected_age).alias("on_time"),
            F.count_if(age > expected_age).alias("too_old"),
        )
    )


def find_panel_gaps(
    panel: DataFrame, columns: Sequence[str] = KEYWORD_COLUMNS
) -> DataFrame:
    """Find runs of missing weeks per state and keyword, from the state's first week to the panel's last.

    Each state is aggregated to sets of observed weeks, whose size is bounded by the date range. With sentinels before
    the first week and after the last, every gap lies between two adjacent elements of a sorted set.
    """
    weeks = panel.withColumn("week", week_number("date"))
    week_sets = (
        F.collect_set(F.when(nan_to_null(name).isNotNull(), F.col("week"))).alias(name)
        for name in columns
    )
    series = (
        weeks.groupBy("state")
        .agg(F.min("week").alias("start"), *week_sets)
        .withColumn("end", panel.agg(week_number(F.max("date"))).scalar())
        .unpivot(["state", "start", "end"], list(columns), "keyword", "filled")
    )

    def get_gap_bounds(previous_week: Column, next_week: Column) -> Column:
        return F.struct(
            (previous_week + 1).alias("first"), (next_week - 1).alias("last")
        )

    sorted_weeks = F.sort_array("filled")
    before = F.array_prepend(sorted_weeks, F.col("start") - 1)
    after = F.array_append(sorted_weeks, F.col("end") + 1)
    runs = F.zip_with(before, after, get_gap_bounds)
    gaps = series.select(
        "state",
        "keyword",
        "end",
        F.inline(F.filter(runs, lambda run: run["first"] <= run["last"])),
    )
    return gaps.select(
        "state",
        "keyword",
        week_number_start("first").alias("first_week"),
        week_number_start("last").alias("last_week"),
        (F.col("last") - F.col("first") + 1).alias("weeks"),
        (F.col("last") == F.col("end")).alias("still_open"),
    )


def estimate_keyword_coverage(series: DataFrame) -> DataFrame:
    """Estimate the number of distinct states with positive interest per keyword and week, with their latest ``as_of``.

    Implements HyperLogLog as two plain aggregations. The estimate depends only on the maximum of each register, so
    unlike Spark's built-in sketch it is unaffected by duplicate rows or partitioning.
    """
    size = 2**_SKETCH_BITS
    state_hash = F.xxhash64("state")
    high_bits = F.shiftrightunsigned(state_hash, _SKETCH_BITS)
    trailing_zeros = F.bit_count(high_bits.bitwiseXOR(high_bits - 1)) - 1
    registers = (
        series.filter(nan_to_null("value") > 0)
        .groupBy("date", "keyword", state_hash.bitwiseAND(size - 1))
        .agg(F.max(trailing_zeros + 1).alias("rank"), F.max("as_of").alias("as_of"))
    )
    num_empty = size - F.count("*")
    raw_estimate = 0.7213 * size**2 / (F.sum(F.pow(0.5, "rank")) + num_empty)
    # Linear counting is more accurate while at least 2 percent of the registers are empty.
    estimate = F.when(
        num_empty >= size / 50, size * F.log(F.try_divide(F.lit(size), num_empty))
    ).otherwise(raw_estimate)
    by_keyword_week = registers.groupBy("keyword", "date")
    return by_keyword_week.agg(
        F.rint(estimate).cast("bigint").alias("states"),
        F.max("as_of").alias("last_as_of"),
    )
