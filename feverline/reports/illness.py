"""Summary reports that use only the cleaned surveillance table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import rounded_sort_key, nan_to_null
from feverline.functions.stats import approx_quantiles
from feverline.operators.features import with_season
from feverline.operators.selection import with_rank


def compute_season_burden(surveillance: DataFrame) -> DataFrame:
    """Compute each region's mean and max rate per season, its rank among regions, and its previous season's mean."""
    season_stats = (
        with_season(_drop_missing_rates(surveillance))
        .groupBy("region", "season")
        .agg(
            F.count("*").cast("int").alias("weeks"),
            F.avg("wili").alias("mean_wili"),
            F.max("wili").alias("max_wili"),
        )
    )
    ranked = with_rank(
        season_stats, "season", rounded_sort_key("mean_wili", 9), "season_rank"
    )
    previous_season_window = (
        Window.partitionBy("region").orderBy("season").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "previous_mean_wili", F.max("mean_wili").over(previous_season_window)
    )


def compute_national_curve(surveillance: DataFrame) -> DataFrame:
    """Compute weekly national rates, weighted by patient count. Rows with invalid counts are excluded."""
    has_valid_counts = (F.col("num_patients") > 0) & F.col("num_ili").between(
        0, F.col("num_patients")
    )
    total_patients = F.sum("num_patients")
    total_ili = F.sum("num_ili")
    return (
        _drop_missing_rates(surveillance)
        .filter(has_valid_counts)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("regions"),
            total_patients.alias("num_patients"),
            total_ili.alias("num_ili"),
            (100.0 * total_ili / total_patients).alias("ili"),
            (F.sum(F.col("wili") * F.col("num_patients")) / total_patients).alias(
                "wili"
            ),
        )
    )


def estimate_weekly_quantiles(
    surveillance: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate quantiles of the regional rates for each week using fixed-size sketches."""
    by_week = _drop_missing_rates(surveillance).groupBy("week_start")
    return by_week.agg(F.count("*").alias("n"), *approx_quantiles("wili", percentiles))


def _drop_missing_rates(surveillance: DataFrame) -> DataFrame:
    return surveillance.filter(nan_to_null("wili").isNotNull())
