"""Coefficient stability and term importance. Both reports take the output of ``backtest.slopes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import rounded_sort_key
from feverline.models.backtest import MODEL_KEY

# A slope within this tolerance of zero is treated as having no sign.
_ZERO_SLOPE_TOLERANCE = 1e-9


def compute_slope_stability(slopes: DataFrame) -> DataFrame:
    """Summarize each slope's variation across cutoffs and count its sign changes between consecutive cutoffs."""
    key = ["lag_rule", "feature", "lag"]
    sign = F.when(F.abs("coef") > _ZERO_SLOPE_TOLERANCE, F.signum("coef"))
    sign_changed = sign != F.lag(sign).over(
        Window.partitionBy(key).orderBy("season_cutoff")
    )
    return (
        slopes.withColumn("flipped", sign_changed)
        .groupBy(key)
        .agg(
            F.count("*").cast("int").alias("cutoffs"),
            F.avg("coef").alias("mean_coef"),
            F.stddev_samp("coef").alias("sd_coef"),
            F.min("coef").alias("min_coef"),
            F.max("coef").alias("max_coef"),
            F.count_if("flipped").cast("int").alias("sign_changes"),
        )
    )


def compute_term_importance(slopes: DataFrame) -> DataFrame:
    """Rank each model's terms by effect size, in rate points per standard deviation, summed over their lags."""
    effect = F.col("coef") * F.col("spread")
    term_effects = slopes.groupBy(*MODEL_KEY, "feature").agg(
        F.sum(effect).alias("net_effect"), F.sum(F.abs(effect)).alias("total_effect")
    )
    rank_window = Window.partitionBy(MODEL_KEY).orderBy(
        rounded_sort_key("total_effect", 6).desc()
    )
    return term_effects.withColumn("term_rank", F.dense_rank().over(rank_window))
