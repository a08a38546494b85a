"""Aggregates for forecast errors, correlations and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feverline.functions.columns import ColumnOrName, as_column

# A standard deviation this small, relative to the values' magnitude, is rounding error: treat the series as constant.
RELATIVE_NOISE = 1e-13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def rmse(sq_error: ColumnOrName = "sq_error") -> Column:
    """Return the root mean squared error of a group of predictions."""
    return F.sqrt(F.avg(sq_error))


def error_metrics() -> list[Column]:
    """Return the ``n``, ``rmse`` and ``mae`` aggregates for a group of predictions."""
    return [
        F.count("*").alias("n"),
        rmse().alias("rmse"),
        F.avg("abs_error").alias("mae"),
    ]


def pearson(x: ColumnOrName, y: ColumnOrName, min_variance: float = 0.0) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column has zero or too little variance.

    Spark's ``corr`` fails on a constant column in ANSI mode, and returns a spurious correlation when a column is
    constant apart from floating-point error.
    """
    x, y = as_column(x), as_column(y)
    paired_cols = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)

    def stddev_or_null(col: Column) -> Column:
        variance = F.var_pop(col)
        has_variance = (variance >= min_variance) & (
            F.sqrt(variance) > RELATIVE_NOISE * F.max(F.abs(col))
        )
        return F.when(has_variance, F.sqrt(variance))

    return F.try_divide(
        F.covar_pop(x, y),
        stddev_or_null(paired_cols[0]) * stddev_or_null(paired_cols[1]),
    )


def correlation_metrics(x: ColumnOrName, y: ColumnOrName) -> list[Column]:
    """Return aggregates for the number of non-null ``pairs`` and their ``correlation``."""
    return [F.regr_count(x, y).alias("pairs"), pearson(x, y).alias("correlation")]


def approx_quantiles(col: ColumnOrName, percentiles: Sequence[int]) -> list[Column]:
    """Return approximate quantile columns such as ``p50`` and ``p90``. They share one sketch, so they are monotonic."""
    estimates = F.percentile_approx(
        col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
