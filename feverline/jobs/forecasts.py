"""Store forecasts as originally issued, and score them as observed illness rates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.functions.columns import nan_to_null
from feverline.operators.combine import REGION_WEEK_KEY
from feverline.sources.store import StoredTable

_KEY = ["region", "origin_week", "horizon"]


class ForecastStore:
    """Manages the ``issued_forecasts`` and ``forecast_scores`` tables under a base path."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.issued = StoredTable(spark, f"{base_path}/issued_forecasts")
        self.scores = StoredTable(spark, f"{base_path}/forecast_scores")

    def issue(self, forecasts: DataFrame) -> None:
        """Append forecasts that are not yet stored. Existing ones are never updated, even if predictions change."""
        with_origin = forecasts.withColumn(
            "origin_week", F.date_sub("week_start", 7 * F.col("horizon"))
        )
        new_forecasts = (
            with_origin.join(self.issued.read(), _KEY, "left_anti")
            if self.issued.exists()
            else with_origin
        )
        self.issued.append(new_forecasts.select(*_KEY, "week_start", "predicted"))

    def verify(self, surveillance: DataFrame) -> None:
        """Score each forecast against its target week, setting its status to 'pending', 'no_rate' or 'scored'."""
        rates = surveillance.select(
            *REGION_WEEK_KEY, F.struct("wili", "release_date").alias("known")
        )
        actual = nan_to_null("known.wili")
        status = (
            F.when(F.isnull("known"), "pending")
            .when(actual.isNull(), "no_rate")
            .otherwise("scored")
        )
        joined = self.issued.read().join(rates, REGION_WEEK_KEY, "left")
        self.scores.replace(
            joined.select(
                *_KEY,
                "week_start",
                "predicted",
                status.alias("status"),
                actual.alias("actual"),
                F.when(actual.isNotNull(), F.col("known.release_date")).alias(
                    "release_date"
                ),
                (F.col("predicted") - actual).alias("error"),
            )
        )
