"""Input, feature and output helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline.models import backtest
from feverline.operators.combine import weekly_means
from feverline.operators.features import build_weekly_features
from feverline.operators.peaks import with_peak_week
from feverline.session import generate_destination_path
from feverline.sources.inputs import Inputs
from feverline.sources.store import StoredTable


def load_histories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the surveillance history, region map and search history, in the order the operators expect."""
    inputs = Inputs(spark, data_dir)
    return inputs.surveillance_history, inputs.region_map, inputs.search_history


def means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional weekly means from the history tables."""
    return weekly_means(*load_histories(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly features from the history tables."""
    return build_weekly_features(means(spark, data_dir))


def build_features_with_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly features with the ``peak_week`` of each row's region and season."""
    return build_weekly_features(with_peak_week(means(spark, data_dir)))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the backtest models on the history tables and return their predictions."""
    return backtest.predictions(features(spark, data_dir))


class Outputs:
    """Output directory for a plan's tables and exports."""

    def __init__(self, spark: SparkSession, destination: str | None) -> None:
        self.spark = spark
        self.folder = str(destination or generate_destination_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.path(name))
