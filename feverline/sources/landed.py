"""Readers that load raw landing files into the input table schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.sources import schemas


def read_region_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the region map from JSON Lines, skipping blank lines and failing on malformed ones."""
    return spark.read.schema(schemas.REGION_MAP).json(path, mode="FAILFAST")


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read search series from CSV files partitioned as ``as_of=/state=/keyword=/fetch_id=``.

    Each file has a header and columns for the date, the value and, optionally, the partial-week flag.
    """
    series_df = spark.read.schema(schemas.SEARCH_SERIES).csv(path, header=True)
    invalid_date_error = F.raise_error(
        F.concat(F.lit("A line has no readable date in "), F.col("_metadata.file_path"))
    )
    date = F.coalesce("date", invalid_date_error).alias("date")
    return series_df.select(
        "fetch_id", "as_of", "state", "keyword", date, "value", "is_partial"
    )


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read surveillance responses from files named ``<response_id>.json``, one response body per file."""
    file_name = F.col("_metadata.file_name")
    invalid_id_error = F.raise_error(
        F.concat(F.lit("A response file must be named by its id: "), file_name)
    )
    return spark.read.text(path, wholetext=True, pathGlobFilter="*.json").select(
        F.coalesce(
            F.substring_index(file_name, ".", 1).try_cast("bigint"), invalid_id_error
        ).alias("response_id"),
        _modified_at().alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_state_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each per-state CSV file as a single row of text, since every file has its own header."""
    return spark.read.text(
        path, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_name").alias("file_name"),
        _modified_at().alias("saved_at"),
        F.col("value").alias("content"),
    )


def _modified_at() -> Column:
    """Return the modification time of the row's source file, in UTC."""
    local_time = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return F.convert_timezone(None, F.lit("UTC"), local_time)
