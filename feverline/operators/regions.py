"""Region map lookups.

The map grows with the number of locations, so these joins have no broadcast hint. Spark broadcasts the map while it
is under the session's threshold; above that it shuffles, and adaptive query execution splits skewed keys. Jobs that
can avoid a shuffle by knowing this in advance can call :func:`is_map_broadcastable`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_LISTINGS = 1_000_000


def listings(region_map: DataFrame) -> DataFrame:
    """Explode the map into ``region`` and ``state`` rows, keeping duplicates and nulls."""
    return region_map.select(
        F.col("region_id").alias("region"), F.explode("states").alias("state")
    )


def is_map_broadcastable(region_map: DataFrame) -> bool:
    """Return whether the exploded map is small enough to broadcast. Triggers a Spark job to count its rows."""
    return listings(region_map).count() <= MAX_BROADCAST_LISTINGS


def get_region_state_pairs(region_map: DataFrame) -> DataFrame:
    """Return distinct ``region`` and non-null ``state`` pairs. Each region has one array, so no shuffle is needed."""
    return listings(region_map.withColumn("states", F.array_distinct("states"))).filter(
        F.col("state").isNotNull()
    )


def filter_mapped_regions(df: DataFrame, region_map: DataFrame) -> DataFrame:
    """Keep rows whose ``region`` ID is in the map."""
    return df.join(
        region_map.select(F.col("region_id").alias("region")), "region", "left_semi"
    ).select(df.columns)


def filter_mapped_states(df: DataFrame, region_map: DataFrame) -> DataFrame:
    """Keep rows whose ``state`` is in the map, without duplicating rows for states listed more than once."""
    return df.join(listings(region_map), "state", "left_semi").select(df.columns)
