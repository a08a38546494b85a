"""Join a large table with potentially skewed keys to a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each key's rows are spread over this many salt buckets, and the lookup table is replicated once per bucket.
NUM_SALT_BUCKETS = 12
SALT_COLUMN = "_lane"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: list[str],
    num_buckets: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Inner join on a salted key. The join is lazy and scans each side once.

    Adaptive query execution (AQE) handles any remaining skew. AQE alone is not enough, because it measures compressed
    bytes and duplicate rows compress to almost nothing. The salt is derived from a row's values and partition ID,
    which also spreads duplicates and, unlike row position, is stable across task retries. ``SALT_COLUMN`` stays in
    the output so that the next join can reuse it.
    """
    salt = F.pmod(
        F.hash(*df.columns) % num_buckets + F.spark_partition_id(), F.lit(num_buckets)
    )
    salted = df if SALT_COLUMN in df.columns else df.withColumn(SALT_COLUMN, salt)
    return salted.join(_replicate_per_salt(lookup, num_buckets), [*key, SALT_COLUMN])


def _replicate_per_salt(lookup: DataFrame, num_buckets: int) -> DataFrame:
    """Replicate each row per salt. Spark's broadcast size estimate accounts for ``unpivot`` but not ``explode``."""
    salts = [F.lit(salt).alias(f"{SALT_COLUMN}{salt}") for salt in range(num_buckets)]
    return lookup.unpivot(
        lookup.columns, salts, f"{SALT_COLUMN}_name", SALT_COLUMN
    ).select(*lookup.columns, SALT_COLUMN)
