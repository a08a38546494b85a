"""Test skew-safe joins against plain joins on data where half the rows share one join key."""

import pytest
from pyspark.sql import functions as F

from feverline.llm.skew import hot_key_join, salted_join
from tests.compare import assert_same_rows, to_pandas

JOINS = {
    "all keys": lambda skewed_df, lookup_df: salted_join(
        skewed_df, lookup_df, ["key"], "id"
    ),
    "hot keys": lambda skewed_df, lookup_df: hot_key_join(
        skewed_df, lookup_df, "key", "id"
    ),
    "counted keys": lambda skewed_df, lookup_df: hot_key_join(
        skewed_df, lookup_df, "key", "id", skewed_df.groupBy("key").count()
    ),
}


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE skew handling disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("join", JOINS.values(), ids=JOINS)
def test_spreads_hot_key_across_partitions_and_matches_plain_join(unaided, join):
    skewed_df = unaided.range(8000).selectExpr(
        "if(id % 2 = 0, 7, nullif(id, 9)) AS key", "id"
    )
    lookup_df = unaided.range(6000).selectExpr("nullif(id, 3) AS key", "-id AS value")
    actual = to_pandas(
        join(skewed_df, lookup_df).withColumn("task", F.spark_partition_id())
    )
    assert actual.pop("task").value_counts(normalize=True).max() < 0.2
    assert_same_rows(actual, skewed_df.join(lookup_df, "key"))
    assert join(skewed_df.limit(0), lookup_df).isEmpty()
