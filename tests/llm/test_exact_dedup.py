"""Test exact deduplication against reference SQL, including under frequent hash collisions."""

from dataclasses import replace

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feverline.llm import queries, queries_sql
from feverline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import documents

COLLIDING_HASH_CONFIG = replace(
    queries.IGNORE_WHITESPACE_POLICY, content_hash=lambda content: F.length(content) % 3
)


def run_reference_sql(docs) -> pa.Table:
    with duckdb.connect() as connection:
        return pa.table(
            connection.register("documents", docs.toArrow()).sql(
                queries_sql.EXACT_DUPLICATES_SQL
            )
        )


@pytest.mark.parametrize(
    "sameness",
    [queries.IGNORE_WHITESPACE_POLICY, COLLIDING_HASH_CONFIG],
    ids=["sound hash", "colliding hash"],
)
def test_duplicates_require_equal_content_bytes(odd_docs, sameness):
    assert_same_rows(
        find_exact_duplicates(odd_docs, sameness), run_reference_sql(odd_docs)
    )
    deduplicated = drop_exact_duplicates(odd_docs, sameness)
    assert deduplicated.columns == odd_docs.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduplicated, "doc_id")] == [
        None,
        -(2**62),
        3,
        4,
        5,
        7,
        8,
        8,
        9,
        2**62,
    ]


def test_default_policy_requires_identical_text_and_keeps_smallest_id(spark):
    docs = documents(
        spark, [(5, "a b"), (3, "a b"), (None, "a b"), (1, "ab"), (8, None), (9, "")]
    )
    actual = to_sorted_tuples(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size"
    )
    assert actual == [
        (None, 3, 3),
        (1, 1, 1),
        (3, 3, 3),
        (5, 3, 3),
        (8, 8, 2),
        (9, 8, 2),
    ]


def test_empty_tables(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_large_duplicate_group_does_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    docs = session.range(8000).selectExpr(
        "id * (id % 2) AS doc_id", "string(id * (id % 2)) AS text"
    )
    actual = (
        find_exact_duplicates(docs)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        actual.kept.sum() == 4001
        and actual.task.value_counts(normalize=True).max() < 0.12
    )


@pytest.mark.parametrize(
    "sameness",
    [queries.IGNORE_WHITESPACE_POLICY, COLLIDING_HASH_CONFIG],
    ids=["sound hash", "colliding hash"],
)
def test_deduplication_uses_one_shuffle_and_keeps_flagged_rows_across_arrow_batches(
    spark, capsys, sameness
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    extra_columns = (
        "map('n', array(id)) AS content",
        "timestamp_seconds(id) AS turn",
        "NULL AS nothing",
    )
    docs = session.range(600).selectExpr(
        "id AS doc_id", "concat(id % 23, space(int(id % 4))) AS text", *extra_columns
    )
    deduplicated = drop_exact_duplicates(docs, sameness)
    deduplicated.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = docs.join(
        find_exact_duplicates(docs, sameness).where("kept"), "doc_id", "left_semi"
    )
    assert (
        deduplicated.orderBy("doc_id").collect() == expected.orderBy("doc_id").collect()
        and deduplicated.count() == 23
    )


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(queries.read_table(spark, sample_dir, "documents"))
    assert_same_rows(
        queries.find_exact_duplicate_documents(spark, sample_dir), expected
    )
