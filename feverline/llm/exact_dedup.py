"""Exact deduplication: group by a 128-bit content hash, then compare bytes to guard against hash collisions.

Text is shuffled once for the comparison, after each task has deduplicated its own partition. All other steps
use only hashes and ids. Null content is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.llm.skew import with_row_id, salted_join
from feverline.llm.text import WHITE_SPACE
from feverline.session import checkpoint_to_shared_folder

# The variant number distinguishes different contents that share a hash.
_GROUP_KEY = ["hash", "variant"]

# Broadcast colliding contents up to this total size to avoid shuffling the duplicate groups.
_MAX_BROADCAST_BYTES = 64 << 20


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def sha256_prefix(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


@dataclass(frozen=True)
class DedupPolicy:
    """Defines which texts are duplicates and which row to keep.

    ``content`` normalises the text. Among rows with equal content, the one whose text has the highest ``preference``
    is kept. Ties are broken by ascending ``doc_id``, nulls last.
    """

    content: Callable[[Column], Column] = lambda text: text
    preference: Callable[[Column], Column] = lambda text: F.lit(0)
    content_hash: Callable[[Column], Column] = sha256_prefix


def find_exact_duplicates(
    docs: DataFrame, policy: DedupPolicy = DedupPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Identical rows are counted separately, and exactly one row per group is kept even if several share its id.
    """
    rows = with_row_id(
        _with_content_variant(docs.select("doc_id", "text"), policy).select(
            *_GROUP_KEY, "turn", _content_sha256()
        )
    )
    groups = rows.groupBy(*_GROUP_KEY).agg(
        F.min(F.struct("turn", "row")).alias("first"), F.count("*").alias("group_size")
    )
    return salted_join(rows, groups, _GROUP_KEY, "row").select(
        "turn.doc_id",
        F.col("first.turn.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, policy: DedupPolicy = DedupPolicy()
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns.

    Full rows are repartitioned by hash, so normalised content is recomputed for the comparison rather than shuffled.
    """
    content = _normalise_content("doc.text", policy)
    rows = _with_content_hash(docs, policy).drop("content")
    sorted_rows = rows.sortWithinPartitions("hash", "turn").withColumn(
        "content", content
    )
    repartitioned = sorted_rows.mapInArrow(
        _drop_consecutive_duplicates, rows.schema
    ).repartition("hash")
    return (
        repartitioned.groupBy("hash", content)
        .agg(F.min_by("doc", "turn").alias("doc"))
        .select("doc.*")
    )


def _drop_consecutive_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the rows whose ``content`` differs from the previous row's, and drop that column."""
    last_content = pa.nulls(1)
    for batch in filter(len, batches):
        contents = batch["content"]
        previous_contents = pa.concat_arrays(
            [last_content.cast(contents.type), contents[:-1]]
        )
        yield batch.drop_columns("content").filter(
            pc.not_equal(contents, previous_contents).fill_null(True)
        )
        last_content = contents.take([len(batch) - 1])


def _content_sha256() -> Column:
    return F.sha2("content", 256).alias("text_sha256")


def _normalise_content(text: str, policy: DedupPolicy) -> Column:
    return policy.content(F.coalesce(text, F.lit(""))).cast("binary").alias("content")


def _with_content_hash(docs: DataFrame, policy: DedupPolicy) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add its ``content``, ``hash`` and ``turn`` (sort key; lowest is kept)."""
    text = F.coalesce("text", F.lit(""))
    doc_id = F.col("doc_id")
    return docs.select(
        F.struct("*").alias("doc"),
        _normalise_content("text", policy),
        F.struct(
            (-policy.preference(text)).alias("rank"),
            doc_id.isNull().alias("unnamed"),
            doc_id,
        ).alias("turn"),
    ).withColumn("hash", policy.content_hash(F.col("content")))


def _with_content_variant(docs: DataFrame, policy: DedupPolicy) -> DataFrame:
    """Hash each row and add a ``variant`` number that distinguishes different contents with the same hash."""
    rows = _with_content_hash(docs, policy)
    contents = rows.select("hash", "content").distinct()
    hash_stats = contents.groupBy("hash").agg(
        F.count("*").alias("count"), F.sum(F.length("content")).alias("bytes")
    )
    collisions = checkpoint_to_shared_folder(hash_stats.filter(F.col("count") > 1))
    if (colliding_bytes := collisions.agg(F.sum("bytes")).first()[0]) is None:
        return rows.withColumn("variant", F.lit(1))
    variant = F.row_number().over(Window.partitionBy("hash").orderBy("content"))
    variants = contents.join(collisions, "hash", "left_semi").withColumn(
        "variant", variant
    )
    if colliding_bytes <= _MAX_BROADCAST_BYTES:
        variants = F.broadcast(checkpoint_to_shared_folder(variants))
    return rows.join(variants, ["hash", "content"], "left").fillna({"variant": 1})
