"""Generic transforms for deriving expensive columns and for skew-resistant deduplication and ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.session import checkpoint_to_shared_folder

# A ranking task sorts at most this many distinct scores.
SCORES_PER_BAND = 1_000_000


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown. Use for parsed columns that are filtered later.

    Spark pushes a filter through a projection by inlining the projected expression at every reference.
    A single-row generator prevents this, so each string is parsed only once.
    """
    passthrough = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough,
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    Unlike a window, this allows partial aggregation: each task reduces a hot key to one row before the shuffle.
    """
    other_columns = [name for name in rows.columns if name not in (*key, *order)]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *other_columns)).alias("latest")
    )
    return latest.select(*key, "latest.*").select(rows.columns)


def with_rank(
    rows: DataFrame,
    group_key: str,
    score: Column,
    rank_column: str,
    band_width: int = SCORES_PER_BAND,
) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows in the group with a higher ``score``, which must be an integer.

    Rows are first counted per score. The distinct scores are then ranked within narrow bands, and each band is offset
    by the number of rows in higher bands.
    """
    scored = checkpoint_to_shared_folder(rows.withColumn("_score", score))
    score_counts = (
        scored.groupBy(group_key, "_score")
        .count()
        .withColumn("_band", F.floor(F.col("_score") / band_width))
    )

    def count_preceding_rows(partition_columns: Sequence[str], order: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_columns).orderBy(F.desc(order))
        ) - F.col("count")

    band_counts = score_counts.groupBy(group_key, "_band").agg(
        F.sum("count").alias("count")
    )
    band_offsets = band_counts.select(
        group_key, "_band", count_preceding_rows([group_key], "_band").alias("shift")
    )
    ranks = (
        score_counts.withColumn(
            "within", count_preceding_rows([group_key, "_band"], "_score")
        )
        .join(band_offsets, [group_key, "_band"])
        .select(
            group_key,
            "_score",
            (F.col("shift") + F.col("within") + 1).alias(rank_column),
        )
    )
    return scored.join(ranks, [group_key, "_score"]).select(*rows.columns, rank_column)
