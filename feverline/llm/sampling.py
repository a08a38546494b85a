"""Size-limited training samples for classifiers."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 1000


def balanced_sample(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows with a non-null label, roughly balanced across labels with enough rows.

    Sampling uses a hash of the row's values, so it is independent of partitioning, and duplicate rows are selected
    together and counted once. At most ``MAX_LABELS`` distinct labels are supported.
    """
    df = df.filter(F.col(label_col).isNotNull())
    counts = df.groupBy(label_col).count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    if not counts:
        return df
    fractions = F.create_map(
        *map(
            F.lit,
            chain.from_iterable(
                (label, limit / len(counts) / n) for label, n in counts
            ),
        )
    )
    sample_key = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    return (
        df.filter(sample_key < fractions[F.col(label_col)])
        .distinct()
        .orderBy(sample_key)
        .limit(limit)
    )
