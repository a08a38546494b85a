"""Size shuffle partitions by row count.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
These tables need many times their compressed size in a sort or aggregation, so its tasks grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 400_000


def repartition_by_count(
    df: DataFrame, key: Sequence[str], count: int, items_per_task: int | None = None
) -> DataFrame:
    """Repartition ``count`` items by ``key``, with up to about ``items_per_task`` per task and no idle cores."""
    num_partitions = math.ceil(count / (items_per_task or ROWS_PER_TASK))
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *key
    )
