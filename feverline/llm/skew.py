"""Skew-resistant joins that keep partitions balanced when one key accounts for a large fraction of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.session import checkpoint_to_shared_folder

# A key is hot if it accounts for more than this fraction of the rows, so there are at most 1,000 hot keys.
_HOT_KEY_THRESHOLD = 0.001


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row`` id, unique even among duplicate rows, and checkpoint so it stays stable after executor loss."""
    return checkpoint_to_shared_folder(
        df.withColumn("row", F.monotonically_increasing_id())
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, salting the join key with a hash of ``salt_by``.

    A lookup row is replicated only for the salts that occur with its key, so rare keys do not fan out.
    ``df`` is read twice and should be checkpointed.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(_get_shuffle_partitions(df)))
    )
    replicated = salted.select(*key, "salt").distinct().join(lookup_df, list(key))
    return salted.join(replicated, [*key, "salt"], how).drop("salt")


def hot_key_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join, salting only hot keys by ``salt_by``, with a salt count proportional to each key's frequency.

    Use this when most keys are rare, since :func:`salted_join` would shuffle them several times. The trade-off is that
    ``df`` is read three times and should be checkpointed, unless ``counts`` provides the ``count`` of each of its keys.
    ``key`` must have the same type in all inputs.
    """
    tasks = _get_shuffle_partitions(df)
    freqs = (
        _detect_hot_keys(df, key)
        if counts is None
        else _hot_keys_from_counts(counts, key)
    )
    entries = chain.from_iterable(
        (h, math.ceil(freq * tasks)) for h, freq in freqs.items() if freq * tasks > 1
    )
    salt_counts = F.create_map(*map(F.lit, entries)).cast("map<long, long>")
    num_salts = F.coalesce(F.try_element_at(salt_counts, F.xxhash64(key)), F.lit(1))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), num_salts))
    replicated = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "salt"]).drop("salt")


def _detect_hot_keys(df: DataFrame, key: str) -> dict[int, float]:
    """Map each hot key's hash to its row fraction. A fixed-size sketch finds candidates, which are then counted."""
    hashes = df.select(F.xxhash64(key).alias("hashed"))
    key_hash = F.col("hashed")
    candidates = hashes.freqItems(["hashed"], _HOT_KEY_THRESHOLD).first()[0]
    counts = dict(
        hashes.groupBy(F.when(key_hash.isin(candidates), key_hash).alias("candidate"))
        .count()
        .collect()
    )
    total = sum(counts.values())
    return {
        h: counts[h] / total
        for h in candidates
        if counts[h] > _HOT_KEY_THRESHOLD * total
    }


def _hot_keys_from_counts(counts: DataFrame, key: str) -> dict[int, float]:
    fraction = F.col("count") / (counts.agg(F.sum("count")).first()[0] or 1)
    return dict(
        counts.filter(fraction > _HOT_KEY_THRESHOLD)
        .select(F.xxhash64(key), fraction)
        .collect()
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
