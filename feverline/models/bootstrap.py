"""Cluster bootstrap confidence interval for the RMSE improvement from recent searches, resampled by region.

Sampling with replacement is exact and runs in two stages: each resample's draws are allocated to blocks of regions,
then each block samples its own regions. No task needs all regions, and draws are never materialised as rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.functions.labels import rule_name
from feverline.models.fitting import as_matrix
from feverline.session import checkpoint_to_shared_folder
from feverline.study import DEFAULT_STUDY, Study

RESAMPLES = 1000
REGIONS_PER_BLOCK = 50_000

_SUM_COLUMNS = ["n", "stale_error", "recent_error"]


def rmse_gap_interval(
    predictions: DataFrame,
    num_resamples: int = RESAMPLES,
    confidence: float = 0.95,
    seed: int = 0,
    regions_per_block: int = REGIONS_PER_BLOCK,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the RMSE difference (oldest lag only minus all lags) and its percentile interval for each cutoff."""
    is_stale, is_recent = (
        F.col("lag_rule") == rule_name(lag, study) for lag in (study.max_lag, 1)
    )
    region_errors = checkpoint_to_shared_folder(
        predictions.filter(is_stale | is_recent)
        .groupBy("season_cutoff", "region")
        .agg(
            F.count_if(is_stale).alias("n"),
            F.sum(F.when(is_stale, F.col("sq_error"))).alias("stale_error"),
            F.sum(F.when(is_recent, F.col("sq_error"))).alias("recent_error"),
        )
    )
    observed = region_errors.groupBy("season_cutoff").agg(
        F.count("*").alias("regions"), _rmse_gap().alias("gap")
    )
    num_blocks = math.ceil(
        (observed.agg(F.max("regions")).first()[0] or 1) / regions_per_block
    )
    with_blocks = region_errors.withColumn(
        "block", F.pmod(F.xxhash64("region"), F.lit(num_blocks))
    )

    gaps = (
        _resampled_sums(with_blocks, num_resamples, seed)
        .groupBy("season_cutoff", "resample")
        .agg(_rmse_gap().alias("gap"))
    )
    tail_prob = (1 - confidence) / 2
    interval = gaps.groupBy("season_cutoff").agg(
        F.percentile("gap", tail_prob).alias("gap_low"),
        F.percentile("gap", 1 - tail_prob).alias("gap_high"),
    )
    return observed.join(interval, "season_cutoff")


def _rmse_gap() -> Column:
    return F.sqrt(F.sum("stale_error") / F.sum("n")) - F.sqrt(
        F.sum("recent_error") / F.sum("n")
    )


def _resampled_sums(
    region_errors: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute each block's partial sums for every resample."""

    def allocate_draws(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        sizes = blocks["count"].to_numpy()
        rng = np.random.default_rng([seed, key[0].as_py(), 0])
        draw_counts = rng.multinomial(sizes.sum(), sizes / sizes.sum(), num_resamples)
        return blocks.drop_columns("count").append_column(
            "draws", pa.array(list(draw_counts.T))
        )

    def resample_block(
        key: tuple[pa.Scalar, ...], block_rows: pa.Table, allocation: pa.Table
    ) -> pa.Table:
        cutoff, block = (value.as_py() for value in key)
        values = as_matrix(block_rows.sort_by("region"), _SUM_COLUMNS)
        rng = np.random.default_rng([seed, cutoff, 1 + block])
        samples = (
            rng.integers(len(values), size=num_draws)
            for num_draws in allocation["draws"][0].as_py()
        )
        sums = np.array(
            [
                np.bincount(indices, minlength=len(values)) @ values
                for indices in samples
            ]
        )
        key_columns = {
            "season_cutoff": np.full(num_resamples, cutoff, "int32"),
            "resample": np.arange(num_resamples),
        }
        return pa.table(key_columns | dict(zip(_SUM_COLUMNS, sums.T)))

    block_key = ["season_cutoff", "block"]
    block_sizes = region_errors.groupBy(block_key).count().groupBy("season_cutoff")
    allocations = block_sizes.applyInArrow(
        allocate_draws, "season_cutoff int, block bigint, draws array<bigint>"
    )
    schema = "season_cutoff int, resample bigint, n double, stale_error double, recent_error double"
    return (
        region_errors.groupBy(block_key)
        .cogroup(allocations.groupBy(block_key))
        .applyInArrow(resample_block, schema)
    )
