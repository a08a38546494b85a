"""Per-region and per-state models, fitted in parallel by reusing the partitioning of the lag computation."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feverline.functions.stats import rmse
from feverline.models import backtest
from feverline.models.fitting import (
    as_matrix,
    fit_per_location,
    apply_per_location,
    compute_period_moments,
)
from feverline.models.linear import fit_least_squares
from feverline.models.moments import Moments, PeriodMoments
from feverline.session import checkpoint_to_shared_folder
from feverline.study import DEFAULT_STUDY, Study

# A per-location model requires at least one year of training rows.
MIN_TRAIN_ROWS = 52

_TRIAL_SCHEMA = "season_cutoff int, train_rows bigint, test_rows bigint, rmse double"


def evaluate_region_models(
    features: DataFrame,
    min_train_rows: int = MIN_TRAIN_ROWS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compare the RMSE of the regional and pooled models on the same rows, per region and cutoff."""

    def evaluate_cutoffs(period_moments: PeriodMoments) -> Iterator[dict]:
        return filter(
            None,
            (
                _fit_and_evaluate(period_moments, cutoff, min_train_rows)
                for cutoff in period_moments.cutoffs
            ),
        )

    region_metrics = fit_per_location(
        features,
        ["region"],
        [*study.features, study.label],
        evaluate_cutoffs,
        _TRIAL_SCHEMA,
    )
    all_lag_models = backtest.fit_grid(features, study).where(F.col("min_lag") == 1)
    join_keys = ["region", "season_cutoff"]
    pooled_metrics = (
        backtest.predictions(features, all_lag_models, study)
        .groupBy(join_keys)
        .agg(rmse().alias("pooled_rmse"))
    )
    return region_metrics.join(pooled_metrics, join_keys)


def evaluate_state_models(
    examples: DataFrame,
    min_train_rows: int = MIN_TRAIN_ROWS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Fit a model on each state's searches and return its RMSE in the latest season overall, per region and state."""

    def evaluate_last_season(period_moments: PeriodMoments) -> Iterator[dict]:
        cutoff = period_moments.periods[-1]
        yield _fit_and_evaluate(period_moments, cutoff, min_train_rows) or {
            "season_cutoff": cutoff
        }

    # Each region-state pair emits its last season even without a model, saving a pass to find the global maximum.
    metrics = checkpoint_to_shared_folder(
        fit_per_location(
            examples,
            ["region", "state"],
            [*study.features, study.label],
            evaluate_last_season,
            _TRIAL_SCHEMA,
        )
    )
    last_season = metrics.agg(F.max("season_cutoff")).first()[0]
    return metrics.where(
        (F.col("season_cutoff") == F.lit(last_season)) & F.col("rmse").isNotNull()
    )


def leave_region_out(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Evaluate each region on the last season with a model trained on all other regions' prior seasons.

    To avoid building a training set per region, regions are hashed into blocks. A region's training moments merge
    those of the other blocks with those of the other regions in its block. Moments are never subtracted, so held-out
    data cannot leak even through rounding error. Each task holds about the square root of the number of regions.
    """
    columns = [*study.features, study.label]

    def summarise_region(table: pa.Table) -> Iterator[dict]:
        period_moments = compute_period_moments(table, columns)
        *prior_seasons, region_last_season = period_moments.periods
        yield {
            "last_season": region_last_season,
            "before_last": _serialise_moments(
                period_moments.pooled(prior_seasons) if prior_seasons else None
            ),
            "whole": _serialise_moments(period_moments.pooled(period_moments.periods)),
            "last_rows": as_matrix(table, columns)[
                table["season"].to_numpy() == region_last_season
            ].tobytes(),
        }

    def merge_block_moments(block: pa.Table) -> pa.Table:
        *_, total = accumulate(_deserialise_moments(block["train"]), _merge)
        return pa.table(
            {
                "block": block["block"][:1],
                "train": pa.array([_serialise_moments(total)], pa.binary()),
            }
        )

    def merge_other_blocks(block_totals: pa.Table) -> pa.Table:
        other_moments = list(
            map(
                _serialise_moments,
                _leave_one_out_moments(_deserialise_moments(block_totals["train"])),
            )
        )
        return pa.table(
            {
                "block": block_totals["block"],
                "train": pa.array(other_moments, pa.binary()),
            }
        )

    def evaluate_regions(block: pa.Table) -> pa.Table:
        metrics = []
        for region, test_bytes, train in zip(
            block["region"],
            block["test"],
            _leave_one_out_moments(_deserialise_moments(block["train"])),
        ):
            if test_bytes.is_valid and train:
                model = fit_least_squares(train)
                test = np.frombuffer(test_bytes.as_py()).reshape(-1, len(columns))
                errors = model.intercept + test[:, :-1] @ model.slopes - test[:, -1]
                row_counts = {
                    "region": region.as_py(),
                    "train_rows": train.count,
                    "test_rows": len(test),
                }
                metrics.append(
                    {
                        **row_counts,
                        "rmse": np.sqrt(np.mean(errors**2)),
                        "mae": np.abs(errors).mean(),
                    }
                )
        return pa.Table.from_pylist(metrics, arrow_schema)

    summary_schema = (
        "last_season int, before_last binary, whole binary, last_rows binary"
    )
    examples = features.select("region", "season", *columns)
    summaries = checkpoint_to_shared_folder(
        apply_per_location(examples, ["region"], summarise_region, summary_schema)
    )
    num_regions, last_season = summaries.agg(F.count("*"), F.max("last_season")).first()
    has_test_rows = F.col("last_season") == F.lit(last_season)
    region_blocks = summaries.select(
        "region",
        F.pmod(F.hash("region"), F.lit(math.isqrt(num_regions) + 1)).alias("block"),
        F.when(has_test_rows, F.col("before_last"))
        .otherwise(F.col("whole"))
        .alias("train"),
        F.when(has_test_rows, F.col("last_rows")).alias("test"),
    )
    block_totals = (
        region_blocks.select("block", "train")
        .groupBy("block")
        .applyInArrow(merge_block_moments, "block int, train binary")
    )
    # Each block gets one extra row with the merged moments of all other blocks and no test data.
    other_block_totals = block_totals.groupBy().applyInArrow(
        merge_other_blocks, block_totals.schema
    )
    schema = StructType.fromDDL(
        "region bigint, train_rows bigint, test_rows bigint, rmse double, mae double"
    )
    arrow_schema = to_arrow_schema(schema)
    return (
        region_blocks.unionByName(other_block_totals, allowMissingColumns=True)
        .groupBy("block")
        .applyInArrow(evaluate_regions, schema)
    )


def _serialise_moments(moments: Moments | None) -> bytes | None:
    return moments and moments.to_bytes()


def _deserialise_moments(serialised: pa.ChunkedArray) -> list[Moments | None]:
    return [
        moments and Moments.from_bytes(moments) for moments in serialised.to_pylist()
    ]


def _merge(one: Moments | None, other: Moments | None) -> Moments | None:
    return one + other if one and other else one or other


def _leave_one_out_moments(moments: Sequence[Moments | None]) -> list[Moments | None]:
    """Return, for each element, the merged moments of all the others, using prefix and suffix sums."""
    prefix_sums = accumulate([None, *moments[:-1]], _merge)
    suffix_sums = list(accumulate([None, *moments[:0:-1]], _merge))
    return list(map(_merge, prefix_sums, reversed(suffix_sums)))


def _fit_and_evaluate(
    period_moments: PeriodMoments, cutoff: int, min_train_rows: int
) -> dict | None:
    """Train on a location's seasons before the cutoff and test on the rest. Return None if data is insufficient."""
    if cutoff not in period_moments.cutoffs:
        return None
    train, test = period_moments.split(cutoff)
    if train.count < min_train_rows:
        return None
    test_rmse = fit_least_squares(train).rmse(test)
    return {
        "season_cutoff": cutoff,
        "train_rows": train.count,
        "test_rows": test.count,
        "rmse": test_rmse,
    }
