"""Compare and align repeated fetches of a series. Each fetch is a fresh sample, scaled to its own maximum.

A series is identified by state and keyword. A typical series has a few fetches and is shuffled as a few packed rows,
so one task processes hundreds of series at once. A skewed series (more than ``MAX_POINTS_PER_SERIES`` rows) is never
collected in one task: the same result is computed with aggregations distributed over its weeks and fetches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import nan_to_null
from feverline.functions.weeks import week_number, week_number_start
from feverline.operators.partitions import repartition_by_count
from feverline.session import checkpoint_to_shared_folder

SERIES = ["state", "keyword"]
ALIGNMENT_PASSES = 10
MAX_POINTS_PER_SERIES = 1_000_000

# Broadcast the keys of up to this many skewed series; use a shuffle join above that.
_MAX_BROADCAST_SERIES = 50_000

# Broadcast threshold for the weekly levels of skewed series, which take eight bytes each.
_MAX_BROADCAST_LEVELS = 2_000_000

# Target number of packed points per task. The Python worker processes them one slice at a time.
_POINTS_PER_TASK = 4_000_000
_POINTS_PER_SLICE = 200_000

# Spark sends 10,000 rows per Arrow batch, so this limits a batch to about 4 MB.
_POINTS_PER_ROW = 32

_FETCH = ["fetch_id", *SERIES]

_SPREAD = "fetches bigint, mean_value double, median_value double, sd_value double, min_value double, max_value double"


class _SeriesBatch(NamedTuple):
    """Points from multiple series as flat arrays. A cell is one week of one series; cells are sorted by series."""

    values: np.ndarray
    fetch_of_point: np.ndarray
    cell_of_point: np.ndarray
    series_of_cell: np.ndarray
    points_in_cell: np.ndarray


# Returns one array per output column, with one value per cell.
_CellAggregator = Callable[[_SeriesBatch], dict[str, np.ndarray]]


def filter_complete_weeks(series: DataFrame) -> DataFrame:
    """Keep rows that have a value and whose week was complete at fetch time."""
    return series.filter(
        nan_to_null("value").isNotNull() & ~F.col("is_partial").eqNullSafe(True)
    )


def compute_fetch_spread(
    series: DataFrame, max_points: int = MAX_POINTS_PER_SERIES
) -> DataFrame:
    """Compute summary statistics across fetches for each state, keyword and week fetched more than once."""
    return _aggregate_by_week(
        filter_complete_weeks(series),
        _compute_cell_spread,
        _SPREAD,
        _compute_spread_distributed,
        max_points,
        min_fetches=2,
    )


def align_fetches(
    series: DataFrame,
    passes: int = ALIGNMENT_PASSES,
    max_points: int = MAX_POINTS_PER_SERIES,
) -> DataFrame:
    """Combine all fetches of each state and keyword into one curve, normalized to a peak of 100.

    A positive value is modelled as its week's level times its fetch's scale. Scales start at 1, and each pass
    estimates the levels from the scales and then the scales from the levels.
    """
    local_agg = partial(_align_cells, passes=passes)
    distributed_agg = partial(_align_distributed, passes=passes)
    positive = filter_complete_weeks(series).filter(F.col("value") > 0)
    return _aggregate_by_week(
        positive,
        local_agg,
        "fetches bigint, interest double",
        distributed_agg,
        max_points,
    )


def _aggregate_by_week(
    rows: DataFrame,
    local_agg: _CellAggregator,
    columns: str,
    distributed_agg: Callable[[DataFrame], DataFrame],
    max_points: int,
    min_fetches: int = 1,
) -> DataFrame:
    """Compute ``columns`` per series and week, using ``distributed_agg`` if skewed and ``local_agg`` otherwise."""
    points = rows.select(
        "fetch_id", *SERIES, week_number("date").alias("week"), "value"
    )
    series_sizes = checkpoint_to_shared_folder(points.groupBy(SERIES).count())
    is_skewed = F.col("count") > max_points
    num_points, num_skewed_points, num_skewed_series = series_sizes.agg(
        F.coalesce(F.sum("count"), F.lit(0)),
        F.sum(F.when(is_skewed, F.col("count"))),
        F.count_if(is_skewed),
    ).first()
    skewed_keys = series_sizes.filter(is_skewed)
    if num_skewed_series <= _MAX_BROADCAST_SERIES:
        skewed_keys = F.broadcast(skewed_keys)

    non_skewed_points = (
        points.join(skewed_keys, SERIES, "left_anti") if num_skewed_series else points
    )
    schema = f"state string, keyword string, weeks array<struct<week int, {columns}>>"
    by_series = repartition_by_count(
        _pack_point_chunks(non_skewed_points), SERIES, num_points, _POINTS_PER_TASK
    )
    weekly = (
        _split_large_chunks(by_series.sortWithinPartitions(SERIES))
        .mapInArrow(
            partial(_measure_batches, measure=local_agg, min_fetches=min_fetches),
            schema,
        )
        .select(*SERIES, F.inline("weeks"))
    )
    if num_skewed_series:
        chunks = _pack_point_chunks(points.join(skewed_keys, SERIES, "left_semi"))
        by_fetch = repartition_by_count(
            chunks, _FETCH, num_skewed_points, _POINTS_PER_TASK // 4
        )
        weekly = weekly.unionByName(
            distributed_agg(
                by_fetch.select(*_FETCH, F.inline(F.arrays_zip("week", "value")))
            )
        )
    result = weekly.withColumn(
        "week", week_number_start("week").cast("timestamp_ntz")
    ).withColumnRenamed("week", "date")
    return result.filter(F.col("fetches") >= min_fetches)


def _pack_point_chunks(points: DataFrame) -> DataFrame:
    """Pack points into ``week`` and ``value`` arrays, with one row per fetch in each slice of a partition.

    Building the arrays with a Spark aggregation would sort the whole partition first, spilling to disk if it is large.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer, num_rows = [first_batch], len(first_batch)
            while (
                num_rows < _POINTS_PER_SLICE
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                num_rows += len(batch)
            by_fetch = pa.Table.from_batches(buffer).group_by(_FETCH, use_threads=False)
            chunks = by_fetch.aggregate([("week", "list"), ("value", "list")])
            yield from chunks.select(
                [*_FETCH, "week_list", "value_list"]
            ).rename_columns(column_names).to_batches()

    column_names = [*_FETCH, "week", "value"]
    schema = "fetch_id bigint, state string, keyword string, week array<int>, value array<double>"
    return points.select(column_names).mapInArrow(pack_batches, schema)


def _split_large_chunks(chunks: DataFrame) -> DataFrame:
    """Split chunks into rows of at most ``_POINTS_PER_ROW`` points, preserving order."""
    starts = F.explode(F.sequence(F.lit(1), F.size("week"), F.lit(_POINTS_PER_ROW)))
    slices = (
        F.slice(name, F.col("start"), _POINTS_PER_ROW).alias(name)
        for name in ("week", "value")
    )
    return chunks.withColumn("start", starts).select(*_FETCH, *slices)


def _pack_fetches(points: DataFrame) -> DataFrame:
    """Collect each fetch's distinct ``points`` into one row. A fetch has at most one point per week."""
    return points.groupBy("fetch_id", *SERIES).agg(
        F.collect_set(F.struct("week", "value")).alias("points")
    )


def _iter_series_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch chunks sorted by series into slices of whole series, yielding each with its chunks' series indices.

    A slice has at most ``_POINTS_PER_SLICE`` points, excluding its last series.
    """
    remainder = None
    for batch in batches:
        chunks = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_codes = (
            chunks[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for name in SERIES
        )
        is_series_start = np.any(
            [np.diff(codes, prepend=-1) != 0 for codes in key_codes], axis=0
        )
        starts = np.flatnonzero(is_series_start)
        series_ids = np.cumsum(is_series_start)
        slice_of_series = chunks["week"].offsets.to_numpy()[starts] // _POINTS_PER_SLICE
        boundaries = np.union1d(
            starts[np.diff(slice_of_series, prepend=-1) != 0], starts[-1:]
        )
        for start, end in pairwise(boundaries):
            yield chunks[start:end], series_ids[start:end] - series_ids[start]
        remainder = chunks.take(np.arange(starts[-1], len(chunks)))
    if remainder is not None:
        yield remainder, np.zeros(len(remainder), "int64")


def _measure_batches(
    batches: Iterator[pa.RecordBatch], measure: _CellAggregator, min_fetches: int = 1
) -> Iterator[pa.RecordBatch]:
    """Flatten and deduplicate each slice's points, apply ``measure`` to all cells, and nest the results by series."""
    for chunks, series_of_chunk in _iter_series_batches(batches):
        fetch_codes = (
            chunks["fetch_id"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        fetch_keys, fetch_of_chunk = np.unique(
            series_of_chunk * len(chunks) + fetch_codes, return_inverse=True
        )
        flattened = {name: chunks[name].flatten() for name in ("week", "value")}
        flattened["fetch"] = np.repeat(
            fetch_of_chunk, pc.list_value_length(chunks["week"]).to_numpy()
        )
        deduplicated = (
            pa.table(flattened)
            .group_by(list(flattened), use_threads=False)
            .aggregate([])
        )
        weeks, values, fetch_of_point = (
            deduplicated[name].to_numpy() for name in flattened
        )
        series_of_point = (fetch_keys // len(chunks))[fetch_of_point]

        first_week = weeks.min()
        week_span = int(np.ptp(weeks)) + 1
        cell_keys = series_of_point * week_span + (weeks - first_week)
        cells, cell_of_point, points_in_cell = np.unique(
            cell_keys, return_inverse=True, return_counts=True
        )
        series_of_cell, week_offsets = np.divmod(cells, week_span)

        metrics = measure(
            _SeriesBatch(
                values, fetch_of_point, cell_of_point, series_of_cell, points_in_cell
            )
        )
        results = pa.record_batch(
            {"week": (first_week + week_offsets).astype("int32"), **metrics}
        ).to_struct_array()
        series_keys = chunks.select(SERIES).take(
            np.unique(series_of_chunk, return_index=True)[1]
        )
        has_min_fetches = points_in_cell >= min_fetches
        list_offsets = np.searchsorted(
            series_of_cell[has_min_fetches], np.arange(len(series_keys) + 1)
        ).astype("int32")
        yield series_keys.append_column(
            "weeks",
            pa.ListArray.from_arrays(list_offsets, results.filter(has_min_fetches)),
        )
    # Python workers are reused, so release the memory allocated for the largest series before later tasks run.
    pa.default_memory_pool().release_unused()


def _compute_cell_spread(points: _SeriesBatch) -> dict[str, np.ndarray]:
    cell_ids = points.cell_of_point
    counts = points.points_in_cell
    sorted_values = points.values[np.lexsort((points.values, cell_ids))]
    starts = np.cumsum(counts) - counts
    means = np.bincount(cell_ids, points.values) / counts
    sum_of_squares = np.bincount(cell_ids, (points.values - means[cell_ids]) ** 2)
    return {
        "fetches": counts,
        "mean_value": means,
        "median_value": (
            sorted_values[starts + (counts - 1) // 2]
            + sorted_values[starts + counts // 2]
        )
        / 2,
        "sd_value": np.sqrt(sum_of_squares / np.maximum(counts - 1, 1)),
        "min_value": sorted_values[starts],
        "max_value": sorted_values[starts + counts - 1],
    }


def _compute_spread_distributed(points: DataFrame) -> DataFrame:
    """Compute spread statistics in Spark. The exact median merges small per-task histograms without collecting rows."""
    by_week = points.distinct().groupBy(*SERIES, "week")
    return by_week.agg(
        F.count("*").alias("fetches"),
        F.avg("value").alias("mean_value"),
        F.median("value").alias("median_value"),
        F.stddev_samp("value").alias("sd_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _align_cells(points: _SeriesBatch, passes: int) -> dict[str, np.ndarray]:
    cell_ids = points.cell_of_point
    fetch_ids = points.fetch_of_point
    cell_totals = np.bincount(cell_ids, points.values)
    fetch_totals = np.bincount(fetch_ids, points.values)
    levels = cell_totals / points.points_in_cell
    for _ in range(passes - 1):
        scales = fetch_totals / np.bincount(fetch_ids, levels[cell_ids])
        levels = cell_totals / np.bincount(cell_ids, scales[fetch_ids])
    peaks = np.zeros(points.series_of_cell[-1] + 1)
    np.maximum.at(peaks, points.series_of_cell, levels)
    return {
        "fetches": points.points_in_cell,
        "interest": 100 * (levels / peaks[points.series_of_cell]),
    }


def _align_distributed(points: DataFrame, passes: int) -> DataFrame:
    """Align fetches in Spark. Each pass joins a series' level array to its fetches and re-aggregates by week.

    As long as the arrays are small enough to broadcast, the fetches are not shuffled between passes.
    """
    fetches = checkpoint_to_shared_folder(_pack_fetches(points))
    value_sum = F.aggregate(
        "points", F.lit(0.0), lambda acc, point: acc + point["value"]
    )
    level_sum = F.aggregate(
        "points",
        F.lit(0.0),
        lambda acc, point: acc + F.get("levels", point["week"] - F.col("first_week")),
    )
    levels = _compute_weekly_levels(fetches.withColumn("scale", F.lit(1.0)))
    num_cells = None
    for _ in range(passes - 1):
        level_arrays = _collect_level_arrays(levels)
        num_cells = (
            num_cells or level_arrays.agg(F.sum(F.size("levels"))).first()[0] or 0
        )
        lookup = (
            F.broadcast(level_arrays)
            if num_cells <= _MAX_BROADCAST_LEVELS
            else level_arrays
        )
        levels = _compute_weekly_levels(
            fetches.join(lookup, SERIES).withColumn("scale", value_sum / level_sum)
        )
    interest = 100 * (F.col("level") / F.max("level").over(Window.partitionBy(SERIES)))
    return levels.select(*SERIES, "week", "fetches", interest.alias("interest"))


def _compute_weekly_levels(scaled_fetches: DataFrame) -> DataFrame:
    points = scaled_fetches.select(*SERIES, "scale", F.inline("points"))
    level = F.sum("value") / F.sum("scale")
    return points.groupBy(*SERIES, "week").agg(
        F.count("*").alias("fetches"), level.alias("level")
    )


def _collect_level_arrays(levels: DataFrame) -> DataFrame:
    """Return one row per series, with a ``levels`` array indexed by week offset from ``first_week``."""
    by_series = levels.groupBy(SERIES).agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.map_from_entries(F.collect_list(F.struct("week", "level"))).alias("by_week"),
    )
    dense_levels = F.transform(
        F.sequence("first_week", "last_week"),
        lambda week: F.try_element_at("by_week", week),
    )
    return checkpoint_to_shared_folder(
        by_series.select(*SERIES, "first_week", dense_levels.alias("levels"))
    )
