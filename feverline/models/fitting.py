"""Distributed steps shared by all models: aggregate examples into moments, fit from the moments, and score."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feverline.models.linear import LinearModel
from feverline.models.moments import Moments, PeriodMoments

# A solver maps the moments of all periods to result rows, usually one per model.
Solver = Callable[[PeriodMoments], Iterable[dict[str, Any]]]

MODEL_SCHEMA = "intercept double, slopes array<double>, tested_on array<int>"

# Type of a struct column that holds a second model for the same examples.
NESTED_MODEL_TYPE = "struct<intercept double, slopes array<double>>"

# Number of buckets used to merge each period's partial aggregates. Caps how many the final task receives per period.
MERGE_BUCKETS = 32

_SUMMARY_SCHEMA = "period int, moments binary"
_RESULTS_PER_BATCH = 10_000


def model_row(
    model: LinearModel, tested_on: Iterable[int] = (), **extra_fields: Any
) -> dict[str, Any]:
    """Build a ``MODEL_SCHEMA`` row from a fitted model and its test periods, plus any extra fields."""
    return {
        "intercept": model.intercept,
        "slopes": model.slopes.tolist(),
        "tested_on": list(tested_on),
        **extra_fields,
    }


def compute_period_moments(
    examples: pa.Table | pa.RecordBatch,
    columns: Sequence[str],
    period_col: str = "season",
) -> PeriodMoments:
    """Compute the per-period moments of an Arrow table or batch within a task."""
    return PeriodMoments.of(
        examples[period_col].to_numpy(), as_matrix(examples, columns)
    )


def as_matrix(
    examples: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Stack the given columns into a float matrix with one row per example."""
    return np.column_stack([examples[name].to_numpy() for name in columns]).astype(
        float, copy=False
    )


def fit_pooled(
    examples: DataFrame,
    columns: Sequence[str],
    solver: Solver,
    schema: str,
    period_col: str = "season",
) -> DataFrame:
    """Run ``solver`` on the per-period moments of ``columns`` and return its rows. Empty input produces no rows.

    This is a tree aggregation. Each partition computes one partial aggregate per period, and these are merged by
    bucket, so the final task receives at most ``MERGE_BUCKETS`` aggregates per period regardless of data volume.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            item
            for batch in batches
            for item in compute_period_moments(
                batch, columns, period_col
            ).moments.items()
        )
        yield _to_batch(PeriodMoments.merged(partials))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_batch(_from_batches(batches))

    def run_solver(partials: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(solver(_from_batches(partials.to_batches()))), arrow_schema
        )

    return (
        examples.select(period_col, *columns)
        .mapInArrow(aggregate_partition, _SUMMARY_SCHEMA)
        .withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
        .repartition("period", "lane")
        .mapInArrow(merge_partials, _SUMMARY_SCHEMA)
        .groupBy()
        .applyInArrow(run_solver, schema)
    )


def fit_per_location(
    examples: DataFrame,
    location_cols: Sequence[str],
    columns: Sequence[str],
    solver: Solver,
    schema: str,
) -> DataFrame:
    """Run ``solver`` on each location's per-season moments and return its rows with the location columns."""
    projected = examples.select(*location_cols, "season", *columns)
    return apply_per_location(
        projected,
        location_cols,
        lambda rows: solver(compute_period_moments(rows, columns)),
        schema,
    )


def apply_per_location(
    examples: DataFrame,
    location_cols: Sequence[str],
    func: Callable[[pa.Table], Iterable[dict[str, Any]]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each location's examples (at most one per week) and return the resulting rows.

    Rows are sent to Python sorted by location, with many locations per batch. ``applyInArrow`` would open a stream
    per location, which takes far longer than fitting a model.
    """
    output_schema = StructType(
        [*examples.select(*location_cols).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_by(batch, location_cols)
        )
        groups = groupby(
            chunks,
            lambda chunk: {name: chunk[name][0].as_py() for name in location_cols},
        )
        results = (
            key | row
            for key, group in groups
            for row in func(pa.Table.from_batches(group))
        )
        for rows in batched(results, _RESULTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        examples.repartition(*location_cols)
        .sortWithinPartitions(*location_cols)
        .mapInArrow(map_partition, output_schema)
    )


def linear_score(feature_cols: Sequence[str], model_col: str | None = None) -> Column:
    """Score a row with its top-level model or the ``model_col`` struct, using a flat sum that supports codegen."""
    prefix = f"{model_col}." if model_col else ""
    products = (
        f"get({prefix}slopes, {index}) * `{name}`"
        for index, name in enumerate(feature_cols)
    )
    return F.expr(" + ".join([f"{prefix}intercept", *products]))


def predict(
    examples: DataFrame,
    models: DataFrame,
    feature_cols: Sequence[str],
    period_col: str = "season",
) -> DataFrame:
    """Join each example to every model tested on its period and add that model's prediction as ``predicted``.

    Models from :func:`fit_pooled` are always safe to broadcast: a solver receives only per-period moments, so the
    model count depends on the number of periods, not locations or rows. This avoids shuffling the examples.
    """
    models_by_period = models.withColumn(period_col, F.explode("tested_on"))
    scored = examples.join(F.broadcast(models_by_period), period_col).withColumn(
        "predicted", linear_score(feature_cols)
    )
    return scored.drop("intercept", "slopes", "tested_on")


def with_errors(predictions: DataFrame, label_col: str) -> DataFrame:
    """Add ``actual`` (a copy of ``label_col``) and the ``abs_error`` and ``sq_error`` of ``predicted``."""
    error = F.col("predicted") - F.col(label_col)
    return predictions.withColumns(
        {
            "actual": F.col(label_col),
            "abs_error": F.abs(error),
            "sq_error": error * error,
        }
    )


def _split_by(
    batch: pa.RecordBatch, key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with the same key."""
    is_boundary = np.any(
        [pc.not_equal(batch[name][1:], batch[name][:-1]) for name in key_cols], axis=0
    )
    for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
        yield batch.slice(start, end - start)


def _to_batch(period_moments: PeriodMoments) -> pa.RecordBatch:
    serialised = [moments.to_bytes() for moments in period_moments.moments.values()]
    return pa.record_batch(
        {
            "period": pa.array(list(period_moments.moments), pa.int32()),
            "moments": pa.array(serialised, pa.binary()),
        }
    )


def _from_batches(batches: Iterable[pa.RecordBatch]) -> PeriodMoments:
    rows = (row for batch in batches for row in batch.to_pylist())
    return PeriodMoments.merged(
        (row["period"], Moments.from_bytes(row["moments"])) for row in rows
    )
