"""The fetch spread computation must limit how many points Python processes at once."""

import numpy as np
import pyarrow as pa

from feverline.operators import fetches
from tests.compare import to_sorted_tuples
from tests.made_up import make_dataframe, make_search_point


def test_large_batch_is_sliced_at_series_boundaries():
    num_series = 1000
    fetches_per_series = 4
    num_weeks = 250
    fetch_ids = np.arange(num_series * fetches_per_series)
    offsets = np.arange(len(fetch_ids) + 1, dtype="int32") * num_weeks
    batch = pa.record_batch(
        {
            "fetch_id": fetch_ids,
            "state": [f"S{fetch_id // fetches_per_series}" for fetch_id in fetch_ids],
            "keyword": ["flu"] * len(fetch_ids),
            "week": pa.ListArray.from_arrays(
                offsets, np.tile(np.arange(num_weeks, dtype="int32"), len(fetch_ids))
            ),
            "value": pa.ListArray.from_arrays(
                offsets,
                np.repeat(fetch_ids % fetches_per_series, num_weeks).astype(float),
            ),
        }
    )
    slice_sizes = []

    def measure(points):
        slice_sizes.append(len(points.values))
        return fetches._compute_cell_spread(points)

    actual = pa.Table.from_batches(
        fetches._measure_batches(
            iter([batch[:1], batch[1:3999], batch[3999:]]), measure
        )
    )
    assert (
        sum(slice_sizes) == len(fetch_ids) * num_weeks
        and max(slice_sizes) < sum(slice_sizes) / 4
    )
    assert actual["state"].to_pylist() == [f"S{i}" for i in range(num_series)]
    cells = actual["weeks"].combine_chunks().flatten()
    assert len(cells) == num_series * num_weeks
    assert [
        cells.field(name).unique().to_pylist() for name in ("fetches", "median_value")
    ] == [[4], [1.5]]


def test_long_fetches_are_sent_to_python_in_small_batches(spark, monkeypatch):
    session = spark.newSession()
    rows_per_batch = 500
    measure_batches = fetches._measure_batches
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)

    def check_size(batch):
        if (count := len(batch["week"].flatten())) > 32 * rows_per_batch:
            raise ValueError(f"Python got {count} points at once")
        return batch

    monkeypatch.setattr(
        fetches,
        "_measure_batches",
        lambda batches, **kwargs: measure_batches(map(check_size, batches), **kwargs),
    )
    weeks, fetch_ids = range(257), range(101)
    points = [
        make_search_point("NJ", "flu", week, float(week + fetch_id), fetch_id)
        for fetch_id in fetch_ids
        for week in weeks
    ]
    spread = fetches.compute_fetch_spread(
        make_dataframe(session, "search_series", points * 2)
    )
    actual = to_sorted_tuples(
        spread, "min_value", "median_value", "max_value", "fetches"
    )
    assert actual == [(week, week + 50, week + 100, len(fetch_ids)) for week in weeks]
