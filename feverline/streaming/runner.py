"""Run a streaming query until all available input has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feverline.sources.keyed import PeriodTable
from feverline.sources.store import StoredTable

# Callback that receives a micro-batch and a batch ID that is stable across replays.
BatchHandler = Callable[[DataFrame, str], None]


def run_available_batches(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: BatchHandler,
    table: StoredTable | PeriodTable,
) -> DataFrame:
    """Process all pending micro-batches with ``batch_handler``, stop the query, and read the output ``table``.

    The checkpoint is stored in ``output_dir``, alongside the tables that depend on it. If no input has arrived yet,
    an empty batch initializes the table's schema.
    """
    query = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: batch_handler(batch_df, f"batch-{batch_id}")
        )
        .outputMode("update")
        .option("checkpointLocation", f"{output_dir}/position")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        batch_handler(
            stream_df.sparkSession.createDataFrame([], stream_df.schema), "empty"
        )
    return table.read()
