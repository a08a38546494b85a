"""Session settings, and the shared folder that holds checkpoints and default output paths."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Performance tuning only: every job returns the same results without these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress to a few bytes per row, so even a small file or shuffle benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, file size underestimates the memory needed to broadcast a table.
    "spark.sql.sources.fileCompressionFactor": "8",
    # One sketch per keyword and week fits in memory; by default Spark falls back to sorting after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Exports have one partition directory per state, and each is too cheap to list to justify its own task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Reduce planning overhead: cache generated code, keep plan descriptions short and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "feverline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured shared folder, which must be accessible to every executor.

    Only a local session may leave it unset, in which case a temporary checkpoint directory is created and set.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors of the cluster share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feverline-"))
    return spark.sparkContext.getCheckpointDir()


def generate_destination_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared folder, for jobs with no explicit destination."""
    return f"{get_shared_folder(spark).rstrip('/')}/feverline/{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so that later passes survive executor loss."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
