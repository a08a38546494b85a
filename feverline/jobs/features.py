"""Build and incrementally update a stored feature table.

The table is stored with digests of the inputs it was built from, so an update can detect later input changes
regardless of which job made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.operators.combine import weekly_means
from feverline.operators.feature_changes import (
    Digests,
    compute_feature_changes,
    compute_input_digests,
    find_affected_weeks,
)
from feverline.operators.features import build_weekly_features
from feverline.session import checkpoint_to_shared_folder
from feverline.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from feverline.study import DEFAULT_STUDY, Study


def build_features(
    table: KeyedTable,
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> None:
    """Overwrite the table with features computed from the given inputs."""
    features = build_weekly_features(
        weekly_means(surveillance, region_map, panel, study), study
    )
    table.replace(
        features, compute_input_digests(surveillance, region_map, panel, study)
    )


def update_features(
    table: KeyedTable,
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Update the table from the given inputs, recomputing only the affected weeks, and return the changes."""
    digests = compute_input_digests(surveillance, region_map, panel, study)
    affected_weeks = find_affected_weeks(table.files.note() or {}, digests, study)
    changes = checkpoint_to_shared_folder(
        compute_feature_changes(
            table.read(), affected_weeks, surveillance, region_map, panel, study
        )
    )
    apply_changes(table, changes, digests)
    return changes


def apply_changes(
    table: KeyedTable, changes: DataFrame, digests: Digests | None = None
) -> None:
    """Apply inserts, updates and deletes to the table. This operation is idempotent.

    If the input ``digests`` are omitted, the next update compares all weeks.
    """
    table.upsert(
        changes.withColumn(TOMBSTONE_COLUMN, F.col("action") == "deleted").drop(
            "action"
        ),
        digests,
    )
