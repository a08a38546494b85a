"""Token totals by source, language and tokenizer version, updated incrementally from batches of changes.

The totals are additive, so a batch applies signed deltas without rereading the corpus or earlier batches. Cost scales
with the batch size, and partial aggregation reduces a large source to one row per task before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.llm.text import ArrayTransform, replace_column
from feverline.llm.tokenizing import ID_TYPE, TokenizerFile
from feverline.sources.store import StoredTable

# Change types. A revision is two rows: the previously counted document (pre-image) and the current one (post-image).
INSERT = "insert"
DELETE = "delete"
REVISED_FROM = "revised_from"
REVISED_TO = "revised_to"

GROUP = ["source", "lang", "tokenizer", "tokenizer_version"]
MEASURES = ["n_documents", "n_tokens", "n_bytes"]

_TOTALS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in GROUP), *(f"{name} long" for name in MEASURES)]
)


def count_tokens(docs: DataFrame, tokenizers: Sequence[TokenizerFile]) -> DataFrame:
    """Return ``n_tokens`` and ``n_bytes`` per document and tokenizer; both are 0 for null or empty text.

    Passes through ``doc_id``, ``source``, ``lang`` and, if present, ``change``. ``tokenizer_version`` is a hash of the
    tokenizer file, so counts from different versions of a file are never summed together.
    """

    def make_transform() -> ArrayTransform:
        encoders = [tokenizer.encoder() for tokenizer in tokenizers]

        def count_batch(texts: pa.Array) -> pa.Array:
            sizes = np.column_stack(
                [pc.binary_length(encode(texts)).to_numpy() for encode in encoders]
            )
            return pa.array((sizes // ID_TYPE.itemsize).tolist(), pa.list_(pa.int64()))

        return count_batch

    passthrough_cols = [
        "doc_id",
        "source",
        "lang",
        *{"change"}.intersection(docs.columns),
    ]
    sized_docs = docs.select(
        *passthrough_cols,
        "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    tokenizer_structs = (
        F.struct(
            F.lit(tokenizer.name).alias("tokenizer"),
            F.lit(hashlib.sha256(tokenizer.content).hexdigest()[:12]).alias(
                "tokenizer_version"
            ),
            F.col("counts")[index].alias("n_tokens"),
        )
        for index, tokenizer in enumerate(tokenizers)
    )
    doc_counts = replace_column(
        sized_docs, "text", "counts", make_transform, "array<long>"
    )
    return doc_counts.select(
        *passthrough_cols, F.inline(F.array(*tokenizer_structs)), "n_bytes"
    )


class TokenRollup:
    """Running token totals, stored as plain Parquet at ``path`` along with the ids of the committed batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path)

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return self._table.note() or []

    def totals(self) -> DataFrame:
        """Return the ``MEASURES`` for each ``GROUP``. A null source or language forms its own group."""
        return (
            self._table.read()
            if self._table.exists()
            else self._table.spark.createDataFrame([], _TOTALS_SCHEMA)
        )

    def commit(self, batch_id: str, counts: DataFrame) -> bool:
        """Apply :func:`count_tokens` output to the totals, or skip and return False if ``batch_id`` is already applied.

        The totals and batch id are written atomically, so an interrupted or retried commit never double-counts. A row
        without a ``change`` is an insert, an unknown change type raises an error, and rows are not deduplicated.
        Batches may arrive out of order: a total can be negative if a delete arrives before its insert. Groups whose
        measures are all zero are dropped.
        """
        if batch_id in (committed_ids := self.batches()):
            return False
        change = (
            F.coalesce("change", F.lit(INSERT))
            if "change" in counts.columns
            else F.lit(INSERT)
        )
        error = F.raise_error(F.concat(F.lit("Unknown change: "), change))
        sign = (
            F.when(change.isin(INSERT, REVISED_TO), 1)
            .when(change.isin(DELETE, REVISED_FROM), -1)
            .otherwise(error)
        )
        deltas = counts.select(
            *GROUP, sign, sign * F.col("n_tokens"), sign * F.col("n_bytes")
        )
        sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES)
        totals = self.totals().union(deltas).groupBy(GROUP).agg(*sums)
        self._table.replace(
            totals.filter(" OR ".join(f"{name} != 0" for name in MEASURES)),
            [*committed_ids, batch_id],
        )
        return True
