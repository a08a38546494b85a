"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

Pieces are hash-partitioned into groups of bounded size, so each group reflects the corpus's length distribution
regardless of skew. Each group is bin-packed by :mod:`feverline.llm.bin_search`, with an overhead of less than one
sequence per group beyond what its piece lengths require.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feverline.llm.bin_search import SwapSearch, best_fit_decreasing
from feverline.llm.skew import with_row_id
from feverline.llm.text import iter_chunks, flatten, lengths_to_offsets
from feverline.llm.tokenizing import ID_TYPE, TokenizerFile, pack_ids

SEQUENCE_LENGTH = 1024


def split_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens, remainder first.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and packed ``ids``. A null or empty text yields
    one piece containing only the end token. Duplicate rows each yield their own pieces.
    """

    def split_batches(batches):
        encode = None
        for batch in batches:
            encode, start = encode or tokenizer.encoder(), 0
            for texts in iter_chunks(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"].slice(start, len(texts)),
                    encode(texts),
                    end_id,
                    capacity,
                )
                start += len(texts)

    fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    return docs.select("doc_id", "text").mapInArrow(
        split_batches, StructType([*docs.select("doc_id").schema, *fields])
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, group_size: int = 20_000
) -> DataFrame:
    """Bin-pack pieces by ``length``, assigning each a ``sequence_id`` and an ``offset`` within that sequence.

    Existing columns with these two names are replaced; all others are preserved. If only the layout is needed, drop
    ``ids`` first to avoid shuffling tokens. A piece whose length is null or outside 1 to ``capacity`` gets nulls.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed_df = with_row_id(pieces.select(F.struct("*").alias("piece"), "length"))
    needs_packing = F.col("length").between(1, capacity - 1)
    num_groups = max(
        1, math.ceil(indexed_df.filter(needs_packing).count() / group_size)
    )

    # A sequence's id is the row id of its first piece, so ids are unique without coordination between groups.
    is_full = F.col("length") == capacity
    passthrough = indexed_df.filter(~needs_packing.eqNullSafe(True)).select(
        "piece",
        F.when(is_full, F.col("row")).alias("sequence_id"),
        F.when(is_full, 0).cast("long").alias("offset"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        lengths = group["length"].to_numpy()
        bins = SwapSearch(
            best_fit_decreasing(lengths.tolist(), capacity), lengths.tolist(), capacity
        ).run()
        order = np.concatenate(bins)
        sizes = list(map(len, bins))
        bin_start = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        offsets = lengths_to_offsets(lengths[order])[:-1]
        columns = [
            group["piece"].take(order),
            group["row"].take(order[bin_start]),
            offsets - offsets[bin_start],
        ]
        return pa.table(columns, ["piece", "sequence_id", "offset"])

    bucketed = indexed_df.filter(needs_packing).withColumn(
        "group", F.pmod(F.xxhash64("row"), F.lit(num_groups))
    )
    packed = (
        bucketed.repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, passthrough.schema)
    )
    return packed.unionByName(passthrough).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids`` and the piece ``offsets`` for attention masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, packed_ids: pa.Array, end_id: int, capacity: int
) -> pa.RecordBatch:
    data, offsets = flatten(packed_ids)
    offsets = offsets.astype(np.int64) // ID_TYPE.itemsize
    ids = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    first_pieces = lengths_to_offsets(piece_counts)[:-1]
    lengths = np.full(len(doc_idx), capacity, np.int64)
    lengths[first_pieces] = token_counts - (piece_counts - 1) * capacity
    piece_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": (np.arange(len(doc_idx)) - first_pieces[doc_idx]).astype(np.int32),
            "start": piece_offsets[:-1] - piece_offsets[first_pieces[doc_idx]],
            "length": lengths,
            "ids": pack_ids(ids, piece_offsets),
        }
    )
