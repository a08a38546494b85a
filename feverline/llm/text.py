"""Texts as flat byte arrays, and the ways in which tasks are handed them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

# A task works on about this much text at a time, so its memory depends on the longest text and not on the partition.
CHUNK_BYTES = 4 << 20

WHITE_SPACE = " \t\n\v\f\r"
SPACE, END = b" \n"

_LOWER_CASE_AND_SPACES = bytes(
    SPACE if chr(byte) in WHITE_SPACE else byte for byte in bytes(range(256)).lower()
)

# Turns a chunk of values into as many results.
ArrayTransform = Callable[[pa.Array], pa.Array]


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and the offsets that bound each value. A null has no bytes."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of :func:`flatten`. It does not copy the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The offsets that bound consecutive runs of the given lengths."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole values, each of about ``chunk_bytes``."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy())
    cuts = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    return (
        values[start:stop]
        for start, stop in pairwise([0, *cuts, len(values)])
        if stop > start
    )


class TokenStream(NamedTuple):
    """Texts as tokens: each word with A-Z lower-cased and one space after it, then the byte ``END``."""

    data: np.ndarray
    token_offsets: np.ndarray
    first_tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenStream:
        padded, offsets = flatten(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"  ", b""
            )
        )
        data = np.frombuffer(
            bytearray(padded).translate(_LOWER_CASE_AND_SPACES), np.uint8
        )
        in_word = data != SPACE
        kept = in_word | np.roll(in_word, 1)
        data[offsets[1:] - 1], kept[offsets[1:] - 1] = END, True
        data = data[kept]
        last_bytes = np.flatnonzero((data == SPACE) | (data == END))
        return cls(
            data,
            np.append(0, last_bytes + 1),
            np.append(0, np.flatnonzero(data[last_bytes] == END) + 1),
        )

    @property
    def tokens(self) -> pa.BinaryArray:
        return unflatten(self.data, self.token_offsets)

    @property
    def text_offsets(self) -> np.ndarray:
        """The offsets that bound each text in ``data``."""
        return self.token_offsets[self.first_tokens]


def transform_in_chunks(
    values: Column | str, make_step: Callable[[], ArrayTransform], result: str
) -> Column:
    """Apply a step to a string or binary column, giving the type ``result``. Each task calls ``make_step`` once."""

    def apply_step(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = None
        for batch in batches:
            step = step or make_step()
            yield from map(step, iter_chunks(batch))

    return F.arrow_udf(apply_step, result)(values)


def replace_column(
    rows: DataFrame,
    old: str,
    new: str,
    make_step: Callable[[], ArrayTransform],
    result: str,
) -> DataFrame:
    """Put the result of a step in place of the column ``old``, under the name ``new``. Other columns stay.

    Unlike the expression that :func:`in_chunks` gives, the optimiser never copies the step into later ones.
    """
    others = rows.drop(old, new)

    def apply_step(batches):
        step = None
        for batch in batches:
            step, start = step or make_step(), 0
            for chunk in iter_chunks(batch[old]):
                yield batch.slice(start, len(chunk)).drop_columns(old).append_column(
                    new, step(chunk)
                )
                start += len(chunk)

    schema = StructType([*others.schema, StructField(new, DataType.fromDDL(result))])
    return rows.drop(new).mapInArrow(apply_step, schema)


def count_keys(
    docs: DataFrame, keys_of: Callable[[pa.Array], pa.Array], key_type: str
) -> DataFrame:
    """``key`` and ``count`` over all texts. A key leaves a task once per batch of texts, however often it occurs."""

    def count_batches(batches):
        for batch in filter(len, batches):
            counted = pa.chunked_array(
                _value_counts(keys_of(chunk)) for chunk in iter_chunks(batch["text"])
            )
            groups = pa.Table.from_struct_array(counted).group_by(
                "values", use_threads=False
            )
            yield from groups.aggregate([("counts", "sum")]).rename_columns(
                ["key", "count"]
            ).to_batches()

    partial = docs.select("text").mapInArrow(
        count_batches, f"key {key_type}, count long"
    )
    return partial.groupBy("key").agg(F.sum("count").alias("count"))


def _value_counts(keys: pa.Array) -> pa.StructArray:
    """Integers are counted by sorting, which is several times as fast as hashing them."""
    if not pa.types.is_integer(keys.type):
        return pc.value_counts(keys)
    return pa.StructArray.from_arrays(
        np.unique(keys.to_numpy(), return_counts=True), ["values", "counts"]
    )
