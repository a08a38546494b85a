"""Tokenize text columns using public tokenizer files.

Token ids are *packed*: one binary value per text, holding little-endian unsigned 32-bit integers. Training shards use
the same layout, and Spark can measure, slice and hash it without unpacking individual ids.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.llm.text import (
    SPACE,
    ArrayTransform,
    flatten,
    transform_in_chunks,
    lengths_to_offsets,
    replace_column,
    unflatten,
)

# Pre-tokenization regex that byte-level BPE uses to split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

# A task clears its word cache once it exceeds this size.
WORD_CACHE_BYTES = 32 << 20

# Words made of these Latin characters split identically across regex engines and Unicode versions.
_LATIN_WORD = re.compile(r"[\n -~\u00c0-\u024f]+")

# Bytes that a byte-level vocabulary maps to their own code point. The rest map, in order, to U+0100 and up.
_VISIBLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

# Maps each string to its packed token ids.
Encoder = Callable[[list[str]], pa.BinaryArray]


@dataclass(frozen=True)
class TokenizerFile:
    """A ``.tiktoken``, ``.json`` or ``.model`` file, serialised with the tasks so executors need no local copy."""

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read ``name`` from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def ranks(self) -> dict[bytes, int]:
        """Map each token in a ``.tiktoken`` file to its id, which is also its BPE merge rank."""
        fields = self.content.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    def encoder(self) -> ArrayTransform:
        """Build a transform from texts to packed ids. Nulls yield no ids; special tokens are encoded as plain text."""
        factories = {
            ".tiktoken": _make_tiktoken_transform,
            ".json": _make_json_transform,
            ".model": _make_sentencepiece_transform,
        }
        if (make_transform := factories.get(Path(self.name).suffix)) is None:
            raise ValueError(
                f"{self.name} is not a tokenizer file: its name must end in one of {list(factories)}"
            )
        return make_transform(self)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its packed ``ids``, overwriting any existing ``ids`` column and keeping the rest."""
        return replace_column(docs, "text", "ids", self.encoder, "binary")


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return F.floor(F.octet_length(ids) / ID_TYPE.itemsize)


def unpack_ids(ids: Column | str) -> Column:
    """Unpack token ids into an integer array; null becomes an empty array."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = flatten(packed)
        return pa.ListArray.from_arrays(
            offsets // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int32)
        )

    return transform_in_chunks(ids, lambda: unpack, "array<int>")


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each slice of ``ids`` delimited by ``offsets`` into one binary value."""
    return unflatten(ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize)


class WordCache:
    """Encodes texts word by word with a per-task cache, calling the encoder only on cache misses.

    A word starts at each space adjacent to a printable ASCII character. ``SPLIT_PATTERN`` always starts a match there,
    and splitting there leaves the matches on both sides unchanged, so the ids equal those from encoding the whole text.
    """

    def __init__(self, encode_words: Encoder) -> None:
        self._encode_words = encode_words
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        if self._words.nbytes + self._ids.nbytes > WORD_CACHE_BYTES:
            self._forget()
        data, text_offsets = flatten(texts)
        is_printable = (data > SPACE) & (data < 0x7F)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-1] = (data == SPACE) & (
            np.roll(is_printable, 1) | np.roll(is_printable, -1)
        )
        # Don't split at a text's last byte: the byte after it belongs to the next text.
        is_word_start[text_offsets - 1] = False
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = unflatten(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten(self._ids_of(words.dictionary).take(words.indices))
        return unflatten(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        if len(uncached_words := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
            decoded_words = [
                word.decode(errors="replace")
                for word in uncached_words.to_numpy(zero_copy_only=False)
            ]
            self._ids = pa.concat_arrays([self._ids, self._encode_words(decoded_words)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())


def _pack_id_lists(id_lists: list[list[int]]) -> pa.BinaryArray:
    return pack_ids(
        np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
        lengths_to_offsets(list(map(len, id_lists))),
    )


def _make_whole_text_transform(encode: Callable[[str], list[int]]) -> ArrayTransform:
    return lambda texts: _pack_id_lists(
        [encode(text or "") for text in texts.to_pylist()]
    )


def _make_tiktoken_transform(file: TokenizerFile) -> ArrayTransform:
    encoding = tiktoken.Encoding(
        file.name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=file.ranks(),
        special_tokens={},
    )
    return WordCache(
        lambda words: _pack_id_lists(list(map(encoding.encode_ordinary, words)))
    )


def _make_sentencepiece_transform(file: TokenizerFile) -> ArrayTransform:
    return _make_whole_text_transform(
        sentencepiece.SentencePieceProcessor(model_proto=file.content).encode
    )


def _make_json_transform(file: TokenizerFile) -> ArrayTransform:
    tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(file.content)

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not _splits_by_pattern(config) or not (
        ranks := _extract_merge_ranks(config["model"])
    ):
        return _make_whole_text_transform(encode)
    # tiktoken's rank-based merging produces the same ids in less than half the time.
    encoding = tiktoken.Encoding(
        file.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encode_fast = encoding.encode_ordinary
    is_latin = _LATIN_WORD.fullmatch
    return WordCache(
        lambda words: _pack_id_lists(
            [encode_fast(word) if is_latin(word) else encode(word) for word in words]
        )
    )


def _extract_merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map a byte-level BPE model's token bytes to ids, or return None if the ids cannot serve as merge ranks."""
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model.get("merges", ())]
    tokens = [*map(chr, _VISIBLE_BYTES), *map(chr, byte_decoder), *merged_tokens]
    if (
        not merged_tokens
        or not vocab.keys() >= set(tokens)
        or merged_tokens != sorted(merged_tokens, key=vocab.get)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _splits_by_pattern(config: dict) -> bool:
    """Return whether splitting by ``SPLIT_PATTERN`` is the tokenizer's only preprocessing before merging."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_standard
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )
