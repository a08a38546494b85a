"""Byte-level BPE encoding and decoding using DuckDB queries within each Spark partition.

No shuffle is required. Each task opens an in-memory DuckDB connection, loads the vocabulary, and encodes each distinct
word in its partition once. Token ids are packed as described in :mod:`feverline.llm.tokenizing`.
"""

from __future__ import annotations

from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from duckdb import DuckDBPyConnection as Database
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.llm.text import (
    ArrayTransform,
    iter_chunks,
    flatten,
    lengths_to_offsets,
    replace_column,
    unflatten,
)
from feverline.llm.tokenizing import (
    ID_TYPE,
    SPLIT_PATTERN,
    TokenizerFile,
    WordCache,
    pack_ids,
)

# Merging one pair per iteration is quadratic in word length, so longer words merge several pairs per iteration.
LONG_WORD_BYTES = 128

# That still takes one iteration per distinct merge, so words that reach both of these thresholds (length in bytes,
# distinct byte pairs) are merged in overlapping windows.
HUGE_WORD_BYTES, _VARIED_PAIRS = 4096, 32

# Input chunk size per query, in bytes.
_QUERY_BYTES = 256 << 10

_NO_TOKEN = -1

# Each row holds a token, its byte range [start, stop) and the next token. Each iteration drops the left row of each
# word's lowest-rank pair and extends the right row. A word is done when none of its pairs is in the merge table.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS stop, token, next_token, false AS done FROM single_bytes
    UNION ALL
    SELECT word,
           CASE WHEN start = pair_middle THEN pair_start ELSE start END,
           stop,
           CASE WHEN start = pair_middle THEN merged ELSE token END,
           CASE WHEN stop = pair_start THEN merged ELSE next_token END,
           merged IS NULL
    FROM tokens LEFT JOIN (
        SELECT word,
               min(rank) AS merged,
               arg_min(start, (rank::BIGINT << 32) + start) AS pair_start,
               arg_min(stop, (rank::BIGINT << 32) + start) AS pair_middle
        FROM tokens JOIN merges USING (token, next_token)
        WHERE NOT done
        GROUP BY word
    ) USING (word)
    WHERE NOT done AND start IS DISTINCT FROM pair_start
)
SELECT start, token FROM tokens WHERE done
"""

# With a learned vocabulary, a merge never creates a pair of lower rank than the one just merged. One iteration can
# therefore merge all occurrences of the lowest-rank pair, taking every other occurrence where they overlap.
MERGE_EQUAL_PAIRS_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, token, false AS done FROM single_bytes
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, token, lead(token) OVER in_word AS next_token, row_number() OVER in_word AS place
            FROM tokens WHERE NOT done
            WINDOW in_word AS (PARTITION BY word ORDER BY start)
        ), ranked AS (
            SELECT * FROM pairs JOIN merges USING (token, next_token)
        ), best AS (
            SELECT word, min(rank) AS rank FROM ranked GROUP BY word
        ), runs AS (
            SELECT word, place, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run
            FROM ranked JOIN best USING (word, rank)
        ), chosen AS (
            SELECT word, place, true AS contracted
            FROM runs QUALIFY (place - min(place) OVER (PARTITION BY word, run)) % 2 = 0
        )
        SELECT word, start, CASE WHEN contracted THEN rank ELSE token END, rank IS NULL
        FROM pairs
        ANTI JOIN (SELECT word, place + 1 AS place FROM chosen) USING (word, place)
        LEFT JOIN chosen USING (word, place)
        LEFT JOIN best USING (word)
    )
)
SELECT start, token FROM tokens WHERE done
"""

WHOLE_WORD_TOKENS_SQL = "SELECT word, token FROM words JOIN vocabulary USING (bytes)"

CONCAT_TOKEN_BYTES_SQL = """
SELECT sequence, CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY position)) END AS bytes
FROM ids LEFT JOIN vocabulary USING (token)
GROUP BY sequence
"""


class BytePairCodec:
    """BPE codec that uses the ranks in a ``.tiktoken`` file and produces the same ids as the tiktoken library."""

    def __init__(self, rank_file: TokenizerFile) -> None:
        ranks = rank_file.ranks()
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._vocabulary = pa.table(
            {"bytes": list(ranks), "token": np.fromiter(ranks.values(), np.int32)}
        )
        merges = [
            (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        self._merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "next_token", "rank"],
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with packed token ``ids``. Null or empty text yields no ids.

        Special tokens are encoded as ordinary text. Other columns are preserved, except an existing ``ids`` column.
        """
        return replace_column(docs, "text", "ids", self._encoder, "binary")

    def decode(self, sequences: DataFrame) -> DataFrame:
        """Replace ``ids`` with the ``decoded`` bytes: empty for null ids, and null if an id is unknown or truncated.

        Other columns are preserved, except an existing ``decoded`` column.
        """
        is_truncated = F.octet_length("ids") % ID_TYPE.itemsize != 0
        unknown_id = F.lit(b"\xff" * ID_TYPE.itemsize)
        aligned = sequences.withColumn(
            "ids", F.when(is_truncated, unknown_id).otherwise(F.col("ids"))
        )
        return replace_column(aligned, "ids", "decoded", self._decoder, "binary")

    def _connect(self) -> Database:
        conn = duckdb.connect(config={"threads": 1})
        conn.from_arrow(self._vocabulary).select("*, hex(bytes) AS digits").create(
            "vocabulary"
        )
        conn.from_arrow(self._merges).create("merges")
        return conn

    def _encoder(self) -> ArrayTransform:
        conn = self._connect()
        split_words = regex.compile(SPLIT_PATTERN).findall

        def encode(texts: list[str]) -> pa.BinaryArray:
            matches = list(map(split_words, texts))
            words = pa.array(
                list(chain.from_iterable(matches)), pa.binary()
            ).dictionary_encode()
            merged = pa.concat_arrays(
                [
                    self._merge(conn, chunk)
                    for chunk in iter_chunks(words.dictionary, _QUERY_BYTES)
                ]
            )
            ids, offsets = flatten(merged.take(words.indices))
            return unflatten(ids, offsets[lengths_to_offsets(list(map(len, matches)))])

        return WordCache(encode)

    def _merge(self, conn: Database, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids for each word. Words already in the vocabulary skip merging."""
        data, offsets = flatten(words)
        lengths = np.diff(offsets)
        token_at = np.full(len(data), _NO_TOKEN, np.int32)
        conn.register(
            "words", pa.table({"word": np.arange(len(words)), "bytes": words})
        )
        vocab_matches = conn.execute(WHOLE_WORD_TOKENS_SQL).fetchnumpy()
        token_at[offsets[vocab_matches["word"]]] = vocab_matches["token"]

        for word_idx in np.flatnonzero(lengths >= HUGE_WORD_BYTES):
            word = data[offsets[word_idx] : offsets[word_idx + 1]]
            if (
                len(np.unique(word[1:].astype(np.int32) << 8 | word[:-1]))
                >= _VARIED_PAIRS
            ):
                token_at[offsets[word_idx] : offsets[word_idx + 1]] = (
                    self._contract_windows(conn, word)
                )
        to_merge = token_at[offsets[:-1]] == _NO_TOKEN
        is_long = lengths > LONG_WORD_BYTES
        for query, mask in (
            (MERGE_LEFTMOST_PAIR_SQL, to_merge & ~is_long),
            (MERGE_EQUAL_PAIRS_SQL, to_merge & is_long),
        ):
            if mask.any():
                np.maximum(
                    token_at,
                    self._contract(conn, query, data, lengths, mask),
                    out=token_at,
                )
        starts = np.flatnonzero(token_at != _NO_TOKEN)
        return pack_ids(token_at[starts], np.searchsorted(starts, offsets))

    def _contract(
        self,
        conn: Database,
        query: str,
        data: np.ndarray,
        lengths: np.ndarray,
        mask: np.ndarray | bool = True,
    ) -> np.ndarray:
        """Run ``query`` to a fixpoint on the words selected by ``mask`` and return the token starting at each byte."""
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        token = self._byte_tokens[data]
        start = np.arange(len(data), dtype=np.int32)
        next_token = np.roll(token, -1)
        next_token[np.cumsum(lengths) - 1] = _NO_TOKEN
        positions = pa.table(
            {"word": word, "start": start, "token": token, "next_token": next_token}
        )
        conn.register(
            "single_bytes", positions.filter(np.broadcast_to(mask, len(lengths))[word])
        )
        merged = conn.execute(query).fetchnumpy()
        token_at = np.full(len(data), _NO_TOKEN, np.int32)
        token_at[merged["start"]] = merged["token"]
        return token_at

    def _contract_windows(self, conn: Database, word: np.ndarray) -> np.ndarray | int:
        """Encode half-overlapping windows and splice them at shared tokens; return ``_NO_TOKEN`` if that fails.

        Adjacent tokens in the result are also adjacent in some window, so encoding the full word would not merge them.
        """
        stride = LONG_WORD_BYTES // 2
        offsets = np.arange(len(word))
        window_lengths = (
            np.bincount((offsets + shift) // LONG_WORD_BYTES) for shift in (0, stride)
        )
        even, odd = (
            self._contract(conn, MERGE_LEFTMOST_PAIR_SQL, word, lengths)
            for lengths in window_lengths
        )
        num_overlaps = offsets[-1] // stride - 1
        shared = np.flatnonzero(
            (even == odd)
            & (even != _NO_TOKEN)
            & (offsets >= stride)
            & (offsets // stride <= num_overlaps)
        )
        splice_points = shared[np.unique(shared // stride, return_index=True)[1]]
        if len(splice_points) < num_overlaps:
            return _NO_TOKEN
        return np.where(
            np.searchsorted(splice_points, offsets, side="right") % 2, odd, even
        )

    def _decoder(self) -> ArrayTransform:
        conn = self._connect()

        def decode(packed: pa.Array) -> pa.BinaryArray:
            data, offsets = flatten(packed)
            tokens = data.view(ID_TYPE).astype(np.int32)
            sequence = np.repeat(
                np.arange(len(packed), dtype=np.int32),
                np.diff(offsets) // ID_TYPE.itemsize,
            )
            ids = pa.table(
                {
                    "sequence": sequence,
                    "position": np.arange(len(tokens), dtype=np.int32),
                    "token": tokens,
                }
            )
            decoded = dict(
                conn.register("ids", ids).execute(CONCAT_TOKEN_BYTES_SQL).fetchall()
            )
            return pa.array(
                [decoded.get(sequence_idx, b"") for sequence_idx in range(len(packed))],
                pa.binary(),
            )

        return lambda packed: pa.concat_arrays(
            list(map(decode, iter_chunks(packed, _QUERY_BYTES * ID_TYPE.itemsize)))
        )
