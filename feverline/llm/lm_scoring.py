"""Language model scoring with byte-level prediction by partial matching (PPM) and an add-one unigram baseline.

Both models read text as a :class:`~feverline.llm.text.TokenStream` and are fitted on the full training set. The PPM
variant is method C with full exclusion and update exclusion (Moffat, "Implementing the PPM data compression scheme",
1990). It is pretrained: scoring does not update the counts, so each text is scored independently.

Neither model has to fit on one machine. A bounded number of the most frequent entries is broadcast, which resolves
nearly every byte and word map-side. Only the remaining keys are shuffled and joined to the full tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.llm.skew import hot_key_join, with_row_id
from feverline.llm.text import END, TokenStream, count_keys, transform_in_chunks
from feverline.session import checkpoint_to_shared_folder

ALPHABET = 256

# An n-gram (a context plus the next byte) is packed into a long, with the last byte least significant.
MAX_ORDER = 6

_PARTIAL_SCORES_SCHEMA = """
    n_tokens long, n_bytes long, words double, rare_words array<binary>, grams double, rare_grams array<long>
"""


@dataclass(frozen=True)
class ContextTrie:
    """The PPM model. ``levels[k]`` has one row per k-byte ``context``, with the ``counts`` of the bytes that follow it.

    A node's parent is its context without the oldest byte. Each text is left-padded with ``END``.
    """

    levels: list[DataFrame]

    @classmethod
    def fit(cls, docs: DataFrame, order: int) -> ContextTrie:
        """Fit on all texts with update exclusion: a shorter context counts a byte once per child that escaped on it."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}")
        ngrams = count_keys(
            docs, lambda texts: _extract_ngrams(TokenStream.of(texts), order), "long"
        )
        levels = [
            _build_trie_nodes(
                ngrams.select(_context("key", order), _symbol("key"), "count")
            )
        ]
        for length in reversed(range(order)):
            parent = _last_bytes(F.col("context"), length)
            symbol = F.explode(F.map_keys("counts"))
            escapes = levels[0].select(parent.alias("context"), symbol.alias("symbol"))
            levels.insert(
                0, _build_trie_nodes(escapes.groupBy("context", "symbol").count())
            )
        return cls(levels)

    @property
    def order(self) -> int:
        return len(self.levels) - 1

    def seen_grams(self) -> DataFrame:
        """Return each training n-gram as ``key``, with its ``count`` and its log10 probability as ``value``."""
        edges = self.levels[-1].select(
            "context", "weight", F.explode("counts").alias("symbol", "count")
        )
        key = F.shiftleft("context", 8) + F.col("symbol")
        return edges.select(
            key.alias("key"),
            "count",
            F.log10(F.col("count") / F.col("weight")).alias("value"),
        )

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the log10 probability of the last byte of each n-gram ``key`` as ``value``, using PPM backoff.

        A context that has not seen the byte contributes an escape probability, and the bytes it has seen are excluded
        from shorter contexts. Past the root, the distribution is uniform over all bytes that are not excluded.
        """
        state = ngrams.select(
            "key",
            F.lit(0.0).alias("value"),
            F.array().cast("array<int>").alias("excluded"),
        )
        counts = F.col("counts")
        excluded = F.col("excluded")
        count = F.try_element_at("counts", _symbol("key"))
        for length, nodes in reversed(list(enumerate(self.levels))):
            # Small enough to broadcast: at most 256 one-byte contexts, each with at most 256 counts.
            nodes = F.broadcast(nodes) if length <= 1 else nodes
            # Once the byte is matched, "excluded" is null, so log_prob is null for all shorter contexts.
            weight = F.aggregate(
                excluded, F.col("weight"), lambda acc, symbol: acc - counts[symbol]
            )
            log_prob = F.log10(F.try_divide(F.coalesce(count, _escape_count()), weight))
            value = F.col("value") + F.coalesce(log_prob, F.lit(0.0))
            next_excluded = F.when(
                excluded.isNotNull() & count.isNull(),
                F.coalesce(F.map_keys(counts), excluded),
            )
            state = state.withColumn("context", _context("key", length)).join(
                nodes, "context", "left"
            )
            state = state.select(
                "key", value.alias("value"), next_excluded.alias("excluded")
            )
        uniform = F.when(
            excluded.isNotNull(), -F.log10(ALPHABET - F.size(excluded))
        ).otherwise(0.0)
        return state.select("key", (F.col("value") + uniform).alias("value"))


@dataclass(frozen=True)
class LanguageModel:
    """A PPM context trie, plus the ``count`` of each training token ``key`` for the unigram baseline."""

    trie: ContextTrie
    token_counts: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 5) -> LanguageModel:
        """Fit on every text in ``docs``, including duplicates, with contexts of up to ``order`` bytes."""
        token_counts = count_keys(
            docs, lambda texts: TokenStream.of(texts).tokens, "binary"
        )
        return cls(
            ContextTrie.fit(docs, order), checkpoint_to_shared_folder(token_counts)
        )

    def score(
        self,
        docs: DataFrame,
        broadcast_entries: int = 250_000,
        broadcast_word_bytes: int = 64,
    ) -> DataFrame:
        """Score the full text of each document.

        A null or blank text is scored as just the end marker. With no training data, all bytes are equally likely.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
        probabilities ``base_score`` (unigram) and ``score`` (PPM), and the PPM code length as ``bits`` and
        ``bits_per_byte``. At most ``broadcast_entries`` n-grams, and as many words of up to ``broadcast_word_bytes``,
        are broadcast. These two limits affect only performance.
        """
        train_tokens, vocab_size = self.token_counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        words = self.token_counts.withColumn("value", F.log10(F.col("count") + 1))
        common_words = _most_frequent(
            words.where(F.length("key") <= broadcast_word_bytes), broadcast_entries
        )
        common_ngrams = _most_frequent(self.trie.seen_grams(), broadcast_entries)
        lookups = docs.sparkSession.sparkContext.broadcast(
            (common_words, common_ngrams)
        )
        order = self.trie.order

        def score_common_keys(texts: pa.Array) -> pa.Array:
            stream = TokenStream.of(texts)
            columns = {
                "n_tokens": np.diff(stream.first_tokens),
                "n_bytes": np.diff(stream.text_offsets),
            }
            columns["words"], columns["rare_words"] = _sum_common_keys(
                stream.tokens, stream.first_tokens, lookups.value[0]
            )
            ngrams = _extract_ngrams(stream, order)
            columns["grams"], columns["rare_grams"] = _sum_common_keys(
                ngrams, stream.text_offsets, lookups.value[1]
            )
            return pa.record_batch(columns).to_struct_array()

        partial_scores = transform_in_chunks(
            "text", lambda: score_common_keys, _PARTIAL_SCORES_SCHEMA
        )
        partial_df = with_row_id(
            docs.select("doc_id", partial_scores.alias("partial")).select(
                "doc_id", "partial.*"
            )
        )
        rare_words = partial_df.select("row", F.explode("rare_words").alias("key"))
        rare_ngrams = partial_df.select("row", F.explode("rare_grams").alias("key"))
        ngram_counts = checkpoint_to_shared_folder(rare_ngrams.groupBy("key").count())
        seen = self.trie.seen_grams().drop("count")
        unseen = checkpoint_to_shared_folder(
            self.trie.log_probabilities(ngram_counts.join(seen, "key", "left_anti"))
        )
        totals = partial_df.withColumn("n_rare", F.size("rare_words"))
        totals = totals.join(_sum_rare_keys(rare_words, words, "words"), "row", "left")
        totals = totals.join(
            _sum_rare_keys(rare_ngrams, seen.union(unseen), "grams", ngram_counts),
            "row",
            "left",
        )

        log_normalizer = F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        score = F.col("grams") + F.col("more_grams")
        return totals.fillna(0, ["more_words", "found_words", "more_grams"]).select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_rare") + F.col("found_words")).alias(
                "n_known"
            ),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("words") + F.col("more_words") - log_normalizer).alias("base_score"),
            score.alias("score"),
            (-score * math.log2(10)).alias("bits"),
            (-score * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
        )


def _extract_ngrams(stream: TokenStream, order: int) -> pa.Array:
    """Return the packed n-gram ending at each byte."""
    padded = np.concatenate([np.full(7, END, np.uint8), stream.data])
    ngrams = np.ndarray(len(stream.data), ">i8", padded, strides=(1,)) & (
        ALPHABET ** (order + 1) - 1
    )
    starts = stream.text_offsets[:-1]
    lengths = np.diff(stream.text_offsets)
    for prefix_length in range(1, order + 1):
        positions = starts[lengths >= prefix_length] + prefix_length - 1
        padding = int.from_bytes(
            bytes([END] * (order + 1 - prefix_length) + [0] * prefix_length)
        )
        ngrams[positions] = ngrams[positions] % ALPHABET**prefix_length + padding
    return pa.array(ngrams)


def _last_bytes(value: Column, length: int) -> Column:
    return value.bitwiseAND(ALPHABET**length - 1)


def _context(ngram_col: str, length: int) -> Column:
    return _last_bytes(F.shiftright(ngram_col, 8), length).alias("context")


def _symbol(ngram_col: str) -> Column:
    return _last_bytes(F.col(ngram_col), 1).cast("int").alias("symbol")


def _escape_count() -> Column:
    """Return the number of distinct bytes seen in a context, or zero if it has seen the whole alphabet."""
    return F.size("counts") % ALPHABET


def _build_trie_nodes(edges: DataFrame) -> DataFrame:
    counts = F.map_from_entries(F.collect_list(F.struct("symbol", "count"))).alias(
        "counts"
    )
    nodes = edges.groupBy("context").agg(counts, F.sum("count").alias("total"))
    return checkpoint_to_shared_folder(
        nodes.select(
            "context", "counts", (F.col("total") + _escape_count()).alias("weight")
        )
    )


def _most_frequent(entries: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent entries, taking the threshold from a histogram to avoid a sort."""
    bucket = F.floor(4 * F.log2("count"))
    histogram = sorted(entries.groupBy(bucket).count().collect(), reverse=True)
    over_limit = [
        row[0]
        for row, total in zip(histogram, np.cumsum([row[1] for row in histogram]))
        if total > limit
    ]
    return (
        entries.where(bucket > max(over_limit, default=-1))
        .select("key", "value")
        .toArrow()
        .combine_chunks()
    )


def _lookup_indices(keys: pa.Array, known_keys: pa.ChunkedArray) -> np.ndarray:
    """Return each key's index in ``known_keys``, or -1 if absent. Integers use pandas for its faster hash table."""
    if pa.types.is_integer(keys.type):
        return pd.Index(known_keys.to_numpy()).get_indexer(keys.to_numpy())
    return pc.index_in(keys, known_keys).fill_null(-1).to_numpy()


def _sum_common_keys(
    keys: pa.Array, offsets: np.ndarray, lookup: pa.Table
) -> tuple[np.ndarray, pa.ListArray]:
    """Return, for each text, the sum of the values matched in ``lookup`` and the list of unmatched keys."""
    indices = _lookup_indices(keys, lookup["key"].cast(keys.type))
    misses = np.flatnonzero(indices < 0)
    sums = np.add.reduceat(
        np.append(lookup["value"].to_numpy(), 0.0)[indices], offsets[:-1]
    )
    return sums, pa.ListArray.from_arrays(
        np.searchsorted(misses, offsets).astype(np.int32), keys.take(misses)
    )


def _sum_rare_keys(
    rare_df: DataFrame,
    lookup_df: DataFrame,
    suffix: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join the keys that were not broadcast to ``lookup_df``, then sum and count the matched values per row.

    These keys can still be hot: for example a very long word, or one that is frequent only in the scored texts.
    """
    matches = hot_key_join(
        rare_df, lookup_df.select("key", "value"), "key", "row", counts
    ).groupBy("row")
    return matches.agg(
        F.sum("value").alias(f"more_{suffix}"), F.count("*").alias(f"found_{suffix}")
    )
