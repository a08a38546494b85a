"""Test PPM and unigram scores against reference models that process one byte or token at a time."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feverline.llm import queries
from feverline.llm.lm_scoring import ContextTrie, LanguageModel
from tests.compare import assert_same_rows, to_pandas, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words

TRAINING_DOCS = [
    (doc_id, generate_text(doc_id, 60)) for doc_id in range(20)
] + EDGE_CASE_TEXTS[:9]


def iter_byte_contexts(text: str | None, order: int):
    """Yield each byte with its contexts, longest first."""
    data = b"\n" * order + b"".join(word + b" " for word in split_words(text)) + b"\n"
    for index in range(order, len(data)):
        yield data[index], [
            data[index - length : index] for length in range(order, -1, -1)
        ]


def train_byte_ngram_model(texts, order: int) -> dict[bytes, Counter]:
    trie = defaultdict(Counter)
    for byte, contexts in (
        step for text in texts for step in iter_byte_contexts(text, order)
    ):
        for context in contexts:
            trie[context][byte] += 1
            if trie[context][byte] > 1:
                break
    return trie


def probability(trie, byte: int, contexts: list[bytes]) -> float:
    escape_probability, excluded = 1.0, set()
    for counts in filter(None, map(trie.get, contexts)):
        total = len(counts) + sum(
            count for symbol, count in counts.items() if symbol not in excluded
        )
        if byte in counts:
            return escape_probability * counts[byte] / total
        escape_probability *= len(counts) / total
        excluded |= set(counts)
    return escape_probability / (256 - len(excluded))


def compute_unigram_scores(training_docs, docs_to_score) -> pd.DataFrame:
    counts = Counter(
        token for _, text in training_docs for token in (*split_words(text), None)
    )
    rows, total = [], counts.total()
    for doc_id, text in docs_to_score:
        token_counts = [counts[token] for token in (*split_words(text), None)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, base_score)
        )
    return pd.DataFrame(
        rows,
        columns=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"],
        dtype=object,
    )


@pytest.mark.parametrize(
    ("order", "broadcast_entries"), [(5, 250_000), (4, 250_000), (2, 30), (0, 0)]
)
def test_scores_match_reference_models_regardless_of_broadcast_limit(
    spark, odd_docs, order, broadcast_entries
):
    actual = to_pandas(
        LanguageModel.fit(documents(spark, TRAINING_DOCS), order).score(
            odd_docs, broadcast_entries
        )
    )
    trie = train_byte_ngram_model((text for _, text in TRAINING_DOCS), order)
    contexts_per_text = (iter_byte_contexts(text, order) for _, text in EDGE_CASE_TEXTS)
    expected_scores = [
        sum(math.log10(probability(trie, *step)) for step in steps)
        for steps in contexts_per_text
    ]
    assert list(actual.pop("bits")) == pytest.approx(
        list(-actual.score / math.log10(2))
    )
    assert_same_rows(
        actual.drop(columns="bits_per_byte"),
        compute_unigram_scores(TRAINING_DOCS, EDGE_CASE_TEXTS).assign(
            score=expected_scores
        ),
    )


def test_next_byte_probabilities_sum_to_one_for_each_context(spark):
    trie = ContextTrie.fit(documents(spark, TRAINING_DOCS), order=3)
    ngrams = [
        (int.from_bytes(context) << 8 | byte,)
        for context in (b"ing", b"?th", b"???")
        for byte in range(256)
    ]
    log_probs = trie.log_probabilities(spark.createDataFrame(ngrams, "key long"))
    totals = log_probs.groupBy(F.shiftright("key", 8)).agg(
        F.sum(F.pow(10, "value")).alias("total")
    )
    assert to_sorted_tuples(totals, "total") == [(pytest.approx(1),)] * 3


def test_empty_training_set_gives_uniform_byte_distribution(spark, no_docs):
    model = LanguageModel.fit(no_docs, order=1)
    actual = to_sorted_tuples(
        model.score(documents(spark, [(1, "ab")])),
        "n_known",
        "train_tokens",
        "base_score",
        "bits_per_byte",
    )
    assert actual == [(0, 0, 0.0, pytest.approx(8))]
    assert model.score(no_docs).isEmpty()


def test_ppm_compresses_held_out_documents_better_than_baseline(
    spark, sample_dir, sample_texts
):
    actual = to_pandas(queries.score_with_language_model(spark, sample_dir))
    training_docs = [
        row for row in sample_texts if zlib.crc32(str(row[0]).encode()) % 7 != 2
    ]
    expected = compute_unigram_scores(training_docs, sample_texts)
    assert_same_rows(actual[expected.columns], expected)
    assert set(actual.doc_id[~actual.held_out]) == set(dict(training_docs))

    # The baseline only flags out-of-vocabulary words. A lossless code must also encode their bytes, so charge it
    # a conservative 2 bits per byte.
    vocabulary = {word for _, text in training_docs for word in split_words(text)}
    oov_bytes = sum(
        len(word)
        for _, text in sample_texts
        for word in split_words(text)
        if word not in vocabulary
    )
    held_out = actual[actual.held_out]
    assert (
        held_out.bits.sum() < -held_out.base_score.sum() * math.log2(10) + 2 * oov_bytes
    )


def test_ppm_beats_baseline_without_oov_penalty_on_larger_corpus(spark, sample_dir):
    held_out = to_pandas(
        queries.score_with_language_model(
            spark, Path(sample_dir).with_name("sf0.1")
        ).where("held_out")
    )
    assert held_out.score.sum() > held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.75
