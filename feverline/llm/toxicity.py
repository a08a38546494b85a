"""Toxicity scoring with a weighted lexicon, matched against normalised text using Aho-Corasick.

A lexicon can be written by hand or learned from labels. Scoring needs no shuffle: the lexicon is serialised with the
tasks, and a single pass of the automaton over each full text finds all terms and exception phrases.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.llm.folding import TextNormaliser
from feverline.llm.sampling import balanced_sample
from feverline.llm.text import ArrayTransform, transform_in_chunks
from feverline.session import checkpoint_to_shared_folder

# Common phrases in which an otherwise insulting word is benign.
ALLOWLIST_PHRASES = (
    "trash can",
    "trash bag",
    "trash bin",
    "take out the trash",
    "garbage collection",
    "clown fish",
    "circus clown",
    "pond scum",
    "soap scum",
    "idiot proof",
    "jerk chicken",
    "dumb luck",
)

# Added to every text's word count so that a single hit does not dominate a very short text.
LENGTH_PADDING = 50

# Lengths of the word prefixes that can be learned as stems.
STEM_LENGTHS = range(4, 9)

# A candidate term must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 8
_CANDIDATES_PER_TEXT = 12
_MIN_EXCEPTION_TEXTS = 5

# MinHash signature length and words per shingle. Training texts that share any MinHash value are near-duplicates.
_MIN_HASHES, _SHINGLE_WORDS = 6, 5

# Prior log odds that a term is abusive, the fraction of texts with an abusive term that are toxic, and such a term's
# prior weight, chosen so that two hits flag a short text.
_ABUSIVE_LOG_ODDS = -8
_ABUSIVE_PRECISION = 0.95
_ABUSIVE_WEIGHT = 40

# L2 regularisation strength (on half the squared distance of a weight from its prior) and initial learning rate.
_PENALTY, _STEP_SIZE = 3e-4, 20


@dataclass(frozen=True)
class Lexicon:
    """``weights`` for normalised terms, plus ``exceptions``: normalised phrases within which terms are ignored.

    Each entry has a leading space and, unless it is a stem, a trailing space. A text's score is
    ``logistic(bias + sum of hit weights / sqrt(padded word count))``. A match nested inside a longer match does not
    count as a hit.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0

    @classmethod
    def of(
        cls,
        weights: Mapping[str, float],
        exceptions: Iterable[str] = (),
        bias: float = -3.0,
    ) -> Lexicon:
        """Build a lexicon from unnormalised words and phrases. A trailing ``*`` matches any suffix."""
        normalised_weights = {
            _normalise_term(phrase): weight for phrase, weight in weights.items()
        }
        return cls(normalised_weights, list(map(_normalise_term, exceptions)), bias)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        exceptions: Iterable[str] = ALLOWLIST_PHRASES,
        max_texts: int = 10_000,
        max_terms: int = 2000,
    ) -> Lexicon:
        """Learn up to ``max_terms`` weighted terms and up to ``max_terms`` extra exceptions from ``labels.toxic``.

        Trains on a sample of at most ``max_texts`` untruncated labelled texts. Labels that are null or have no matching
        document are skipped, texts are deduplicated by id, and an id with conflicting labels is treated as toxic. If
        either class is missing, no terms are learned and all scores are low.
        """
        sample = _deduplicate_sample(_sample_labelled_texts(docs, labels, max_texts))
        term_priors = _select_candidate_terms(sample, max_terms)
        all_exceptions = [
            *map(_normalise_term, exceptions),
            *_find_exception_bigrams(sample, term_priors, max_terms),
        ]
        hits = cls(term_priors, all_exceptions).hits("folded")
        examples = (
            sample.select("text_id", "toxic", hits.alias("hits"))
            .toArrow()
            .sort_by("text_id")
        )
        weights, bias = _fit_weights(examples, term_priors)
        return cls(
            {term: weight for term, weight in zip(term_priors, weights) if weight > 0},
            all_exceptions,
            bias,
        )

    def hits(self, text: Column | str) -> Column:
        """Return each ``term`` matched outside the exception phrases, with its length-normalised count as ``rate``."""

        def make_transform() -> ArrayTransform:
            match_terms = self._matcher()
            hit_type = pa.struct({"term": pa.string(), "rate": pa.float64()})
            return lambda texts: pa.array(
                list(map(match_terms, texts.to_pylist())), pa.list_(hit_type)
            )

        return transform_in_chunks(
            text, make_transform, "array<struct<term: string, rate: double>>"
        )

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1. Null or empty text has no hits and is scored on ``bias`` alone."""

        def make_transform() -> ArrayTransform:
            match_terms = self._matcher()

            def compute_log_odds(text: str | None) -> float:
                return self.bias + sum(
                    self.weights[term] * rate for term, rate in match_terms(text)
                )

            return lambda texts: pa.array(
                _logistic(np.fromiter(map(compute_log_odds, texts.to_pylist()), float))
            )

        return transform_in_chunks(text, make_transform, "double")

    def _matcher(self) -> Callable[[str | None], list[tuple[str, float]]]:
        automaton = ahocorasick.Automaton()
        normalise = TextNormaliser()
        exceptions = set(self.exceptions)
        for phrase in filter(str.strip, [*self.weights, *exceptions]):
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()

        def match_terms(text: str | None) -> list[tuple[str, float]]:
            normalised = normalise(text)
            counts = Counter()
            max_end = -1
            matches = automaton.iter(normalised) if len(automaton) else ()
            # Sort by start offset, longest first, so that a match precedes any matches nested inside it.
            for end, phrase in sorted(
                matches, key=lambda match: (match[0] - len(match[1]), -match[0])
            ):
                if end > max_end and phrase not in exceptions:
                    counts[phrase] += 1
                max_end = max(max_end, end)
            length_norm = (normalised.count(" ") - 1 + LENGTH_PADDING) ** 0.5
            return [(term, count / length_norm) for term, count in counts.items()]

        return match_terms


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0)."""
    scores = docs.select("doc_id", lexicon.score("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(lexicon.score("text") < threshold)


def _normalise_term(phrase: str) -> str:
    normalised = TextNormaliser()(phrase)
    return normalised.rstrip() if phrase.endswith("*") else normalised


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Sample texts as ``text_id``, ``folded`` (normalised text) and ``toxic``. Only sampled texts are shuffled."""

    def make_transform() -> ArrayTransform:
        normalise = TextNormaliser()
        return lambda texts: pa.array(
            list(map(normalise, texts.to_pylist())), pa.string()
        )

    sampled_labels = balanced_sample(
        labels.select("doc_id", F.col("toxic").cast("boolean")), "toxic", max_texts
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("toxic").alias("toxic")
    )
    normalised = transform_in_chunks("text", make_transform, "string").alias("folded")
    return checkpoint_to_shared_folder(
        deduplicated.select(F.xxhash64("doc_id").alias("text_id"), normalised, "toxic")
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicates with MinHash, so copies of a toxic text don't make its ordinary words look abusive.

    A text is kept if it has the smallest ``text_id`` in all its MinHash buckets. The sample size bounds the broadcast.
    """
    words = F.col("words")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
    )
    shingles = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS))
    )
    hashed = sample.withColumn("words", F.split(F.trim("folded"), " ")).withColumn(
        "shingle", F.explode_outer(shingles)
    )
    min_hashes = F.array(
        *(
            F.min(F.xxhash64("shingle", "toxic", F.lit(seed)))
            for seed in range(_MIN_HASHES)
        )
    )
    buckets = hashed.groupBy("text_id").agg(F.explode(min_hashes).alias("bucket"))
    min_id_counts = (
        buckets.groupBy("bucket")
        .agg(F.min("text_id").alias("text_id"))
        .groupBy("text_id")
        .count()
    )
    canonical_ids = checkpoint_to_shared_folder(
        min_id_counts.filter(F.col("count") == _MIN_HASHES)
    )
    return sample.join(F.broadcast(canonical_ids), "text_id", "left_semi")


def _word_and_stems(word_col: str) -> Column:
    """Return an array of the whole-word term and its stems, with null for stems longer than the word."""
    term = F.concat(F.lit(" "), word_col, F.lit(" "))
    stems = (
        F.when(F.length(word_col) >= length, F.substring(term, 1, 1 + length))
        for length in STEM_LENGTHS
    )
    return F.array(term, *stems)


def _extract_terms(words: DataFrame) -> DataFrame:
    """Return a ``term`` for each ``word``, and for each stem that is a whole word or a branching point between words.

    Any other stem is an arbitrary truncation. It fits the sample as well as the full word but overgeneralises:
    "pathetic" is not evidence that "path" is toxic.
    """
    terms = (
        words.select("word")
        .distinct()
        .withColumn("term", F.explode(F.array_compact(_word_and_stems("word"))))
    )
    next_letter = F.substr("word", F.length("term"), F.lit(1))
    next_letters = terms.groupBy("term").agg(
        F.min(next_letter).alias("first"), F.max(next_letter).alias("last")
    )
    return next_letters.filter(
        (F.col("first") == "") | (F.col("first") != F.col("last"))
    ).select("term")


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return prior weights for the terms that most often rank among a toxic text's highest-lift terms."""
    n_toxic, n_clean = sample.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not (n_toxic and n_clean):
        return {}
    word = F.explode(F.array_distinct(F.split(F.trim("folded"), " ")))
    words = sample.withColumn("word", word).filter(F.col("word") != "")
    text_terms = (
        words.select(
            "text_id", "toxic", F.explode(_word_and_stems("word")).alias("term")
        )
        .dropna(subset="term")
        .distinct()
    )
    counts = text_terms.groupBy("term").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    # Smooth with one pseudocount, split in proportion to class size, to avoid overestimating the lift of rare terms.
    smoothing = 1 / (n_toxic + n_clean)
    lift = (F.col("toxic") / n_toxic + smoothing) / (
        F.col("clean") / n_clean + smoothing
    )
    toxic_rate = n_toxic * smoothing
    toxic_log_ratio = math.log(_ABUSIVE_PRECISION / toxic_rate)
    clean_log_ratio = math.log((1 - _ABUSIVE_PRECISION) / (1 - toxic_rate))
    log_odds = (
        _ABUSIVE_LOG_ODDS
        + F.col("toxic") * toxic_log_ratio
        + F.col("clean") * clean_log_ratio
    )
    weight = (_ABUSIVE_WEIGHT / (1 + F.exp(-log_odds))).alias("weight")
    candidates = counts.filter((F.col("toxic") >= 2) & (lift >= _MIN_LIFT)).select(
        "term", lift.alias("lift"), weight
    )
    candidates = candidates.join(
        _extract_terms(words.filter("toxic")), "term", "left_semi"
    )
    rank = F.row_number().over(
        Window.partitionBy("text_id").orderBy(
            F.desc("lift"), F.length("term").desc(), "term"
        )
    )
    ranked = (
        text_terms.filter("toxic").join(candidates, "term").withColumn("place", rank)
    )
    top_counts = (
        ranked.filter(F.col("place") <= _CANDIDATES_PER_TEXT)
        .groupBy("term", "weight")
        .count()
    )
    return {
        row.term: row.weight
        for row in top_counts.orderBy(F.desc("count"), "term")
        .limit(max_terms)
        .collect()
    }


def _find_exception_bigrams(
    sample: DataFrame, terms: Mapping[str, float], max_bigrams: int
) -> list[str]:
    """Find bigrams that contain a candidate term and appear in several clean texts but no toxic ones."""
    stems = {term[1:] for term in terms if term[-1] != " "}
    words = {term.strip() for term in terms}

    def extract_bigrams(normalised: str) -> list[str]:
        tokens = normalised.split()
        matched = {
            word
            for word in set(tokens)
            if word in words or any(word[:n] in stems for n in STEM_LENGTHS)
        }
        return list(
            {
                f" {left} {right} "
                for left, right in zip(tokens, tokens[1:])
                if left in matched or right in matched
            }
        )

    def transform(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(extract_bigrams, texts.to_pylist())), pa.list_(pa.string())
        )

    bigrams = sample.select(
        "toxic",
        F.explode(
            transform_in_chunks("folded", lambda: transform, "array<string>")
        ).alias("pair"),
    )
    bigram_stats = bigrams.groupBy("pair").agg(
        F.count("*").alias("texts"), F.max("toxic").alias("toxic")
    )
    clean_bigrams = bigram_stats.filter(
        ~F.col("toxic") & (F.col("texts") >= _MIN_EXCEPTION_TEXTS)
    )
    return [
        row.pair
        for row in clean_bigrams.orderBy(F.desc("texts"), "pair")
        .limit(max_bigrams)
        .collect()
    ]


def _fit_weights(
    examples: pa.Table, term_priors: Mapping[str, float], steps: int = 500
) -> tuple[list[float], float]:
    """Fit a class-balanced logistic regression on the term rates using AdaGrad.

    Weights are non-negative and regularised towards their priors, which dominate when texts contain many terms.
    """
    if not term_priors:
        return [], Lexicon.bias
    toxic = examples["toxic"].to_numpy()
    hits = examples["hits"].combine_chunks()
    text_idx = pc.list_parent_indices(hits).to_numpy()
    rate = hits.flatten().field("rate").to_numpy()
    term_idx = pc.index_in(
        hits.flatten().field("term"), pa.array(list(term_priors))
    ).to_numpy()
    sample_weights = np.where(toxic, 1, toxic.sum() / (~toxic).sum())
    prior_weights = np.array(list(term_priors.values()))
    weights, bias = prior_weights, 0.0
    grad_sq_sum = np.full(len(term_priors), 1e-12)
    bias_grad_sq_sum = 1e-12
    for _ in range(steps):
        error = (
            _logistic(
                bias + np.bincount(text_idx, rate * weights[term_idx], len(toxic))
            )
            - toxic
        ) * sample_weights
        grad = np.bincount(
            term_idx, rate * error[text_idx], len(term_priors)
        ) + _PENALTY * (weights - prior_weights)
        grad_sq_sum = grad_sq_sum + grad**2
        bias_grad_sq_sum = bias_grad_sq_sum + error.sum() ** 2
        weights = np.maximum(weights - _STEP_SIZE * grad / np.sqrt(grad_sq_sum), 0)
        bias -= error.sum() / bias_grad_sq_sum**0.5
    return weights.tolist(), float(bias)
