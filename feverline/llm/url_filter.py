"""URL filtering: explicit rules first, then a naive Bayes model over the words in the host and path.

Host names concatenate words, so each distinct host is segmented once with unigram Viterbi. The word counts may be far
too large to broadcast, so each host is joined only to the counts of its own substrings. The classifier uses feature
hashing with a fixed number of buckets, which bounds the model size while still training on every URL.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.llm.skew import with_row_id, salted_join
from feverline.session import checkpoint_to_shared_folder

ALLOW, BLOCK = "allow", "block"

# Words that flag a host as gambling, adult content, pill sales, advertising or abuse.
SEED_WORDS = (
    *("casino", "poker", "bets", "betting", "gambling", "jackpot", "roulette"),
    *("adult", "porn", "xxx", "escort", "nude"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "popunder"),
    *("spam", "scam", "phishing", "malware", "warez", "keygen"),
)

# Minimum probability for seed words, so they are found in host names even if they never appear in the corpus.
SEED_PROBABILITY = 1e-5

# Maximum word length considered during segmentation.
MAX_WORD_LETTERS = 24

_LETTERS_PATTERN = r"\p{L}+"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes model: the prior log odds of blocking and a log-likelihood ratio per hash bucket."""

    prior: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, n_buckets: int = 1 << 20, smoothing: float = 1.0
    ) -> NaiveBayes:
        """Fit on the ``tokens`` and boolean ``blocked`` label of all ``examples``. Null labels are skipped.

        The ``smoothing`` pseudocount is split in proportion to class size, so unseen tokens have zero weight.
        """
        blocked = F.col("blocked")
        class_counts = F.count_if(blocked).alias("blocked"), F.count_if(~blocked).alias(
            "allowed"
        )
        url_counts = examples.agg(*class_counts).first()
        hashed_tokens = examples.select(
            "blocked", F.explode(_hash_to_buckets("tokens", n_buckets)).alias("bucket")
        )
        table = hashed_tokens.groupBy("bucket").agg(*class_counts).toArrow()
        counts = np.array([table["blocked"].to_numpy(), table["allowed"].to_numpy()])
        weights = np.zeros(n_buckets)
        if (totals := counts.sum(axis=1, keepdims=True)).all():
            log_likelihoods = np.log(counts / totals + smoothing / totals.sum())
            weights[table["bucket"].to_numpy()] = (
                log_likelihoods[0] - log_likelihoods[1]
            )
        return cls(
            math.log((url_counts.blocked + 1) / (url_counts.allowed + 1)), weights
        )

    def with_scores(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability that a URL should be blocked given its ``tokens``."""
        weights = urls.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def sum_weights(buckets: pa.Array) -> pa.Array:
            token_weights = weights.value[buckets.flatten().to_numpy()]
            return pa.array(
                np.bincount(
                    pc.list_parent_indices(buckets).to_numpy(),
                    token_weights,
                    len(buckets),
                ),
                pa.float64(),
            )

        log_odds = self.prior + sum_weights(
            _hash_to_buckets("tokens", len(self.weights))
        )
        return urls.withColumn("block_score", 1 / (1 + F.exp(-log_odds)))


def extract_visible_text(html: Column | str) -> Column:
    """Strip scripts, styles, comments, tags and entities from HTML. Approximate, but sufficient for word counts."""
    return F.regexp_replace(
        html,
        r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;",
        " ",
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each lower-cased ``word`` in the ``text`` column with its ``count``."""
    words = F.explode(F.regexp_extract_all("text", F.lit(_LETTERS_PATTERN), 0))
    cased_counts = texts.select(words.alias("word")).groupBy("word").count()
    return cased_counts.groupBy(F.lower("word").alias("word")).agg(
        F.sum("count").alias("count")
    )


def segment_hosts(
    hosts: DataFrame, word_counts: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Segment the letter runs of each distinct ``host`` into the most likely ``host_words`` given ``word_counts``.

    An out-of-vocabulary word gets the probability of a word seen once, divided by 26 for each of its letters.
    """
    word_counts = checkpoint_to_shared_folder(word_counts)
    total = max(word_counts.agg(F.sum("count")).first()[0] or 0, 1 / SEED_PROBABILITY)
    seed_costs = dict.fromkeys(seed_words, -math.log(SEED_PROBABILITY))

    @F.arrow_udf("array<string>")
    def segment(names: pa.Array, vocabs: pa.Array) -> pa.Array:
        segmentations = []
        for host_parts, host_vocab in zip(names.to_pylist(), vocabs.to_pylist()):
            costs = {word: math.log(total / count) for word, count in host_vocab or ()}
            costs |= {
                word: min(cost, costs.get(word, cost))
                for word, cost in seed_costs.items()
            }
            segmentations.append(
                [
                    word
                    for part in host_parts
                    for word in viterbi(part, costs, math.log(total))
                ]
            )
        return pa.array(segmentations, pa.list_(pa.string()))

    letter_runs = F.regexp_extract_all("host", F.lit(_LETTERS_PATTERN), 0)
    distinct_hosts = with_row_id(
        hosts.select("host").distinct().withColumn("names", letter_runs)
    )
    # Enumerate substrings as the prefixes of each suffix.
    suffixes = F.regexp_extract_all(
        "host", F.lit(rf"(?=(\p{{L}}{{1,{MAX_WORD_LETTERS}}}))"), 1
    )
    spans = distinct_hosts.select("row", F.explode(suffixes).alias("tail"))
    spans = spans.withColumn(
        "letters", F.explode(F.sequence(F.lit(1), F.length("tail")))
    )
    substrings = spans.select("row", F.left("tail", "letters").alias("word"))
    vocab = F.map_from_entries(F.collect_set(F.struct("word", "count"))).alias("known")
    host_vocabs = (
        salted_join(substrings, word_counts, ["word"], "row").groupBy("row").agg(vocab)
    )
    return distinct_hosts.join(host_vocabs, "row", "left").select(
        "host", segment("names", "known").alias("host_words")
    )


def viterbi(name: str, costs: Mapping[str, float], unknown_cost: float) -> list[str]:
    """Return the minimum-cost segmentation of ``name`` into words. Ties prefer the longer final word."""
    best = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        best.append(
            min(
                (
                    best[start][0]
                    + costs.get(
                        name[start:stop], unknown_cost + (stop - start) * math.log(26)
                    ),
                    start,
                )
                for start in range(max(0, stop - MAX_WORD_LETTERS), stop)
            )
        )
    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]


def tokenize_urls(
    pages: DataFrame, word_counts: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Tokenize each row's ``url``, returning ``page_id``, ``host``, ``path``, ``host_words`` and all ``tokens``.

    The host follows the first ``://``, with only A-Z lower-cased. Host and path are empty if the URL is null or has no
    ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls = with_row_id(pages.select("page_id", host.alias("host"), path.alias("path")))
    path_words = F.regexp_extract_all(F.lower("path"), F.lit(_LETTERS_PATTERN), 0)
    segmented = salted_join(
        urls, segment_hosts(urls, word_counts, seed_words), ["host"], "row"
    )
    return segmented.select(
        "page_id",
        "host",
        "path",
        "host_words",
        F.concat("host_words", path_words).alias("tokens"),
    )


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    model: NaiveBayes | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score`` and ``host_words``.

    The longest matching rule sets the verdict, with ties going to the first listed. If none matches, ``rule`` is null
    and the URL is blocked if its score exceeds 0.5; a URL without tokens is scored on the prior alone. If no ``model``
    is given, one is trained on all ``pages``, labelling those whose host contains a seed word as blocked.
    """
    urls = tokenize_urls(pages, word_counts, seed_words)
    if model is None:
        urls = checkpoint_to_shared_folder(urls)
        seeds = F.lit(list(seed_words)).cast("array<string>")
        model = NaiveBayes.fit(
            urls.withColumn("blocked", F.arrays_overlap("host_words", seeds))
        )
    rule = _match_longest_rule(rules)
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(rule["verdict"], model_verdict).alias("verdict")
    return model.with_scores(urls).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "block_score",
        "host_words",
    )


def _hash_to_buckets(tokens_col: str, n_buckets: int) -> Column:
    return F.transform(
        tokens_col, lambda token: F.pmod(F.xxhash64(token), F.lit(n_buckets))
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
