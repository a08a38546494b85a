"""Test URL parsing, rule matching, host segmentation and classification on synthetic URLs."""

import math
import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feverline.llm import queries, url_filter
from feverline.llm.url_filter import (
    NaiveBayes,
    classify_urls,
    segment_hosts,
    extract_visible_text,
    viterbi,
    count_words,
)
from tests.compare import to_pandas, to_sorted_tuples
from tests.llm.corpus import in_order

# Each case is (URL, host, path, matching rule, verdict).
CASES = [
    (
        "https://WWW.Example.NET/en/a?b#c",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    (
        "x://É.example.com/de/?to=http://org/fr/",
        "É.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    (
        "https://bestcasinobonus.org/fr/",
        "bestcasinobonus.org",
        "/fr/",
        "org/fr/",
        "allow",
    ),
    ("https://bestcasinobonus.org/", "bestcasinobonus.org", "/", None, "block"),
    ("https://openroads.org/a\nb", "openroads.org", "/a\nb", None, "allow"),
    (
        f"https://{'q' * 2000}.org/{'w' * 50_000}",
        f"{'q' * 2000}.org",
        f"/{'w' * 50_000}",
        None,
        "allow",
    ),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def counts(spark):
    html = "<script>var x</script><p class='y'>The BEST bonus &amp; the best open roads: therapist</p><!-- z -->"
    pages = spark.createDataFrame([(html,), (None,)], "html string")
    return count_words(pages.select(extract_visible_text("html").alias("text")))


@settings(deadline=None, derandomize=True)
@given(
    st.text("ab", min_size=1, max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(1, 20)),
)
def test_viterbi_finds_minimum_cost_segmentation(text, costs):
    def compute_cost(words) -> float:
        return sum(costs.get(word, 5 + len(word) * math.log(26)) for word in words)

    segmentations = (
        (0, *split_points, len(text))
        for n in range(len(text))
        for split_points in combinations(range(1, len(text)), n)
    )
    min_cost = min(
        compute_cost(text[start:stop] for start, stop in zip(offsets, offsets[1:]))
        for offsets in segmentations
    )
    actual = viterbi(text, costs, 5)
    assert "".join(actual) == text and compute_cost(actual) == pytest.approx(min_cost)


def test_segments_hosts_using_corpus_and_seed_words(spark, counts):
    assert dict(to_sorted_tuples(counts)) == {
        "the": 2,
        "best": 2,
        "bonus": 1,
        "open": 1,
        "roads": 1,
        "therapist": 1,
    }
    expected = [
        ("", []),
        ("the-bestpoker24.xyzzy", ["the", "best", "poker", "xyzzy"]),
        ("therapist", ["therapist"]),
    ]
    hosts = spark.createDataFrame([(host,) for host, _ in expected * 2], "host string")
    assert to_sorted_tuples(segment_hosts(hosts, counts)) == expected


def test_rules_take_precedence_with_model_as_fallback(spark, counts):
    rows = [(None, url, 1, "clash") for url, *_ in CASES]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, row int, host string"
    )
    actual = to_sorted_tuples(
        classify_urls(pages, counts, queries.URL_RULES),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == in_order(case[1:] for case in CASES)
    assert classify_urls(pages.limit(0), counts.limit(0)).isEmpty()


def test_naive_bayes_matches_hand_computed_scores(spark):
    rows = [
        (["win", "win"], True),
        (["win", "news"], False),
        (["news", "news"], False),
        (["news"], None),
    ]
    model = NaiveBayes.fit(
        spark.createDataFrame(rows, "tokens array<string>, blocked boolean")
    )
    test_df = spark.createDataFrame(
        [(["win", "win", "unseen"],), ([],)], "tokens array<string>"
    )
    odds = 2 / 3 * ((1 + 1 / 6) / (1 / 4 + 1 / 6)) ** 2
    assert [
        row.block_score for row in model.with_scores(test_df).collect()
    ] == pytest.approx([odds / (1 + odds), 0.4])


def test_supervised_model_generalises_to_unseen_hosts(spark):
    # Each synthetic hostname concatenates a class-specific word and common words. Labels have 5% noise.
    class_words = {
        True: "lucky spins prize wager slots payout".split(),
        False: "garden library recipe museum school".split(),
    }
    common_words = "best daily online world city guide home club top net".split()
    rng = random.Random(3)
    site_labels = {}
    while len(site_labels) < 600:
        blocked = rng.random() < 0.3
        words = rng.sample(
            [rng.choice(class_words[blocked]), *rng.sample(common_words, 2)], 3
        )
        site_labels["".join(words)] = blocked
    rows = [
        (
            page_id,
            f"https://{name}.example/{rng.choice(common_words)}",
            blocked != (rng.random() < 0.05),
        )
        for page_id, (name, blocked) in enumerate(site_labels.items())
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, blocked boolean")
    word_counts = count_words(
        spark.createDataFrame(
            [(" ".join([*class_words[True], *class_words[False], *common_words]),)],
            "text string",
        )
    )

    train_df = pages.where("page_id < 400")
    model = NaiveBayes.fit(
        url_filter.tokenize_urls(train_df, word_counts, seed_words=()).join(
            train_df, "page_id"
        )
    )
    actual = to_sorted_tuples(
        classify_urls(
            pages.where("page_id >= 400"), word_counts, model=model, seed_words=()
        ),
        "host",
        "verdict",
    )
    is_correct = [
        site_labels[host.removesuffix(".example")] == (verdict == "block")
        for host, verdict in actual
    ]
    assert len(is_correct) == 200 and sum(is_correct) >= 195


def test_model_blocks_only_suspicious_hosts_in_sample_pages(spark, sample_dir):
    actual = to_pandas(queries.classify_page_urls(spark, sample_dir))
    unmatched = actual[actual.rule.isna()]
    assert (
        actual.page_id.is_unique
        and len(actual) == queries.read_table(spark, sample_dir, "pages").count()
    )
    assert (unmatched.verdict == "block").any()
    assert (unmatched.verdict == "block").equals(
        unmatched.host.str.contains("casino|bets|pills|adult|ads|spam")
    )
