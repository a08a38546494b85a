"""Test text normalisation, lexicon matching and lexicon fitting. The insults and their obfuscations are synthetic."""

import math

import pytest

from feverline.llm import queries
from feverline.llm.folding import TextNormaliser
from feverline.llm.toxicity import LENGTH_PADDING, Lexicon, drop_toxic, score_toxicity
from tests.compare import to_pandas, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon.of(
    {"idiot": 40.0, "trash": 20.0, "moron*": 30.0, "shut up": 10.0}, ["trash can"]
)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T!!", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id\u200bïót", "idiot"),
        ("$tup!d$$$", "stupid"),
        ("10s3r,tr@sh", "loser trash"),
    ],
)
def test_normalises_obfuscated_spellings(disguised, plain):
    assert TextNormaliser()(disguised) == TextNormaliser()(plain)


def test_normalisation_preserves_numbers():
    assert TextNormaliser()("Pay $455, or 10!") == " pay 455 or 10 "


def test_scores_match_hand_computed_values(spark):
    weights = {
        "You 1d10t, idiot": 80,
        "a trash can of trash": 20,
        "moronic oxymoron idiotic": 30,
        "SHUT\nUP": 10,
        f"{generate_text(0, 5000)} idiot": 40,
    }
    actual = to_sorted_tuples(
        score_toxicity(documents(spark, enumerate(weights)), LEXICON), "doc_id", "score"
    )
    log_odds = (
        weight / math.sqrt(len(text.split()) + LENGTH_PADDING) - 3
        for text, weight in weights.items()
    )
    assert [score for _, score in actual] == pytest.approx(
        [1 / (1 + math.exp(-value)) for value in log_odds]
    )


def test_edge_cases_are_not_flagged_and_empty_input_is_handled(
    spark, odd_docs, no_docs
):
    for lexicon in (
        LEXICON,
        Lexicon.fit(no_docs, spark.createDataFrame([], LABELS_SCHEMA)),
    ):
        assert to_sorted_tuples(score_toxicity(odd_docs, lexicon), "predicted") == [
            (0,)
        ] * len(EDGE_CASE_TEXTS)
    assert to_sorted_tuples(drop_toxic(odd_docs, LEXICON)) == to_sorted_tuples(odd_docs)
    assert score_toxicity(no_docs, LEXICON).isEmpty()


def test_fit_learns_terms_and_exceptions_but_ignores_words_from_duplicated_text(spark):
    toxic = [
        f"{generate_text(n, 20)} grub {generate_text(n + 500, 20)} grub {n}"
        for n in range(60)
    ]
    toxic += [f"a much copied rant about teapots, grub grub {n}" for n in range(200)]
    clean = [generate_text(n, 40) for n in range(1000, 1400)] + [
        f"{generate_text(n, 9)} grub screw grub screw" for n in range(8)
    ]
    labels = [(100 + n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels += [(None, 1), (1, 1), (2, None), (100, 1)]
    train_df = documents(spark, [*enumerate(toxic + clean, 100), *EDGE_CASE_TEXTS])
    lexicon = Lexicon.fit(train_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    texts = [
        "you 9rub, you GRUB",
        "one grub screw, another grub screw",
        "a rant about teapots",
    ]
    test_df = documents(spark, enumerate(texts))
    assert to_sorted_tuples(
        score_toxicity(test_df, lexicon), "doc_id", "predicted"
    ) == [(0, 1), (1, 0), (2, 0)]


def test_fit_learns_only_stems_shared_by_multiple_words(spark):
    suffixes = ["ish", "ard", "ous", "let"]
    toxic = [
        f"{generate_text(n, 20)} pathetic {generate_text(n + 500, 20)} grob{suffixes[n % 4]}"
        for n in range(60)
    ]
    clean = [generate_text(n, 40) for n in range(1000, 1400)]
    labels = spark.createDataFrame(
        [(n, int(n < len(toxic))) for n in range(len(toxic + clean))], LABELS_SCHEMA
    )
    lexicon = Lexicon.fit(documents(spark, enumerate(toxic + clean)), labels)
    test_df = documents(
        spark,
        enumerate(
            [
                "pathetic, just pathetic",
                "you grobby grobnik",
                "a path joins the pathway",
            ]
        ),
    )
    assert to_sorted_tuples(
        score_toxicity(test_df, lexicon), "doc_id", "predicted"
    ) == [(0, 1), (1, 1), (2, 0)]


def test_held_out_recall_and_false_positive_rate_on_sample_documents(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    actual = to_pandas(
        queries.score_document_toxicity(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    assert (
        actual.predicted[actual.toxic == 1].mean() > 0.6
        and actual.predicted[actual.toxic == 0].mean() < 0.02
    )
