"""Test the byte-level CNN's gradient, and language identification on unseen texts."""

import numpy as np
import pytest

from feverline.llm import queries
from feverline.llm.byte_cnn import ByteCnn
from feverline.llm.language_id import (
    LanguageIdentifier,
    identify_languages,
    filter_by_language,
)
from feverline.llm.sampling import balanced_sample
from tests.compare import to_pandas, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# The syllables of two synthetic languages.
SYLLABLES = {"aa": "th an er on ing", "bb": "sch ung ü ei kt"}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (None, generate_text(seed, 50, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return LanguageIdentifier.fit(
        documents(spark, [*rows, *EDGE_CASE_TEXTS, (0, None, "cc"), (0, "123", "cc")]),
        steps=200,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        *(weights.astype(float) for weights in ByteCnn.untrained(3, (1, 3), 4, 5, rng))
    )
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    labels = np.arange(6) % 3

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(6), labels]).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        step = (
            1e-7
            * rng.normal(size=gradient.shape)
            * (network.filters != 0 if name == "filters" else 1)
        )
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


def test_prediction_uses_full_text_not_only_prefix(spark, identifier):
    mixed_text = f"{generate_text(90, 3000, SYLLABLES['aa'])} {generate_text(91, 9000, SYLLABLES['bb'])}"
    predictions = identify_languages(
        documents(
            spark, [(1, mixed_text), (2, generate_text(92, 8, SYLLABLES["aa"]).upper())]
        ),
        identifier,
    )
    assert to_sorted_tuples(predictions) == [
        (1, "bb", pytest.approx(0.76, abs=0.03)),
        (2, "aa", pytest.approx(1, abs=0.03)),
    ]


def test_only_texts_without_letters_are_undetermined_and_dropped(odd_docs, identifier):
    predictions = to_pandas(identify_languages(odd_docs, identifier))
    assert (
        identifier.languages == ["aa", "bb"]
        and len(predictions) == len(EDGE_CASE_TEXTS)
        and predictions.score.between(0, 1).all()
    )
    assert set(predictions.doc_id[predictions.lang_pred == "und"]) == {
        1,
        2,
        3,
        -(2**62),
    }
    filtered = filter_by_language(odd_docs, identifier)
    assert (filtered.columns, filtered.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_TEXTS) - 4,
    )


def test_empty_tables(odd_docs, no_docs, identifier):
    assert identify_languages(no_docs, identifier).isEmpty()
    untrained_predictions = identify_languages(
        odd_docs, LanguageIdentifier.fit(no_docs)
    )
    assert set(to_sorted_tuples(untrained_predictions, "lang_pred", "score")) == {
        ("und", 0)
    }


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "id", "IF(id < 30, 'rare', IF(id < 100, NULL, 'common')) AS label"
    )
    sample = to_sorted_tuples(balanced_sample(df, "label", 200))
    assert sample == to_sorted_tuples(balanced_sample(df.repartition(5), "label", 200))
    assert 100 < len(sample) <= 200 and [label for _, label in sample[:31]] == [
        "rare"
    ] * 30 + ["common"]


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions = to_pandas(
        queries.predict_document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    assert (
        len(predictions) > 100
        and (predictions.lang == predictions.lang_pred).mean() > 0.98
    )
