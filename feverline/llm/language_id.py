"""Language identification using a byte-level convolutional network.

Spark draws a bounded, balanced sample of labelled excerpts, which is used to train the network in NumPy. Prediction
needs no shuffle: each task splits its full texts into overlapping windows and runs them through the network in batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.llm.byte_cnn import ByteCnn
from feverline.llm.sampling import balanced_sample
from feverline.llm.text import END, TokenStream, transform_in_chunks, lengths_to_offsets

UNDETERMINED = "und"

WINDOW_BYTES = 96

_WINDOWS_PER_BATCH = 32
_SHORTEST_TRAINING_WINDOW = 12
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label for each of its output classes."""

    languages: list[str]
    network: ByteCnn

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_texts: int = 4000,
        excerpt_chars: int = 2000,
        steps: int = 1500,
        widths: Sequence[int] = (2, 3, 4),
        filters_per_width: int = 16,
        embedding_dim: int = 8,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train a model to predict ``lang`` from ``text``, skipping rows with no language or no letters.

        The sample holds at most ``max_texts`` excerpts of up to ``excerpt_chars`` characters, taken at random offsets.
        """
        max_offset = F.greatest(F.char_length("text") - excerpt_chars, F.lit(0))
        excerpt = F.substr(
            "text", F.pmod(F.hash("text"), max_offset + 1) + 1, F.lit(excerpt_chars)
        )
        sample = balanced_sample(
            docs.select(F.col("lang").cast("string"), excerpt.alias("text")),
            "lang",
            max_texts,
        )
        sample = (
            sample.filter(F.col("text").rlike(_LETTER))
            .orderBy("lang", "text")
            .toArrow()
        )
        languages, labels = np.unique(
            np.array(sample["lang"].to_pylist(), object), return_inverse=True
        )
        rng = np.random.default_rng(seed)
        network = ByteCnn.untrained(
            max(len(languages), 1), widths, filters_per_width, embedding_dim, rng
        )
        if len(languages) > 1:
            batches = _training_batches(
                TokenStream.of(sample["text"].combine_chunks()), labels, rng
            )
            network.train(batches, np.linspace(0.02, 0, steps, endpoint=False).tolist())
        return cls(languages.tolist(), network)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, that language's mean probability over all bytes of the text.

        Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model was fitted on no languages.
        """
        return transform_in_chunks(
            text, lambda: self._predict, "lang_pred string, score double"
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        stream = TokenStream.of(texts)
        offsets = stream.text_offsets
        stride = WINDOW_BYTES - self.network.width + 1
        num_windows = -(-np.diff(offsets) // stride)
        text_idx = np.repeat(np.arange(len(texts)), num_windows)
        window_offsets = lengths_to_offsets(num_windows)[:-1]
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - window_offsets[text_idx]) * stride
        )
        remaining = offsets[text_idx + 1] - starts
        batches = np.array_split(
            _extract_windows(stream.data, starts, remaining),
            -(-len(text_idx) // _WINDOWS_PER_BATCH),
        )
        weighted_probs = (
            np.concatenate(list(map(self.network.probabilities, batches)))
            * np.minimum(remaining, stride)[:, None]
        )
        class_scores = np.add.reduceat(weighted_probs, window_offsets)

        has_letter = regex.compile(_LETTER).search
        is_classifiable = np.array(
            [
                bool(self.languages and has_letter(text or ""))
                for text in texts.to_pylist()
            ]
        )
        language = pa.array([UNDETERMINED, *self.languages]).take(
            (class_scores.argmax(axis=1) + 1) * is_classifiable
        )
        score = class_scores.max(axis=1) / class_scores.sum(axis=1) * is_classifiable
        return pa.record_batch(
            {"lang_pred": language, "score": score}
        ).to_struct_array()


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row."""
    return docs.select("doc_id", identifier.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the full rows predicted as one of ``languages`` (default: all known) that score at least ``min_score``."""
    prediction = identifier.predict("text")
    allowed_languages = list(identifier.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one fixed-size byte window per start offset, padded with ``END`` beyond its length."""
    padded = np.concatenate([data, np.full(WINDOW_BYTES, END, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = END
    return windows


def _training_batches(
    stream: TokenStream, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and labels indefinitely, truncating about half to simulate short texts."""
    offsets = stream.text_offsets
    batches_per_draw = 256
    while True:
        starts = rng.integers(
            len(stream.data), size=batches_per_draw * _WINDOWS_PER_BATCH
        )
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        lengths = rng.integers(
            _SHORTEST_TRAINING_WINDOW, 2 * WINDOW_BYTES, size=len(starts)
        )
        windows = _extract_windows(
            stream.data, starts, np.minimum(lengths, offsets[text_idx + 1] - starts)
        )
        yield from zip(
            np.split(windows, batches_per_draw),
            np.split(labels[text_idx], batches_per_draw),
        )
