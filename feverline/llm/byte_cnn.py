"""A small convolutional network that classifies fixed-length windows of bytes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np


class ByteCnn(NamedTuple):
    """A CNN with byte embeddings, filters of several widths, global max pooling, ReLU and a softmax output layer.

    Filters are stored as columns of one matrix sized for the widest filter; narrower filters are zero-padded.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> ByteCnn:
        fan_in = np.repeat(widths, filters_per_width) * embedding_dim
        filter_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = (
            rng.normal(size=(256, embedding_dim)),
            rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @property
    def width(self) -> int:
        return len(self.filters) // self.embedding.shape[1]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        return self._classify(self._responses(self._patches(windows)).max(axis=0))[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteCnn:
        """Return the mean cross-entropy gradient. Each filter backpropagates only via its argmax patch per window."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))
        responses = self._responses(patches)
        pooled, grad_logits = self._classify(responses.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_responses = grad_logits @ self.output.T * (pooled > 0)
        max_patches = patches[responses.argmax(axis=0), rows[:, None]]
        inputs = self.embedding[max_patches].reshape(*pooled.shape, -1)
        grad_inputs = (grad_responses[:, :, None] * self.filters.T).reshape(
            max_patches.size, -1
        )
        return ByteCnn(
            np.stack(
                [
                    np.bincount(max_patches.ravel(), grad_column, 256)
                    for grad_column in grad_inputs.T
                ],
                axis=1,
            ),
            np.einsum("wfi,wf->if", inputs, grad_responses) * (self.filters != 0),
            grad_responses.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Take one Adam step per batch of windows and labels, updating the weights in place."""
        first_moments = [np.zeros_like(param) for param in self]
        second_moments = [np.zeros_like(param) for param in self]
        for step, (learning_rate, batch) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            for param, grad, m, v in zip(
                self, self.gradient(*batch), first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return filter-width byte patches, indexed by position then window so pooling runs over contiguous rows."""
        return np.lib.stride_tricks.sliding_window_view(
            windows, self.width, axis=1
        ).swapaxes(0, 1)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, max_responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_responses + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)
