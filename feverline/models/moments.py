"""Mergeable sufficient statistics for linear models."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from feverline.functions.stats import RELATIVE_NOISE

# After a subtraction, a sum of squares below this fraction of its original value is treated as rounding error.
_CANCELLATION_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The count, means and centred cross-products of a set of rows. By convention the last column is the target.

    Cross-products stay centred during merges to avoid losing precision on large values with low variance.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        """Compute the moments of a matrix with at least one row."""
        shifted = rows - rows[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(rows), rows[0] + offset, shifted.T @ shifted)

    @classmethod
    def from_bytes(cls, data: bytes) -> Moments:
        values = np.frombuffer(data)
        num_cols = int(np.sqrt(len(values)))
        return cls(
            int(values[0]),
            values[1 : num_cols + 1],
            values[num_cols + 1 :].reshape(num_cols, num_cols),
        )

    def to_bytes(self) -> bytes:
        """Serialise the count, means and cross-products as a flat array of doubles for a binary column."""
        return np.concatenate([[self.count], self.mean, self.scatter.ravel()]).tobytes()

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def __sub__(self, subset: Moments) -> Moments:
        """Return the moments after removing the rows in ``subset``. At least one row must remain."""
        remaining = self + Moments(-subset.count, subset.mean, -subset.scatter)
        has_variance = (
            remaining.scatter.diagonal()
            > _CANCELLATION_TOLERANCE * self.scatter.diagonal()
        )
        return Moments(
            remaining.count,
            remaining.mean,
            remaining.scatter * np.outer(has_variance, has_variance),
        )

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at the given indices."""
        return Moments(
            self.count, self.mean[list(indices)], self.scatter[np.ix_(indices, indices)]
        )

    def about_zero(self) -> Moments:
        """Return the uncentred moments, for fitting a model without an intercept."""
        return Moments(
            self.count,
            np.zeros_like(self.mean),
            self.scatter + self.count * np.outer(self.mean, self.mean),
        )

    @property
    def spread(self) -> np.ndarray:
        """The population standard deviation of each column; exactly 0 for constant columns."""
        std = np.sqrt(self.scatter.diagonal() / self.count)
        return np.where(std > RELATIVE_NOISE * np.abs(self.mean), std, 0.0)


@dataclass(frozen=True)
class PeriodMoments:
    """The moments of each non-empty period. Periods are integer keys, such as seasons."""

    moments: Mapping[int, Moments]

    @classmethod
    def of(cls, periods: np.ndarray, rows: np.ndarray) -> PeriodMoments:
        """Compute the moments of ``rows`` grouped by period, where ``periods[i]`` is the period of ``rows[i]``."""
        order = np.argsort(periods, kind="stable")
        keys, starts = np.unique(periods[order], return_index=True)
        return cls(
            {
                int(period): Moments.of(group)
                for period, group in zip(keys, np.split(rows[order], starts[1:]))
            }
        )

    @classmethod
    def merged(cls, partials: Iterable[tuple[int, Moments]]) -> PeriodMoments:
        """Merge partial aggregates, keeping only one running total per period in memory."""
        totals: dict[int, Moments] = {}
        for period, partial in partials:
            totals[period] = totals[period] + partial if period in totals else partial
        return cls(totals)

    @property
    def periods(self) -> list[int]:
        return sorted(self.moments)

    @property
    def cutoffs(self) -> range:
        """All periods after the first through the last, including those without examples; empty for a single period."""
        return range(min(self.moments) + 1, max(self.moments) + 1)

    def before(self, cutoff: int) -> list[int]:
        """Return the training periods: those before ``cutoff``."""
        return [period for period in self.periods if period < cutoff]

    def since(self, cutoff: int) -> list[int]:
        """Return the test periods: those at or after ``cutoff``."""
        return [period for period in self.periods if period >= cutoff]

    def until(self, cutoff: int) -> PeriodMoments:
        """Return a ``PeriodMoments`` restricted to the periods before ``cutoff``."""
        return PeriodMoments(
            {period: self.moments[period] for period in self.before(cutoff)}
        )

    def pooled(self, periods: Iterable[int]) -> Moments:
        """Return the combined moments of one or more periods."""
        return reduce(operator.add, (self.moments[period] for period in periods))

    def split(self, cutoff: int) -> tuple[Moments, Moments]:
        """Return the pooled training moments (before ``cutoff``) and test moments (at or after it)."""
        return self.pooled(self.before(cutoff)), self.pooled(self.since(cutoff))
