"""Study configuration: the tracked keywords, the predictors, their lags and the target."""

from __future__ import annotations

import re
from dataclasses import dataclass

# The tracked search keywords, spelt as in the extracts: five symptom terms, then three food-delivery controls.
SYMPTOM_KEYWORDS = ("flu", "fever", "cough", "flu symptoms", "sore throat")
CONTROL_KEYWORDS = ("doordash", "uber eats", "postmates")
KEYWORDS = SYMPTOM_KEYWORDS + CONTROL_KEYWORDS

# The control keywords included in the combined view.
CONTROLS = ("doordash", "postmates")

# Surveillance data is retained from week 20 of 2009 onward, and each search extract covers the previous five years.
FIRST_EPIWEEK = 200920
LAST_EPIWEEK = 999999
EXTRACT_MONTHS = 60

# A season runs from August to July and is identified by its start year.
SEASON_START_MONTH = 8

# A week is in the peak window if it starts at most this many days from the peak week.
PEAK_MARGIN_DAYS = 14


def keyword_column(keyword: str) -> str:
    """Return the panel column name for a keyword, replacing spaces and punctuation with underscores."""
    return re.sub(r"\W", "_", keyword)


def mean_column(series: str) -> str:
    """Return the column name for the regional weekly mean of a series."""
    return f"{series}_region_avg"


def lag_column(series: str, lag: int) -> str:
    """Return the column name for a regional mean lagged by ``lag`` steps."""
    return f"{mean_column(series)}_lag{lag}"


KEYWORD_COLUMNS = tuple(map(keyword_column, KEYWORDS))
TERMS = tuple(map(keyword_column, SYMPTOM_KEYWORDS))


@dataclass(frozen=True)
class Study:
    """Configuration of the panel predictor columns, the surveillance target column and the maximum lag in weeks."""

    terms: tuple[str, ...] = TERMS
    max_lag: int = 4
    target: str = "wili"
    season_start_month: int = SEASON_START_MONTH

    def __post_init__(self) -> None:
        if not self.terms or self.max_lag < 1 or not 1 <= self.season_start_month <= 12:
            raise ValueError(
                f"A study needs a term, a lag of at least 1 and a start month from 1 to 12: {self}"
            )

    @property
    def lags(self) -> range:
        return range(1, self.max_lag + 1)

    @property
    def label(self) -> str:
        """The label column for model training."""
        return mean_column(self.target)

    @property
    def means(self) -> list[str]:
        """The unlagged mean columns: the terms, then the target."""
        return [*map(mean_column, self.terms), self.label]

    @property
    def features(self) -> list[str]:
        """The feature columns: all terms at lag 1, then all at lag 2, and so on."""
        return [lag_column(term, lag) for lag in self.lags for term in self.terms]

    def positions_from(self, min_lag: int) -> list[int]:
        """Return the indices in ``features`` of the columns lagged by at least ``min_lag`` weeks."""
        return list(range((min_lag - 1) * len(self.terms), len(self.features)))

    def positions_of(self, *terms: str) -> list[int]:
        """Return the indices in ``features`` of every lag of the given terms."""
        return [
            index
            for index, term in enumerate(self.terms * self.max_lag)
            if term in terms
        ]


DEFAULT_STUDY = Study()
