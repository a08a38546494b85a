"""Dashboard display labels for lag rules and features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feverline.functions.columns import ColumnOrName, as_column
from feverline.study import DEFAULT_STUDY, Study, mean_column


def rule_name(min_lag: int, study: Study = DEFAULT_STUDY) -> str:
    """Return the name of the rule that uses every lag from ``min_lag`` up, such as ``lag3+lag4``."""
    return "+".join(f"lag{lag}" for lag in range(min_lag, study.max_lag + 1))


def window_name(min_lag: int, study: Study = DEFAULT_STUDY) -> str:
    """The caption of that rule, such as ``3-4 Weeks Before`` or ``4 Weeks Before``."""
    lag_range = (
        str(min_lag) if min_lag == study.max_lag else f"{min_lag}-{study.max_lag}"
    )
    return f"{lag_range} Weeks Before"


def _map_lookup(key: ColumnOrName, mapping: dict) -> Column:
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.try_element_at(map_col, as_column(key))


def lag_rule(min_lag: ColumnOrName, study: Study = DEFAULT_STUDY) -> Column:
    """Map each row's minimum lag to its rule name, or null for a lag outside the study."""
    return _map_lookup(min_lag, {lag: rule_name(lag, study) for lag in study.lags})


def lag_window(rule: ColumnOrName, study: Study = DEFAULT_STUDY) -> Column:
    """Map each row's rule name to its display label, or null for an unknown rule."""
    return _map_lookup(
        rule, {rule_name(lag, study): window_name(lag, study) for lag in study.lags}
    )


def feature_lag(feature: ColumnOrName) -> Column:
    """Extract the lag from a feature name: 2 for ``flu_symptoms_region_avg_lag2``."""
    return F.substring_index(feature, "_lag", -1).try_cast("int")


def feature_label(feature: ColumnOrName) -> Column:
    """Extract the search term from a feature name: ``Flu Symptoms`` for ``flu_symptoms_region_avg_lag2``."""
    term = F.substring_index(feature, mean_column(""), 1)
    return F.initcap(F.translate(term, "_", " "))
