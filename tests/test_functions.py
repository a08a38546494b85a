"""Tests for column expressions, using synthetic values."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feverline.functions import labels, parsing, stats, weeks
from feverline.study import Study, keyword_column
from tests import made_up


def evaluate(spark, function, data_type, values):
    df = made_up.make_dataframe(
        spark, f"value {data_type}", ({"value": value} for value in values)
    )
    return dict(map(tuple, df.select("value", function("value")).collect()))


def test_epiweek_start_returns_sunday_or_null_if_invalid(spark):
    sundays = (date(1989, 12, 31) + timedelta(weeks=offset) for offset in range(2700))
    week_starts = {made_up.epiweek(sunday): sunday for sunday in sundays}
    codes = [*range(199000, 204100), None, -5, 0, 99901, 1000001]
    assert evaluate(spark, weeks.epiweek_start, "int", codes) == {
        code: week_starts.get(code) for code in codes
    }
    assert (week_starts[200920], week_starts[201453], week_starts[202001]) == (
        date(2009, 5, 17),
        date(2014, 12, 28),
        date(2019, 12, 29),
    )


@pytest.mark.parametrize(
    ("function", "data_type", "expected"),
    [
        (
            weeks.season_of,
            "date",
            {date(2021, 7, 31): 2020, date(2021, 8, 1): 2021, date(2022, 1, 2): 2021},
        ),
        (
            weeks.season_start,
            "int",
            {2021: date(2021, 8, 1), 2022: date(2022, 8, 7), None: None},
        ),
        (
            weeks.sunday_of,
            "date",
            {
                date(2023, 10, 1): date(2023, 10, 1),
                date(2023, 10, 7): date(2023, 10, 1),
            },
        ),
        (
            weeks.week_number,
            "date",
            {date(1970, 1, 3): -1, date(1970, 1, 4): 0, date(1970, 1, 11): 1},
        ),
        (parsing.region_id, "string", {"hhs1": 1, "hhs10": 10, f"hhs{2**40}": 2**40}),
        (
            parsing.region_id,
            "string",
            dict.fromkeys(
                ["nat", "hhs", "HHS1", " hhs1", "hhs01", "hhs1\n", f"hhs{2**63}"]
            ),
        ),
        (parsing.iso_date, "string", {"2024-02-29": date(2024, 2, 29), None: None}),
        (
            parsing.iso_date,
            "string",
            dict.fromkeys(
                ["2023-02-29", "2023-1-5", "2023-01-05 ", "2023", "0000-01-01"]
            ),
        ),
        (
            parsing.whole_number,
            "string",
            {"-7": -7, "7.0": None, " 7": None, str(2**63): None},
        ),
        (
            parsing.plain_decimal,
            "string",
            {"37": 37.0, "37.5": 37.5, "<1": None, "1e2": None, "NaN": None},
        ),
        (labels.lag_rule, "int", {2: "lag2+lag3+lag4", 4: "lag4", 9: None}),
        (
            labels.lag_window,
            "string",
            {
                "lag2+lag3+lag4": "2-4 Weeks Before",
                "lag4": "4 Weeks Before",
                "lag9": None,
            },
        ),
        (
            labels.feature_lag,
            "string",
            {"flu_symptoms_region_avg_lag2": 2, "flu_region_avg": None},
        ),
        (
            labels.feature_label,
            "string",
            {"flu_symptoms_region_avg_lag2": "Flu Symptoms"},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_expression_returns_expected_values(spark, function, data_type, expected):
    assert evaluate(spark, function, data_type, expected) == expected


@pytest.mark.parametrize(
    ("function", "data_type", "value"),
    [
        (weeks.epiweek_start, "int", 202153),
        (weeks.epiweek_start, "int", 202100),
        (parsing.region_id, "string", "nat"),
    ],
)
def test_strict_parsing_error_includes_invalid_value(spark, function, data_type, value):
    with pytest.raises(PySparkException, match=str(value)):
        evaluate(
            spark, lambda column: function(column, strict=True), data_type, [value]
        )


def test_correlation_requires_two_pairs_and_non_negligible_variance(spark):
    groups = {
        "falling": [(1.0, 3.0), (2.0, 2.0), (3.0, 1.0), (None, 9.0)],
        "single": [(1.0, 2.0), (5.0, None)],
        "constant up to the last bit": [(0.3, 1.0), (0.1 + 0.2, 2.0)],
    }
    rows = (
        {"name": name, "x": x, "y": y}
        for name, pairs in groups.items()
        for x, y in pairs
    )
    grouped = made_up.make_dataframe(
        spark, "name string, x double, y double", rows
    ).groupBy("name")
    correlations = dict(
        map(tuple, grouped.agg(F.round(stats.pearson("x", "y"), 9)).collect())
    )
    assert correlations == {
        "falling": -1.0,
        "single": None,
        "constant up to the last bit": None,
    }


def test_study_orders_feature_columns_by_lag():
    study = Study(terms=("flu", keyword_column("flu-shot dose")), max_lag=2)
    assert study.features[1:3] == [
        "flu_shot_dose_region_avg_lag1",
        "flu_region_avg_lag2",
    ]
    assert (study.positions_from(2), study.positions_of("flu")) == ([2, 3], [0, 2])
    assert labels.window_name(1, study) == "1-2 Weeks Before"
    with pytest.raises(ValueError, match="lag of at least 1"):
        Study(max_lag=0)
