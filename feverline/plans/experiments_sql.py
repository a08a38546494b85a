"""DuckDB SQL equivalents of the experiment plans. The queries read views named after the input tables."""

from feverline.plans.backtest_sql import (
    BACKTEST_PREDICTIONS,
    CUTOFFS,
    PHASED_PREDICTIONS,
    LAG_RULES,
    examples_sql,
)
from feverline.plans.common_sql import (
    correlation,
    format_each,
    least_squares_sql,
    number,
    season,
)
from feverline.plans.features_sql import (
    COMBINED_ROWS,
    FEATURES_WEEKLY,
    REGIONAL_SEARCH_MEANS,
    lagged_terms_sql,
)
from feverline.plans.search_sql import CLEAN_HISTORY, MEMBERSHIPS
from feverline.plans.surveillance_sql import DATED_RECORDS, SURVEILLANCE_UPSERT
from feverline.study import DEFAULT_STUDY, TERMS

WITH_ROWS = f"WITH rows AS MATERIALIZED ({examples_sql(FEATURES_WEEKLY)})"
LAST_SEASON = "(SELECT max(season) FROM rows)"


def evaluate_models_sql(trials_query: str) -> str:
    """Build a query for each model's train/test row counts and test errors.

    ``trials_query`` must provide ``model``, ``is_training``, ``x`` and ``y``.
    """
    return f"""
WITH trials AS MATERIALIZED ({trials_query})
SELECT unnest(model), * EXCLUDE (model) FROM (
    SELECT model, train_rows, count(*) AS test_rows, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
    FROM (
        SELECT *, intercept + list_dot_product(x, slopes) - y AS error
        FROM trials JOIN ({least_squares_sql("SELECT * FROM trials WHERE is_training")}) USING (model)
        WHERE NOT is_training
    )
    GROUP BY ALL
)
"""


_SINGLE_SEASON_TRAINING = """
SELECT {'train_season': season} AS model, x, y FROM rows
"""

SEASON_TRANSFER_MATRIX = f"""
{WITH_ROWS}
SELECT model.train_season AS train_season, season AS test_season, train_rows, count(*) AS test_rows,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM (
    SELECT *, intercept + list_dot_product(x, slopes) - y AS error
    FROM ({least_squares_sql(_SINGLE_SEASON_TRAINING)}) JOIN rows ON season <> model.train_season
)
GROUP BY ALL
"""

_WINDOW_TRIALS = """
SELECT {'test_season': test_season, 'window_seasons': length} AS model, season < test_season AS is_training, x, y
FROM (
    SELECT season AS test_season, unnest(generate_series(1, season - (SELECT min(season) FROM rows)))::INTEGER AS length
    FROM (SELECT DISTINCT season FROM rows)
) JOIN rows ON season BETWEEN test_season - length AND test_season
"""

TRAINING_WINDOW_SWEEP = (
    f"{WITH_ROWS} SELECT * EXCLUDE (mae) FROM ({evaluate_models_sql(_WINDOW_TRIALS)})"
)

_CHOSEN_TRAINING = "SELECT [2021, 2022] AS model, x, y FROM rows WHERE season IN model"

CHOSEN_SEASONS_BACKTEST = f"""
{WITH_ROWS}
SELECT season AS test_season, train_rows, count(*) AS test_rows, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae
FROM (
    SELECT *, intercept + list_dot_product(x, slopes) - y AS error
    FROM ({least_squares_sql(_CHOSEN_TRAINING)}) JOIN rows ON season NOT IN model
)
GROUP BY ALL
"""

_TERM_CHOICES = [
    {
        "term": term,
        "kind": kind,
        "places": [index + 1 for index in DEFAULT_STUDY.positions_of(*terms)],
    }
    for term in TERMS
    for kind, terms in (("alone", {term}), ("without", set(TERMS) - {term}))
]

_ABLATION_TRIALS = f"""
SELECT {{'season_cutoff': season_cutoff, 'term': term, 'kind': kind}} AS model, season < season_cutoff AS is_training,
       list_select(x, places) AS x, y
FROM (
    SELECT *, unnest({_TERM_CHOICES}, max_depth := 2)
    FROM (SELECT season, x, y, unnest((SELECT list(season_cutoff) FROM ({CUTOFFS}))) AS season_cutoff FROM rows)
)
"""

_ALL_LAGS_PREDICTIONS = (
    f"SELECT * FROM ({BACKTEST_PREDICTIONS}) WHERE lag_rule = 'lag1+lag2+lag3+lag4'"
)

TERM_ABLATION = f"""
{WITH_ROWS}
SELECT season_cutoff, term, test_rows, max(rmse) FILTER (kind = 'alone') AS alone_rmse,
       max(rmse) FILTER (kind = 'without') AS without_rmse, full_rmse
FROM ({evaluate_models_sql(_ABLATION_TRIALS)})
JOIN (SELECT season_cutoff, sqrt(avg(sq_error)) AS full_rmse FROM ({_ALL_LAGS_PREDICTIONS}) GROUP BY ALL) USING (season_cutoff)
GROUP BY ALL
"""

_INFLUENCE_TRIALS = f"""
SELECT {{'season_cutoff': season_cutoff, 'left_out_season': left_out}} AS model,
       season < season_cutoff AS is_training, x, y
FROM ({CUTOFFS})
JOIN (SELECT DISTINCT season AS left_out FROM rows) ON left_out < season_cutoff
JOIN rows ON season <> left_out
"""

SEASON_INFLUENCE_BACKTEST = f"""
{WITH_ROWS}
SELECT * EXCLUDE (mae)
FROM ({evaluate_models_sql(_INFLUENCE_TRIALS)})
JOIN (SELECT season_cutoff, sqrt(avg(sq_error)) AS full_rmse FROM ({_ALL_LAGS_PREDICTIONS}) GROUP BY ALL) USING (season_cutoff)
"""

_AUTOREGRESSIVE_TRIALS = f"""
SELECT {{'season_cutoff': season_cutoff, 'feature_set': unnest(['searches', 'illness', 'both'])}} AS model,
       season < season_cutoff AS is_training, unnest([r.x, rates, r.x || rates]) AS x, y
FROM (SELECT *, unnest((SELECT list(season_cutoff) FROM ({CUTOFFS}))) AS season_cutoff FROM rows) r
"""

AUTOREGRESSIVE_BACKTEST = f"""
WITH rows AS MATERIALIZED (
    SELECT region, week_start, season, x, y, list(wili ORDER BY age) AS rates
    FROM (
        SELECT e.region, e.week_start, season, x, y, age, arg_max(wili, issue) AS wili
        FROM (SELECT *, unnest([14, 21, 28]) AS age FROM ({examples_sql(FEATURES_WEEKLY)})) e
        JOIN ({DATED_RECORDS}) r ON r.region = e.region AND r.week_start = e.week_start - age
        WHERE released < e.week_start AND wili IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL HAVING count(*) = 3
)
SELECT * EXCLUDE (mae) FROM ({evaluate_models_sql(_AUTOREGRESSIVE_TRIALS)})
"""

_CONTROL_TRIALS = f"""
SELECT {{'season_cutoff': season_cutoff, 'feature_set': unnest(['terms', 'controls', 'both'])}} AS model,
       season < season_cutoff AS is_training, unnest([r.x, controls, r.x || controls]) AS x, y
FROM (SELECT *, unnest((SELECT list(season_cutoff) FROM ({CUTOFFS}))) AS season_cutoff FROM rows) r
"""

_CONTROL_MEANS = f"""
SELECT region, week_start, [avg(doordash), avg(postmates)] AS terms FROM ({COMBINED_ROWS}) GROUP BY ALL
"""

CONTROL_KEYWORD_BACKTEST = f"""
WITH rows AS MATERIALIZED (
    SELECT season, x, y, past AS controls
    FROM ({examples_sql(FEATURES_WEEKLY)}) JOIN ({lagged_terms_sql(_CONTROL_MEANS)}) USING (region, week_start)
)
SELECT * EXCLUDE (mae) FROM ({evaluate_models_sql(_CONTROL_TRIALS)})
"""

FEATURE_COLLINEARITY = f"""
{WITH_ROWS}
SELECT feature_a, feature_b, count(*) AS n, {correlation("a", "b")} AS correlation
FROM (
    SELECT feature_a, a, unnest({DEFAULT_STUDY.features}) AS feature_b, unnest(x) AS b
    FROM (SELECT x, unnest({DEFAULT_STUDY.features}) AS feature_a, unnest(x) AS a FROM rows)
)
WHERE feature_a < feature_b
GROUP BY ALL
"""

_REGION_TRIALS = f"""
SELECT {{'region': region, 'season_cutoff': season_cutoff}} AS model, season < season_cutoff AS is_training, x, y
FROM (SELECT *, unnest((SELECT list(season_cutoff) FROM ({CUTOFFS}))) AS season_cutoff FROM rows)
"""

BACKTEST_PER_REGION = f"""
{WITH_ROWS}
SELECT * EXCLUDE (mae)
FROM ({evaluate_models_sql(_REGION_TRIALS)})
JOIN (
    SELECT region, season_cutoff, sqrt(avg(sq_error)) AS pooled_rmse FROM ({_ALL_LAGS_PREDICTIONS}) GROUP BY ALL
) USING (region, season_cutoff)
WHERE train_rows >= 52
"""

_STATE_TRIALS = f"""
SELECT {{'region': region, 'state': state, 'season_cutoff': {LAST_SEASON}}} AS model,
       season < {LAST_SEASON} AS is_training, x, y
FROM rows
"""

_STATE_MEANS = f"""
SELECT state, date::DATE AS week_start, [{format_each("avg({0})", TERMS)}] AS terms FROM ({CLEAN_HISTORY}) GROUP BY ALL
"""

BACKTEST_PER_STATE = f"""
WITH rows AS MATERIALIZED (
    SELECT region, state, {season("week_start")} AS season, past AS x, wili AS y
    FROM surveillance_history JOIN ({MEMBERSHIPS}) USING (region)
    JOIN ({lagged_terms_sql(_STATE_MEANS, "state")}) USING (state, week_start)
    WHERE {number("wili")} IS NOT NULL
)
SELECT * EXCLUDE (mae) FROM ({evaluate_models_sql(_STATE_TRIALS)}) WHERE train_rows >= 52
"""

_HELD_OUT_TRIALS = f"""
SELECT {{'region': held_out}} AS model, true AS is_training, x, y
FROM (SELECT DISTINCT region AS held_out FROM rows) JOIN rows ON region <> held_out AND season < {LAST_SEASON}
UNION ALL
SELECT {{'region': region}}, false, x, y FROM rows WHERE season = {LAST_SEASON}
"""

LEAVE_REGION_OUT = (
    f"{WITH_ROWS} SELECT * FROM ({evaluate_models_sql(_HELD_OUT_TRIALS)})"
)

# 1.645 is the z-score for a two-sided 90% interval, assuming normally distributed errors.
FORECAST_INTERVAL_COVERAGE = f"""
WITH next_season AS MATERIALIZED (SELECT * FROM ({PHASED_PREDICTIONS}) WHERE season = season_cutoff),
widths AS (
    SELECT season, lag_rule,
           1.6448536269514722 * lag(sqrt(avg(sq_error))) OVER (PARTITION BY lag_rule ORDER BY season) AS half_width
    FROM next_season GROUP BY season, lag_rule
)
SELECT season, lag_rule, phase, half_width, count(*) AS n, avg((abs_error <= half_width)::DOUBLE) AS coverage
FROM next_season JOIN widths USING (season, lag_rule)
WHERE half_width IS NOT NULL
GROUP BY ALL
"""

_HORIZON_TRAINING = f"""
SELECT min_lag AS model, x[start:] AS x, y FROM (SELECT x, y, unnest({LAG_RULES}, recursive := true) FROM rows)
"""

FORECAST_NEXT_WEEKS = f"""
{WITH_ROWS},
models AS (
    SELECT *, model AS horizon, (SELECT max(date)::DATE FROM search_history) + 7 * model AS target
    FROM ({least_squares_sql(_HORIZON_TRAINING)})
),
inputs AS MATERIALIZED (
    SELECT region, horizon, target, intercept, slopes, flatten(list(terms ORDER BY week_start DESC)) AS x
    FROM models JOIN ({REGIONAL_SEARCH_MEANS}) ON target - week_start IN (7, 14, 21, 28)
    GROUP BY ALL HAVING count(*) = 5 - horizon
)
SELECT region, horizon, target AS week_start, intercept + list_dot_product(x, slopes) AS predicted FROM inputs
"""

FORECAST_VERIFICATION = f"""
SELECT region, week_start - 7 * horizon AS origin_week, horizon, week_start, predicted,
       CASE WHEN action IS NULL THEN 'pending' WHEN wili IS NULL THEN 'no_rate' ELSE 'scored' END AS status,
       wili AS actual, CASE WHEN wili IS NOT NULL THEN release_date END AS release_date, predicted - wili AS error
FROM ({FORECAST_NEXT_WEEKS}) LEFT JOIN ({SURVEILLANCE_UPSERT}) USING (region, week_start)
"""
