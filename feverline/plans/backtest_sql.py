"""DuckDB SQL equivalents of the backtest plans. The queries read views named after the input tables."""

from feverline.plans.common_sql import least_squares_sql, number, season
from feverline.plans.features_sql import FEATURES_ROW_OFFSET, FEATURES_WEEKLY
from feverline.plans.signals_sql import SEASON_PEAKS
from feverline.plans.surveillance_sql import SURVEILLANCE_KNOWN_AT_WEEK
from feverline.study import DEFAULT_STUDY

# Each rule has a minimum lag, a name, a display label and a 1-based start index into the 20-feature vector.
LAG_RULES = """[
    {'min_lag': 1, 'lag_rule': 'lag1+lag2+lag3+lag4', 'lag_window': '1-4 Weeks Before', 'start': 1},
    {'min_lag': 2, 'lag_rule': 'lag2+lag3+lag4', 'lag_window': '2-4 Weeks Before', 'start': 6},
    {'min_lag': 3, 'lag_rule': 'lag3+lag4', 'lag_window': '3-4 Weeks Before', 'start': 11},
    {'min_lag': 4, 'lag_rule': 'lag4', 'lag_window': '4 Weeks Before', 'start': 16}
]"""

CUTOFFS = "SELECT unnest(range(min(season) + 1, max(season) + 1))::INTEGER AS season_cutoff FROM rows"


def examples_sql(features_query: str) -> str:
    """Build a query that adds the lag feature vector ``x`` and the target ``y`` to each feature row."""
    return f"SELECT *, [{', '.join(DEFAULT_STUDY.features)}] AS x, wili_region_avg AS y FROM ({features_query})"


def fitted_grid_sql(features_query: str) -> str:
    """Build a WITH clause defining the examples (``rows``), model grid (``grid``) and fitted models (``fits``)."""
    training_query = (
        "SELECT model, x[start:] AS x, y FROM grid JOIN rows ON season < season_cutoff"
    )
    return f"""
WITH rows AS MATERIALIZED ({examples_sql(features_query)}),
grid AS (
    SELECT *, season_cutoff * 10 + min_lag AS model
    FROM (SELECT season_cutoff, unnest({LAG_RULES}, recursive := true) FROM ({CUTOFFS}))
),
fits AS MATERIALIZED (SELECT * FROM ({least_squares_sql(training_query)}) JOIN grid USING (model))
"""


def predictions_sql(features_query: str, extra_columns: str = "") -> str:
    """Build a query for every model's predictions on ``features_query``, followed by ``extra_columns``."""
    return f"""
{fitted_grid_sql(features_query)}
SELECT week_start, region, season_cutoff, lag_rule, y AS actual, predicted, abs(predicted - y) AS abs_error, sq_error,
       CASE WHEN count(*) OVER one_model < 2 THEN NULL
            WHEN var_pop(y) OVER one_model > 1e-20 THEN 1 - avg(sq_error) OVER one_model / var_pop(y) OVER one_model
            ELSE (max(sq_error) OVER one_model < 1e-20)::DOUBLE END AS r2_model,
       lag_window {extra_columns}
FROM (
    SELECT *, intercept + list_dot_product(x[start:], slopes) AS predicted, pow(predicted - y, 2) AS sq_error
    FROM fits JOIN rows ON season >= season_cutoff
)
WINDOW one_model AS (PARTITION BY model)
"""


MODEL_GRID = f"""
{fitted_grid_sql(FEATURES_WEEKLY)}
SELECT season_cutoff, min_lag, lag_rule, lag_window, {DEFAULT_STUDY.features}[start:] AS features,
       count(*) FILTER (is_training) AS train_rows,
       count(DISTINCT season) FILTER (is_training)::INTEGER AS train_seasons,
       count(*) FILTER (NOT is_training) AS test_rows,
       count(DISTINCT season) FILTER (NOT is_training)::INTEGER AS test_seasons
FROM (
    SELECT grid.*, season, true AS is_training FROM grid JOIN rows ON season < season_cutoff
    UNION ALL
    SELECT grid.*, season, false FROM grid JOIN rows ON season >= season_cutoff
)
GROUP BY ALL
"""

BACKTEST_PREDICTIONS = predictions_sql(FEATURES_WEEKLY)

BACKTEST_ROW_OFFSET = predictions_sql(FEATURES_ROW_OFFSET, ", doordash, postmates")

SLOPES = f"""
{fitted_grid_sql(FEATURES_WEEKLY)},
listed AS (SELECT *, unnest(slopes) AS coef, start + generate_subscripts(slopes, 1) - 1 AS place FROM fits)
SELECT season_cutoff, lag_rule,
       ['Flu', 'Fever', 'Cough', 'Flu Symptoms', 'Sore Throat'][(place - 1) % 5 + 1] AS feature,
       ((place - 1) // 5 + 1)::INTEGER AS lag, coef, lag_window, stddev_pop(x[place]) AS spread
FROM listed JOIN rows ON season < season_cutoff
GROUP BY ALL
"""

BACKTEST_COEFFICIENTS = f"""
SELECT * EXCLUDE (spread), row_number() OVER steepest_first::INTEGER AS position
FROM ({SLOPES})
WINDOW steepest_first AS (PARTITION BY season_cutoff, lag_rule ORDER BY round(coef, 9) DESC, lag, feature)
"""

BACKTEST_PUBLISH = f"""
SELECT season_cutoff, lag_rule, count(*) AS pred_rows, coef_rows, sum(predicted) AS predicted_sum, abs_coef_sum,
       max(r2_model) AS r2_model
FROM ({BACKTEST_PREDICTIONS})
JOIN (
    SELECT season_cutoff, lag_rule, count(*) AS coef_rows, sum(abs(coef)) AS abs_coef_sum FROM ({SLOPES}) GROUP BY ALL
) USING (season_cutoff, lag_rule)
GROUP BY ALL
"""

_ERROR_METRICS = "count(*) AS n, sqrt(avg(sq_error)) AS rmse, avg(abs_error) AS mae"

BACKTEST_ERROR_SUMMARY = f"""
SELECT season_cutoff, lag_rule, lag_window, {_ERROR_METRICS}, max(r2_model) AS r2_model
FROM ({BACKTEST_PREDICTIONS}) GROUP BY ALL
"""

BACKTEST_ERROR_SLICES = f"""
SELECT season_cutoff, lag_rule, area, period, {_ERROR_METRICS}
FROM (
    SELECT *, {season("week_start")}::VARCHAR AS own_season,
           unnest([region::VARCHAR, region::VARCHAR, 'all']) AS area, unnest([own_season, 'all', own_season]) AS period
    FROM ({BACKTEST_PREDICTIONS})
)
GROUP BY ALL
"""

PHASED_PREDICTIONS = f"""
SELECT p.*, season,
       CASE WHEN week_start < peak_week - 14 THEN 'before' WHEN week_start > peak_week + 14 THEN 'after'
            ELSE 'peak' END AS phase
FROM ({BACKTEST_PREDICTIONS}) p
JOIN ({SEASON_PEAKS}) k ON k.region = p.region AND k.season = {season("week_start")} AND k.series = 'wili'
"""

PEAK_PHASE_ERROR = f"""
SELECT season_cutoff, lag_rule, phase, {_ERROR_METRICS}, avg(predicted - actual) AS bias
FROM ({PHASED_PREDICTIONS}) GROUP BY ALL
"""

BEST_LAG_WINDOW = f"""
SELECT *, max(rmse) FILTER (lag_rule = 'lag4') OVER (PARTITION BY region, season_cutoff) AS lag4_rmse
FROM (
    SELECT region, season_cutoff, lag_rule, lag_window, count(*) AS n, sqrt(avg(sq_error)) AS rmse
    FROM ({BACKTEST_PREDICTIONS}) GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY region, season_cutoff ORDER BY round(rmse, 6), length(lag_rule)) = 1
"""

LARGEST_MISSES = f"""
SELECT season_cutoff, lag_rule, row_number() OVER worst_first::INTEGER AS position,
       region, week_start, actual, predicted, abs_error
FROM ({BACKTEST_PREDICTIONS})
WINDOW worst_first AS (PARTITION BY season_cutoff, lag_rule ORDER BY round(abs_error, 6) DESC, region, week_start)
QUALIFY position <= 20
"""

BACKTEST_VS_PERSISTENCE = f"""
SELECT season_cutoff, lag_rule, count(*) AS n, sqrt(avg(sq_error)) AS rmse,
       sqrt(avg(pow(wili - actual, 2))) AS naive_rmse,
       CASE WHEN naive_rmse >= 1e-9 THEN rmse / naive_rmse END AS rmse_ratio
FROM ({BACKTEST_PREDICTIONS}) p
JOIN surveillance_history h ON h.region = p.region AND h.week_start = p.week_start - 7 * lag_rule[4]::INTEGER
WHERE {number("wili")} IS NOT NULL
GROUP BY season_cutoff, lag_rule
"""

BACKTEST_VS_PUBLISHED = f"""
SELECT season_cutoff, lag_rule, count(*) AS n, sqrt(avg(sq_error)) AS rmse,
       sqrt(avg(pow(known_wili - actual, 2))) AS naive_rmse,
       CASE WHEN naive_rmse >= 1e-9 THEN rmse / naive_rmse END AS rmse_ratio,
       avg(week_start - known_week) / 7 AS mean_age
FROM ({BACKTEST_PREDICTIONS}) JOIN ({SURVEILLANCE_KNOWN_AT_WEEK}) USING (region, week_start)
WHERE known_wili IS NOT NULL
GROUP BY season_cutoff, lag_rule
"""

COEFFICIENT_STABILITY = f"""
SELECT lag_rule, feature, lag, count(*)::INTEGER AS cutoffs, avg(coef) AS mean_coef, stddev_samp(coef) AS sd_coef,
       min(coef) AS min_coef, max(coef) AS max_coef,
       count(*) FILTER (greatest(coef, earlier) > 1e-9 AND least(coef, earlier) < -1e-9)::INTEGER AS sign_changes
FROM (SELECT *, lag(coef) OVER (PARTITION BY lag_rule, feature, lag ORDER BY season_cutoff) AS earlier FROM ({SLOPES}))
GROUP BY ALL
"""

TERM_IMPORTANCE = f"""
SELECT *, dense_rank() OVER strongest_first::INTEGER AS term_rank
FROM (
    SELECT season_cutoff, lag_rule, feature, sum(coef * spread) AS net_effect, sum(abs(coef * spread)) AS total_effect
    FROM ({SLOPES}) GROUP BY ALL
)
WINDOW strongest_first AS (PARTITION BY season_cutoff, lag_rule ORDER BY round(total_effect, 6) DESC)
"""
