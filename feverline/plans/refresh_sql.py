"""DuckDB SQL equivalents of the weekly cycle and streaming plans, over views named after the input tables."""

from feverline.plans.backtest_sql import BACKTEST_PREDICTIONS, predictions_sql
from feverline.plans.common_sql import least_squares_sql, number, season
from feverline.plans.experiments_sql import LAST_SEASON, WITH_ROWS
from feverline.plans.features_sql import (
    COMBINED_ROWS,
    REGIONAL_SEARCH_MEANS,
    combined_rows_sql,
    weekly_features_sql,
    weekly_means_sql,
    lagged_terms_sql,
)
from feverline.plans.search_sql import (
    CLEAN_HISTORY,
    HISTORY_CAUGHT_UP,
    MEMBERSHIPS,
    SEARCH_FILES_RECOVER,
    SEARCH_PANEL_UPDATE,
    upsert_extract_sql,
)
from feverline.plans.surveillance_sql import (
    EPIWEEKS,
    LATEST_RECORDS,
    SURVEILLANCE_REFRESH,
    SURVEILLANCE_UPSERT,
)
from feverline.study import CONTROLS, SYMPTOM_KEYWORDS, TERMS

REFRESHED_FEATURES = weekly_features_sql(
    weekly_means_sql(
        combined_rows_sql(f"({SURVEILLANCE_REFRESH})", f"({SEARCH_PANEL_UPDATE})")
    )
)

WEEKLY_REFRESH = f"""
SELECT season_cutoff, lag_rule, train_rows, count(*) AS test_rows, max(week_start) AS last_week,
       sqrt(avg(sq_error)) AS rmse, avg(abs_error) AS mae, max(r2_model) AS r2_model
FROM ({predictions_sql(REFRESHED_FEATURES, ", train_rows")})
GROUP BY ALL
"""

_WITH_RECOVERED = f"""
{CLEAN_HISTORY}
UNION ALL
SELECT * FROM ({SEARCH_FILES_RECOVER}) r
WHERE NOT EXISTS (SELECT 1 FROM search_history h WHERE h.state = r.state AND h.date::DATE = r.date::DATE)
"""

_REPAIRED_PANEL = (
    f"SELECT * RENAME (week_start AS date) FROM ({upsert_extract_sql(_WITH_RECOVERED)})"
)

REPAIRED_FEATURES = weekly_features_sql(
    weekly_means_sql(
        combined_rows_sql(f"({SURVEILLANCE_UPSERT})", f"({_REPAIRED_PANEL})")
    )
)

STORE_REPAIR_REFIT = f"""
SELECT season_cutoff, lag_rule, count(o.region) AS old_rows, count(n.region) AS new_rows,
       count(*) - count(o.region) AS gained_rows, count(*) - count(n.region) AS lost_rows,
       sqrt(avg(o.sq_error)) AS old_rmse, sqrt(avg(n.sq_error)) AS new_rmse
FROM ({BACKTEST_PREDICTIONS}) o
FULL JOIN ({predictions_sql(REPAIRED_FEATURES)}) n USING (season_cutoff, lag_rule, region, week_start)
GROUP BY ALL
"""

_INTERESTS = f"[{', '.join((*TERMS, *CONTROLS))}]"

VIEW_FOLLOWS_REFRESH = f"""
WITH refreshed AS MATERIALIZED ({SURVEILLANCE_REFRESH}),
stages AS (
    SELECT 1 AS stage, * FROM ({COMBINED_ROWS})
    UNION ALL
    SELECT 2, * FROM ({combined_rows_sql("refreshed")})
    UNION ALL
    SELECT 3, * FROM ({combined_rows_sql("refreshed", f"({SEARCH_PANEL_UPDATE})")})
)
SELECT stage, region, {season("week_start")} AS season, count(*) AS n, max(week_start) AS last_week,
       avg(wili) AS mean_wili, sum(list_sum({_INTERESTS})) / sum(list_count({_INTERESTS})) AS mean_interest
FROM stages GROUP BY ALL
"""

STREAM_SURVEILLANCE_UPSERT = LATEST_RECORDS

STREAM_PANEL_APPEND = HISTORY_CAUGHT_UP

STREAM_COMBINED_JOIN = COMBINED_ROWS

STREAM_SEASON_PEAKS = f"""
WITH newest AS (
    SELECT region_id, week_start, {number("wili")} AS rate
    FROM surveillance_issues JOIN region_map ON region = 'hhs' || region_id JOIN ({EPIWEEKS}) USING (epiweek)
    QUALIFY row_number() OVER (PARTITION BY region, epiweek ORDER BY issue DESC) = 1
)
SELECT region_id AS region, {season("week_start")} AS season, count(*)::INTEGER AS weeks, max(rate) AS peak,
       first(week_start ORDER BY rate DESC, week_start) AS peak_week
FROM newest WHERE rate IS NOT NULL GROUP BY ALL
"""

STREAM_REGIONAL_INTEREST = f"""
WITH newest AS (
    SELECT * FROM search_series WHERE NOT isnan(value) AND keyword IN {SYMPTOM_KEYWORDS}
    QUALIFY row_number() OVER (PARTITION BY state, keyword, date ORDER BY as_of DESC, fetch_id DESC) = 1
)
SELECT region, date::DATE AS week_start, keyword, count(*) AS states, avg(value) AS interest
FROM newest JOIN ({MEMBERSHIPS}) USING (state)
GROUP BY ALL
"""

STREAM_EXTRACT_PROGRESS = """
SELECT as_of, state, count(DISTINCT fetch_id) AS fetches, count(DISTINCT keyword) AS keywords, count(*) AS points,
       count(*) FILTER (value IS NULL) AS null_points, count(*) FILTER (is_partial) AS partial_points,
       max(date) AS last_date
FROM (SELECT DISTINCT * FROM search_series)
GROUP BY ALL
"""

STREAM_FORECAST_SCORING = f"""
{WITH_ROWS},
fitted AS MATERIALIZED ({least_squares_sql(f"SELECT 1 AS model, x, y FROM rows WHERE season < {LAST_SEASON}")})
SELECT region, week_start, intercept + list_dot_product(past, slopes) AS predicted
FROM (SELECT 1 AS model, * FROM ({lagged_terms_sql(REGIONAL_SEARCH_MEANS)})) JOIN fitted USING (model)
"""
