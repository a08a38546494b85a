"""DuckDB SQL equivalents of the feature plans. The queries read views named after the input tables."""

from feverline.plans.common_sql import format_each, number, season
from feverline.plans.search_sql import LISTINGS, SEARCH_PANEL_UPDATE
from feverline.plans.surveillance_sql import SURVEILLANCE_UPSERT
from feverline.study import CONTROLS, DEFAULT_STUDY, TERMS

LAGS = DEFAULT_STUDY.lags
_NUMERIC_COLUMNS = [*DEFAULT_STUDY.means, *DEFAULT_STUDY.features]


def combined_rows_sql(
    surveillance_table: str = "surveillance_history",
    panel_table: str = "search_history",
) -> str:
    """Build the combined view query over the given tables, including the ``state`` column."""
    return f"""
SELECT r.region, week_start, {format_each(number("{0}") + " AS {0}", ("wili", *TERMS, *CONTROLS))}, p.state
FROM {surveillance_table} r
JOIN ({LISTINGS}) l ON l.region = r.region
JOIN {panel_table} p ON p.state = l.state AND p.date::DATE = r.week_start
"""


def weekly_means_sql(combined_query: str) -> str:
    """Build a query that averages the combined rows by region and week."""
    averages = format_each("avg({0}) AS {0}_region_avg", (*TERMS, "wili"))
    return f"SELECT region, week_start, {averages} FROM ({combined_query}) GROUP BY ALL"


def lagged_terms_sql(weekly_query: str, location_col: str = "region") -> str:
    """Build a query that concatenates the previous four weeks' ``terms`` into ``past``, per location and week.

    Rows with a missing lag week or a null lag value are dropped.
    """
    return f"""
SELECT {location_col}, day + 7 * lag AS week_start, flatten(list(terms ORDER BY lag)) AS past
FROM (SELECT {location_col}, week_start AS day, terms, unnest({list(LAGS)}) AS lag FROM ({weekly_query}))
GROUP BY ALL HAVING count(*) = {len(LAGS)} AND list_count(past) = len(past)
"""


def weekly_features_sql(means_query: str) -> str:
    """Build a query that derives the weekly features from regional weekly means."""
    terms_query = (
        f"SELECT *, [{format_each('{0}_region_avg', TERMS)}] AS terms FROM means"
    )
    lag_columns = ", ".join(
        f"past[{index}] AS {name}"
        for index, name in enumerate(DEFAULT_STUDY.features, 1)
    )
    return f"""
WITH means AS MATERIALIZED ({means_query})
SELECT * FROM (
    SELECT means.*, {season("week_start")} AS season, {lag_columns}
    FROM means JOIN ({lagged_terms_sql(terms_query)}) USING (region, week_start)
) WHERE COLUMNS(*) IS NOT NULL
"""


COMBINED_ROWS = combined_rows_sql()

COMBINED_VIEW = f"SELECT * EXCLUDE (state) FROM ({COMBINED_ROWS})"

REGIONAL_WEEKLY_MEANS = weekly_means_sql(COMBINED_ROWS)

REGIONAL_SEARCH_MEANS = f"""
SELECT l.region, date::DATE AS week_start, [{format_each(f"avg({number('{0}')})", TERMS)}] AS terms
FROM search_history JOIN ({LISTINGS}) l USING (state)
GROUP BY ALL HAVING list_count(terms) = {len(TERMS)}
"""

REGIONAL_MEANS_ATTACH = f"SELECT * FROM ({COMBINED_ROWS}) JOIN ({REGIONAL_WEEKLY_MEANS}) USING (region, week_start)"

FEATURES_WEEKLY = weekly_features_sql(REGIONAL_WEEKLY_MEANS)

COMBINED_JOIN_LOSSES = f"""
WITH listed AS ({LISTINGS}),
outcomes AS (
    SELECT 'search_history' AS source, date::DATE AS day,
           EXISTS (SELECT 1 FROM listed l WHERE l.state = p.state) AS mapped,
           EXISTS (
               SELECT 1 FROM listed l JOIN surveillance_history r USING (region)
               WHERE l.state = p.state AND r.week_start = p.date::DATE
           ) AS partnered
    FROM search_history p
    UNION ALL
    SELECT 'surveillance_history', week_start,
           EXISTS (SELECT 1 FROM listed l WHERE l.region = r.region AND l.state IS NOT NULL),
           EXISTS (
               SELECT 1 FROM listed l JOIN search_history p USING (state)
               WHERE l.region = r.region AND r.week_start = p.date::DATE
           )
    FROM surveillance_history r
)
SELECT source, {season("day")} AS season,
       CASE WHEN NOT mapped THEN 'unmapped' WHEN NOT partnered THEN 'no_partner' ELSE 'joined' END AS outcome,
       count(*) AS n
FROM outcomes GROUP BY ALL
"""

_ROW_LAGS = ", ".join(
    f"lag({term}_region_avg, {lag}) OVER in_order AS {term}_region_avg_lag{lag}"
    for lag in LAGS
    for term in TERMS
)

ROW_OFFSET_ROWS = f"""
SELECT * FROM (
    SELECT *, {season("week_start")} AS season, {_ROW_LAGS},
           [{format_each("week_start - lag(week_start, {0}) OVER in_order", LAGS)}] AS ages
    FROM (SELECT DISTINCT region, week_start, doordash, postmates FROM ({COMBINED_ROWS}))
    JOIN ({REGIONAL_WEEKLY_MEANS}) USING (region, week_start)
    WINDOW in_order AS (PARTITION BY region ORDER BY week_start, doordash NULLS FIRST, postmates NULLS FIRST)
) WHERE COLUMNS(*) IS NOT NULL
"""

FEATURES_ROW_OFFSET = f"SELECT * EXCLUDE (ages) FROM ({ROW_OFFSET_ROWS})"

LAG_LEAK_AUDIT = f"""
SELECT region, lag, count(*) AS n, count(*) FILTER (age = 0) AS same_week,
       count(*) FILTER (age > 0 AND age < 7 * lag) AS too_recent, count(*) FILTER (age = 7 * lag) AS on_time,
       count(*) FILTER (age > 7 * lag) AS too_old
FROM (SELECT region, unnest(ages) AS age, generate_subscripts(ages, 1)::INTEGER AS lag FROM ({ROW_OFFSET_ROWS}))
GROUP BY ALL
"""

UPDATED_FEATURES = weekly_features_sql(
    weekly_means_sql(
        combined_rows_sql(f"({SURVEILLANCE_UPSERT})", f"({SEARCH_PANEL_UPDATE})")
    )
)

FEATURES_INCREMENTAL_UPDATE = f"""
WITH earlier AS MATERIALIZED ({FEATURES_WEEKLY}), later AS MATERIALIZED ({UPDATED_FEATURES})
SELECT 'inserted' AS action, * FROM later ANTI JOIN earlier USING (region, week_start)
UNION ALL
SELECT 'deleted', * FROM earlier ANTI JOIN later USING (region, week_start)
UNION ALL
SELECT 'updated', later.* FROM later JOIN earlier USING (region, week_start)
WHERE {format_each("abs(later.{0} - earlier.{0}) > 1e-9", _NUMERIC_COLUMNS, " OR ")}
"""
