"""DuckDB SQL equivalents of the search plans, over views named after the input tables."""

from feverline.plans.common_sql import format_each, number
from feverline.study import KEYWORD_COLUMNS, KEYWORDS

_KEYWORD_SELECT_LIST = ", ".join(KEYWORD_COLUMNS)
_HIGH_WATER_MARK = "(SELECT coalesce(max(date), '-infinity') FROM search_history)"
_LATEST_EXTRACT_DATE = "(SELECT max(as_of) FROM search_series)"

LISTINGS = "SELECT region_id AS region, unnest(states) AS state FROM region_map"

MEMBERSHIPS = f"SELECT DISTINCT * FROM ({LISTINGS}) WHERE state IS NOT NULL"

CLEAN_HISTORY = f"SELECT date, {format_each(number('{0}') + ' AS {0}', KEYWORD_COLUMNS)}, state, region FROM search_history"

STORED_VALUES = f"""
SELECT state, keyword, date::DATE AS week_start, avg(value) AS stored
FROM (UNPIVOT ({CLEAN_HISTORY}) ON {_KEYWORD_SELECT_LIST} INTO NAME keyword VALUE value)
GROUP BY ALL
"""

SEARCH_SERIES_INGEST = f"""
SELECT as_of, state, keyword, date, value
FROM search_series
WHERE state IN (SELECT state FROM ({MEMBERSHIPS})) AND keyword IN {KEYWORDS}
  AND date BETWEEN as_of - INTERVAL 60 MONTH AND as_of
QUALIFY row_number() OVER (PARTITION BY as_of, state, keyword, date ORDER BY fetch_id DESC) = 1
"""

_PIVOTED = format_each(
    "max(value) FILTER (replace(keyword, ' ', '_') = '{0}') AS {0}", KEYWORD_COLUMNS
)

EXTRACT_PANELS = f"""
SELECT date, {_PIVOTED}, state, region, as_of
FROM ({SEARCH_SERIES_INGEST}) JOIN ({MEMBERSHIPS}) USING (state)
GROUP BY as_of, region, state, date
"""

SEARCH_PANEL_BUILD = f"SELECT * EXCLUDE (as_of) FROM ({EXTRACT_PANELS}) WHERE as_of = {_LATEST_EXTRACT_DATE}"

SEARCH_PANEL_UPDATE = f"{CLEAN_HISTORY} UNION ALL SELECT * FROM ({SEARCH_PANEL_BUILD}) WHERE date > {_HIGH_WATER_MARK}"

SEARCH_PANEL_CATCH_UP = f"""
WITH panels AS ({EXTRACT_PANELS})
SELECT * FROM panels p WHERE date > (SELECT coalesce(max(date), '-infinity') FROM panels WHERE as_of < p.as_of)
"""

HISTORY_CAUGHT_UP = f"""
SELECT *, NULL::DATE AS as_of FROM ({CLEAN_HISTORY})
UNION ALL
SELECT * FROM ({SEARCH_PANEL_CATCH_UP}) WHERE date > {_HIGH_WATER_MARK}
"""

SEARCH_STATE_CSV_EXPORT = f"""
SELECT * EXCLUDE (as_of) FROM ({EXTRACT_PANELS}) QUALIFY as_of = max(as_of) OVER (PARTITION BY state)
"""

SEARCH_PANEL_BACKFILL = f"""
SELECT * FROM ({SEARCH_PANEL_BUILD}) p
WHERE date <= {_HIGH_WATER_MARK}
  AND NOT EXISTS (SELECT 1 FROM search_history h WHERE h.state = p.state AND h.date::DATE = p.date::DATE)
"""

_STATE_WEEK_MAXIMA = f"state, date::DATE AS week_start, {format_each('max({0}) AS {0}', KEYWORD_COLUMNS)}"
_CHANGE_CONDITION = format_each(
    "coalesce(i.{0}, s.{0}) IS DISTINCT FROM s.{0}", KEYWORD_COLUMNS, " OR "
)


def upsert_extract_sql(panel_sql: str) -> str:
    """Build a query that upserts the latest extract into the panel rows returned by ``panel_sql``."""
    return f"""
SELECT state, week_start, {format_each("coalesce(i.{0}, s.{0}) AS {0}", KEYWORD_COLUMNS)},
       CASE WHEN s.state IS NULL THEN 'inserted' WHEN {_CHANGE_CONDITION} THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT {_STATE_WEEK_MAXIMA} FROM ({panel_sql}) GROUP BY ALL) s
FULL JOIN (SELECT {_STATE_WEEK_MAXIMA} FROM ({SEARCH_PANEL_BUILD}) GROUP BY ALL) i USING (state, week_start)
"""


SEARCH_PANEL_UPSERT = upsert_extract_sql(CLEAN_HISTORY)

SEARCH_STORE_AND_EXPORT = f"""
WITH updated AS MATERIALIZED ({SEARCH_PANEL_UPDATE}),
outputs AS (
    SELECT 'panel' AS output, * FROM updated
    UNION ALL
    SELECT 'state_csv', * FROM ({SEARCH_PANEL_BUILD})
    UNION ALL
    SELECT 'sorted_csv', * FROM updated WHERE (SELECT max(date) FROM updated) > {_HIGH_WATER_MARK}
)
SELECT output, state, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
       sum(list_count([{_KEYWORD_SELECT_LIST}]))::BIGINT AS value_count, coalesce(sum(list_sum([{_KEYWORD_SELECT_LIST}])), 0) AS value_sum
FROM outputs GROUP BY ALL
"""

_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{column_name}')], '') AS {column_name.replace(' ', '_')}"
    for column_name in ("date", *KEYWORDS, "state", "region")
)
_ALL_NUMERIC_CONDITION = format_each(
    "coalesce(regexp_full_match(t.{0}, '-?[0-9]+([.][0-9]+)?'), true)",
    KEYWORD_COLUMNS,
    " AND ",
)

SEARCH_FILES_RECOVER = rf"""
WITH files AS (SELECT regexp_split_to_array(content, '\r?\n') AS lines FROM search_files),
lines AS (SELECT string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS fields FROM files),
texts AS (SELECT {_FIELDS} FROM lines WHERE len(fields) = len(header))
SELECT try_cast(t.date AS TIMESTAMP) AS date, {format_each("try_cast(t.{0} AS DOUBLE) AS {0}", KEYWORD_COLUMNS)},
       state, try_cast(t.region AS BIGINT) AS region
FROM texts t
WHERE regexp_full_match(t.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(t.date AS DATE) >= DATE '0001-01-01'
  AND state IS NOT NULL AND regexp_full_match(t.region, '-?[0-9]+') AND try_cast(t.region AS BIGINT) IS NOT NULL
  AND {_ALL_NUMERIC_CONDITION}
"""

SEARCH_RESCALE = f"""
WITH fresh AS (SELECT * FROM ({SEARCH_SERIES_INGEST}) WHERE as_of = {_LATEST_EXTRACT_DATE} AND value IS NOT NULL),
factors AS (
    SELECT f.state, f.keyword, count(*) AS weeks, sum(stored) / nullif(sum(value), 0) AS factor
    FROM fresh f JOIN ({STORED_VALUES}) s
      ON s.state = f.state AND s.keyword = replace(f.keyword, ' ', '_') AND s.week_start = f.date::DATE
    GROUP BY ALL
)
SELECT state, keyword, date, value, coalesce(weeks, 0)::INTEGER AS overlap_weeks, factor, value * factor AS rescaled
FROM fresh LEFT JOIN factors USING (state, keyword)
WHERE date > {_HIGH_WATER_MARK}
"""

COMPLETE_WEEK_SAMPLES = "SELECT DISTINCT * FROM search_series WHERE NOT isnan(value) AND is_partial IS NOT TRUE"

SEARCH_FETCH_SPREAD = f"""
SELECT state, keyword, date, count(*) AS fetches, avg(value) AS mean_value, median(value) AS median_value,
       stddev_samp(value) AS sd_value, min(value) AS min_value, max(value) AS max_value
FROM ({COMPLETE_WEEK_SAMPLES})
GROUP BY ALL HAVING count(*) >= 2
"""

_ALIGNMENT_PASSES = ",".join(f"""
levels{iteration} AS (
    SELECT state, keyword, date, count(*) AS fetches, sum(value) / sum(scale) AS level
    FROM samples JOIN scales{iteration - 1} USING (state, keyword, fetch_id) GROUP BY ALL
),
scales{iteration} AS (
    SELECT state, keyword, fetch_id, sum(value) / sum(level) AS scale
    FROM samples JOIN levels{iteration} USING (state, keyword, date) GROUP BY ALL
)""" for iteration in range(1, 11))

SEARCH_FETCH_ALIGNMENT = f"""
WITH samples AS MATERIALIZED (SELECT * FROM ({COMPLETE_WEEK_SAMPLES}) WHERE value > 0),
scales0 AS (SELECT DISTINCT state, keyword, fetch_id, 1::DOUBLE AS scale FROM samples),
{_ALIGNMENT_PASSES}
SELECT state, keyword, date, fetches, 100 * level / max(level) OVER (PARTITION BY state, keyword) AS interest
FROM levels10
"""

SEARCH_REFETCH_LIST = f"""
WITH expected AS (SELECT DISTINCT state, unnest({list(KEYWORDS)}) AS keyword FROM ({MEMBERSHIPS}))
SELECT state, keyword, max(as_of) AS last_delivered
FROM expected LEFT JOIN (SELECT * FROM search_series WHERE value IS NOT NULL) USING (state, keyword)
GROUP BY ALL HAVING last_delivered IS NULL OR last_delivered < {_LATEST_EXTRACT_DATE}
"""

SEARCH_HISTORY_GAPS = f"""
WITH spans AS (
    SELECT state, min(date)::DATE AS first_day, {_HIGH_WATER_MARK}::DATE AS last_day FROM search_history GROUP BY state
),
weeks AS (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 7 DAY))::DATE AS week_start FROM spans),
expected AS (SELECT *, unnest({list(KEYWORD_COLUMNS)}) AS keyword FROM weeks),
missing AS (
    SELECT *, week_start - 7 * row_number() OVER (PARTITION BY state, keyword ORDER BY week_start)::INTEGER AS run
    FROM expected ANTI JOIN ({STORED_VALUES}) USING (state, keyword, week_start)
)
SELECT state, keyword, min(week_start) AS first_week, max(week_start) AS last_week, count(*)::INTEGER AS weeks,
       bool_or(week_start = last_day) AS still_open
FROM missing GROUP BY state, keyword, run
"""

REGION_MAP_AUDIT = f"""
WITH listed AS (
    SELECT state, count(*) AS times, list_sort(list(DISTINCT region)) AS ids
    FROM ({LISTINGS}) WHERE state IS NOT NULL GROUP BY state
)
SELECT state, coalesce(times, 0) AS listings, coalesce(ids, []) AS regions, count(date) AS history_rows,
       count(date) FILTER (NOT coalesce(list_contains(ids, region), false)) AS mistagged_rows
FROM listed FULL JOIN search_history USING (state)
GROUP BY ALL
"""
