"""DuckDB SQL equivalents of the surveillance plans, run against views named after the input tables."""

from feverline.plans.common_sql import number, parse_date_sql, season

# Epiweek calendar for the years 1000 to 9999. A week belongs to the year of its Wednesday.
EPIWEEKS = """
SELECT (year(wednesday) * 100 + (dayofyear(wednesday) - 1) // 7 + 1)::INTEGER AS epiweek,
       wednesday::DATE - 3 AS week_start
FROM generate_series(DATE '1000-01-01', DATE '9999-12-31', INTERVAL 7 DAY) AS days(wednesday)
"""

PARSED_RESPONSES = """
SELECT response_id, fetched_at, (envelope->>'result')::INTEGER AS result, envelope->>'message' AS message,
       CASE WHEN json_type(envelope->'epidata') = 'ARRAY' THEN (envelope->'epidata')::JSON[] END AS epidata,
       CASE WHEN envelope IS NULL THEN 'unreadable'
            WHEN result IS DISTINCT FROM 1 THEN 'failed'
            WHEN epidata IS NULL THEN 'no_data'
            ELSE 'ok' END AS verdict
FROM (
    SELECT DISTINCT response_id, fetched_at,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS envelope
    FROM surveillance_responses
)
"""

RESPONSE_VALIDATION = f"""
SELECT response_id, fetched_at, verdict, result, message, len(epidata)::INTEGER AS records FROM ({PARSED_RESPONSES})
"""

SCOPED_RECORDS = f"""
WITH fields AS (
    SELECT response_id, place, record->>'region' AS label, (record->>'epiweek')::INTEGER AS epiweek,
           (record->>'issue')::INTEGER AS issue, record->>'release_date' AS release_text,
           (record->>'num_patients')::BIGINT AS num_patients, (record->>'num_ili')::BIGINT AS num_ili,
           (record->>'ili')::DOUBLE AS ili, (record->>'wili')::DOUBLE AS wili
    FROM (
        SELECT response_id, unnest(epidata) AS record, (generate_subscripts(epidata, 1) - 1)::INTEGER AS place
        FROM ({PARSED_RESPONSES}) WHERE verdict = 'ok'
    )
)
SELECT fields.*, region_id AS region, week_start, {parse_date_sql("release_text")}::TIMESTAMP AS release_date
FROM fields JOIN region_map ON label = 'hhs' || region_id LEFT JOIN ({EPIWEEKS}) USING (epiweek)
WHERE epiweek BETWEEN 200920 AND 999999
"""

LATEST_RECORDS = f"""
SELECT region, release_date, week_start, num_patients, num_ili, ili, wili, issue, response_id
FROM ({SCOPED_RECORDS})
WHERE week_start IS NOT NULL AND (release_text IS NULL OR release_date IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY region, week_start ORDER BY issue DESC NULLS LAST, response_id DESC, place DESC
) = 1
"""

SURVEILLANCE_REFRESH = f"SELECT * EXCLUDE (issue, response_id) FROM ({LATEST_RECORDS})"

SURVEILLANCE_UPSERT = f"""
WITH candidates AS (
    SELECT *, true AS incoming FROM ({SURVEILLANCE_REFRESH})
    UNION ALL
    SELECT region, release_date, week_start, num_patients, num_ili, {number("ili")}, {number("wili")}, false
    FROM surveillance_history
)
SELECT * EXCLUDE (incoming),
       CASE WHEN NOT incoming THEN 'kept'
            WHEN count(*) OVER (PARTITION BY region, week_start) = 1 THEN 'inserted'
            ELSE 'replaced' END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY region, week_start ORDER BY release_date DESC NULLS LAST, incoming DESC) = 1
"""

SURVEILLANCE_RECORD_CHECKS = f"""
SELECT DISTINCT * FROM (
    SELECT region, epiweek, issue, unnest([
        CASE WHEN NOT regexp_full_match(region, 'hhs[1-9][0-9]*') THEN 'bad_region' END,
        CASE WHEN week_start IS NULL THEN 'bad_week' END,
        CASE WHEN release_date IS NOT NULL AND {parse_date_sql("release_date")} IS NULL THEN 'bad_release_date' END,
        CASE WHEN wili IS NULL OR isnan(wili) THEN 'missing_wili' END,
        CASE WHEN num_ili < 0 OR num_patients < 0 OR num_ili > num_patients THEN 'bad_counts' END,
        CASE WHEN num_patients > 0 AND abs({number("ili")} - 100 * num_ili::DOUBLE / num_patients) > 0.01
             THEN 'ili_mismatch' END
    ]) AS problem
    FROM surveillance_issues LEFT JOIN ({EPIWEEKS}) USING (epiweek)
) WHERE problem IS NOT NULL
"""

EPIWEEK_CALENDAR = f"""
SELECT epiweek, week_start, {season("week_start")} AS season, count(*) AS records
FROM (SELECT DISTINCT * FROM surveillance_issues) LEFT JOIN ({EPIWEEKS}) USING (epiweek)
GROUP BY ALL
"""

SURVEILLANCE_REVISIONS = f"""
WITH reports AS (SELECT DISTINCT * FROM surveillance_issues WHERE {number("wili")} IS NOT NULL),
finals AS (
    SELECT region, epiweek, max(issue) AS last_issue, arg_max(wili, issue) AS last_wili FROM reports GROUP BY ALL
)
SELECT lag, count(*) AS reports, count(*) FILTER (last_wili <> wili) AS changed, avg(last_wili - wili) AS mean_revision,
       avg(abs(last_wili - wili)) AS mean_abs_revision, max(abs(last_wili - wili)) AS max_abs_revision
FROM reports JOIN finals USING (region, epiweek)
WHERE issue < last_issue AND lag IS NOT NULL
GROUP BY lag
"""

DATED_RECORDS = f"""
SELECT DISTINCT region_id AS region, {parse_date_sql("release_date")} AS released, week_start, epiweek, issue,
       num_patients, num_ili, {number("ili")} AS ili, {number("wili")} AS wili
FROM surveillance_issues JOIN region_map ON region = 'hhs' || region_id JOIN ({EPIWEEKS}) USING (epiweek)
WHERE released IS NOT NULL
"""

SURVEILLANCE_AS_OF = f"""
SELECT region, released::TIMESTAMP AS release_date, week_start, num_patients, num_ili, ili, wili, issue
FROM ({DATED_RECORDS})
WHERE epiweek >= 200920 AND released <= DATE '2024-01-15'
QUALIFY issue = max(issue) OVER (PARTITION BY region, week_start)
"""

SURVEILLANCE_KNOWN_AT_WEEK = f"""
WITH records AS (SELECT * FROM ({DATED_RECORDS}) WHERE wili IS NOT NULL),
weeks AS (SELECT region, week_start, arg_max(wili, issue) AS final_wili FROM records GROUP BY ALL),
looked_up AS (
    SELECT w.*, max({{'week': r.week_start, 'issue': r.issue, 'wili': r.wili}}) AS known
    FROM weeks w
    LEFT JOIN records r ON r.region = w.region AND r.week_start < w.week_start AND r.released < w.week_start
    GROUP BY ALL
)
SELECT region, week_start, final_wili, known.week AS known_week, known.issue AS known_issue, known.wili AS known_wili
FROM looked_up
"""

NATIONAL_WEEKLY_ILLNESS = f"""
SELECT week_start, count(*) AS regions, sum(h.num_patients)::BIGINT AS num_patients, sum(h.num_ili)::BIGINT AS num_ili,
       100 * sum(h.num_ili) / sum(h.num_patients) AS ili, sum(h.wili * h.num_patients) / sum(h.num_patients) AS wili
FROM surveillance_history h
WHERE h.num_patients > 0 AND h.num_ili BETWEEN 0 AND h.num_patients AND {number("h.wili")} IS NOT NULL
GROUP BY week_start
"""

REGION_SEASON_BURDEN = f"""
WITH levels AS (
    SELECT region, {season("week_start")} AS season, count(*)::INTEGER AS weeks, avg(wili) AS mean_wili,
           max(wili) AS max_wili
    FROM surveillance_history WHERE {number("wili")} IS NOT NULL GROUP BY ALL
)
SELECT l.*, rank() OVER (PARTITION BY l.season ORDER BY round(l.mean_wili, 9) DESC) AS season_rank,
       earlier.mean_wili AS previous_mean_wili
FROM levels l LEFT JOIN levels earlier ON earlier.region = l.region AND earlier.season = l.season - 1
"""
