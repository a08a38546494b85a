"""DuckDB SQL equivalents of the signal plans, over views named after the input tables."""

from feverline.plans.common_sql import correlation, format_each, number, season
from feverline.plans.features_sql import REGIONAL_WEEKLY_MEANS
from feverline.plans.search_sql import MEMBERSHIPS, STORED_VALUES
from feverline.study import TERMS

_SERIES = ["wili", *TERMS]

WEEKLY_SERIES = f"""
SELECT region, {season("week_start")} AS season, week_start, wili_region_avg AS wili, unnest({_SERIES}) AS series,
       unnest([{format_each("{0}_region_avg", _SERIES)}]) AS value
FROM ({REGIONAL_WEEKLY_MEANS})
"""

WEEKLY_TERMS = f"SELECT * RENAME (series AS term, value AS interest) FROM ({WEEKLY_SERIES}) WHERE series <> 'wili'"

_BY_AREA = f"SELECT *, unnest([region::VARCHAR, 'all']) AS area FROM ({WEEKLY_TERMS})"

TERM_TRAJECTORIES = f"""
SELECT area, season, week_start, term, avg(interest) AS interest, avg(wili) AS wili FROM ({_BY_AREA}) GROUP BY ALL
"""

TERM_RANKING = f"""
SELECT *, CASE WHEN correlation IS NOT NULL
               THEN dense_rank() OVER (PARTITION BY area ORDER BY round(correlation, 6) DESC NULLS LAST)
          END::INTEGER AS term_rank
FROM (
    SELECT area, term, count(interest + wili) AS pairs, {correlation("interest", "wili")} AS correlation
    FROM ({_BY_AREA}) GROUP BY ALL
)
"""

TERM_LEAD_CORRELATION = f"""
WITH weeks AS MATERIALIZED ({WEEKLY_TERMS}),
correlations AS (
    SELECT w.region, w.term, lead_weeks, count(e.interest + w.wili) AS pairs,
           {correlation("e.interest", "w.wili")} AS correlation
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS lead_weeks FROM weeks) w
    LEFT JOIN weeks e ON e.region = w.region AND e.term = w.term AND e.week_start = w.week_start - 7 * lead_weeks
    GROUP BY ALL
)
SELECT *, correlation IS NOT NULL AND row_number() OVER best_first = 1 AS is_best
FROM correlations
WINDOW best_first AS (PARTITION BY region, term ORDER BY round(correlation, 6) DESC NULLS LAST, lead_weeks)
"""

DESEASONALIZED_CORRELATION = f"""
SELECT region, term, count(*) AS pairs,
       CASE WHEN least(var_pop(interest), var_pop(wili)) >= 1e-12 THEN corr(interest, wili) END AS raw_correlation,
       CASE WHEN least(var_pop(x), var_pop(y)) >= 1e-12 THEN corr(x, y) END AS anomaly_correlation
FROM (
    SELECT *, interest - avg(interest) OVER same_month AS x, wili - avg(wili) OVER same_month AS y
    FROM ({WEEKLY_TERMS}) WHERE interest + wili IS NOT NULL
    WINDOW same_month AS (PARTITION BY region, term, month(week_start))
)
GROUP BY ALL
"""

STATE_KEYWORD_CORRELATION = f"""
SELECT region, state, keyword, count(*) AS pairs, {correlation("stored", "wili")} AS correlation
FROM ({STORED_VALUES}) JOIN ({MEMBERSHIPS}) USING (state) JOIN surveillance_history USING (region, week_start)
WHERE {number("wili")} IS NOT NULL
GROUP BY ALL
"""

SEASON_PEAKS = f"""
SELECT region, season, series, count(*) OVER (PARTITION BY region, season, series)::INTEGER AS weeks,
       value AS peak, week_start AS peak_week
FROM ({WEEKLY_SERIES}) WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region, season, series ORDER BY round(value, 6) DESC, week_start) = 1
"""

PAIRED_PEAKS = f"""
WITH peaks AS MATERIALIZED ({SEASON_PEAKS})
SELECT region, season, t.series AS term, t.peak, w.peak AS wili_peak, (w.peak_week - t.peak_week) / 7 AS ahead
FROM peaks t JOIN peaks w USING (region, season)
WHERE t.series <> 'wili' AND w.series = 'wili'
"""

PEAK_LEAD_TIMES = f"""
SELECT season, term, count(*) AS regions, avg(ahead) AS mean_lead, median(ahead) AS median_lead,
       count(*) FILTER (ahead > 0) / count(*) AS share_ahead
FROM ({PAIRED_PEAKS}) GROUP BY ALL
"""

SEASON_INTENSITY_TRACKING = f"""
SELECT region, term, count(*)::INTEGER AS seasons, {correlation("peak", "wili_peak")} AS correlation,
       first(season ORDER BY round(wili_peak, 6), season) AS mildest_season,
       first(peak ORDER BY round(wili_peak, 6), season) / nullif(max(peak), 0) AS mild_share
FROM ({PAIRED_PEAKS}) GROUP BY ALL
"""

SEASON_ONSETS = f"""
WITH weeks AS MATERIALIZED ({WEEKLY_SERIES}),
seasons AS (SELECT region, season, series, count(value)::INTEGER AS weeks, max(value) AS peak FROM weeks GROUP BY ALL),
peaks AS (SELECT region, series, sum(peak * weeks) / sum(weeks) AS usual_peak FROM seasons GROUP BY ALL),
middles AS (SELECT region, series, median(value) AS middle FROM weeks GROUP BY ALL),
thresholds AS (
    SELECT region, series,
           avg(value) + greatest(2 * stddev_samp(value), avg(value) / 4, 0.3 * (usual_peak - avg(value))) AS threshold
    FROM weeks JOIN middles USING (region, series) JOIN peaks USING (region, series)
    WHERE round(value, 6) <= round(middle, 6)
    GROUP BY region, series, usual_peak HAVING count(*) >= 8
),
judged AS MATERIALIZED (
    SELECT region, season, series, week_start, round(value, 6) > round(threshold, 6) AS is_high
    FROM weeks JOIN thresholds USING (region, series)
),
runs AS (
    SELECT region, season, series, count(*) AS above, min(week_start) FILTER (third = week_start + 14) AS onset_week
    FROM (
        SELECT *, lead(week_start, 2) OVER (PARTITION BY region, series ORDER BY week_start) AS third
        FROM judged WHERE is_high
    )
    GROUP BY ALL
),
after_low AS (SELECT region, series, week_start + 7 AS onset_week, true AS is_seen FROM judged WHERE NOT is_high),
onsets AS MATERIALIZED (
    SELECT region, season, series,
           CASE WHEN weeks = 0 THEN 'no_values' WHEN threshold IS NULL THEN 'too_few_weeks'
                WHEN onset_week IS NULL THEN 'no_wave' WHEN is_seen THEN 'onset' ELSE 'cut_off' END AS status,
           threshold, weeks, coalesce(above, 0)::INTEGER AS weeks_above, onset_week
    FROM seasons
    LEFT JOIN thresholds USING (region, series)
    LEFT JOIN runs USING (region, season, series)
    LEFT JOIN after_low USING (region, series, onset_week)
)
SELECT o.*,
       CASE WHEN o.status = 'onset' AND w.status = 'onset' THEN (w.onset_week - o.onset_week) // 7 END AS lead_weeks
FROM onsets o JOIN onsets w ON w.region = o.region AND w.season = o.season AND w.series = 'wili'
"""

SEARCH_SURGES = f"""
WITH weekly AS MATERIALIZED (SELECT * FROM ({STORED_VALUES}) WHERE keyword IN {TERMS}),
surges AS (
    SELECT v.state, v.keyword AS term, v.week_start, v.stored AS value, median(b.stored) AS baseline
    FROM (SELECT *, unnest(range(7, 57, 7))::INTEGER AS age FROM weekly) v
    JOIN weekly b ON b.state = v.state AND b.keyword = v.keyword AND b.week_start = v.week_start - age
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 4 AND round(v.stored - median(b.stored), 6) >= 25
),
around AS (
    SELECT s.*, {number("h.wili")} AS wili
    FROM (SELECT *, unnest(range(-56, 29, 7))::INTEGER AS days FROM surges JOIN ({MEMBERSHIPS}) USING (state)) s
    LEFT JOIN surveillance_history h ON h.region = s.region AND h.week_start = s.week_start + days
)
SELECT *, wili_after / nullif(wili_baseline, 0) AS illness_ratio
FROM (
    SELECT region, state, term, week_start, value, baseline,
           CASE WHEN count(wili) FILTER (days < 0) >= 4 THEN median(wili) FILTER (days < 0) END AS wili_baseline,
           max(wili) FILTER (days >= 0) AS wili_after
    FROM around GROUP BY ALL
)
"""
