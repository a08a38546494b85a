"""SQL fragments shared by the DuckDB queries, which favour readability over performance."""

from __future__ import annotations

from collections.abc import Iterable


def format_each(template: str, items: Iterable[object], separator: str = ", ") -> str:
    """Format ``template`` with each item and join the results with ``separator``."""
    return separator.join(template.format(item) for item in items)


def number(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def season(date_expr: str) -> str:
    """Build an expression for the start year of a date's season. Seasons start in August."""
    return f"(CASE WHEN month({date_expr}) >= 8 THEN year({date_expr}) ELSE year({date_expr}) - 1 END)::INTEGER"


def parse_date_sql(expr: str) -> str:
    """Build an expression that parses a ``yyyy-MM-dd`` string as a date, or returns null if it is invalid."""
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"(CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END)"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that returns null if either input is constant."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = format_each(
        f"max({{0}}) {non_null_filter} - min({{0}}) {non_null_filter} > 1e-10",
        (x, y),
        " AND ",
    )
    return f"(CASE WHEN {has_variance} THEN corr({x}, {y}) END)"


def least_squares_sql(training_query: str) -> str:
    """Build a query that fits a least-squares regression for each model.

    ``training_query`` must provide ``model``, ``x`` and ``y``. The result has ``model``, ``train_rows``,
    ``intercept`` and ``slopes``.

    Uses Gauss-Jordan elimination on the covariance matrix. Constant features get a coefficient of 0, but the
    solution is not necessarily minimum-norm when features are perfectly collinear.
    """
    return f"""
WITH RECURSIVE examples AS (SELECT model, list_append(x, y) AS v FROM ({training_query})),
entries AS (SELECT model, v, unnest(v) AS left_value, generate_subscripts(v, 1) AS i FROM examples),
cells AS MATERIALIZED (
    SELECT model, i, j, count(*) AS n, any_value(width) AS width, avg(right_value) AS mean,
           covar_pop(left_value, right_value) AS a
    FROM (
        SELECT model, i, left_value, len(v) AS width, unnest(v) AS right_value, generate_subscripts(v, 1) AS j
        FROM entries WHERE i < len(v)
    )
    GROUP BY model, i, j
),
eliminated AS (
    SELECT model, width, 1 AS k, i, j, a FROM cells
    UNION ALL
    SELECT model, width, k + 1, i, j, CASE WHEN i = k THEN scaled ELSE a - in_column * scaled END
    FROM (
        SELECT *,
               max(a) FILTER (i = k AND j = k) OVER (PARTITION BY model) AS corner,
               max(a) FILTER (j = k) OVER (PARTITION BY model, i) AS in_column,
               max(a) FILTER (i = k) OVER (PARTITION BY model, j) AS in_row,
               CASE WHEN corner > 1e-9 THEN in_row / corner ELSE 0 END AS scaled
        FROM eliminated WHERE k < width
    )
),
solved AS (SELECT model, list(a ORDER BY i) AS slopes FROM eliminated WHERE k = width AND j = width GROUP BY model),
centres AS (SELECT model, max(n) AS n, list(mean ORDER BY j) AS means FROM cells WHERE i = 1 GROUP BY model)
SELECT model, n AS train_rows, means[-1] - list_dot_product(means[:-2], slopes) AS intercept, slopes
FROM solved JOIN centres USING (model)
"""
