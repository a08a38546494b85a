"""Join regional surveillance data with state-level searches.

A search row matches every listing of its state in the region map; the panel's own ``region`` may be stale and is
ignored. Searches are joined to the map first, then to surveillance on region and week, which reduces skew by
distributing a large region across its weeks. Surveillance has one row per region and week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.functions.columns import nan_to_null, nan_to_null_exprs
from feverline.operators.joins import SALT_COLUMN, NUM_SALT_BUCKETS, salted_join
from feverline.operators.panel import STATE_WEEK_KEY, with_week_start
from feverline.operators.regions import listings
from feverline.study import CONTROLS, DEFAULT_STUDY, TERMS, Study, mean_column

REGION_WEEK_KEY = ["region", "week_start"]
VIEW_KEYWORDS = (*TERMS, *CONTROLS)


def join_searches_to_regions(
    panel: DataFrame, region_map: DataFrame, columns: Sequence[str] = VIEW_KEYWORDS
) -> DataFrame:
    """Join panel rows to each region that lists their state, converting NaN to null and keeping ``SALT_COLUMN``."""
    searches = (
        with_week_start(panel)
        .select("state", "week_start", *columns)
        .withColumns(nan_to_null_exprs(columns))
    )
    return salted_join(searches, listings(region_map), ["state"]).select(
        *REGION_WEEK_KEY, *columns, "state", SALT_COLUMN
    )


def select_weekly_rates(
    surveillance: DataFrame, target: str = DEFAULT_STUDY.target
) -> DataFrame:
    """Select the ``target`` surveillance measure by region and week, converting NaN to null."""
    return surveillance.select(*REGION_WEEK_KEY, nan_to_null(target).alias(target))


def join_rates(searches: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner join the outputs of :func:`join_searches_to_regions` and :func:`select_weekly_rates`, rate columns first."""
    return salted_join(searches, rates, REGION_WEEK_KEY).select(
        *rates.columns, *searches.drop(*REGION_WEEK_KEY, SALT_COLUMN).columns
    )


def combine_searches_and_rates(
    surveillance: DataFrame, region_map: DataFrame, panel: DataFrame
) -> DataFrame:
    """Join each search row to the illness rate of its region and week, keeping ``state``. Does not deduplicate."""
    return join_rates(
        join_searches_to_regions(panel, region_map), select_weekly_rates(surveillance)
    )


def build_view_sql(surveillance: str, region_map: str, panel: str) -> str:
    """Build the SQL equivalent of :func:`combine_searches_and_rates`, without ``state``, from three table names.

    A persistent view must be defined in SQL. The salt is derived from each row's index in its file, so predicates
    are still pushed down to the panel scan. Rates are replicated per salt bucket as one map per region and year, which
    is far smaller than one row per week. They are never broadcast: Spark would estimate their size from the source
    files and then collect all the replicas in one process.
    """
    explode_salts = f"LATERAL VIEW explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS lane"
    target = DEFAULT_STUDY.target
    return f"""
        WITH searches AS (
            SELECT state, date(date) AS week_start, year(date) AS year, int(_metadata.row_index % {NUM_SALT_BUCKETS}) AS lane,
                   {", ".join(f"nanvl({name}, double(NULL)) AS {name}" for name in VIEW_KEYWORDS)}
            FROM {panel}
        ), listings AS (
            SELECT region_id AS region, explode(states) AS state FROM {region_map}
        ), years AS (
            SELECT region, year(week_start) AS year, map_from_entries(collect_list((week_start, {target}))) AS rates
            FROM {surveillance} GROUP BY region, year(week_start)
        )
        SELECT /*+ MERGE(lane_years) */
               region, week_start, nanvl(rates[week_start], double(NULL)) AS {target}, {", ".join(VIEW_KEYWORDS)}
        FROM searches
        JOIN (SELECT * FROM listings {explode_salts}) USING (state, lane)
        JOIN (SELECT * FROM years {explode_salts}) AS lane_years USING (region, year, lane)
        WHERE map_contains_key(rates, week_start)
    """


def sum_and_count_aggs(columns: Sequence[str]) -> list[Column]:
    """Return sum and count aggregates for each column, which can be rolled up into means over larger groups."""
    return [
        agg_func(name).alias(f"{name}_{agg_func.__name__}")
        for name in columns
        for agg_func in (F.sum, F.count)
    ]


def mean_from_totals(name: str) -> Column:
    """Return an aggregate that computes a column's mean from the output of :func:`sum_and_count_aggs`."""
    return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))


def search_means(
    panel: DataFrame,
    region_map: DataFrame,
    columns: Sequence[str] = TERMS,
    broadcast_map: bool = False,
) -> DataFrame:
    """Compute the unweighted mean of each column per region and week, ignoring missing values.

    Searches are pre-aggregated to one row per state and week before the join to the region map.
    With ``broadcast_map``, a broadcast join is used instead, which avoids that shuffle.
    """
    searches = (
        with_week_start(panel)
        .select(*STATE_WEEK_KEY, *columns)
        .withColumns(nan_to_null_exprs(columns))
    )
    if broadcast_map:
        grouped = searches.join(F.broadcast(listings(region_map)), "state").groupBy(
            REGION_WEEK_KEY
        )
        return grouped.agg(*(F.avg(name).alias(mean_column(name)) for name in columns))
    state_totals = searches.groupBy(STATE_WEEK_KEY).agg(*sum_and_count_aggs(columns))
    grouped = state_totals.join(listings(region_map), "state").groupBy(REGION_WEEK_KEY)
    return grouped.agg(
        *(mean_from_totals(name).alias(mean_column(name)) for name in columns)
    )


def weekly_means(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
    broadcast_map: bool = False,
) -> DataFrame:
    """Compute the means of the study's terms and target per region and week.

    The rate is constant within a region and week, so searches are aggregated before the join. The means are already
    partitioned by the join key, so broadcasting the rates would not save a shuffle on that side.
    """
    rates = select_weekly_rates(surveillance, study.target).withColumnRenamed(
        study.target, study.label
    )
    return search_means(panel, region_map, study.terms, broadcast_map).join(
        rates.hint("merge"), REGION_WEEK_KEY
    )


def combine_with_means(
    surveillance: DataFrame, region_map: DataFrame, panel: DataFrame
) -> DataFrame:
    """Return the rows of :func:`combine_searches_and_rates` with the means for their region and week."""
    joined = salted_join(
        join_searches_to_regions(panel, region_map),
        weekly_means(surveillance, region_map, panel),
        REGION_WEEK_KEY,
    )
    rate = F.col(DEFAULT_STUDY.label).alias(DEFAULT_STUDY.target)
    return joined.select(
        *REGION_WEEK_KEY, rate, *VIEW_KEYWORDS, "state", *DEFAULT_STUDY.means
    )
