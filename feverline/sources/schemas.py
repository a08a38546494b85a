"""Explicit schemas for all inputs. Schemas are never inferred, so a missing optional column is read as null."""

from feverline.study import KEYWORD_COLUMNS

REGION_MAP = "region_id bigint, states array<string>"

SURVEILLANCE_RESPONSES = "response_id bigint, fetched_at timestamp_ntz, body string"

SURVEILLANCE_RECORD = (
    "region string, epiweek int, issue int, lag int, release_date string, "
    "num_ili bigint, num_patients bigint, num_providers bigint, wili double, ili double"
)

RESPONSE_BODY = (
    f"result int, message string, epidata array<struct<{SURVEILLANCE_RECORD}>>"
)

SURVEILLANCE = (
    "region bigint, release_date timestamp_ntz, week_start date, "
    "num_patients bigint, num_ili bigint, ili double, wili double"
)

SEARCH_SERIES = "fetch_id bigint, as_of date, state string, keyword string, date timestamp_ntz, value double, is_partial boolean"

SEARCH_PANEL = ", ".join(
    [
        "date timestamp_ntz",
        *(f"{name} double" for name in KEYWORD_COLUMNS),
        "state string",
        "region bigint",
    ]
)

SEARCH_FILES = "file_name string, saved_at timestamp_ntz, content string"

TABLES = {
    "region_map": REGION_MAP,
    "surveillance_responses": SURVEILLANCE_RESPONSES,
    "surveillance_issues": SURVEILLANCE_RECORD,
    "surveillance_history": SURVEILLANCE,
    "search_series": SEARCH_SERIES,
    "search_history": SEARCH_PANEL,
    "search_files": SEARCH_FILES,
}
