"""Synthetic test data. All figures are fictitious, and malformed payloads are intentional."""

import json
import math
import random
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feverline.sources.schemas import TABLES
from feverline.study import KEYWORD_COLUMNS, KEYWORDS

NAN = float("nan")
LARGE_REGION_ID = 2**40 + 7
EDGE_CASE_STATES = ["", " AA", "aa", 'Q"x,y', "line\nbreak\r", "Zürich/=%", "S" * 300]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def week(week_num: int) -> date:
    """Return the Sunday that starts the given week. Week 1 starts on 1 October 2023."""
    return date(2023, 10, 1) + timedelta(weeks=week_num - 1)


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts, given an input table name or a flat DDL schema. Omitted columns are null."""
    fields = (field.split() for field in TABLES.get(schema, schema).split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_dataframe(spark, schema: str, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLES.get(schema, schema)
    )


def append_table_file(data_dir, table: str, rows) -> None:
    """Write the rows as a new Parquet file in the table's directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir, tables: dict) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in TABLES:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def region_map(states_by_region: dict) -> list[dict]:
    return [
        {"region_id": region, "states": states}
        for region, states in states_by_region.items()
    ]


def make_search_point(
    state,
    keyword,
    week_num,
    value,
    fetch_id=1,
    as_of=date(2024, 1, 3),
    is_partial=False,
) -> dict:
    fetch_fields = {
        "fetch_id": fetch_id,
        "as_of": as_of,
        "state": state,
        "keyword": keyword,
    }
    return {
        **fetch_fields,
        "date": midnight(week(week_num)),
        "value": value,
        "is_partial": is_partial,
    }


def searched(state, week_num, **overrides) -> dict:
    """Build a search panel row. Unspecified keywords default to 1."""
    defaults = {
        "date": midnight(week(week_num)),
        **dict.fromkeys(KEYWORD_COLUMNS, 1.0),
        "state": state,
        "region": 2,
    }
    return {**defaults, **overrides}


def make_rate_row(region, week_num, wili) -> dict:
    return {"region": region, "week_start": week(week_num), "wili": wili}


def record(**overrides) -> dict:
    defaults = {
        "region": "hhs2",
        "epiweek": 202340,
        "issue": 202341,
        "release_date": "2023-10-13",
        "wili": 1.5,
    }
    return {**defaults, **overrides}


def make_response(response_id, body) -> dict:
    """Build a raw API response row. A list of records is wrapped in a JSON success envelope."""
    payload = (
        json.dumps({"result": 1, "message": "fine", "epidata": body})
        if isinstance(body, list)
        else body
    )
    return {
        "response_id": response_id,
        "fetched_at": datetime(2024, 1, 3, 12),
        "body": payload,
    }


def epiweek(sunday: date) -> int:
    wednesday = sunday + timedelta(3)
    return wednesday.year * 100 + (wednesday.timetuple().tm_yday - 1) // 7 + 1


@cache
def odd_tables() -> dict[str, list[dict]]:
    """Generate a small five-season dataset with every expected data quality issue. One season has no search data."""
    rng = random.Random(5)
    states_by_region = {
        1: ["AA", "BB", "BB", None, "CC", "DD", "EE"],
        2: ["CC", "FF"],
        LARGE_REGION_ID: EDGE_CASE_STATES,
        4: [],
        5: None,
    }
    states = ["AA", "BB", "CC", "DD", "EE", "FF", "FLAT", "UNLISTED", *EDGE_CASE_STATES]
    records = list(_generate_surveillance_records(rng))
    tables = {
        "region_map": region_map(
            {**states_by_region, 6: [None], 7: ["FLAT", "NEVER_SEARCHED"]}
        ),
        "surveillance_issues": records + rng.sample(records, 40),
        "surveillance_responses": list(_responses(rng, records)),
        "surveillance_history": list(_generate_rates(rng)),
        "search_history": list(_generate_search_panel(rng, states)),
        "search_series": list(_generate_search_series(rng, states)),
        "search_files": list(_files()),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _seasonal_rate(week_num: int) -> float:
    return 1 + (3 + week_num // 52 % 3) * math.exp(
        2.5 * (math.cos((week_num - 17) * 2 * math.pi / 52.18) - 1)
    )


def _maybe_inject_fault(rng, value, *faults, share=0.02):
    return rng.choice(faults) if rng.random() < share else value


def _generate_rates(rng):
    for region in (1, 2, LARGE_REGION_ID, 4, 5, 6, 7, 99):
        for week_num in range(-200, 20):
            wili = (
                0.1
                if region == 7
                else round(_seasonal_rate(week_num) + rng.random(), 1)
            )
            release_date = _maybe_inject_fault(
                rng,
                midnight(week(week_num) + timedelta(12)),
                None,
                datetime(2030, 1, 1),
                share=0.1,
            )
            counts = {
                "num_patients": _maybe_inject_fault(rng, 900, None, 0, -4),
                "num_ili": _maybe_inject_fault(rng, 20, None, -1, 1000),
            }
            row = {
                **make_rate_row(
                    region, week_num, _maybe_inject_fault(rng, wili, None, NAN)
                ),
                "release_date": release_date,
                **counts,
            }
            if rng.random() > 0.02:
                yield {**row, "ili": _maybe_inject_fault(rng, 2.2, None, NAN)}


def _generate_search_panel(rng, states):
    for state_index, state in enumerate(states):
        for week_num in (
            *range(-190 + state_index, -116),
            *range(-58, 18 - state_index % 3),
        ):
            for _ in range(_maybe_inject_fault(rng, 1, 0, 2, share=0.05)):
                values = {
                    name: float(
                        round(8 * _seasonal_rate(week_num + 1) + rng.uniform(0, 20))
                    )
                    for name in KEYWORD_COLUMNS
                }
                values |= {
                    "doordash": float(rng.randrange(3)),
                    "postmates": float(rng.randrange(3)),
                }
                values |= {"fever": 0.0, "uber_eats": None} if state == "FLAT" else {}
                row = searched(
                    state,
                    week_num,
                    **{
                        name: _maybe_inject_fault(rng, v, None, NAN)
                        for name, v in values.items()
                    },
                )
                yield {
                    **row,
                    "date": row["date"]
                    + _maybe_inject_fault(
                        rng, timedelta(), timedelta(hours=6, microseconds=1)
                    ),
                }


def _generate_search_series(rng, states):
    fetch_id = 0
    for fetch_week in (19, 21, 22, 25):
        for state in rng.sample(states, 11):
            for keyword in rng.choices([*KEYWORDS, "Flu", "flu  symptoms"], k=14):
                fetch_id += 1
                for week_num in (
                    *range(fetch_week - 262, fetch_week - 258),
                    *range(12, fetch_week + 2),
                ):
                    value = _maybe_inject_fault(
                        rng, float(rng.randrange(1, 101)), None, 0.0, share=0.1
                    )
                    is_partial = _maybe_inject_fault(rng, week_num >= fetch_week, None)
                    row = make_search_point(
                        state,
                        keyword,
                        week_num,
                        value,
                        fetch_id * 7919 % 1009,
                        week(fetch_week) + timedelta(3),
                        is_partial,
                    )
                    yield from [row] * _maybe_inject_fault(rng, 1, 0, 2, share=0.1)


def _generate_surveillance_records(rng):
    for region_label in (
        "hhs1",
        "hhs2",
        f"hhs{LARGE_REGION_ID}",
        "hhs7",
        "hhs99",
        "hhs01",
        "HHS1",
        " hhs1",
        "hhs1\n",
        "nat",
    ):
        weeks = (
            range(-160, 24)
            if region_label in ("hhs1", "hhs2", f"hhs{LARGE_REGION_ID}")
            else range(10, 20)
        )
        for week_num in weeks:
            for lag in rng.sample([0, 1, 2, 9], rng.randrange(1, 4)):
                release_date = (
                    week(week_num + lag) + timedelta(rng.choice([-9, 12, 12, 14]))
                ).isoformat()
                yield record(
                    region=region_label,
                    epiweek=epiweek(week(week_num)),
                    issue=epiweek(week(week_num + lag)),
                    lag=_maybe_inject_fault(rng, lag, None),
                    release_date=_maybe_inject_fault(
                        rng,
                        release_date,
                        None,
                        "2023-02-30",
                        "2023-1-5",
                        f"{release_date} ",
                        share=0.06,
                    ),
                    wili=_maybe_inject_fault(
                        rng,
                        round(_seasonal_rate(week_num) + rng.random(), 1),
                        None,
                        NAN,
                        share=0.05,
                    ),
                    ili=_maybe_inject_fault(rng, 2.0, None, NAN, 2.5, share=0.05),
                    num_ili=_maybe_inject_fault(rng, 20, None, -1, 2**62),
                    num_patients=_maybe_inject_fault(rng, 1000, None, 0, -3),
                )
    for epiweek_code in (202153, 202100, 202053, 200919, 200920, 99901, 1000001, -5):
        yield record(epiweek=epiweek_code)


def _responses(rng, records):
    json_records = [
        {name: value for name, value in row.items() if value == value}
        for row in records
    ]
    json_records += [
        {**row, "wili": 9.0, "issue": rng.choice([row["issue"], None])}
        for row in json_records[::25]
    ]
    rng.shuffle(json_records)
    for i in range(8):
        yield from [make_response(i, json_records[i::8] + [None, {"extra": [1]}])] * (
            1 + i % 2
        )
    valid_body = make_response(0, [record(issue=999999)])["body"]
    error_body = valid_body.replace('"result": 1', '"result": -2')
    unusable_bodies = [
        None,
        "",
        "<html>",
        valid_body[:-1],
        valid_body + "}",
        f"[{valid_body}]",
        error_body,
        '{"result":1}',
        [],
    ]
    for i, body in enumerate(unusable_bodies):
        yield make_response(100 + i, body)


def _files():
    contents = [
        "date,flu,sore throat,state,region\n2023-10-01,37,37.0,AA,1\n2023-10-08,,5,AA,1\n2023-10-08,,5,AA,1\n",
        "region,state,x,flu,flu,date\r\n2,FF,?,3,bad,2023-10-01\r\n\r\nregion,state,x,flu,flu,date\r\n2,FF,?,4",
        f"date,fever,state,region\n2023-02-30,1,AA,1\n2023-10-01,<1,AA,1\n2023-10-01, 1,AA,1\n2023-10-01,1e2,AA,1\n"
        f"2023-10-01,1,,1\n2023-10-01,1,AA,1.0\n2023-10-01,1,AA,{2**63}\n2023-10-01,1, aa ,{LARGE_REGION_ID}",
        "date,flu,state\n2023-10-01,1,AA\n",
        "date,flu,state,region",
        "",
        None,
    ]
    for i, content in enumerate(contents):
        yield {
            "file_name": f"state_{i}.csv",
            "saved_at": datetime(2024, 1, 3),
            "content": content,
        }
