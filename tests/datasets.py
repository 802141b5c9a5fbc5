"""Edge-case and empty variants of a dataset. All data corruption introduced here is synthetic."""

import math
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airshed.schemas import MEASUREMENTS

TABLES = (
    "cities",
    "poll_runs",
    "api_responses",
    "recordings",
    "bronze_lines",
    "bronze_feed",
    "silver_history",
    "quality_rules",
)

_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "İzmir",
    'Say "when", then',
    "two\nlines",
    "back\\slash",
    "\U0001f327",
    "Ａ",
]
_EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 1e15, -999.0, 0.0, 0.1234567]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026-02-30T00:00:00Z",
    " 2026-04-02 ",
    "2026-04-01T23:30:00-05:00",
    "1969-12-31 23:59:59",
]
_EDGE_CASE_PAYLOADS = [
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "{}",
    "{} {}",
    '{"city": "Cut',
    "{'city': 'Quoted'}",
    "<html></html>",
]
_EDGE_CASE_COORDINATES = {
    "latitude": [None, 90.0, -90.0, 91.0, 0.0],
    "longitude": [None, 180.0, -180.0, 200.0, 0.0],
}
_EDGE_CASE_VALUES = {
    "cities": {
        "name": [None, "", "A b", "a B"],
        "country": _EDGE_CASE_NAMES,
        **_EDGE_CASE_COORDINATES,
    },
    "api_responses": {
        "http_status": [None, 399, 400],
        "elapsed_ms": [15000, 15001],
        "body": [None, *_EDGE_CASE_PAYLOADS],
    },
    "recordings": {"content": _EDGE_CASE_PAYLOADS[:5]},
    "bronze_lines": {"envelope": _EDGE_CASE_PAYLOADS},
    "bronze_feed": {
        "city": _EDGE_CASE_NAMES,
        "country": _EDGE_CASE_NAMES,
        "ingested_at": _EDGE_CASE_TIMESTAMPS,
        "weather_raw": [None, {}],
    },
    "silver_history": {
        "city": _EDGE_CASE_NAMES,
        "country": _EDGE_CASE_NAMES,
        **_EDGE_CASE_COORDINATES,
        "ingested_at": [
            None,
            datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
            datetime(2026, 3, 9, tzinfo=UTC),
        ],
        "ingestion_date": [None, date(1969, 12, 31), date(2026, 2, 28)],
        **{name: [None, *_EDGE_CASE_NUMBERS] for name in MEASUREMENTS},
        "temperature_c": _EDGE_CASE_NUMBERS,
    },
}
_ID_COLUMNS = {
    "cities": "entry_id",
    "api_responses": "response_id",
    "bronze_lines": "line_id",
}


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _add_edge_case_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    if table_name == "bronze_feed":
        # Duplicate deliveries of a message must stay identical, so they share one object.
        messages = {row["message_id"]: row for row in rows}
        rows = [messages[row["message_id"]] for row in rows]
    for column, values in _EDGE_CASE_VALUES.get(table_name, {}).items():
        for row in rng.sample(rows, max(len(rows) // 200, 2)):
            row[column] = rng.choice(values)
    if table_name in ("poll_runs", "quality_rules", "recordings"):
        return rows
    # Add skew by repeating one row until it makes up a third of the table, and duplicate a sample of rows once.
    duplicates = [rows[len(rows) // 2]] * (len(rows) // 2) + rng.sample(
        rows, len(rows) // 20
    )
    if table_name in _ID_COLUMNS:
        duplicates = [
            {**row, _ID_COLUMNS[table_name]: 10**9 + index}
            for index, row in enumerate(duplicates)
        ]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def write_edge_case_copy(data_dir: str, output_dir: Path) -> str:
    """Write a shuffled copy of the dataset with nulls, extreme values, malformed text and heavy duplication."""
    rng = random.Random(1)
    for table_name in TABLES:
        schema = pq.read_schema(f"{data_dir}/{table_name}.parquet")
        rows = _add_edge_case_rows(table_name, read_rows(data_dir, table_name), rng)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def write_empty_copy(data_dir: str, output_dir: Path) -> str:
    """Write empty tables with the dataset's schemas."""
    for table_name in TABLES:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{table_name}.parquet").empty_table(),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
