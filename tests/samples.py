"""Test data builders and DataFrame helpers. All cities, readings and payloads are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.plans.lake import Lake
from airshed.schemas import REGISTRY, SILVER
from airshed.sources.api import LoggedSource
from airshed.sources.runs import Run

NOON = datetime(2026, 3, 10, 12, tzinfo=UTC)
TODAY = NOON.date()
NAN = float("nan")

RESPONSES_SCHEMA = (
    "response_id bigint, run_id bigint, endpoint string, latitude double, longitude double, "
    "elapsed_ms int, http_status int, body string"
)


def noon_plus(**offset: float) -> datetime:
    """Return `NOON` offset by the given `timedelta` arguments."""
    return NOON + timedelta(**offset)


def make_hourly_runs(count: int) -> list[Run]:
    """Build hourly runs starting at `NOON`, with IDs starting at 1."""
    return [Run(i + 1, noon_plus(hours=i)) for i in range(count)]


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted(df: DataFrame, *columns: Column | str) -> list:
    """Collect sorted values for one column, or sorted tuples for several. Nulls sort first."""
    selected_df = df.select(*columns).toDF(*map(str, range(len(columns))))
    values = [
        tuple(row.values())
        for row in collect_dicts(
            selected_df.coalesce(1).sortWithinPartitions(*selected_df.columns)
        )
    ]
    return [value for (value,) in values] if len(columns) == 1 else values


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, inputs: Iterable
) -> list:
    """Evaluate the expression for each input, in order. The input column is named `x`."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [value for (value,) in df.select(expression).collect()]


def make_reading(**overrides: Any) -> dict:
    """Build a Silver row from valid defaults and the given overrides."""
    ingested_at = overrides.get("ingested_at", NOON)
    values = (
        "Aldwick",
        "XA",
        50.0,
        4.0,
        ingested_at,
        ingested_at and ingested_at.date(),
        18.0,
        55.0,
        10.0,
        0.0,
        8.0,
        12.0,
        40.0,
    )
    return dict(zip(SILVER.names, values, strict=True)) | overrides


def readings(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build a Silver DataFrame with one row per dict of `make_reading()` overrides."""
    return make_df(
        spark, SILVER, [make_reading(**overrides) for overrides in row_overrides]
    )


def make_envelope(
    city: str | None = "Aldwick",
    at: Any = NOON,
    temperature: Any = 18.0,
    aqi: Any = 40.0,
) -> dict:
    """Build a Bronze record containing every declared field."""
    weather = {
        "relative_humidity_2m": 55.0,
        "wind_speed_10m": 10.0,
        "precipitation": 0.5,
        "weather_code": 3.0,
    }
    return {
        "city": city,
        "country": "XA",
        "latitude": 50.0,
        "longitude": 4.0,
        "ingested_at": at.isoformat() if isinstance(at, datetime) else at,
        "weather_raw": {"current": {"temperature_2m": temperature, **weather}},
        "air_quality_raw": {"current": {"pm2_5": 8.0, "pm10": 12.0, "us_aqi": aqi}},
    }


def append_to_bronze(
    lake: Lake, *envelopes: dict | str, run_date: date = TODAY
) -> None:
    """Append envelopes, or raw lines, to Bronze as one file."""
    lines = [
        (envelope if isinstance(envelope, str) else json.dumps(envelope), run_date)
        for envelope in envelopes
    ]
    lake.bronze.append(
        make_df(lake.bronze.spark, "envelope string, run_date date", lines).coalesce(1)
    )


def registry(spark: SparkSession, *names: str | None) -> DataFrame:
    """Build a city registry with entry IDs starting at 1. Each entry's latitude equals its ID."""
    return make_df(
        spark,
        REGISTRY,
        [
            (entry_id, name, "XA", float(entry_id), 4.0)
            for entry_id, name in enumerate(names, 1)
        ],
    )


def make_responses(
    run_id: int, entry_id: int, temperature: Any = 18.0, **weather_overrides: Any
) -> list[dict]:
    """Build the weather and air quality responses for one `registry` entry in one run."""
    defaults = {
        "run_id": run_id,
        "latitude": float(entry_id),
        "longitude": 4.0,
        "elapsed_ms": 80,
        "http_status": 200,
    }
    weather_body = json.dumps({"current": {"temperature_2m": temperature}})
    return [
        {**defaults, "endpoint": "weather", "body": weather_body, **weather_overrides},
        {**defaults, "endpoint": "air_quality", "body": '{"current": {"us_aqi": 40}}'},
    ]


def make_logged_source(spark: SparkSession, *polls: list[dict]) -> LoggedSource:
    """Build a `LoggedSource` from the responses, assigning sequential response IDs."""
    responses = (response for poll in polls for response in poll)
    return LoggedSource(
        make_df(
            spark,
            RESPONSES_SCHEMA,
            [{"response_id": n, **response} for n, response in enumerate(responses)],
        )
    )


def read_data_files(path: str) -> dict[str, bytes]:
    """Return the contents of the data files under `path`, keyed by relative path."""
    return {
        str(file.relative_to(path)): file.read_bytes()
        for file in sorted(Path(path).rglob("part-*"))
    }
