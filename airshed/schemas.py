"""Explicit schemas and keys for Bronze, Silver and Gold. The library never infers a schema from JSON."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _payload_schema(measurements: tuple[str, ...]) -> StructType:
    return StructType(
        _fields(StructType(_fields(DoubleType(), *measurements)), "current")
    )


def extend_schema(schema: StructType, **extra: DataType) -> StructType:
    """Return a copy of `schema` with the `extra` columns appended."""
    return StructType(
        [
            *schema.fields,
            *(StructField(name, data_type) for name, data_type in extra.items()),
        ]
    )


# The fields that each endpoint reports under "current".
WEATHER_FIELDS = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "precipitation",
    "weather_code",
)
AIR_QUALITY_FIELDS = ("pm2_5", "pm10", "us_aqi")

# Maps each Silver measurement column to its nested field path in a Bronze envelope.
MEASUREMENT_PATHS = {
    "temperature_c": "weather_raw.current.temperature_2m",
    "humidity_pct": "weather_raw.current.relative_humidity_2m",
    "wind_speed_kmh": "weather_raw.current.wind_speed_10m",
    "precipitation_mm": "weather_raw.current.precipitation",
    "pm2_5": "air_quality_raw.current.pm2_5",
    "pm10": "air_quality_raw.current.pm10",
    "us_aqi": "air_quality_raw.current.us_aqi",
}
MEASUREMENTS = tuple(MEASUREMENT_PATHS)

CITY = ("city", "country")
CITY_DAY = (*CITY, "ingestion_date")
POSITION = ("latitude", "longitude")
READING_KEY = ("city", "ingested_at")

REGISTRY = StructType(
    _fields(LongType(), "entry_id")
    + _fields(StringType(), "name", "country")
    + _fields(DoubleType(), *POSITION)
)

BRONZE = StructType(
    _fields(StringType(), *CITY)
    + _fields(DoubleType(), *POSITION)
    + _fields(StringType(), "ingested_at")
    + _fields(_payload_schema(WEATHER_FIELDS), "weather_raw")
    + _fields(_payload_schema(AIR_QUALITY_FIELDS), "air_quality_raw")
)

FEED = extend_schema(BRONZE, message_id=LongType(), sent_at=TimestampType())

SILVER = StructType(
    _fields(StringType(), *CITY)
    + _fields(DoubleType(), *POSITION)
    + _fields(TimestampType(), "ingested_at")
    + _fields(DateType(), "ingestion_date")
    + _fields(DoubleType(), *MEASUREMENTS)
)

GOLD = StructType(
    _fields(StringType(), *CITY)
    + _fields(DateType(), "ingestion_date")
    + _fields(
        DoubleType(), "avg_temp_c", "max_temp_c", "min_temp_c", "avg_humidity_pct"
    )
    + _fields(
        DoubleType(), "avg_wind_speed_kmh", "total_precipitation_mm", "avg_us_aqi"
    )
    + _fields(LongType(), "reading_count")
    + _fields(StringType(), "aqi_category")
    + _fields(BooleanType(), "extreme_weather_flag")
)

SKIPPED_ENTRIES = StructType(
    _fields(LongType(), "run_id", "entry_id")
    + _fields(StringType(), "name", "outcome", "endpoint", "error")
    + _fields(IntegerType(), "http_status")
    + _fields(StringType(), "detail")
    + _fields(DateType(), "run_date")
)

_RULE_VIOLATIONS = StructType(
    _fields(StringType(), "column_name")
    + _fields(LongType(), "violation_count", "new_count")
    + _fields(ArrayType(StringType()), "example_cities")
)

QUALITY_REPORTS = StructType(
    _fields(LongType(), "run_id")
    + _fields(TimestampType(), "checked_at")
    + _fields(BooleanType(), "run_failed")
    + _fields(LongType(), "rows_checked")
    + _fields(StringType(), "rule_set", "check_name")
    + _fields(BooleanType(), "passed", "blocking")
    + _fields(StringType(), "status")
    + _fields(LongType(), "observed")
    + _fields(StringType(), "details")
    + _fields(ArrayType(_RULE_VIOLATIONS), "violations")
    + _fields(DateType(), "run_date")
)

DATE_VERDICTS = StructType(
    _fields(LongType(), "run_id")
    + _fields(DateType(), "ingestion_date")
    + _fields(LongType(), "row_count", "missing_cells", "out_of_range_cells")
    + _fields(BooleanType(), "published")
    + _fields(DateType(), "run_date")
)

FILE_OUTCOMES = StructType(
    _fields(StringType(), "folder", "file_name", "outcome")
    + _fields(DateType(), "run_date")
)
