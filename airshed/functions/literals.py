"""Embed small lists of settings, such as rules or poll runs, as literals in a query plan."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

Records = Iterable[Mapping[str, Any]]


def literal_array(records: Records, schema_ddl: str) -> Column:
    """Build a literal array of structs from records and a DDL schema such as "id bigint, name string"."""
    records_json = json.dumps(list(records), default=datetime.isoformat)
    return from_json(
        lit(records_json), f"array<struct<{schema_ddl}>>", {"mode": "FAILFAST"}
    )


def literal_table(spark: SparkSession, records: Records, schema_ddl: str) -> DataFrame:
    """Return the records as a DataFrame that can be evaluated without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_array(records, schema_ddl))
    )
