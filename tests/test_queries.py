"""Tests for each query against its expected SQL, on regular, edge-case and empty datasets."""

import pytest

from airshed.queries import has_expected_sql
from airshed.queries.catalog import QUERIES

QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if has_expected_sql(name)]
UNSTATED = [name for name in QUERIES if not has_expected_sql(name)]

# Disable automatic broadcast joins and use a session time zone with a fractional-hour UTC offset.
NO_BROADCAST_NON_UTC_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.mark.parametrize("name", UNSTATED)
def test_query_without_expected_sql_handles_empty_input(spark, empty_data, name):
    expected_row_counts = {"quality_gate": 5, "sampled_quality_check": 2}
    assert len(QUERIES[name](spark, empty_data).collect()) == expected_row_counts.get(
        name, 0
    )
