"""Data quality rules defined in code or in a configuration file. For rules stored in tables, see `rule_tables`."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from typing import Any

from airshed.functions.values import FRESHNESS_LIMIT, PLAUSIBLE_RANGES

# The five checks, in report order.
CHECKS = ("completeness", "schema", "value_ranges", "freshness", "row_count")


@dataclass(frozen=True)
class Rule:
    """A data quality expectation for a table. Which fields apply depends on `check_name`.

    completeness: the column exists and contains no nulls or NaNs.
    schema: the column exists and the kind name of its data type contains `expected_kind`.
    value_ranges: no value is below `low` or above `high`; an omitted bound is not enforced.
    freshness: the column's latest value is at most `threshold` minutes old.
    row_count: there are at least `threshold` rows.
    """

    check_name: str
    column_name: str | None = None
    expected_kind: str | None = None
    low: float | None = None
    high: float | None = None
    threshold: int | None = None
    rule_set: str = "default"
    rule_id: int | None = None


DEFAULT_RULES = (
    Rule("completeness", "city"),
    Rule("completeness", "country"),
    Rule("completeness", "ingested_at"),
    Rule("completeness", "temperature_c"),
    Rule("schema", "temperature_c", expected_kind="floating"),
    Rule("schema", "humidity_pct", expected_kind="floating"),
    Rule("schema", "city", expected_kind="string"),
    *(
        Rule(
            "value_ranges",
            name,
            low=PLAUSIBLE_RANGES[name][0],
            high=PLAUSIBLE_RANGES[name][1],
        )
        for name in ("temperature_c", "humidity_pct", "us_aqi")
    ),
    Rule("freshness", "ingested_at", threshold=FRESHNESS_LIMIT // timedelta(minutes=1)),
    Rule("row_count", threshold=1),
)

_SECTION_PARSERS = {
    "required_columns": lambda names: [Rule("completeness", name) for name in names],
    "expected_types": lambda kinds: [
        Rule("schema", name, expected_kind=kind) for name, kind in kinds.items()
    ],
    "value_ranges": lambda ranges: [
        Rule("value_ranges", name, low=low, high=high)
        for name, (low, high) in ranges.items()
    ],
    "freshness": lambda config: [
        Rule("freshness", config["column"], threshold=config["max_age_minutes"])
    ],
    "expected_min_rows": lambda min_rows: [Rule("row_count", threshold=min_rows)],
}


def rules_from_config(config: Mapping[str, Any]) -> list[Rule]:
    """Parse rules from a mapping in the `config/rules.json` format. All sections are optional."""
    unknown_sections = sorted(set(config) - set(_SECTION_PARSERS))
    if unknown_sections:
        raise ValueError(
            f"unknown rule sections {unknown_sections}; known are {list(_SECTION_PARSERS)}"
        )
    return [
        rule
        for section, setting in config.items()
        for rule in _SECTION_PARSERS[section](setting)
    ]


def rules_from_file(path: str) -> list[Rule]:
    """Load rules from a local JSON file using `rules_from_config`."""
    return rules_from_config(json.loads(Path(path).read_text(encoding="utf-8")))
