"""Ready-to-run queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries that write data use their own lake under the cluster's checkpoint directory and never modify
the dataset. Where a result can be specified exactly, `sql/<query>.sql` holds an equivalent DuckDB
query, and the tests compare the two results.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__) / "sql"


def has_expected_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Load `sql/<name>.sql`, recursively replacing each `${other}` placeholder with that file as a subquery."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
