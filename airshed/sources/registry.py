"""Read and validate the registry of cities to poll."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, replace, when

from airshed.functions.values import all_plausible, all_not_null
from airshed.operators.keys import join_on
from airshed.schemas import POSITION, REGISTRY

ENTRY_FIELDS = ("name", "country", *POSITION)


class RegistryError(ValueError):
    """Raised when the registry has missing or unknown columns."""


def _validate_columns(actual: list[str], expected: list[str], context: str) -> None:
    missing = [name for name in expected if name not in actual]
    unknown = [name for name in actual if name not in expected]
    if missing or unknown:
        raise RegistryError(f"{context}: missing {missing}, unknown {unknown}")


def slug(name: Column | str) -> Column:
    """Lowercase the name and replace spaces with underscores, without trimming or removing accents."""
    return replace(lower(name), lit(" "), lit("_"))


def is_complete() -> Column:
    """Return a predicate for entries with a non-null name, country and coordinates."""
    return all_not_null(*ENTRY_FIELDS)


def cast_to_registry(df: DataFrame) -> DataFrame:
    """Cast entries to the registry schema. Raise `RegistryError` if any column is missing or unknown.

    Values that cannot be cast become null, so a malformed value affects only its own entry.
    """
    _validate_columns(df.columns, REGISTRY.names, "registry columns")
    return df.select(*(col(field.name).try_cast(field.dataType) for field in REGISTRY))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Load a registry of any size from Parquet or CSV, or a small, manually maintained one from YAML."""
    if path.endswith((".yaml", ".yml")):
        return _read_yaml(spark, path)
    if path.endswith(".csv"):
        return cast_to_registry(spark.read.csv(path, header=True, escape='"'))
    return cast_to_registry(spark.read.parquet(path))


def _read_yaml(spark: SparkSession, path: str) -> DataFrame:
    import yaml

    # Load every value as a string; otherwise Norway's country code NO would be parsed as false.
    cities = yaml.load(
        spark.read.text(path, wholetext=True).first().value, Loader=yaml.BaseLoader
    )["cities"]
    rows = []
    for entry_id, entry in enumerate(cities, start=1):
        _validate_columns(
            list(entry), list(ENTRY_FIELDS), f"entry {entry_id} of {path}"
        )
        values = (entry[field] for field in ENTRY_FIELDS)
        rows.append(
            (
                str(entry_id),
                *(None if value in ("", "~", "null") else value for value in values),
            )
        )
    return cast_to_registry(
        spark.createDataFrame(
            rows, ", ".join(f"{name} string" for name in REGISTRY.names)
        )
    )


def audit_registry(registry_df: DataFrame) -> DataFrame:
    """Add each entry's slug, the ID of the first entry with that slug, and a validation status.

    The status is the first match among `missing_field`, `bad_position`, `repeated` (duplicates an
    earlier entry), `slug_taken` (an earlier entry has the same slug) and `ok`.
    """
    entries_df = cast_to_registry(registry_df).withColumn("slug", slug("name"))
    first_ids_df = entries_df.groupBy(*ENTRY_FIELDS).agg(
        F.min("entry_id").alias("first_copy_id")
    )
    owners_df = (
        entries_df.filter(all_not_null("slug"))
        .groupBy("slug")
        .agg(F.min("entry_id").alias("slug_owner_id"))
    )
    status = (
        when(~is_complete(), "missing_field")
        .when(~all_plausible(*POSITION), "bad_position")
        .when(col("first_copy_id") < col("entry_id"), "repeated")
        .when(col("slug_owner_id") < col("entry_id"), "slug_taken")
        .otherwise("ok")
    )
    joined_df = join_on(
        join_on(entries_df, first_ids_df, ENTRY_FIELDS, "left"),
        owners_df,
        ["slug"],
        "left",
    )
    return joined_df.select(
        *REGISTRY.names, "slug", status.alias("status"), "slug_owner_id"
    )
