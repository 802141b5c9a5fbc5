"""CSV I/O for spreadsheets and BI tools: UTF-8, a header row, and RFC 4180 quote escaping.

Nulls are written as empty fields and empty strings as `""`, so the two remain distinguishable.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airshed.sources.storage import validate_folder_contents

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write `df` as CSV, overwriting any previous export. File name order matches row order.

    With `folder_per`, partition by that column and overwrite only the partitions present in `df`.
    Without it, refuse to overwrite a folder that contains anything other than a CSV export.
    """
    writer = df.write.mode("overwrite").options(**_DIALECT)
    if folder_per:
        writer = writer.partitionBy(folder_per).option(
            "partitionOverwriteMode", "dynamic"
        )
    else:
        validate_folder_contents(df.sparkSession, path, "part-*.csv")
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export using the schema it was written with."""
    # Empty fields are null regardless of nullValue; the sentinel prevents "" from being read as null too.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, nullValue=null_sentinel)
        .csv(path)
    )
